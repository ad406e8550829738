"""Baseline rating model: score = global mean + book bias + reader bias."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.numbers import clip
from rowmend.models.holdout import is_held_out_pair
from rowmend.operators.joins import HotKeys, salted_join
from rowmend.plans.ratings import MAX_SCORE, MIN_SCORE, votes
from rowmend.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 4


class BiasModel(NamedTuple):
    """Fitted biases. ``books`` has isbn, bias, n_votes and mean_score; ``readers`` has the same per user_id."""

    mean: float
    books: DataFrame
    readers: DataFrame
    hot: dict[str, HotKeys]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``predicted`` score for each (user_id, isbn) pair. Unseen readers and books have zero bias."""
        predicted = F.lit(self.mean)
        joined = pairs
        for key, table in (("user_id", self.readers), ("isbn", self.books)):
            biases = table.select(key, F.col("bias").alias(f"{key}_bias"))
            joined = salted_join(joined, biases, [key], "left", self.hot[key])
            predicted += F.coalesce(f"{key}_bias", F.lit(0.0))
        return joined.select(
            *pairs.columns, clip(predicted, MIN_SCORE, MAX_SCORE).alias("predicted")
        )


def fit_biases(
    votes_df: DataFrame, n_iterations: int, book_damping: float, reader_damping: float
) -> BiasModel:
    """Fit biases by alternating least squares, starting from zero and updating books first.

    Damping acts as that many extra votes with zero bias. ``votes_df`` should be materialized, since
    every iteration reads it. Several iterations share one query plan, in which Spark shuffles the votes
    once per join key and reuses the exchange. Reader biases are then checkpointed, which keeps plans
    short and limits recomputation after an executor failure.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    mean = votes_df.agg(F.avg("score")).first()[0] or (MIN_SCORE + MAX_SCORE) / 2
    hot_keys = {key: HotKeys(votes_df, key) for key in ("user_id", "isbn")}

    def update_biases(
        key: str, damping: float, other_key: str, other_biases: DataFrame | None
    ) -> DataFrame:
        if other_biases is None:
            joined = votes_df.withColumn("bias", F.lit(0.0))
        else:
            joined = salted_join(
                votes_df,
                other_biases.select(other_key, "bias"),
                [other_key],
                hot=hot_keys[other_key],
            )
        return joined.groupBy(key).agg(
            (
                F.sum(F.col("score") - mean - F.col("bias")) / (F.count("*") + damping)
            ).alias("bias"),
            F.count("*").alias("n_votes"),
            F.avg("score").alias("mean_score"),
        )

    reader_biases = None
    for iteration in range(n_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            reader_biases = materialize(
                reader_biases.select("user_id", "bias"), "reader-biases"
            )
        book_biases = update_biases("isbn", book_damping, "user_id", reader_biases)
        reader_biases = update_biases("user_id", reader_damping, "isbn", book_biases)
    return BiasModel(mean, book_biases, reader_biases, hot_keys)


def compute_adjusted_scores(
    ratings: DataFrame,
    n_iterations: int = 10,
    book_damping: float = 10,
    reader_damping: float = 15,
) -> DataFrame:
    """Return each book's vote count, mean score and score adjusted for reader bias."""
    model = fit_biases(
        materialize(votes(ratings), "votes"), n_iterations, book_damping, reader_damping
    )
    return model.books.select(
        "isbn",
        "n_votes",
        "mean_score",
        (model.mean + F.col("bias")).alias("adjusted_score"),
    )


def predict_held_out_scores(
    ratings: DataFrame, n_iterations: int = 3, damping: float = 2
) -> DataFrame:
    """Fit on the training split and return the actual and predicted score of each held-out vote."""
    votes_df = materialize(votes(ratings), "votes")
    model = fit_biases(
        votes_df.filter(~is_held_out_pair()), n_iterations, damping, damping
    )
    return model.predict(votes_df.filter(is_held_out_pair()))
