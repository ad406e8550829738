"""Reader taste profiles, represented as soft membership shares in a configurable number of taste groups.

Each group is seeded with the readers of one popular book. Each iteration then computes every book's
lift per group (how overrepresented the group is among its readers) and updates each reader's shares
from the mean lift of their books. Each of these steps is one join and one aggregation over the reads,
with no pairwise comparison of readers.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.shaping import take_first_rows
from rowmend.sources.scratch import materialize

N_GROUPS = 16

# Additive smoothing: each book's lift includes this many pseudo-readers of average taste.
_SMOOTHING = 10
# A reader's mean lifts are raised to this power to emphasise the strongest groups.
_SHARPENING_EXPONENT = 4


def share_columns(n_groups: int) -> list[str]:
    """Return the names of the taste share columns."""
    return [f"taste_{group}" for group in range(n_groups)]


def dominant_group(n_groups: int) -> Column:
    """Return the index of the group in which a reader has the largest share."""
    shares = F.array(*share_columns(n_groups))
    return (F.array_position(shares, F.array_max(shares)) - 1).cast("int")


def get_most_read_books(popularity: DataFrame, n: int) -> dict[str, int]:
    """Return the top ``n`` (isbn, n_reads) rows by read count as a dict, breaking ties by ISBN."""
    return dict(
        take_first_rows(popularity, n, [F.desc("n_reads"), "isbn"])
        .select("isbn", "n_reads")
        .collect()
    )


def compute_taste_profiles(
    reads: DataFrame,
    seeds: Mapping[str, int],
    hot_keys: Mapping[str, HotKeys],
    n_iterations: int = 2,
) -> DataFrame:
    """Return each reader's n_reads and one share per seed, normalized to sum to 1.

    ``reads`` should be a materialized table of (user_id, isbn). ``seeds`` maps each group's seed ISBN
    to its read count, and ``hot_keys`` holds the hot keys of both columns.
    """
    share_cols = share_columns(len(seeds))
    seed_weights = [
        F.sum(F.when(F.col("isbn") == isbn, 1 / n).otherwise(0.0))
        for isbn, n in seeds.items()
    ]
    profiles = _normalize_weights(
        reads.filter(F.col("isbn").isin(*seeds)), seed_weights, share_cols
    )
    for _ in range(n_iterations):
        weighted = salted_join(
            reads, profiles.drop("n_reads"), ["user_id"], hot=hot_keys["user_id"]
        )
        books = weighted.groupBy("isbn").agg(
            F.count("*").alias("n"), *[F.sum(name).alias(name) for name in share_cols]
        )
        books = materialize(books, "book-tastes")
        group_sizes = np.array(books.agg(*map(F.sum, share_cols)).first(), dtype=float)
        lifts = [
            (
                (F.col(name) / float(group_fraction) + _SMOOTHING)
                / (F.col("n") + _SMOOTHING)
            ).alias(name)
            for name, group_fraction in zip(share_cols, group_sizes / group_sizes.sum())
        ]
        with_lifts = salted_join(
            reads, books.select("isbn", *lifts), ["isbn"], "left", hot_keys["isbn"]
        )
        sharpened = [
            F.pow(F.avg(F.coalesce(name, F.lit(1.0))), _SHARPENING_EXPONENT)
            for name in share_cols
        ]
        profiles = _normalize_weights(with_lifts, sharpened, share_cols)
    return profiles


def _normalize_weights(
    reads: DataFrame, weights: list[Column], share_cols: list[str]
) -> DataFrame:
    reader_weights = reads.groupBy("user_id").agg(
        F.count("*").alias("n_reads"),
        *[weight.alias(name) for name, weight in zip(share_cols, weights)],
    )
    with_total = reader_weights.withColumn("total", F.expr(" + ".join(share_cols)))
    return with_total.selectExpr(
        "user_id", "n_reads", *[f"{name} / total AS {name}" for name in share_cols]
    )
