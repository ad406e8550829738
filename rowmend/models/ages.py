"""Estimate a reader's age from their country and the ages of other readers of the same books."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.numbers import clip
from rowmend.models.holdout import is_held_out
from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.locations import parse_location_tolerant
from rowmend.plans.ratings import reader_book_pairs
from rowmend.plans.users import MAX_AGE, MIN_AGE, plausible_age
from rowmend.sources.scratch import materialize

# Shrinkage pseudo-counts: each effect is averaged as if this many extra readers, or books, had zero effect.
_COUNTRY_DAMPING = 10
_BOOK_DAMPING = 3
_READER_DAMPING = 1


def estimate_ages(readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Append ``estimated_age`` to rows with user_id, location and age, training on the non-null ages.

    The estimate is the country's mean age plus a linear term in the residuals (age minus country mean)
    of other readers of the same books. Book effects are leave-one-out: excluding each reader's own age
    avoids target leakage, so the coefficient fitted on known ages also applies to unknown ones.
    """
    with_country = materialize(
        parse_location_tolerant(readers, "location").select(
            *readers.columns, "country"
        ),
        "readers",
    )
    global_mean = with_country.agg(F.avg("age")).first()[0] or (MIN_AGE + MAX_AGE) / 2
    country_means = with_country.groupBy("country").agg(
        (
            global_mean
            + _sum_or_zero(F.col("age") - global_mean)
            / (F.count("age") + _COUNTRY_DAMPING)
        ).alias("country_age")
    )
    with_baseline = salted_join(with_country, country_means, ["country"]).withColumn(
        "excess", F.col("age") - F.col("country_age")
    )

    residual = F.col("excess")
    known_residuals = with_baseline.filter(residual.isNotNull()).select(
        "user_id", "excess"
    )
    interactions = salted_join(
        reader_book_pairs(ratings),
        known_residuals,
        ["user_id"],
        "left",
        HotKeys(ratings, "user_id"),
    )
    interactions = materialize(interactions, "reads")
    book_stats = interactions.groupBy("isbn").agg(
        _sum_or_zero(residual).alias("book_excess"),
        F.count(residual).alias("book_readers"),
    )
    n_other_readers = F.col("book_readers") - residual.isNotNull().cast("int")
    book_effect = (F.col("book_excess") - F.coalesce(residual, F.lit(0.0))) / (
        n_other_readers + _BOOK_DAMPING
    )
    book_weight = n_other_readers / (n_other_readers + _BOOK_DAMPING)
    signals = (
        salted_join(interactions, book_stats, ["isbn"])
        .groupBy("user_id")
        .agg(
            (F.sum(book_effect) / (F.sum(book_weight) + _READER_DAMPING)).alias(
                "signal"
            )
        )
    )

    features = materialize(
        with_baseline.join(signals, "user_id", "left").fillna(0.0, ["signal"]),
        "age-features",
    )
    slope, intercept = features.agg(
        F.regr_slope(residual, "signal"), F.regr_intercept(residual, "signal")
    ).first()
    estimate = (
        F.col("country_age") + (intercept or 0.0) + (slope or 0.0) * F.col("signal")
    )
    return features.select(
        *readers.columns, clip(estimate, MIN_AGE, MAX_AGE).alias("estimated_age")
    )


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0.0))


def impute_ages(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return an estimate for each reader whose age is missing, implausible or held out as ``known_age``."""
    age = plausible_age(F.col("age"))
    held_out = is_held_out("user_id")
    readers = users.select(
        "user_id",
        "location",
        F.when(~held_out, age).alias("age"),
        F.when(held_out, age).alias("known_age"),
    )
    estimated = estimate_ages(readers, ratings)
    return estimated.filter(F.col("age").isNull()).select(
        "user_id", "known_age", "estimated_age"
    )
