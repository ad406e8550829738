"""Linear model of trip fares: a base charge plus per-mile and per-minute rates for each tariff."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.numbers import clip, is_finite
from rowmend.functions.times import seconds_between
from rowmend.models.holdout import is_held_out
from rowmend.operators.joins import salted_join
from rowmend.plans.trips import DROPOFF_COLUMN, PICKUP_COLUMN, deduplicate_trips
from rowmend.sources.scratch import materialize

MAX_MILES = 100
MAX_MINUTES = 180
MISSING = "missing"

_FEATURES = ("1.0D", "miles", "minutes")
# Residuals below this many currency units get equal weight; larger ones are weighted by their inverse.
_RESIDUAL_FLOOR = 0.25
# Prior strength: each tariff gets this many pseudo-observations at the pooled rates, with its mean weight.
_POOLED_PRIOR_WEIGHT = 0.002
_RIDGE = 1e-6
_MAX_RATE = 1e300


class FareModel(NamedTuple):
    """Fare coefficients (base charge, per mile, per minute), pooled over all trips and by tariff."""

    pooled: Sequence[float]
    by_tariff: DataFrame | None = None

    def price(self, trips: DataFrame) -> DataFrame:
        """Add a finite, non-negative ``expected_fare`` column. Unseen tariffs use the pooled rates."""
        rates = F.lit(list(self.pooled))
        if self.by_tariff is not None:
            trips = salted_join(trips, self.by_tariff, ["tariff"], "left")
            rates = F.coalesce("rates", rates)
        fare = rates[0] + rates[1] * F.col("miles") + rates[2] * F.col("minutes")
        return trips.withColumn("expected_fare", F.greatest(fare, F.lit(0.0))).drop(
            "rates"
        )


def usable_trips(trips: DataFrame) -> DataFrame:
    """Return trip_id, fare_amount and features for deduplicated trips with a valid fare, distance and duration."""
    fare = F.col("fare_amount")
    miles = F.col("miles")
    minutes = F.col("minutes")
    features = trips.select(
        "trip_id",
        fare,
        F.col("trip_distance").alias("miles"),
        (seconds_between(F.col(PICKUP_COLUMN), F.col(DROPOFF_COLUMN)) / 60).alias(
            "minutes"
        ),
        F.coalesce(F.col("ratecode_id").cast("string"), F.lit(MISSING)).alias("tariff"),
        "pu_location_id",
        "do_location_id",
    )
    in_range = (
        (miles > 0) & (miles <= MAX_MILES) & (minutes > 0) & (minutes <= MAX_MINUTES)
    )
    return deduplicate_trips(features.filter(is_finite(fare) & (fare > 0) & in_range))


def fit_fare_model(training: DataFrame, n_iterations: int = 4) -> FareModel:
    """Minimise absolute error by iteratively reweighted least squares (IRLS), for robustness to outliers.

    ``training`` should be materialized: each iteration scans it to aggregate the normal equations, a 3x4
    augmented matrix per tariff. Each tariff gets its own rates, which shrink toward the pooled rates only
    where its data is insufficient.
    """
    sum_exprs = [
        F.expr(f"sum(weight * {a} * {b})")
        for a in _FEATURES
        for b in (*_FEATURES, "fare_amount")
    ]
    model = FareModel((0.0, 0.0, 0.0))
    for _ in range(n_iterations):
        residual = F.abs(F.col("fare_amount") - F.col("expected_fare"))
        weighted = model.price(training).withColumn(
            "weight", 1 / F.greatest(residual, F.lit(_RESIDUAL_FLOOR))
        )
        by_tariff = weighted.groupBy("tariff").agg(
            F.array(*sum_exprs).alias("sums"), F.avg("weight").alias("weight")
        )
        systems = materialize(by_tariff, "tariff-sums")
        totals = systems.agg(
            *[F.sum(F.col("sums")[i]) for i in range(len(sum_exprs))]
        ).first()
        system = np.nan_to_num(np.array(totals, float)).reshape(3, 4)
        pooled = np.nan_to_num(
            np.linalg.lstsq(system[:, :3], system[:, 3], rcond=1e-10)[0]
        ).clip(-_MAX_RATE, _MAX_RATE)
        prior = _POOLED_PRIOR_WEIGHT * system[:, :3] / (
            system[0, 0] or 1
        ) + _RIDGE * np.eye(3)
        prior_sums = F.lit(np.column_stack([prior, prior @ pooled]).ravel().tolist())
        regularized = F.zip_with(
            "sums",
            prior_sums,
            lambda tariff_sum, prior_sum: tariff_sum + F.col("weight") * prior_sum,
        )
        rates = systems.withColumn("sums", regularized).select(
            "tariff", _solve_linear_system(F.col("sums")).alias("rates")
        )
        model = FareModel(pooled.tolist(), materialize(rates, "tariff-rates"))
    return model


def _solve_linear_system(system: Column) -> Column:
    """Solve a linear system, given as a row-major 3x4 augmented matrix, using Cramer's rule."""

    def determinant(columns: Sequence[int]) -> Column:
        def diagonal_product(start: int, step: int) -> Column:
            return reduce(
                operator.mul,
                [
                    system[4 * row + columns[(start + step * row) % 3]]
                    for row in range(3)
                ],
            )

        return reduce(
            operator.add,
            [
                diagonal_product(start, 1) - diagonal_product(start, -1)
                for start in range(3)
            ],
        )

    denominator = determinant((0, 1, 2))
    numerators = F.array(
        *[determinant(columns) for columns in ((3, 1, 2), (0, 3, 2), (0, 1, 3))]
    )
    return F.transform(
        numerators,
        lambda x: clip(
            F.nanvl(F.try_divide(x, denominator), F.lit(0.0)), -_MAX_RATE, _MAX_RATE
        ),
    )


def predict_held_out_fares(trips: DataFrame) -> DataFrame:
    """Fit on the training split and return the actual and predicted fare of each usable held-out trip."""
    usable = materialize(usable_trips(trips), "usable-trips")
    predictions = fit_fare_model(usable.filter(~is_held_out("trip_id"))).price(
        usable.filter(is_held_out("trip_id"))
    )
    return predictions.select(
        "trip_id", "fare_amount", F.col("expected_fare").alias("predicted_fare")
    )


def find_fare_outliers(
    trips: DataFrame, min_ratio: float = 2.0, min_gap: float = 10.0
) -> DataFrame:
    """Return usable trips whose fare is above or below the expected fare by both ``min_ratio`` and ``min_gap``.

    A trip with a missing tariff is reported only if it is also an outlier under every tariff observed
    for its pickup zone or its drop-off zone. The model is fitted on all usable trips; minimising the
    absolute error prevents outliers from skewing the fit and going undetected.
    """
    usable = materialize(usable_trips(trips), "usable-trips")
    model = fit_fare_model(usable)
    low = F.least("fare_amount", "expected_fare")
    high = F.greatest("fare_amount", "expected_fare")
    is_outlier = (high >= min_ratio * low) & (high - low >= min_gap)
    candidates = materialize(model.price(usable).filter(is_outlier), "suspect-fares")

    endpoints = F.posexplode(F.array("pu_location_id", "do_location_id")).alias(
        "end", "zone"
    )
    zone_tariffs = (
        usable.filter(F.col("tariff") != MISSING).select("tariff", endpoints).distinct()
    )
    missing_tariff = candidates.filter(F.col("tariff") == MISSING).select(
        "trip_id", "fare_amount", "miles", "minutes", endpoints
    )
    false_positives = model.price(
        salted_join(missing_tariff, zone_tariffs, ["end", "zone"])
    ).filter(~is_outlier)
    return candidates.join(false_positives, "trip_id", "left_anti").select(
        "trip_id", "tariff", "miles", "minutes", "fare_amount", "expected_fare"
    )
