"""Filtering, validation and aggregation of taxi trips.

Rows with the same trip_id are exact duplicates. Plans that count trips deduplicate after
filtering and projection to minimise the amount of data shuffled.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.numbers import is_finite, magnitude_bucket
from rowmend.functions.times import hour_start, month_label
from rowmend.operators.copies import deduplicate_stream
from rowmend.operators.joins import HotKeys
from rowmend.operators.profiling import sum_where, value_counts
from rowmend.operators.ranking import (
    weighted_median,
    running_total,
    top_distinct_per_group,
    top_per_group,
)
from rowmend.operators.shaping import column, take_first_rows
from rowmend.operators.validation import ValidationResult, validate

MIN_FARE = 10
PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"
MONTH_COLUMNS = ("pickup_year", "pickup_month")
# The amounts that add up to a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
MEASURE_COLUMNS = ("passenger_count", "trip_distance", *CHARGE_COLUMNS, "total_amount")

_AMOUNT_TOLERANCE = 0.005


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add the calendar year and month of the pickup time."""
    return trips.withColumns(
        {"pickup_year": F.year(PICKUP_COLUMN), "pickup_month": F.month(PICKUP_COLUMN)}
    )


def filter_fares_above(trips: DataFrame, min_fare: float = MIN_FARE) -> DataFrame:
    """Keep fares above ``min_fare`` and add the pickup month. NaN passes, as Spark orders it above any number."""
    return with_pickup_month(trips.filter(F.col("fare_amount") > min_fare))


def _is_finite_fare_above(min_fare: float) -> Column:
    return (F.col("fare_amount") > min_fare) & (F.col("fare_amount") < float("inf"))


def filter_finite_fares_above(
    trips: DataFrame, min_fare: float = MIN_FARE
) -> DataFrame:
    """Like ``filter_fares_above``, but exclude NaN and infinity, which would distort sums and rankings."""
    return with_pickup_month(trips.filter(_is_finite_fare_above(min_fare)))


def deduplicate_trips(trips: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per trip_id from a batch or streaming DataFrame.

    With ``cluster_by``, batch deduplication also leaves the data evenly range-partitioned and sorted by
    these columns, so a write partitioned by them needs no further shuffle or sort.
    """
    if trips.isStreaming:
        return deduplicate_stream(trips, ["trip_id"])
    if not cluster_by:
        # Duplicates match in every column, and distinct is faster than picking one row per key.
        return trips.distinct()
    sort_columns = [*cluster_by, "trip_id"]
    other_columns = [column(name) for name in trips.columns if name not in sort_columns]
    # Range partitioning cannot split a single trip_id, so deduplicate hot keys first to avoid skew.
    non_hot_df, hot_df = HotKeys(trips, "trip_id").split()
    partitioned_df = non_hot_df.unionByName(hot_df.distinct()).repartitionByRange(
        *sort_columns
    )
    # The writer reuses this window's sort. With distinct, each task would also hold its rows in a hash table.
    row_number = F.row_number().over(
        Window.partitionBy(*sort_columns, *other_columns).orderBy("trip_id")
    )
    # Adding zero normalises -0.0 to 0.0, as distinct does.
    normalized_floats = {
        name: column(name) + F.lit(0).cast(dtype)
        for name, dtype in trips.dtypes
        if dtype in ("float", "double")
    }
    return (
        partitioned_df.withColumn("_copy", row_number)
        .filter(F.col("_copy") == 1)
        .drop("_copy")
        .withColumns(normalized_floats)
    )


def sample_trips(
    trips: DataFrame,
    min_fare: float = MIN_FARE,
    n: int = 10,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return ``n`` rows with a fare above ``min_fare``, adding the pickup month.

    Takes the first rows by ``order_by`` if given, otherwise arbitrary rows.
    """
    return take_first_rows(filter_fares_above(trips, min_fare), n, order_by)


def get_highest_fares(
    trips: DataFrame, min_fare: float = MIN_FARE, n: int = 10
) -> DataFrame:
    """Return the ``n`` distinct trips with the highest fares, breaking ties by lowest trip_id.

    Deduplicating first would shuffle the whole table. Instead, a top-k scan of two columns finds the
    cutoff trip, and a second scan fetches the rows up to it. If duplicates leave the top-k short of
    distinct trips, the first scan resumes after the last trip found (keyset pagination), at most ``n``
    times. Only a count and the cutoff's sort key are collected to the driver.
    """
    eligible_df = filter_finite_fares_above(trips, min_fare)
    sort_order = [F.desc("fare_amount"), "trip_id"]
    fare = F.col("fare_amount")
    trip_id = F.col("trip_id")
    n_remaining, is_within_cutoff = n, F.lit(False)
    while n_remaining > 0:
        page_df = take_first_rows(
            eligible_df.filter(~is_within_cutoff).select(trip_id, fare),
            10 * n,
            sort_order,
        )
        top_df = take_first_rows(page_df.distinct(), n_remaining, sort_order)
        n_found, cutoff = top_df.agg(
            F.count("*"), F.max(F.struct((-fare).alias("loss"), trip_id))
        ).first()
        if not n_found:
            break
        n_remaining -= n_found
        is_within_cutoff = (fare > -cutoff.loss) | (
            (fare == -cutoff.loss) & (trip_id <= cutoff.trip_id)
        )
    return eligible_df.filter(is_within_cutoff).dropDuplicates(["trip_id"])


def validate_trips(trips: DataFrame) -> ValidationResult:
    """Quarantine trips with an invalid timestamp, fare or distance. Both outputs are deduplicated."""
    pickup = F.col(PICKUP_COLUMN)
    dropoff = F.col(DROPOFF_COLUMN)
    fare = F.col("fare_amount")
    distance = F.col("trip_distance")
    valid_df, quarantined_df = validate(
        trips,
        {
            "no_time": pickup.isNull() | dropoff.isNull(),
            "bad_order": dropoff <= pickup,
            "wrong_month": month_label(pickup) != F.col("file_month"),
            "bad_fare": ~is_finite(fare) | (fare < 0),
            "bad_distance": ~is_finite(distance) | (distance <= 0),
        },
    )
    return ValidationResult(
        deduplicate_trips(valid_df), deduplicate_trips(quarantined_df)
    )


def audit_charges(trips: DataFrame) -> DataFrame:
    """Reconcile totals against charges, returning n_trips and total_gap per monthly file, vendor and finding.

    The finding is the first that matches: ``unusable`` if the total is null or an amount is not
    finite; ``balanced``; ``surcharge_left_out`` if the total is short by exactly the congestion
    surcharge; ``charge_missing`` if the total is higher and a charge is null; otherwise ``unexplained``.
    """
    discrepancy = F.col("total_amount") - reduce(
        operator.add, [F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS]
    )
    has_null_charge = reduce(
        operator.or_, [F.col(name).isNull() for name in CHARGE_COLUMNS]
    )
    finding = (
        F.when(~is_finite(discrepancy), "unusable")
        .when(F.abs(discrepancy) < _AMOUNT_TOLERANCE, "balanced")
        .when(
            F.abs(discrepancy + F.col("congestion_surcharge")) < _AMOUNT_TOLERANCE,
            "surcharge_left_out",
        )
        .when((discrepancy > 0) & has_null_charge, "charge_missing")
        .otherwise("unexplained")
    )
    group_columns = ("file_month", "vendor_id", "finding")
    findings_df = trips.withColumns(
        {
            "finding": finding,
            "gap": F.when(is_finite(discrepancy), F.round(F.abs(discrepancy), 2)),
        }
    )
    return (
        deduplicate_trips(findings_df.select("trip_id", *group_columns, "gap"))
        .groupBy(*group_columns)
        .agg(F.count("*").alias("n_trips"), F.sum("gap").alias("total_gap"))
    )


def profile_late_arrivals(trips: DataFrame) -> DataFrame:
    """Return each monthly file's trip count and share by months_late, which is null if either date is missing.

    This shows how many stored months a new file affects. A negative delay indicates a clock error.
    """
    file_date = F.try_to_date(
        F.regexp_extract("file_month", r"^[0-9]{4}-[0-9]{2}\z", 0), "yyyy-MM"
    )
    months_late = (
        12 * (F.year("filed") - F.col("pickup_year"))
        + F.month("filed")
        - F.col("pickup_month")
    )
    trip_months_df = deduplicate_trips(
        with_pickup_month(trips).select("trip_id", "file_month", *MONTH_COLUMNS)
    )
    # Aggregate to one row per file and pickup month first to keep the window partitions small.
    return (
        value_counts(trip_months_df, ["file_month", *MONTH_COLUMNS], name="n_trips")
        .withColumn("filed", file_date)
        .groupBy("file_month", months_late.alias("months_late"))
        .agg(F.sum("n_trips").alias("n_trips"))
        .withColumn(
            "share",
            F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy("file_month")),
        )
    )


def aggregate_monthly_fares(trips: DataFrame, min_fare: float = MIN_FARE) -> DataFrame:
    """Return the trip count and fare statistics for each pickup month.

    The statistics (count, sum, mean, exact median and maximum) cover only finite fares above ``min_fare``.
    """
    fare, n_above = F.col("fare"), F.col("n_above")
    fares_df = with_pickup_month(trips).select(
        "trip_id",
        *MONTH_COLUMNS,
        F.when(_is_finite_fare_above(min_fare), F.col("fare_amount")).alias("fare")
    )
    histogram_df = (
        deduplicate_trips(fares_df)
        .groupBy(*MONTH_COLUMNS, "fare")
        .agg(F.count("*").alias("n_trips"), F.count("fare").alias("n_above"))
    )
    return (
        running_total(
            histogram_df, MONTH_COLUMNS, "fare", "n_above", band=magnitude_bucket(fare)
        )
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("n_trips").alias("n_trips"),
            sum_where("n_above").alias("n_above"),
            F.sum(fare * n_above).alias("total_fare"),
            F.try_divide(F.sum(fare * n_above), F.sum(n_above)).alias("mean_fare"),
            weighted_median("fare").alias("median_fare"),
            F.max(fare).alias("max_fare"),
        )
    )


def top_fares_per_zone(
    trips: DataFrame, min_fare: float = MIN_FARE, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest fares for each pickup zone and month."""
    group_columns = ("pu_location_id", *MONTH_COLUMNS)
    fares_df = filter_finite_fares_above(trips, min_fare).dropna(
        subset=[PICKUP_COLUMN, "pu_location_id"]
    )
    sort_order = [F.desc("fare_amount"), "trip_id"]
    top_df = top_distinct_per_group(
        fares_df.select(*group_columns, "trip_id", "fare_amount"),
        group_columns,
        sort_order,
        k,
    )
    return top_df.select(*group_columns, "rank", "trip_id", "fare_amount")


def sample_trips_per_month(
    trips: DataFrame, min_fare: float = MIN_FARE, n: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of ``n`` trips from each pickup month.

    Selects the trips with the lowest trip_id hashes, so the result does not depend on input order.
    """
    fares_df = filter_finite_fares_above(trips, min_fare).dropna(subset=[PICKUP_COLUMN])
    population_df = deduplicate_trips(
        fares_df.select(*MONTH_COLUMNS, "trip_id", "fare_amount")
    )
    sample_df = top_per_group(
        population_df,
        MONTH_COLUMNS,
        [F.xxhash64(F.lit(seed), "trip_id"), "trip_id"],
        n,
        "lot",
    )
    return (
        top_per_group(sample_df, MONTH_COLUMNS, ["trip_id"], n, "draw_no")
        .join(
            value_counts(population_df, MONTH_COLUMNS, name="n_population"),
            list(MONTH_COLUMNS),
        )
        .select(*MONTH_COLUMNS, "draw_no", "trip_id", "fare_amount", "n_population")
    )


def aggregate_hourly_totals(trips: DataFrame, min_fare: float = MIN_FARE) -> DataFrame:
    """Return the trip count and total fare per pickup hour and zone, for batch or streaming input."""
    fares_df = trips.filter(
        _is_finite_fare_above(min_fare) & F.col(PICKUP_COLUMN).isNotNull()
    ).select(
        "trip_id",
        hour_start(F.col(PICKUP_COLUMN)).alias("hour_start"),
        "pu_location_id",
        "fare_amount",
    )
    return (
        deduplicate_trips(fares_df)
        .groupBy("hour_start", "pu_location_id")
        .agg(F.count("*").alias("n_trips"), F.sum("fare_amount").alias("total_fare"))
    )
