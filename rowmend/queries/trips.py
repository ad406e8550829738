"""Export, validation and aggregation queries for taxi trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.jobs.quarantine import write_validated
from rowmend.jobs.trips import (
    export_by_month,
    export_sample,
    export_top_fares,
    load_monthly_files,
)
from rowmend.operators.profiling import detect_null_drift, profile_numeric_columns
from rowmend.plans import trips
from rowmend.queries import sql
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.tables import load_table, table_uri


def trips_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ten arbitrary trips with a fare above 10, with their pickup month, as one CSV file."""
    return export_sample(
        spark, table_uri(data_dir, "taxi_trips"), new_scratch_uri(spark, "trip-sample")
    ).table


def trips_top_fares_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten trips with the highest fares as one Parquet file."""
    return export_top_fares(
        spark, table_uri(data_dir, "taxi_trips"), new_scratch_uri(spark, "top-fares")
    )


TRIPS_TOP_FARES_PARQUET_SQL = f"""
    SELECT * FROM ({sql.DISTINCT_TRIPS}) WHERE {sql.FARE_FILTER} ORDER BY fare_amount DESC, trip_id LIMIT 10"""


def trips_monthly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips with a fare above 10 as Parquet, partitioned by pickup year and month."""
    exported_df = export_by_month(
        spark,
        table_uri(data_dir, "taxi_trips"),
        new_scratch_uri(spark, "fares-by-month"),
    )
    return exported_df.select(
        "trip_id", trips.PICKUP_COLUMN, "fare_amount", *trips.MONTH_COLUMNS
    )


TRIPS_MONTHLY_EXPORT_SQL = f"""
    SELECT trip_id, tpep_pickup_datetime, fare_amount, {sql.PICKUP_YEAR_MONTH} FROM taxi_trips WHERE fare_amount > 10"""


def trips_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier monthly files, load the latest one twice, and count the stored trips per month."""
    trips_df = load_table(spark, data_dir, "taxi_trips")
    target_uri = new_scratch_uri(spark, "trips-by-month")
    is_latest_month = (
        F.col("file_month") == trips_df.agg(F.max("file_month")).first()[0]
    )
    for batch_filter in (~is_latest_month, is_latest_month, is_latest_month):
        loaded_df = load_monthly_files(trips_df.filter(batch_filter), target_uri)
    return loaded_df.groupBy(*trips.MONTH_COLUMNS).agg(
        F.count("*").alias("n_trips"),
        F.count_if(is_latest_month).alias("n_from_newest"),
    )


TRIPS_MONTH_RELOAD_SQL = f"""
    SELECT pickup_year, pickup_month, count(*) AS n_trips,
           {sql.count_if("file_month = (SELECT max(file_month) FROM taxi_trips)")} AS n_from_newest
    FROM ({sql.DISTINCT_TRIPS}) GROUP BY pickup_year, pickup_month"""


def trips_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid trips, and quarantine and return those with an invalid timestamp, fare or distance."""
    validated_df = trips.validate_trips(load_table(spark, data_dir, "taxi_trips"))
    result = write_validated(validated_df, new_scratch_uri(spark, "validated-trips"))
    return result.quarantined.select("trip_id", "file_month", "reasons")


_TRIP_FAILURES = {
    "no_time": "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL",
    "bad_order": "tpep_dropoff_datetime <= tpep_pickup_datetime",
    "wrong_month": "strftime(tpep_pickup_datetime, '%Y-%m') <> file_month",
    "bad_fare": "fare_amount IS NULL OR NOT isfinite(fare_amount) OR fare_amount < 0",
    "bad_distance": "trip_distance IS NULL OR NOT isfinite(trip_distance) OR trip_distance <= 0",
}
TRIPS_VALIDATE_QUARANTINE_SQL = f"""
    SELECT trip_id, file_month, {sql.matched_condition_names(_TRIP_FAILURES)} AS reasons FROM ({sql.DISTINCT_TRIPS}) WHERE reasons <> ''"""


def trips_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the trip measure columns: missing, distinct, negative and zero counts, plus min, max and mean."""
    return profile_numeric_columns(
        load_table(spark, data_dir, "taxi_trips"), trips.MEASURE_COLUMNS
    )


TRIPS_COLUMN_PROFILE_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
               {sql.count_if("v < 0")} AS n_negative, {sql.count_if("v = 0")} AS n_zero,
               min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value, avg(v) AS mean_value
        FROM (SELECT CASE WHEN isfinite({name}::DOUBLE) THEN {name} END AS v FROM taxi_trips)"""
    for name in trips.MEASURE_COLUMNS
)


def trips_missing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly file's null rates with the previous file's, and flag sharp increases."""
    return detect_null_drift(
        load_table(spark, data_dir, "taxi_trips").drop("trip_id"), "file_month"
    )


TRIPS_MISSING_DRIFT_SQL = """
    WITH counts AS (
        UNPIVOT (SELECT file_month, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (trip_id, file_month)))
                 FROM taxi_trips GROUP BY file_month)
        ON COLUMNS(* EXCLUDE (file_month, n_rows)) INTO NAME column_name VALUE n_filled),
    shares AS (SELECT *, n_rows - n_filled AS n_null, 100 * n_null / n_rows AS pct FROM counts)
    SELECT file_month, column_name, n_rows, n_null, pct,
           lag(pct) OVER (PARTITION BY column_name ORDER BY file_month) AS previous_pct,
           coalesce(pct - previous_pct > 5 + 1e-9, false) AS jumped
    FROM shares"""


def trips_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with their itemised charges, and classify mismatches per monthly file and vendor."""
    return trips.audit_charges(load_table(spark, data_dir, "taxi_trips"))


TRIPS_CHARGE_AUDIT_SQL = f"""
    SELECT file_month, vendor_id,
           CASE WHEN gap IS NULL OR NOT isfinite(gap) THEN 'unusable'
                WHEN abs(gap) < 0.005 THEN 'balanced'
                WHEN abs(gap + congestion_surcharge) < 0.005 THEN 'surcharge_left_out'
                WHEN gap > 0 AND {" + ".join(trips.CHARGE_COLUMNS)} IS NULL THEN 'charge_missing'
                ELSE 'unexplained' END AS finding,
           count(*) AS n_trips, sum(round(abs(gap), 2)) FILTER (WHERE isfinite(gap)) AS total_gap
    FROM (SELECT *, total_amount - ({" + ".join(f"coalesce({name}, 0)" for name in trips.CHARGE_COLUMNS)}) AS gap
          FROM ({sql.DISTINCT_TRIPS}))
    GROUP BY ALL"""


def trips_filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's trips by how many months late the records arrived."""
    return trips.profile_late_arrivals(load_table(spark, data_dir, "taxi_trips"))


TRIPS_FILING_DELAYS_SQL = f"""
    SELECT file_month, months_late, count(*) AS n_trips, n_trips / sum(n_trips) OVER (PARTITION BY file_month) AS share
    FROM (SELECT file_month,
                 CASE WHEN regexp_full_match(file_month, '[0-9]{{4}}-[0-9]{{2}}')
                      THEN date_diff('month', tpep_pickup_datetime, try_strptime(file_month, '%Y-%m'))::INTEGER
                 END AS months_late
          FROM ({sql.DISTINCT_TRIPS}))
    GROUP BY file_month, months_late"""


def trips_monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares above 10 by pickup year and month, including an exact median."""
    return trips.aggregate_monthly_fares(load_table(spark, data_dir, "taxi_trips"))


TRIPS_MONTHLY_FARES_SQL = f"""
    SELECT pickup_year, pickup_month, count(*) AS n_trips, count(fare) AS n_above, sum(fare) AS total_fare,
           avg(fare) AS mean_fare, median(fare) AS median_fare, max(fare) AS max_fare
    FROM (SELECT *, CASE WHEN {sql.FARE_FILTER} THEN fare_amount END AS fare FROM ({sql.DISTINCT_TRIPS})) GROUP BY ALL"""


def trips_top_fares_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest fares per pickup zone and month."""
    return trips.top_fares_per_zone(load_table(spark, data_dir, "taxi_trips"))


TRIPS_TOP_FARES_PER_ZONE_SQL = f"""
    SELECT pu_location_id, pickup_year, pickup_month,
           row_number() OVER (PARTITION BY pu_location_id, pickup_year, pickup_month
                              ORDER BY fare_amount DESC, trip_id)::INTEGER AS rank,
           trip_id, fare_amount
    FROM ({sql.DISTINCT_TRIPS}) WHERE {sql.FARE_FILTER} AND pickup_year IS NOT NULL AND pu_location_id IS NOT NULL
    QUALIFY rank <= 10"""


def trips_monthly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, reproducible sample of 200 trips per pickup month."""
    return trips.sample_trips_per_month(load_table(spark, data_dir, "taxi_trips"))
