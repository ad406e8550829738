"""Queries for the individual steps of the trip export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.plans.trips import MIN_FARE, PICKUP_COLUMN, sample_trips, with_pickup_month
from rowmend.queries import sql
from rowmend.sources.tables import load_table


def trips_above_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a fare above 10. The filter is pushed down to the Parquet scan."""
    return load_table(spark, data_dir, "taxi_trips").filter(
        F.col("fare_amount") > MIN_FARE
    )


TRIPS_ABOVE_FARE_SQL = "SELECT * FROM taxi_trips WHERE fare_amount > 10"


def trips_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with pickup year and month columns added."""
    return with_pickup_month(load_table(spark, data_dir, "taxi_trips"))


TRIPS_WITH_CALENDAR_SQL = f"SELECT *, {sql.PICKUP_YEAR_MONTH} FROM taxi_trips"


def pickup_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's ID, pickup timestamp and pickup year."""
    return trips_with_calendar(spark, data_dir).select(
        "trip_id", PICKUP_COLUMN, "pickup_year"
    )


PICKUP_YEARS_SQL = f"SELECT trip_id, tpep_pickup_datetime, pickup_year FROM ({TRIPS_WITH_CALENDAR_SQL})"


def pickup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's ID, pickup timestamp and pickup month."""
    return trips_with_calendar(spark, data_dir).select(
        "trip_id", PICKUP_COLUMN, "pickup_month"
    )


PICKUP_MONTHS_SQL = f"SELECT trip_id, tpep_pickup_datetime, pickup_month FROM ({TRIPS_WITH_CALENDAR_SQL})"


def first_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows by trip_id with a fare above 10, avoiding a full table sort."""
    return sample_trips(load_table(spark, data_dir, "taxi_trips"), order_by=["trip_id"])


FIRST_TRIPS_SQL = (
    f"{TRIPS_WITH_CALENDAR_SQL} WHERE fare_amount > 10 ORDER BY trip_id LIMIT 10"
)
