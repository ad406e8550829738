"""Streaming jobs for taxi trips."""

from pyspark.sql import DataFrame

from rowmend.plans.trips import MIN_FARE, aggregate_hourly_totals
from rowmend.streaming.runner import StreamJob, materialize_aggregate


def keep_hourly_totals(
    trips: DataFrame, table_uri: str, min_fare: float = MIN_FARE
) -> StreamJob:
    """Maintain trip and fare totals per pickup hour and zone. Late trips update their hour; duplicates are ignored."""
    return materialize_aggregate(
        aggregate_hourly_totals(trips, min_fare),
        ["hour_start", "pu_location_id"],
        table_uri,
    )
