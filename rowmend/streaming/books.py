"""Streaming jobs for catalogue updates."""

from pyspark.sql import DataFrame

from rowmend.operators.copies import deduplicate_stream
from rowmend.plans.books import clean_books
from rowmend.plans.updates import daily_quality
from rowmend.sources.files import read_parquet
from rowmend.sources.storage import join_uri
from rowmend.streaming.runner import StreamJob, materialize_aggregate


def append_clean_books(updates: DataFrame, table_uri: str) -> StreamJob:
    """Deduplicate updates by update_id, clean them and append them to the table.

    Spark's file sink logs the files of each committed batch, and Spark reads only those files from
    the output directory.
    """
    spark = updates.sparkSession
    rows_uri = join_uri(table_uri, "rows")
    cleaned = clean_books(deduplicate_stream(updates, ["update_id"]))
    writer = cleaned.writeStream.format("parquet").option("path", rows_uri)
    return StreamJob(
        spark, writer, table_uri, lambda: read_parquet(spark, rows_uri, cleaned.schema)
    )


def monitor_quality(updates: DataFrame, table_uri: str) -> StreamJob:
    """Maintain daily counts of missing values, rows with shifted columns and garbled titles."""
    return materialize_aggregate(daily_quality(updates), ["change_date"], table_uri)
