"""Streaming jobs for user updates."""

from pyspark.sql import DataFrame

from rowmend.plans.updates import VERSION_COLUMNS, with_null_version, get_latest_updates
from rowmend.plans.users import clean_users
from rowmend.sources.keyed_table import KeyedTable
from rowmend.streaming.runner import StreamJob


def upsert_users(updates: DataFrame, raw_users: DataFrame, table_uri: str) -> StreamJob:
    """Upsert cleaned updates into the users table, initializing it from ``raw_users`` if it does not exist.

    The stream is stateless: the table itself retains the latest record for each user, even when
    records arrive out of order.
    """
    spark = updates.sparkSession
    initial_users = with_null_version(clean_users(raw_users))
    table = KeyedTable(
        spark, table_uri, initial_users.schema, ["user_id"], VERSION_COLUMNS
    )
    table.initialize(initial_users)
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(
            clean_users(get_latest_updates(batch_df, "user_id"))
        )
    )
    return StreamJob(spark, writer, table_uri, table.read)
