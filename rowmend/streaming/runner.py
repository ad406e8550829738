"""Read incoming files as a stream and run streaming queries that write to tables."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmend.session import fallback_settings, forced_settings, get_shuffle_partitions
from rowmend.sources.files import Schema
from rowmend.sources.keyed_table import KeyedTable
from rowmend.sources.storage import is_file, join_uri, list_names, qualify_uri

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_BYTES_PER_BATCH = 64 << 30


class StreamJob(NamedTuple):
    """A streaming query that is ready to start, with a function to read its output table.

    With ``partitions_state``, state is partitioned by the query's own ``repartition`` on a subset of the state key,
    which avoids a shuffle on the full key. That call must not change for the lifetime of a checkpoint.
    """

    spark: SparkSession
    writer: DataStreamWriter
    table_uri: str
    read: Callable[[], DataFrame]
    partitions_state: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval`` such as "1 minute", it stops once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_uri = join_uri(self.table_uri, "_checkpoint")
        writer = self.writer.option("checkpointLocation", checkpoint_uri)
        partitioning = (
            _get_state_partitioning_settings(self.spark, checkpoint_uri)
            if self.partitions_state
            else {}
        )
        with fallback_settings(self.spark, _STATE_SETTINGS), forced_settings(
            self.spark, partitioning
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read()


def _get_state_partitioning_settings(
    spark: SparkSession, checkpoint_uri: str
) -> dict[str, str]:
    """Return the settings that partition state by the query's own ``repartition``, consistently across runs.

    The first is an internal setting that Spark advises against: if a later run reshuffles the rows, they silently
    miss their existing state. The other two prevent that shuffle, so all three must be set together.
    """
    return {
        "spark.sql.streaming.statefulOperator.useStrictDistribution": "false",
        "spark.sql.requireAllClusterKeysForDistribution": "false",
        "spark.sql.shuffle.partitions": str(
            _get_state_partition_count(spark, checkpoint_uri)
        ),
    }


def _get_state_partition_count(spark: SparkSession, checkpoint_uri: str) -> int:
    """Return the checkpoint's state partition count, or the session's shuffle partition count for a new checkpoint."""
    offsets_uri = join_uri(checkpoint_uri, "offsets")
    batch_ids = [name for name in list_names(spark, offsets_uri) if name.isdigit()]
    if not batch_ids:
        return get_shuffle_partitions(spark)
    # A batch's offset log entry is written before any of its state. Its second line holds the query's settings.
    entry = spark.read.text(
        join_uri(offsets_uri, batch_ids[0]), wholetext=True
    ).first()[0]
    return int(
        json.loads(entry.splitlines()[1])["conf"]["spark.sql.shuffle.partitions"]
    )


def read_parquet_stream(
    spark: SparkSession, uri: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``uri`` in micro-batches of up to ``max_files`` files, or 64 GiB by default."""
    if is_file(spark, uri):
        # The file source requires a directory or glob, so pass a single file as a glob that matches only itself.
        parent_uri, name = qualify_uri(spark, uri).rsplit("/", 1)
        uri = join_uri(parent_uri, "{" + name + "}")
    limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**limit).parquet(str(uri))


def materialize_aggregate(
    aggregate: DataFrame, keys: Sequence[str], table_uri: str
) -> StreamJob:
    """Materialize a streaming aggregate as a table. Each micro-batch upserts only the groups it changed."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    spark = aggregate.sparkSession
    table = KeyedTable(
        spark, table_uri, with_batch_id(aggregate, 0).schema, keys, ["batch_id"]
    )
    writer = aggregate.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(with_batch_id(batch_df, batch_id))
    )
    return StreamJob(spark, writer, table_uri, lambda: table.read().drop("batch_id"))
