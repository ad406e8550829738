"""Ingest CSV files into the raw zone as they land.

The root contains one table per dataset, a ``quarantine`` of malformed records and a ``ledger`` of
all files seen. Each micro-batch overwrites its own ``batch=<id>`` partition in each table, so
replaying a batch after a restart is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.joins import salted_join
from rowmend.operators.profiling import sum_where
from rowmend.plans.deliveries import (
    explode_records,
    filter_dataset_files,
    inspect_files,
    misfit_records,
    project_dataset_columns,
)
from rowmend.sources.files import read_parquet, store_parquet, write_parquet
from rowmend.sources.storage import exists, join_uri
from rowmend.sources.tables import DATASETS
from rowmend.steps import run_steps
from rowmend.streaming.runner import StreamJob

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, digest string, is_loaded boolean, "
    "n_records bigint, n_malformed bigint, batch bigint"
)
_DEDUP_KEYS = ["file_name", "digest"]


def ingest_files(landed: DataFrame, root_uri: str) -> StreamJob:
    """Ingest completed files, deduplicated by name and content. The job's ``read`` returns totals per file name."""
    spark = landed.sparkSession
    writer = filter_dataset_files(landed).writeStream.foreachBatch(
        lambda files, batch_id: load_batch(files, batch_id, root_uri)
    )
    return StreamJob(
        spark, writer, root_uri, lambda: summarize_ingestion(spark, root_uri)
    )


def load_batch(files: DataFrame, batch_id: int, root_uri: str) -> None:
    """Write a micro-batch's records, skipping files already loaded with the same name and content."""

    def partition_uri(table: str) -> str:
        return join_uri(root_uri, table, f"batch={batch_id}")

    spark = files.sparkSession
    already_loaded = read_ledger(spark, root_uri).filter(
        F.col("is_loaded") & (F.col("batch") < batch_id)
    )
    # Cache rather than materialize, so that a long-running stream does not accumulate scratch tables.
    inspected = inspect_files(files).persist()
    try:
        ledger = store_parquet(
            _build_ledger_entries(inspected, already_loaded), partition_uri("ledger")
        )
        loaded_ids = ledger.filter("is_loaded").select("file_id")
        tables = {
            "quarantine": misfit_records(
                inspected.join(loaded_ids, "file_id", "left_semi")
            )
        }
        for dataset in DATASETS.values():
            records = explode_records(
                filter_dataset_files(files, [dataset]).join(
                    loaded_ids, "file_id", "left_semi"
                )
            )
            tables[dataset.name] = project_dataset_columns(
                records.filter(F.array_size("fields") == F.col("width")), dataset
            )
        run_steps(
            spark,
            {
                name: partial(write_parquet, df, partition_uri(name))
                for name, df in tables.items()
            },
        )
    finally:
        inspected.unpersist()


def _build_ledger_entries(inspected: DataFrame, already_loaded: DataFrame) -> DataFrame:
    """Build one ledger row per file, marking the lowest file_id for each new name and digest as loaded."""
    first_file_ids = (
        inspected.groupBy(*_DEDUP_KEYS)
        .agg(F.min("file_id").alias("first_file_id"))
        .join(already_loaded, _DEDUP_KEYS, "left_anti")
    )
    n_malformed = F.array_size("misfits").cast("bigint")
    return salted_join(inspected, first_file_ids, _DEDUP_KEYS, "left").select(
        "file_id",
        *_DEDUP_KEYS,
        F.col("file_id").eqNullSafe(F.col("first_file_id")).alias("is_loaded"),
        (F.col("n_records") - n_malformed).alias("n_records"),
        n_malformed.alias("n_malformed"),
    )


def read_ledger(spark: SparkSession, root_uri: str) -> DataFrame:
    """Return one row per completed file received, showing whether it was loaded or skipped as a duplicate."""
    uri = join_uri(root_uri, "ledger")
    if not exists(spark, uri):
        return spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
    return read_parquet(spark, uri, _LEDGER_SCHEMA)


def summarize_ingestion(spark: SparkSession, root_uri: str) -> DataFrame:
    """Count files seen, files loaded, and the loaded files' well-formed and malformed records per file name."""
    is_loaded = F.col("is_loaded")
    return (
        read_ledger(spark, root_uri)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_loaded).alias("n_loaded"),
            sum_where("n_records", is_loaded).alias("n_records"),
            sum_where("n_malformed", is_loaded).alias("n_malformed"),
        )
    )
