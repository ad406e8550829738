"""Jobs that load and export taxi trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowmend.jobs.result import JobResult, finalize_job
from rowmend.operators.shaping import preview
from rowmend.plans.trips import (
    MIN_FARE,
    MONTH_COLUMNS,
    deduplicate_trips,
    filter_fares_above,
    get_highest_fares,
    sample_trips,
    with_pickup_month,
)
from rowmend.session import fallback_settings, get_shuffle_partitions
from rowmend.sources.files import (
    read_parquet,
    replace_partitions,
    store_parquet,
    write_csv,
    write_parquet,
)
from rowmend.sources.mixed_schemas import read_conformed
from rowmend.sources.scratch import materialize
from rowmend.sources.storage import require_disjoint_paths
from rowmend.sources.tables import SCHEMAS

_PREVIEW_ROWS = 20


def export_sample(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    min_fare: float = MIN_FARE,
    n: int = 10,
    order_by: Sequence[str] | None = None,
) -> JobResult:
    """Overwrite ``output_uri`` with one CSV file of ``n`` trips above ``min_fare``, including their pickup month."""
    require_disjoint_paths(spark, input_uri, output_uri)
    limited_df = sample_trips(read_parquet(spark, input_uri), min_fare, n, order_by)
    # A limit can be non-deterministic. Materialize it so the preview, file and result contain the same rows.
    sample_df = materialize(limited_df, "trip-sample")
    write_csv(sample_df, output_uri, files=1)
    return finalize_job(
        "trips sample", sample_df, {"preview": preview(sample_df, _PREVIEW_ROWS)}
    )


def export_top_fares(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    min_fare: float = MIN_FARE,
    n: int = 10,
) -> DataFrame:
    """Overwrite ``output_uri`` with one Parquet file of the ``n`` highest fares, and return its rows."""
    require_disjoint_paths(spark, input_uri, output_uri)
    return store_parquet(
        get_highest_fares(read_parquet(spark, input_uri), min_fare, n),
        output_uri,
        files=1,
    )


def export_by_month(
    spark: SparkSession, input_uri: str, output_uri: str, min_fare: float = MIN_FARE
) -> DataFrame:
    """Overwrite ``output_uri`` with all fares above ``min_fare`` as Parquet, partitioned by pickup month.

    Each task writes its own rows without a shuffle, so a high-volume month does not cause task skew.
    """
    require_disjoint_paths(spark, input_uri, output_uri)
    fares_df = filter_fares_above(read_parquet(spark, input_uri), min_fare)
    write_parquet(fares_df, output_uri, partition_by=MONTH_COLUMNS)
    return read_parquet(spark, output_uri, fares_df.schema)


def load_monthly_files(trips_df: DataFrame, table_uri: str) -> DataFrame:
    """Load complete monthly files into the trip table at ``table_uri`` and return the updated table.

    The table is partitioned by pickup month and then by source file, and loading a file overwrites
    only its own partitions. Late-arriving trips are therefore added without reading or rewriting
    the rest of their month, and reloading a file is idempotent, even after an interruption.
    """
    load_df = with_pickup_month(trips_df).withColumn("delivery", trips_df["file_month"])
    spark = trips_df.sparkSession
    partition_cols = [*MONTH_COLUMNS, "delivery"]
    # Range partitioning spreads a large month over many tasks. A small one gets one file, or two at a range boundary.
    deduplicated_df = deduplicate_trips(load_df, cluster_by=partition_cols)
    # Each task sorts about half an input split, regardless of load size. AQE coalesces small partitions.
    n_partitions = max(
        get_shuffle_partitions(spark), 2 * trips_df.rdd.getNumPartitions()
    )
    with fallback_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                n_partitions
            )
        },
    ):
        replace_partitions(deduplicated_df, table_uri, partition_cols)
    return read_parquet(spark, table_uri, load_df.schema).drop("delivery")


def load_mixed_files(
    spark: SparkSession, input_uris: Sequence[str], output_uri: str
) -> JobResult:
    """Conform Parquet inputs with differing schemas to the trip schema and overwrite ``output_uri`` with the result.

    The report lists the renamed, cast, missing and ignored columns of each input. No shuffle is required.
    """
    for uri in input_uris:
        require_disjoint_paths(spark, uri, output_uri)
    trips_df, schema_diffs = read_conformed(
        spark, input_uris, StructType.fromDDL(SCHEMAS["taxi_trips"])
    )
    report = {uri: diff._asdict() for uri, diff in schema_diffs.items()}
    return finalize_job("trips delivery", store_parquet(trips_df, output_uri), report)
