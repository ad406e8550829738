"""Copy a table between storage systems and verify the copy with a checksum."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from rowmend.jobs.landing import read_source
from rowmend.jobs.result import JobResult, finalize_job
from rowmend.operators.inference import with_inferred_types
from rowmend.operators.shaping import column
from rowmend.sources.files import (
    is_parquet,
    read_parquet,
    read_partitioned,
    write_parquet,
)
from rowmend.sources.storage import require_disjoint_paths


def copy_table(
    spark: SparkSession, source_uri: str, target_uri: str, infer_types: bool = False
) -> JobResult:
    """Overwrite ``target_uri`` with a Parquet copy of a Parquet or CSV table and return the written table.

    The two URIs may be on different file systems. A Parquet table keeps its partitioning, with partition values
    returned as strings, and its schema is merged across files. CSV columns are strings or, with
    ``infer_types``, the narrowest type that fits all their values.

    An order-independent checksum of the rows is computed during the write and again after reading the output
    back. Raises ``ValueError`` if the two differ.
    """
    require_disjoint_paths(spark, source_uri, target_uri)
    if is_parquet(spark, source_uri):
        source_df, partition_by = read_partitioned(spark, source_uri)
    else:
        raw_df = read_source(spark, source_uri)
        source_df = with_inferred_types(raw_df) if infer_types else raw_df
        partition_by = []
    write_obs = Observation()
    write_parquet(
        source_df.observe(write_obs, *_checksum_aggregates(source_df)),
        target_uri,
        partition_by=partition_by,
    )
    target_df = read_parquet(spark, target_uri, source_df.schema)
    if (
        target_df.agg(*_checksum_aggregates(source_df)).first().asDict()
        != write_obs.get
    ):
        raise ValueError(f"{target_uri} differs from {source_uri}")
    return finalize_job(
        "copy",
        target_df,
        write_obs.get
        | {"schema": dict(target_df.dtypes), "partition_by": partition_by},
    )


def _checksum_aggregates(table: DataFrame) -> list[Column]:
    row_hash = F.xxhash64(
        *[expr for field in table.schema for expr in _to_hashable_columns(field)]
    )
    return [
        F.count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(28, 0)")).alias("digest"),
    ]


def _to_hashable_columns(field: StructField) -> tuple[Column, Column]:
    """Return a null flag and the value, cast to string if nested, since Spark's hash skips nulls and rejects maps."""
    value = column(field.name)
    is_nested = isinstance(
        field.dataType, ArrayType | MapType | StructType | VariantType
    )
    return value.isNull(), value.cast("string") if is_nested else value
