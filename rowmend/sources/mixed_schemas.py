"""Read Parquet inputs with differing column names, types and order into a single DataFrame."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from rowmend.sources.files import read_parquet
from rowmend.steps import run_steps


class SchemaDiff(NamedTuple):
    """Differences between a source schema and the target schema.

    ``renamed`` and ``converted`` map target column names to source names and source types, respectively.
    ``absent`` lists the missing target columns and ``ignored`` the extra source columns.
    """

    renamed: dict[str, str]
    converted: dict[str, str]
    absent: list[str]
    ignored: list[str]


def read_conformed(
    spark: SparkSession, uris: Sequence[str], target_schema: StructType
) -> tuple[DataFrame, dict[str, SchemaDiff]]:
    """Return the union of all inputs conformed to ``target_schema``, and a schema diff for each URI.

    Each input is read with its stored schema. Columns are matched by name, ignoring case, and missing
    columns are null. Values that the target type cannot hold become null, including fractional values in
    integer columns. Inputs with the same schema share a scan, which keeps the query plan small.
    """
    schemas = run_steps(
        spark, {uri: partial(_read_stored_schema, spark, uri) for uri in uris}
    )
    uris_by_schema = defaultdict(list)
    for uri, schema in schemas.items():
        uris_by_schema[schema.json()].append(uri)
    scans = [
        spark.read.schema(schemas[uri_group[0]]).parquet(*uri_group)
        for uri_group in uris_by_schema.values()
    ]
    conformed_dfs = [
        scan.select(*[_conform_column(scan.schema, field) for field in target_schema])
        for scan in scans
    ]
    df = (
        reduce(DataFrame.union, conformed_dfs)
        if conformed_dfs
        else spark.createDataFrame([], target_schema)
    )
    return df, {
        uri: _diff_schemas(schema, target_schema) for uri, schema in schemas.items()
    }


def _read_stored_schema(spark: SparkSession, uri: str) -> StructType:
    return read_parquet(spark, uri).schema


def _find_matching_field(schema: StructType, field: StructField) -> StructField | None:
    return next(
        (
            candidate
            for candidate in schema
            if candidate.name.lower() == field.name.lower()
        ),
        None,
    )


def _conform_column(source_schema: StructType, target: StructField) -> Column:
    source = _find_matching_field(source_schema, target)
    value = (
        F.lit(None)
        if source is None
        else F.col("`" + source.name.replace("`", "``") + "`")
    )
    converted = value.try_cast(target.dataType)
    if (
        source is not None
        and source.dataType != target.dataType
        and isinstance(target.dataType, IntegralType)
    ):
        converted = F.when(
            converted.cast("double") == value.try_cast("double"), converted
        )
    return converted.alias(target.name)


def _diff_schemas(source_schema: StructType, target_schema: StructType) -> SchemaDiff:
    matches = [
        (target, source)
        for target in target_schema
        if (source := _find_matching_field(source_schema, target))
    ]
    return SchemaDiff(
        renamed={
            target.name: source.name
            for target, source in matches
            if source.name != target.name
        },
        converted={
            target.name: source.dataType.simpleString()
            for target, source in matches
            if source.dataType != target.dataType
        },
        absent=[
            target.name
            for target in target_schema
            if not _find_matching_field(source_schema, target)
        ],
        ignored=[
            source.name
            for source in source_schema
            if not _find_matching_field(target_schema, source)
        ],
    )
