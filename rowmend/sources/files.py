"""CSV and Parquet I/O. All writers use overwrite mode, so reruns never duplicate rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from rowmend.functions.csv_text import DOUBLED_QUOTE_OPTIONS
from rowmend.session import fallback_settings
from rowmend.sources.storage import FileStore, join_uri
from rowmend.steps import run_steps

Schema = StructType | str

_PARQUET_MAGIC = b"PAR1"
_DISABLE_PARTITION_TYPE_INFERENCE = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}
_CSV_WRITE_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "quoteAll": True}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: Schema | None = None,
    multiline: bool = True,
    plain: bool = False,
    **options: object,
) -> DataFrame:
    """Read CSV with a header. Embedded quotes are doubled, or backslash-escaped if ``plain`` is set.

    Without a schema, all columns are strings, which preserves leading zeros. A header mismatch
    fails the job rather than loading data into the wrong columns. With ``multiline``, each file is
    read by a single task. Disable it to split large files with no line breaks in their fields, or
    see ``large_csv`` for large files with multiline fields.
    """
    dialect = {} if plain else DOUBLED_QUOTE_OPTIONS
    read_options = {
        "header": True,
        "multiLine": multiline,
        "enforceSchema": False,
        **dialect,
        **options,
    }
    return spark.read.options(**read_options).csv(str(uri), schema=schema)


def infer_schema(spark: SparkSession, uri: str, **options: object) -> DataFrame:
    """Infer a CSV schema with a full scan and return it as (position, column_name, data_type) rows.

    Each file is read by a single task. For large files, see ``operators.inference``.
    """
    schema = read_csv(spark, uri, inferSchema=True, **options).schema
    rows = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(schema, 1)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string"
    )


def read_parquet(
    spark: SparkSession, uri: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet with its stored schema, or with an explicit ``schema`` to save a footer read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(str(uri))


def is_parquet(spark: SparkSession, uri: str) -> bool:
    """Return whether a file, directory or glob is Parquet, by extension or else by one file's magic bytes."""
    if (path := str(uri).rstrip("/")).endswith((".parquet", ".csv")):
        return path.endswith(".parquet")
    file = _find_data_file(spark, uri)
    store = FileStore(spark, uri)
    magic_len = len(_PARQUET_MAGIC)
    if file is None or file.length < 2 * magic_len:
        return False
    return all(
        store.read_bytes(file.path, pos, magic_len) == _PARQUET_MAGIC
        for pos in (0, file.length - magic_len)
    )


def read_partitioned(spark: SparkSession, uri: str) -> tuple[DataFrame, list[str]]:
    """Read a Parquet table with schema merging and return it with its partition column names.

    Partition values are read as strings, so ``month=01`` is preserved when the table is rewritten.
    """
    with fallback_settings(spark, _DISABLE_PARTITION_TYPE_INFERENCE):
        df = spark.read.parquet(str(uri), mergeSchema=True)
    relation = df._jdf.queryExecution().analyzed().relation()
    return df, list(relation.partitionSchema().fieldNames())


def _find_data_file(spark: SparkSession, uri: str) -> Row | None:
    """Return the path and length of one file that Spark would read (not hidden or empty), or None."""
    return (
        spark.read.format("binaryFile")
        .load(str(uri), recursiveFileLookup=True)
        .select("path", "length")
        .first()
    )


def write_csv(
    df: DataFrame,
    uri: str,
    quote_all: bool = False,
    files: int | None = None,
    trim: bool = True,
    **options: object,
) -> None:
    """Write CSV with a header, using minimal quoting and backslash escapes by default.

    ``quote_all`` quotes every field, in the dialect that ``read_csv`` reads by default. Leading and
    trailing whitespace is removed unless ``trim`` is False. Use ``files=1`` only for bounded results.
    """
    dialect = _CSV_WRITE_QUOTE_OPTIONS if quote_all else {}
    write_options = {
        "header": True,
        **dialect,
        **({} if trim else _PRESERVE_WHITESPACE_OPTIONS),
        **options,
    }
    _repartition_for_output(df, files).write.mode("overwrite").options(
        **write_options
    ).csv(str(uri))


def write_parquet(
    df: DataFrame, uri: str, files: int | None = None, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet, optionally partitioned by the ``partition_by`` columns."""
    # Force static mode so all partitions are replaced even if the session defaults to dynamic overwrite.
    writer = (
        _repartition_for_output(df, files)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.parquet(str(uri), partitionBy=list(partition_by) or None)


def replace_partitions(df: DataFrame, uri: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(str(uri), partitionBy=list(partition_by))


def store_parquet(df: DataFrame, uri: str, files: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
    write_parquet(df, uri, files)
    return read_parquet(df.sparkSession, uri, df.schema)


def write_outputs(
    outputs: Mapping[str, DataFrame], root_uri: str, **csv_options: object
) -> dict[str, str]:
    """Write each named DataFrame as CSV to ``<root_uri>/<name>`` and return the URIs by name."""
    uris = {name: join_uri(root_uri, name) for name in outputs}
    write_steps = {
        name: partial(write_csv, df, uris[name], **csv_options)
        for name, df in outputs.items()
    }
    if write_steps:
        run_steps(next(iter(outputs.values())).sparkSession, write_steps)
    return uris


def _repartition_for_output(df: DataFrame, files: int | None) -> DataFrame:
    # Unlike coalesce, repartition preserves upstream parallelism.
    return df if files is None else df.repartition(files)
