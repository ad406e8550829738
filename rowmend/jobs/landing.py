"""Jobs that land tables in the raw zone and convert between CSV dialects."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.profiling import profile_content
from rowmend.operators.shaping import rename_columns, union_by_name
from rowmend.sources.files import is_parquet, read_csv, read_parquet, write_csv
from rowmend.sources.large_csv import read_large_csv
from rowmend.sources.storage import join_uri, require_disjoint_paths
from rowmend.sources.tables import DATASETS
from rowmend.steps import run_steps

Source = DataFrame | str

# Keep each file small enough for a single task, so downstream jobs can use the cheapest reader.
_RECORDS_PER_FILE = 1_000_000


def get_raw_uri(root_uri: str, name: str) -> str:
    """Return the URI of a table in the raw zone."""
    return join_uri(root_uri, "raw", name)


def read_source(spark: SparkSession, uri: str, strict_quotes: bool = True) -> DataFrame:
    """Read a source as Parquet, regardless of its directory name, or fall back to CSV with string columns.

    Known CSV headers are mapped to their column names. Each CSV file is split across multiple tasks, and
    line breaks inside fields are preserved. With ``strict_quotes``, an unmatched quote fails the job;
    otherwise it is treated as a literal character.
    """
    if is_parquet(spark, uri):
        df = read_parquet(spark, uri)
    else:
        df = read_large_csv(spark, uri, strict=strict_quotes)
    matches = [
        dataset
        for dataset in DATASETS.values()
        if set(dataset.headers) <= set(df.columns)
    ]
    return (
        rename_columns(df, dict(zip(matches[0].headers, matches[0].columns)))
        if matches
        else df
    )


def land_table(
    spark: SparkSession,
    name: str,
    source: Source,
    root_uri: str,
    strict_quotes: bool = True,
) -> str:
    """Write a table to ``<root>/raw/<name>`` as fully quoted CSV, overwriting any existing data.

    The source is a DataFrame or a URI for ``read_source``. Values are preserved, including leading and
    trailing whitespace. Books, users and ratings are written with their source headers.
    """
    target_uri = get_raw_uri(root_uri, name)
    if not isinstance(source, DataFrame):
        require_disjoint_paths(spark, source, target_uri)
        source = read_source(spark, source, strict_quotes)
    if dataset := DATASETS.get(name):
        source = rename_columns(source, dict(zip(dataset.columns, dataset.headers)))
    write_csv(
        source,
        target_uri,
        quote_all=True,
        trim=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
    return target_uri


def build_landing_steps(
    spark: SparkSession,
    sources: Mapping[str, Source],
    root_uri: str,
    strict_quotes: bool = True,
) -> dict[str, Callable[[], str]]:
    """Build one landing step per source, to pass to ``run_steps``."""
    land_fn = partial(land_table, spark, root_uri=root_uri, strict_quotes=strict_quotes)
    return {
        f"land {name}": partial(land_fn, name, source)
        for name, source in sources.items()
    }


def land_tables(
    spark: SparkSession,
    sources: Mapping[str, Source],
    root_uri: str,
    strict_quotes: bool = True,
) -> dict[str, str]:
    """Land each source under ``root_uri`` and return the output URIs by table name."""
    return dict(
        zip(
            sources,
            run_steps(
                spark, build_landing_steps(spark, sources, root_uri, strict_quotes)
            ).values(),
        )
    )


def read_raw_table(spark: SparkSession, name: str, root_uri: str) -> DataFrame:
    """Read a table from the raw zone, applying the declared column names and types to books, users and ratings."""
    dataset = DATASETS.get(name)
    if dataset is None:
        return read_csv(spark, get_raw_uri(root_uri, name))
    return read_csv(spark, get_raw_uri(root_uri, name), dataset.csv_schema).toDF(
        *dataset.columns
    )


def profile_raw_tables(
    spark: SparkSession, names: list[str], root_uri: str
) -> DataFrame:
    """Run ``profile_content`` on each raw table, for reconciliation against its source."""
    return union_by_name(
        profile_content(read_raw_table(spark, name, root_uri)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    )


def convert_to_quoted(
    spark: SparkSession, input_uri: str, output_uri: str
) -> DataFrame:
    """Convert backslash-escaped CSV to fully quoted CSV and return the written table."""
    require_disjoint_paths(spark, input_uri, output_uri)
    df = read_csv(spark, input_uri, plain=True)
    write_csv(df, output_uri, quote_all=True, maxRecordsPerFile=_RECORDS_PER_FILE)
    return read_csv(spark, output_uri, df.schema)
