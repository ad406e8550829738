"""Queries that move tables between Parquet, the raw zone and CSV exports. Results are read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.jobs.landing import (
    convert_to_quoted,
    profile_raw_tables,
    land_table,
    land_tables,
)
from rowmend.jobs.raw_files import land_files
from rowmend.jobs.refresh import refresh_dataset
from rowmend.jobs.transfer import copy_table
from rowmend.jobs.warehouse import load_warehouse, summarize_dimensions
from rowmend.operators.profiling import value_counts
from rowmend.plans.books import union_reports
from rowmend.plans.trips import MONTH_COLUMNS, filter_fares_above
from rowmend.plans.users import clean_users
from rowmend.queries import sql
from rowmend.sources.files import (
    infer_schema,
    read_csv,
    read_parquet,
    store_parquet,
    write_csv,
    write_outputs,
)
from rowmend.sources.large_csv import read_large_csv
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.storage import join_uri, qualify_uri
from rowmend.sources.tables import BOOKS, DATASETS, load_datasets, load_table, table_uri


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land books, users and ratings in the raw zone as CSV, then read them back and profile each column."""
    root = new_scratch_uri(spark, "landing")
    return profile_raw_tables(
        spark, list(land_tables(spark, load_datasets(spark, data_dir), root)), root
    )


RAW_LANDING_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
               {"coalesce(sum(length(v)), 0)" if data_type == "string" else "NULL"}::BIGINT AS n_chars
        FROM (SELECT CASE WHEN {name}::VARCHAR <> '' THEN {name} END AS v FROM {dataset.table})"""
    for dataset in DATASETS.values()
    for name, _, data_type in dataset.fields
)


def raw_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each source CSV file byte for byte, then read it back and report its size and SHA-256 checksum."""
    return land_files(
        load_table(spark, data_dir, "landed_files"),
        new_scratch_uri(spark, "file-landing"),
    )


RAW_FILE_LANDING_SQL = """
    SELECT file_id, file_name, strlen(body) AS n_bytes, sha256(body) AS sha256
    FROM landed_files WHERE file_name IN ('Books.csv', 'Users.csv', 'Ratings.csv')"""


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned books, users and ratings into a star schema, and summarize ratings per book and per user."""
    tables = load_datasets(spark, data_dir)
    return summarize_dimensions(
        load_warehouse(*tables.values(), new_scratch_uri(spark, "warehouse"))
    )


def dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three raw tables, rebuild cleaned books and users, and report row and column counts for all five."""
    return refresh_dataset(
        spark, load_datasets(spark, data_dir), new_scratch_uri(spark, "refresh")
    )


DATASET_REFRESH_SQL = """
    SELECT 'raw' AS zone, 'books' AS table_name, 8 AS n_columns, count(*) AS n_rows FROM raw_books
    UNION ALL SELECT 'raw', 'users', 3, count(*) FROM raw_users
    UNION ALL SELECT 'raw', 'ratings', 3, count(*) FROM raw_ratings
    UNION ALL SELECT 'transformed', 'books', 8, count(*) FROM raw_books
    UNION ALL SELECT 'transformed', 'users', 6, count(*) FROM raw_users"""


def csv_dialect_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as backslash-escaped CSV, and convert those files to the quoted dialect."""
    root = new_scratch_uri(spark, "dialects")
    write_csv(load_table(spark, data_dir, "raw_books"), join_uri(root, "plain"))
    return convert_to_quoted(spark, join_uri(root, "plain"), join_uri(root, "quoted"))


CSV_DIALECT_CONVERT_SQL = sql.TRIMMED_BOOKS


def landed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalogue as CSV and read it back as strings, preserving surrounding spaces and line breaks."""
    landed_uri = land_table(
        spark,
        "books",
        load_table(spark, data_dir, "raw_books"),
        new_scratch_uri(spark, "landing"),
    )
    return read_csv(spark, landed_uri).toDF(*BOOKS.columns)


LANDED_BOOKS_SQL = sql.NULL_NORMALIZED_BOOKS


def landed_books_in_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalogue as CSV and read each file back in parallel splits, preserving multiline fields."""
    landed_uri = land_table(
        spark,
        "books",
        load_table(spark, data_dir, "raw_books"),
        new_scratch_uri(spark, "landing"),
    )
    return read_large_csv(spark, landed_uri).toDF(*BOOKS.columns)


LANDED_BOOKS_IN_SPLITS_SQL = sql.NULL_NORMALIZED_BOOKS


def landed_users_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the users table and report the schema inferred by Spark's built-in CSV reader."""
    landed_uri = land_table(
        spark,
        "users",
        load_table(spark, data_dir, "raw_users"),
        new_scratch_uri(spark, "landing"),
    )
    return infer_schema(spark, landed_uri)


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips with the schema stored in their Parquet files."""
    return read_parquet(spark, table_uri(data_dir, "taxi_trips"))


STORED_TRIPS_SQL = "SELECT * FROM taxi_trips"


def copy_users_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the users table between fully qualified URIs, possibly across file systems, and verify the copy."""
    source_uri = qualify_uri(spark, table_uri(data_dir, "raw_users"))
    return copy_table(
        spark, source_uri, qualify_uri(spark, new_scratch_uri(spark, "users-copy"))
    ).table


COPY_USERS_BY_URI_SQL = "SELECT * FROM raw_users"


def export_books_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalogue as CSV with minimal quoting."""
    uri = new_scratch_uri(spark, "plain-books")
    write_csv(load_table(spark, data_dir, "raw_books"), uri)
    return read_csv(spark, uri, BOOKS.schema, plain=True)


EXPORT_BOOKS_PLAIN_SQL = sql.TRIMMED_BOOKS


def export_books_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalogue as fully quoted CSV."""
    uri = new_scratch_uri(spark, "quoted-books")
    write_csv(load_table(spark, data_dir, "raw_books"), uri, quote_all=True)
    return read_csv(spark, uri, BOOKS.schema)


EXPORT_BOOKS_QUOTED_SQL = sql.TRIMMED_BOOKS


def _count_fares_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(
        filter_fares_above(load_table(spark, data_dir, "taxi_trips")),
        MONTH_COLUMNS,
        name="n_rows",
    )


def export_fare_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the count of fares above 10 per pickup month as a single CSV file."""
    counts = _count_fares_by_month(spark, data_dir)
    uri = new_scratch_uri(spark, "fare-counts")
    write_csv(counts, uri, files=1)
    return read_csv(spark, uri, counts.schema, plain=True)


EXPORT_FARE_COUNTS_CSV_SQL = f"""
    SELECT {sql.PICKUP_YEAR_MONTH}, count(*) AS n_rows FROM taxi_trips WHERE fare_amount > 10 GROUP BY ALL"""


def export_fare_counts_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the count of fares above 10 per pickup month as a single Parquet file."""
    return store_parquet(
        _count_fares_by_month(spark, data_dir),
        new_scratch_uri(spark, "fare-counts"),
        files=1,
    )


EXPORT_FARE_COUNTS_PARQUET_SQL = EXPORT_FARE_COUNTS_CSV_SQL


def export_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user counts by country and by region as two CSV reports under one root directory."""
    users = clean_users(load_table(spark, data_dir, "raw_users"))
    reports = {
        name: value_counts(users, [name]).toDF("place", "n_users")
        for name in ("country", "region")
    }
    uris = write_outputs(
        reports, new_scratch_uri(spark, "place-counts"), quote_all=True, trim=False
    )
    return union_reports(
        {name: read_csv(spark, uri, reports[name].schema) for name, uri in uris.items()}
    )


EXPORT_PLACE_COUNTS_SQL = sql.union_all(
    f"SELECT '{name}' AS report, {name} AS place, count(*) AS n_users FROM ({sql.USERS_WITH_LOCATION}) GROUP BY ALL"
    for name in ("country", "region")
)
