"""Queries that parse, validate and cast landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.jobs.quarantine import audit_landed_files, write_validated
from rowmend.plans import deliveries
from rowmend.plans.blocks import read_blocks
from rowmend.queries import sql
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.tables import BOOKS, load_table


def books_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed books files into one DataFrame of strings, preserving multiline and quoted fields."""
    files = deliveries.filter_dataset_files(
        load_table(spark, data_dir, "landed_files"), [BOOKS]
    )
    return deliveries.project_dataset_columns(deliveries.explode_records(files), BOOKS)


BOOKS_CSV_SCAN_SQL = f"""
    SELECT file_id, {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(BOOKS.columns, 1))}
    FROM ({sql.RECORDS}) WHERE file_name = 'Books.csv'"""


def catalog_blocks_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a single large books CSV file, stored as text blocks, in parallel."""
    return read_blocks(load_table(spark, data_dir, "catalog_blocks"), BOOKS).drop(
        "record_no"
    )


CATALOG_BLOCKS_SCAN_SQL = f"""
    WITH landed_files AS (
        SELECT 0 AS file_id, 'Books.csv' AS file_name, string_agg(body, '' ORDER BY block_id) AS body
        FROM catalog_blocks)
    SELECT * EXCLUDE (file_id) FROM ({BOOKS_CSV_SCAN_SQL})"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed dataset from all of its files."""
    return deliveries.infer_column_types(load_table(spark, data_dir, "landed_files"))


CSV_INFER_SCHEMA_SQL = f"""
    WITH headers AS (
        SELECT file_name, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name
        FROM (SELECT file_name, first(lines[1] ORDER BY file_id) AS header FROM ({sql.PARSED_FILES}) GROUP BY ALL)),
    cells AS (
        SELECT file_name, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS v
        FROM ({sql.RECORDS}))
    SELECT file_name, position, column_name,
           CASE WHEN bool_and({sql.is_valid_integer("v", "INTEGER")}) FILTER (WHERE v IS NOT NULL) THEN 'int'
                WHEN bool_and({sql.is_valid_integer("v", "BIGINT")}) FILTER (WHERE v IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, {sql.DECIMAL})) THEN 'double'
                ELSE 'string' END AS data_type,
           count(v) AS n_values
    FROM headers LEFT JOIN cells USING (file_name, position) GROUP BY file_name, position, column_name"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files, quarantining records with the wrong field count and detecting duplicate files."""
    return audit_landed_files(
        load_table(spark, data_dir, "landed_files"),
        new_scratch_uri(spark, "misfit-records"),
    )


CSV_FILE_AUDIT_SQL = f"""
    SELECT file_id, file_name, len(lines[2:]) AS n_records,
           len([f FOR f IN lines[2:] IF len(f) < len(lines[1])]) AS n_short,
           len([f FOR f IN lines[2:] IF len(f) > len(lines[1])]) AS n_long,
           min(file_id) OVER (PARTITION BY file_name, body) AS first_file_id
    FROM ({sql.PARSED_FILES})"""


def users_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landed users files to typed Parquet, quarantining malformed records."""
    records = deliveries.typed_users(load_table(spark, data_dir, "landed_files"))
    return write_validated(records, new_scratch_uri(spark, "typed-users")).accepted


USERS_CSV_TO_PARQUET_SQL = f"""
    SELECT file_id, try_cast(fields[1] AS BIGINT) AS user_id, nullif(fields[2], '') AS location,
           CASE WHEN regexp_full_match(fields[3], {sql.DECIMAL}) THEN try_cast(fields[3] AS DOUBLE) END AS age
    FROM ({sql.RECORDS}) WHERE file_name = 'Users.csv' AND len(fields) = 3 AND {sql.is_valid_integer("fields[1]", "BIGINT")}"""
