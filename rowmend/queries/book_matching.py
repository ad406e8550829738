"""Entity resolution for authors, publishers and works in the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.plans import book_matching
from rowmend.queries import sql
from rowmend.sources.tables import load_table


def _name_variants_sql(column_name: str) -> str:
    key_expr = sql.collapsed(
        sql.strip_quotes(f"replace(lower({column_name}), '.', '')")
    )
    return f"""
        SELECT {column_name}, name_key,
               first_value({column_name}) OVER (PARTITION BY name_key ORDER BY n_rows DESC, {column_name}) AS canonical,
               n_rows, sum(n_rows) OVER (PARTITION BY name_key)::BIGINT AS n_rows_merged
        FROM (SELECT {column_name}, {key_expr} AS name_key, count(*) AS n_rows FROM ({sql.repaired_books()}) GROUP BY {column_name})
        WHERE name_key <> ''"""


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map author names that differ in case, dots or whitespace to the most frequent spelling."""
    return book_matching.find_name_variants(
        load_table(spark, data_dir, "raw_books"), "author"
    )


AUTHOR_NAME_VARIANTS_SQL = _name_variants_sql("author")


def publisher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map publisher names that differ in case, dots or whitespace to the most frequent spelling."""
    return book_matching.find_name_variants(
        load_table(spark, data_dir, "raw_books"), "publisher"
    )


PUBLISHER_NAME_VARIANTS_SQL = _name_variants_sql("publisher")


def book_edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ISBNs into works, as connected components linked by matching title and author."""
    return book_matching.cluster_editions(load_table(spark, data_dir, "raw_books"))


BOOK_EDITION_CLUSTERS_SQL = f"""
    WITH RECURSIVE entries AS (
        SELECT DISTINCT isbn, {sql.normalize_alphanumeric("title")} AS title_key, {sql.normalize_alphanumeric("author")} AS author_key
        FROM ({sql.repaired_books()}) WHERE isbn IS NOT NULL),
    links AS (
        SELECT a.isbn AS here, b.isbn AS there FROM entries a JOIN entries b USING (title_key, author_key)
        WHERE title_key <> '' AND author_key <> ''),
    reach(isbn, reached) AS (
        SELECT isbn, isbn FROM entries
        UNION
        SELECT isbn, there FROM reach JOIN links ON reached = here)
    SELECT isbn, min(reached) AS cluster_isbn, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY isbn"""


def books_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles by the same author, which may be typos or duplicate records."""
    return book_matching.find_similar_titles(load_table(spark, data_dir, "raw_books"))
