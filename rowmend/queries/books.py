"""Catalogue cleaning and reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.functions.mojibake import UNSHADOWED_RULES
from rowmend.jobs.books import export_clean_books, export_deduplicated, write_reports
from rowmend.jobs.landing import land_table
from rowmend.jobs.quarantine import write_validated
from rowmend.jobs.refresh import get_transformed_uri
from rowmend.plans import books
from rowmend.queries import sql
from rowmend.sources.csv_input import Layout
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.tables import BOOKS, load_table


def books_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalogue as CSV, profile it, repair shifted rows and title mojibake, and export it."""
    root_uri = new_scratch_uri(spark, "books")
    landing_uri = land_table(
        spark, "books", load_table(spark, data_dir, "raw_books"), root_uri
    )
    return export_clean_books(
        spark, landing_uri, get_transformed_uri(root_uri, "books"), layout=Layout.LANDED
    ).table


BOOKS_CLEAN_EXPORT_SQL = sql.CLEAN_BOOKS


def books_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalogue directly from Parquet in a single scan, without shuffling or writing files."""
    return books.clean_books(load_table(spark, data_dir, "raw_books"))


BOOKS_CLEAN_SQL = sql.clean_books("raw_books")


def book_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two CSV reports: books published after 2000, and book counts per author."""
    return write_reports(
        load_table(spark, data_dir, "raw_books"), new_scratch_uri(spark, "book-reports")
    )


BOOK_REPORTS_SQL = f"""
    WITH books AS ({sql.CLEAN_BOOKS})
    SELECT 'recent_books' AS report, title, author, year, NULL::BIGINT AS n_books FROM books WHERE year > 2000
    UNION ALL
    SELECT 'author_counts', NULL, author, NULL, count(*) FROM books GROUP BY author"""


def books_realign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign every column of shifted rows, including the three cover image URLs."""
    return books.realign_books(
        load_table(spark, data_dir, "raw_books")
    ).withColumnRenamed("year", "year_text")


BOOKS_REALIGN_ROWS_SQL = f"""
    SELECT isbn, {sql.strip_quotes(sql.piece(1))} AS title, {sql.strip_quotes(sql.piece(2))} AS author,
           book_author AS year_text, year_of_publication AS publisher, raw_books.publisher AS image_url_small,
           image_url_s AS image_url_medium, image_url_m AS image_url_large, true AS shifted
    FROM raw_books WHERE {sql.IS_SHIFTED} AND {sql.HAS_MERGED_FIELDS}
    UNION ALL
    SELECT {sql.BOOK_COLUMNS}, false FROM raw_books WHERE NOT ({sql.IS_SHIFTED} AND {sql.HAS_MERGED_FIELDS})"""


def books_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix mojibake in title, author and publisher, with the rules ordered so that none shadows another."""
    return books.repair_all_text(load_table(spark, data_dir, "raw_books"))


BOOKS_TEXT_REPAIR_SQL = f"""
    SELECT isbn, {sql.normalized(sql.fix_encoding("book_title", UNSHADOWED_RULES))} AS title,
           {sql.normalized(sql.fix_encoding("book_author", UNSHADOWED_RULES))} AS author,
           {sql.normalized(sql.fix_encoding("publisher", UNSHADOWED_RULES))} AS publisher
    FROM raw_books"""


def books_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that lack a key or would fail strict cleaning, write the rest, and return the quarantined rows."""
    validation_result = books.validate_books(load_table(spark, data_dir, "raw_books"))
    written_result = write_validated(
        validation_result, new_scratch_uri(spark, "validated-books")
    )
    return written_result.quarantined.select(
        "isbn", "book_title", "book_author", "year_of_publication", "reasons"
    )


_BOOK_FAILURE_CONDITIONS = {
    "no_isbn": sql.blank("isbn"),
    "no_title": sql.blank("book_title"),
    "unsplittable": f"{sql.IS_SHIFTED} AND NOT {sql.HAS_MERGED_FIELDS}",
    "bad_year": f"""NOT {sql.IS_SHIFTED} AND year_of_publication IS NOT NULL
                    AND {sql.parse_int("year_of_publication")} IS NULL""",
}
BOOKS_VALIDATE_QUARANTINE_SQL = f"""
    SELECT isbn, book_title, book_author, year_of_publication, {sql.matched_condition_names(_BOOK_FAILURE_CONDITIONS)} AS reasons
    FROM raw_books WHERE reasons <> ''"""


def books_dedupe_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue by ISBN and write the result, preferring unshifted rows, then the fewest nulls."""
    return export_deduplicated(
        load_table(spark, data_dir, "raw_books"), new_scratch_uri(spark, "unique-books")
    )


BOOKS_DEDUPE_ISBN_SQL = f"""
    SELECT isbn_key, {sql.BOOK_COLUMNS}, count(*) OVER (PARTITION BY isbn_key) AS n_rows
    FROM (SELECT *, {sql.isbn_key("isbn")} AS isbn_key FROM raw_books) WHERE isbn_key <> ''
    QUALIFY row_number() OVER (
        PARTITION BY isbn_key
        ORDER BY {sql.IS_SHIFTED}, {" + ".join(f"({name} IS NULL)::INTEGER" for name in BOOKS.columns)},
                 {sql.BOOK_COLUMNS}) = 1"""


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue rows per publication year, with a running total."""
    return books.count_per_year(load_table(spark, data_dir, "raw_books"))


BOOKS_PER_YEAR_SQL = f"""
    SELECT year, count(*) AS n_rows, count(DISTINCT isbn) AS n_isbns,
           CASE WHEN year IS NOT NULL THEN sum(count(*)) OVER (ORDER BY year NULLS LAST) END::BIGINT AS running_rows
    FROM ({sql.clean_books("raw_books")}) GROUP BY year"""


def publisher_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three authors by book count for each publisher."""
    return books.top_authors_per_publisher(load_table(spark, data_dir, "raw_books"))


PUBLISHER_TOP_AUTHORS_SQL = f"""
    WITH books AS (
        SELECT * FROM ({sql.repaired_books()})
        WHERE isbn IS NOT NULL AND author IS NOT NULL AND publisher IS NOT NULL)
    SELECT publisher, row_number() OVER (PARTITION BY publisher ORDER BY n_books DESC, author)::INTEGER AS rank,
           author, n_books, publisher_books
    FROM (SELECT publisher, author, count(DISTINCT isbn) AS n_books FROM books GROUP BY ALL)
    JOIN (SELECT publisher, count(DISTINCT isbn) AS publisher_books FROM books GROUP BY ALL) USING (publisher)
    QUALIFY rank <= 3"""
