"""Queries that validate and repair ISBNs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.isbn import is_valid_isbn
from rowmend.plans import isbns
from rowmend.queries import sql
from rowmend.sources.tables import load_table, load_tables


def _is_well_formed_sql(key: str) -> str:
    return f"coalesce(regexp_full_match({key}, '[0-9]{{9}}[0-9X]'), false)"


def _is_valid_sql(key: str) -> str:
    weighted_sum = f"list_sum([(11 - i) * (strpos('0123456789X', {key}[i]) - 1) FOR i IN range(1, 11)])"
    return f"({_is_well_formed_sql(key)} AND {weighted_sum} % 11 = 0)"


def _zero_pad_sql(key: str) -> str:
    return f"CASE WHEN length({key}) BETWEEN 5 AND 10 THEN lpad({key}, 10, '0') END"


def _cover_isbn_sql(url: str) -> str:
    extracted_isbn = f"regexp_extract({url}, '/([^/.]*)[.][^/]*$', 1)"
    return f"CASE WHEN {_is_valid_sql(extracted_isbn)} THEN {extracted_isbn} END"


def isbn_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct raw ISBN in the catalogue and ratings, and convert valid ones to ISBN-13."""
    return isbns.validate_isbns(
        *load_tables(spark, data_dir, "raw_books", "raw_ratings")
    )


ISBN_CHECK_DIGITS_SQL = f"""
    WITH spellings AS (
        SELECT isbn, {sql.isbn_key("isbn")} AS isbn_key, '978' || isbn_key[1:9] AS stem,
               {sql.count_if("is_book")} AS n_book_rows, {sql.count_if("NOT is_book")} AS n_rating_rows
        FROM (SELECT isbn, true AS is_book FROM raw_books UNION ALL SELECT isbn, false FROM raw_ratings)
        WHERE isbn IS NOT NULL GROUP BY isbn)
    SELECT isbn, isbn_key,
           CASE WHEN {_is_valid_sql("isbn_key")} THEN 'valid' WHEN {_is_well_formed_sql("isbn_key")} THEN 'bad_check'
                ELSE 'bad_format' END AS status,
           CASE WHEN status = 'valid' THEN stem || (
               (1000 - list_sum([(3 - 2 * (i % 2)) * (ascii(stem[i]) - 48) FOR i IN range(1, 13)])) % 10)
           END AS isbn13,
           n_book_rows, n_rating_rows
    FROM spellings"""


def books_isbn_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid catalogue ISBNs by normalization, extraction from a cover URL or zero-padding."""
    invalid_books = load_table(spark, data_dir, "raw_books").filter(
        ~is_valid_isbn(F.col("isbn"))
    )
    return isbns.repair_isbns(invalid_books).select(
        "isbn", "book_title", "valid_isbn", "method"
    )


_COVER_ISBNS_SQL = ", ".join(_cover_isbn_sql(f"image_url_{size}") for size in "sml")
_REPAIRED_ISBNS_SQL = f"""
    SELECT isbn, book_title,
           CASE WHEN {_is_valid_sql("key")} THEN key WHEN {_is_valid_sql("cover")} THEN cover
                WHEN {_is_valid_sql("padded")} THEN padded END AS valid_isbn,
           CASE valid_isbn WHEN key THEN 'tidied' WHEN cover THEN 'from_cover' WHEN padded THEN 'padded' END AS method
    FROM (SELECT *, {sql.isbn_key("isbn")} AS key, {_zero_pad_sql("key")} AS padded,
                 coalesce({_COVER_ISBNS_SQL}) AS cover
          FROM raw_books)"""
BOOKS_ISBN_REPAIR_SQL = (
    f"SELECT * FROM ({_REPAIRED_ISBNS_SQL}) WHERE NOT {_is_valid_sql('isbn')}"
)


def ratings_isbn_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ratings to repaired catalogue ISBNs, tolerating formatting, padding and check digit errors."""
    return isbns.relink_ratings(
        *load_tables(spark, data_dir, "raw_ratings", "raw_books")
    )


RATINGS_ISBN_RELINK_SQL = f"""
    WITH books AS (SELECT DISTINCT valid_isbn AS book FROM ({_REPAIRED_ISBNS_SQL})),
    keyed AS (SELECT *, {sql.isbn_key("isbn")} AS key FROM raw_ratings)
    SELECT user_id, isbn, book_rating, coalesce(whole.book, but_last.book) AS catalogue_isbn,
           CASE WHEN whole.book = isbn THEN 'as_given' WHEN whole.book = key THEN 'tidied'
                WHEN whole.book IS NOT NULL THEN 'padded' WHEN but_last.book IS NOT NULL THEN 'check_digit'
           END AS method
    FROM keyed LEFT JOIN books whole ON whole.book = {_zero_pad_sql("key")}
    LEFT JOIN books but_last ON but_last.book[1:9] = CASE WHEN {_is_well_formed_sql("key")} THEN key[1:9] END"""
