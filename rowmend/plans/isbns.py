"""ISBN validation and repair for the catalogue and the ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.isbn import (
    is_valid_isbn,
    extract_isbn_from_url,
    isbn_key,
    isbn_status,
    restore_leading_zeros,
    to_isbn13,
)
from rowmend.operators.joins import salted_join
from rowmend.operators.shaping import union_by_name
from rowmend.sources.scratch import materialize


def validate_isbns(raw_books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each distinct raw ISBN in either table with its key, status, ISBN-13 and row count per table."""
    all_isbns = union_by_name(
        [
            raw_books.select("isbn", F.lit(True).alias("is_book")),
            ratings.select("isbn", F.lit(False).alias("is_book")),
        ]
    )
    key = F.col("isbn_key")
    return (
        all_isbns.filter(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(
            F.count_if("is_book").alias("n_book_rows"),
            F.count_if(~F.col("is_book")).alias("n_rating_rows"),
        )
        .withColumn("isbn_key", isbn_key(F.col("isbn")))
        .withColumn("status", isbn_status(key))
        .withColumn("isbn13", F.when(F.col("status") == "valid", to_isbn13(key)))
        .select("isbn", "isbn_key", "status", "isbn13", "n_book_rows", "n_rating_rows")
    )


def repair_isbns(raw_books: DataFrame, max_zeros: int = 5) -> DataFrame:
    """Add ``valid_isbn`` and the repair ``method`` to each catalogue row, without a shuffle.

    Uses the first candidate with a valid check digit, in this order: ``as_given`` (unchanged),
    ``tidied`` (spaces, hyphens and case normalized), ``from_cover`` (extracted from any of the three
    cover URLs) and ``padded`` (up to ``max_zeros`` leading zeros restored). Both columns are null if
    no candidate is valid.
    """
    isbn = F.col("isbn")
    candidates = F.array(
        _candidate(isbn_key(isbn), "tidied"),
        *[
            _candidate(extract_isbn_from_url(F.col(f"image_url_{size}")), "from_cover")
            for size in "sml"
        ],
        _candidate(restore_leading_zeros(isbn_key(isbn), max_zeros), "padded"),
    )
    first_valid = F.get(
        F.filter(candidates, lambda candidate: is_valid_isbn(candidate["valid_isbn"])),
        0,
    )
    resolved = F.when(is_valid_isbn(isbn), _candidate(isbn, "as_given")).otherwise(
        first_valid
    )
    return raw_books.withColumn("_found", resolved).select(
        *raw_books.columns, "_found.*"
    )


def _candidate(isbn: Column, method: str) -> Column:
    return F.struct(isbn.alias("valid_isbn"), F.lit(method).alias("method"))


def relink_ratings(ratings: DataFrame, raw_books: DataFrame) -> DataFrame:
    """Match each rating to a repaired catalogue ISBN, adding ``catalogue_isbn`` and the match ``method``.

    The method is ``as_given``, ``tidied``, ``padded`` or ``check_digit`` (ten characters with only the
    check digit wrong). The first nine digits determine the tenth, so a single join on that prefix covers
    all four methods and matches at most one book. Both columns are null for unmatched ratings.
    """
    catalogue_isbns = materialize(
        repair_isbns(raw_books).select(F.col("valid_isbn").alias("_book")),
        "valid-isbns",
    )
    isbn = F.col("isbn")
    key = F.col("_key")
    book_isbn = F.col("_book")
    prefix_lookup = (
        catalogue_isbns.dropna()
        .distinct()
        .withColumn("_stem", F.left(book_isbn, F.lit(9)))
    )
    keyed_ratings = ratings.withColumn("_key", isbn_key(isbn)).withColumn(
        "_stem", F.left(restore_leading_zeros(key), F.lit(9))
    )
    method = (
        F.when(isbn == book_isbn, "as_given")
        .when(key == book_isbn, "tidied")
        .when(restore_leading_zeros(key) == book_isbn, "padded")
        .when(F.length(key) == F.length(book_isbn), "check_digit")
    )
    return (
        salted_join(keyed_ratings, prefix_lookup, ["_stem"], "left")
        .withColumn("method", method)
        .select(
            *ratings.columns,
            F.when(F.col("method").isNotNull(), book_isbn).alias("catalogue_isbn"),
            "method",
        )
    )
