"""Cleaning and reporting for the book catalogue.

In some rows of the export, a misparsed quote merged the title and author into one field. All later
values are shifted one column to the left, so the author column holds the four-digit year.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.isbn import isbn_key
from rowmend.functions.mojibake import (
    DEFAULT_RULES,
    UNSHADOWED_RULES,
    ReplacementRule,
    fix_mojibake,
)
from rowmend.functions.numbers import text_to_int
from rowmend.functions.text import (
    contains_text,
    is_blank,
    is_four_digits,
    normalize_text,
    split_text,
    strip_quotes,
)
from rowmend.operators.profiling import value_counts
from rowmend.operators.ranking import nulls_last, running_total, top_per_group
from rowmend.operators.repair import FUSED_DELIMITER, repair_shifted_columns
from rowmend.operators.shaping import rename_columns, union_by_name
from rowmend.operators.validation import ValidationResult, validate
from rowmend.sources.tables import BOOKS

COLUMNS = (
    "isbn",
    "title",
    "author",
    "year",
    "publisher",
    "image_url_small",
    "image_url_medium",
    "image_url_large",
)

# Maps each target column to its source column in a shifted row. The standard repair leaves the
# small and medium cover URLs one size too large; the full repair restores all three URLs.
STANDARD_SHIFT_MAPPING = {
    "year": "author",
    "publisher": "year",
    "image_url_large": "image_url_medium",
}
FULL_SHIFT_MAPPING = {
    **STANDARD_SHIFT_MAPPING,
    "image_url_small": "publisher",
    "image_url_medium": "image_url_small",
}


def rename_books(raw: DataFrame) -> DataFrame:
    """Rename catalogue columns from their CSV headers or stored names to the cleaned schema."""
    return rename_columns(raw, dict(zip(BOOKS.headers + BOOKS.columns, COLUMNS * 2)))


def _author_is_year(author_col: str = "author") -> Column:
    return is_four_digits(F.col(author_col).cast("string"))


def repair_books(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Rename columns and apply the standard repair to shifted rows, without cleaning any text."""
    books = rename_books(raw)
    return repair_shifted_columns(
        books,
        _author_is_year(),
        "title",
        ("title", "author"),
        STANDARD_SHIFT_MAPPING,
        strict=strict,
    )


def realign_books(raw: DataFrame) -> DataFrame:
    """Rename columns, apply the full repair and flag the repaired rows in a ``shifted`` column.

    Only rows whose title contains the delimiter are repaired. Quotes and backslashes left over from
    the parsing error are stripped from their title and author.
    """
    is_fused = _author_is_year() & contains_text(F.col("title"), FUSED_DELIMITER)
    is_shifted = F.col("shifted")
    split_cols = ("title", "author")
    repaired = repair_shifted_columns(
        rename_books(raw).withColumn("shifted", is_fused),
        is_shifted,
        "title",
        split_cols,
        FULL_SHIFT_MAPPING,
    )
    return repaired.withColumns(
        {
            name: F.when(is_shifted, strip_quotes(F.col(name))).otherwise(F.col(name))
            for name in split_cols
        }
    )


def repair_shifted_rows(
    raw: DataFrame, strict: bool = False, realign: bool = False
) -> DataFrame:
    """Apply the standard repair, or the full repair if ``realign`` is set (first cleaning stage)."""
    return realign_books(raw).drop("shifted") if realign else repair_books(raw, strict)


def clean_values(
    books: DataFrame,
    strict: bool = False,
    rules: Sequence[ReplacementRule] = DEFAULT_RULES,
) -> DataFrame:
    """Fix mojibake in the title, normalize it and cast the year to an integer (second cleaning stage)."""
    title = normalize_text(fix_mojibake(F.col("title"), rules))
    return books.withColumns(
        {"title": title, "year": text_to_int(F.col("year"), strict)}
    )


def clean_books(
    raw: DataFrame,
    strict: bool = False,
    realign: bool = False,
    rules: Sequence[ReplacementRule] = DEFAULT_RULES,
) -> DataFrame:
    """Repair shifted rows, clean the title and cast the year to an integer. Keeps every row; no shuffle.

    Non-integer years and unrecoverable authors become null, or fail the job if ``strict`` is set.
    ``realign`` selects the full repair. Extra columns pass through unchanged.
    """
    return clean_values(repair_shifted_rows(raw, strict, realign), strict, rules)


def repair_all_text(
    raw: DataFrame, rules: Sequence[ReplacementRule] = UNSHADOWED_RULES
) -> DataFrame:
    """Return the ISBN with identically cleaned title, author and publisher. Shifted rows are not repaired."""
    text_cols = ("title", "author", "publisher")
    cleaned_cols = [
        normalize_text(fix_mojibake(F.col(name), rules)).alias(name)
        for name in text_cols
    ]
    return rename_books(raw).select("isbn", *cleaned_cols)


def find_suspect_rows(raw: DataFrame) -> DataFrame:
    """Return rows that appear fused or shifted, with the anomaly type and the title and author after repair."""
    has_delimiter = contains_text(F.col("book_title"), FUSED_DELIMITER)
    author_is_year = _author_is_year("book_author")
    suspect_rows = raw.filter(has_delimiter | author_is_year).select(
        "isbn",
        "book_title",
        "book_author",
        F.when(has_delimiter & author_is_year, "fused")
        .when(has_delimiter, "delimiter_only")
        .otherwise("digits_only")
        .alias("kind"),
        F.coalesce(
            F.array_size(split_text(F.col("book_title"), FUSED_DELIMITER)), F.lit(0)
        ).alias("n_pieces"),
        F.col("book_title").alias("title_after"),
        F.col("book_author").alias("author_after"),
    )
    return repair_shifted_columns(
        suspect_rows, author_is_year, "book_title", ("title_after", "author_after"), {}
    )


def validate_books(raw: DataFrame) -> ValidationResult:
    """Quarantine rows that have no ISBN or title, or that would fail cleaning in strict mode."""
    is_shifted = _author_is_year("book_author")
    year = F.col("year_of_publication")
    return validate(
        raw,
        {
            "no_isbn": is_blank(F.col("isbn")),
            "no_title": is_blank(F.col("book_title")),
            "unsplittable": is_shifted
            & ~contains_text(F.col("book_title"), FUSED_DELIMITER),
            "bad_year": ~is_shifted & year.isNotNull() & text_to_int(year).isNull(),
        },
    )


def deduplicate_by_isbn_key(raw: DataFrame) -> DataFrame:
    """Keep one unmodified row per ``isbn_key``, with the number of source rows in n_rows.

    Prefers unshifted rows, then rows with fewer nulls. Ties are broken by ascending column values.
    """
    null_count = reduce(
        operator.add, [F.col(name).isNull().cast("int") for name in raw.columns]
    )
    sort_key = F.struct(
        _author_is_year("book_author"), null_count, *nulls_last(*raw.columns)
    )
    return (
        raw.withColumn("isbn_key", isbn_key(F.col("isbn")))
        .filter(F.col("isbn_key") != "")
        .groupBy("isbn_key")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("n_rows"))
        .select(
            "isbn_key",
            *[F.col("best")[name].alias(name) for name in raw.columns],
            "n_rows"
        )
    )


def build_catalogue_reports(
    books: DataFrame, after_year: int = 2000
) -> dict[str, DataFrame]:
    """Build two reports from cleaned books: books published after ``after_year``, and total books per author."""
    return {
        "recent_books": books.filter(F.col("year") > after_year).select(
            "title", "author", "year"
        ),
        "author_counts": value_counts(books, ["author"], ordered=True, name="n_books"),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame, with each report's name in a leading ``report`` column."""
    return union_by_name(
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    )


def count_per_year(raw: DataFrame) -> DataFrame:
    """Count rows and distinct ISBNs per cleaned year, with a running total that excludes null years."""
    yearly_counts = (
        clean_books(raw)
        .groupBy("year")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("isbn").alias("n_isbns"))
        .withColumn("dated_rows", F.when(F.col("year").isNotNull(), F.col("n_rows")))
    )
    totals = running_total(
        yearly_counts, [], "year", "dated_rows", band=F.shiftright("year", 16)
    )
    return totals.select(
        "year", "n_rows", "n_isbns", F.col("running_total").alias("running_rows")
    )


def top_authors_per_publisher(raw: DataFrame, k: int = 3) -> DataFrame:
    """Return each publisher's top ``k`` authors by ISBN count, along with the publisher's distinct ISBN count."""
    books = repair_books(raw).select("publisher", "author", "isbn").dropna().distinct()
    author_counts = value_counts(books, ["publisher", "author"], name="n_books")
    publisher_counts = books.groupBy("publisher").agg(
        F.count_distinct("isbn").alias("publisher_books")
    )
    return (
        top_per_group(author_counts, ["publisher"], [F.desc("n_books"), "author"], k)
        .join(publisher_counts, "publisher")
        .select("publisher", "rank", "author", "n_books", "publisher_books")
    )
