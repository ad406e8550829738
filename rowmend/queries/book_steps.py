"""Individual catalogue cleaning steps, for inspecting the effect of each on a new export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.mojibake import fix_mojibake
from rowmend.functions.numbers import text_to_int
from rowmend.functions.text import is_four_digits, normalize_text, split_text
from rowmend.operators.profiling import profile_keys, row_count, value_counts
from rowmend.operators.repair import FUSED_DELIMITER, filter_rows_with_delimiter
from rowmend.operators.shaping import take_first_rows
from rowmend.plans.books import COLUMNS, rename_books, repair_books
from rowmend.queries import sql
from rowmend.sources.tables import BOOKS, load_table

_RENAMED_SUBQUERY = f"(SELECT {', '.join(f'{old} AS {new}' for old, new in zip(BOOKS.columns, COLUMNS))} FROM raw_books)"


def renamed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with standardised column names and unchanged values."""
    return rename_books(load_table(spark, data_dir, "raw_books"))


RENAMED_BOOKS_SQL = f"SELECT * FROM {_RENAMED_SUBQUERY}"


def preview_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five catalogue rows in ISBN order."""
    return take_first_rows(
        renamed_books(spark, data_dir), 5, [F.asc_nulls_last(name) for name in COLUMNS]
    )


PREVIEW_BOOKS_SQL = f"SELECT * FROM {_RENAMED_SUBQUERY} ORDER BY ALL LIMIT 5"


def count_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue rows."""
    return row_count(renamed_books(spark, data_dir))


COUNT_BOOKS_SQL = "SELECT count(*) AS n_rows FROM raw_books"


def count_distinct_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct ISBNs, treating null as one distinct value."""
    return profile_keys(renamed_books(spark, data_dir), ["isbn"])


COUNT_DISTINCT_ISBNS_SQL = (
    "SELECT count(*) AS n_rows, count(DISTINCT [isbn]) AS n_distinct FROM raw_books"
)


def book_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select title, author and year. Column pruning limits the scan to three of the eight columns."""
    return renamed_books(spark, data_dir).select("title", "author", "year")


BOOK_CITATIONS_SQL = f"SELECT title, author, year FROM {_RENAMED_SUBQUERY}"


def books_without_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the three cover image URL columns from the catalogue."""
    return renamed_books(spark, data_dir).drop(
        "image_url_small", "image_url_medium", "image_url_large"
    )


BOOKS_WITHOUT_COVERS_SQL = (
    f"SELECT isbn, title, author, year, publisher FROM {_RENAMED_SUBQUERY}"
)


def books_lacking_large_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where the last column, image_url_large, is null. This includes every shifted row."""
    return renamed_books(spark, data_dir).filter(F.col("image_url_large").isNull())


BOOKS_LACKING_LARGE_COVER_SQL = (
    f"SELECT * FROM {_RENAMED_SUBQUERY} WHERE image_url_large IS NULL"
)


def fused_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose title contains the delimiter that indicates merged fields."""
    return filter_rows_with_delimiter(renamed_books(spark, data_dir), "title")


FUSED_TITLES_SQL = f"""SELECT * FROM {_RENAMED_SUBQUERY} WHERE contains(title, '";')"""


def shifted_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose author is four digits, which indicates shifted columns."""
    return renamed_books(spark, data_dir).filter(is_four_digits(F.col("author")))


SHIFTED_BOOKS_SQL = (
    f"SELECT * FROM {_RENAMED_SUBQUERY} WHERE {sql.four_digits('author')}"
)


def title_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parts of each title when split on the merged-field delimiter."""
    n_parts = F.array_size(split_text(F.col("title"), FUSED_DELIMITER))
    return renamed_books(spark, data_dir).select(
        "isbn", "title", n_parts.alias("n_pieces")
    )


TITLE_PIECE_COUNTS_SQL = f"""SELECT isbn, title, len(string_split(title, '";'))::INTEGER AS n_pieces FROM {_RENAMED_SUBQUERY}"""


def title_first_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first part of each split title. Index 0 is always in bounds."""
    first_part = split_text(F.col("title"), FUSED_DELIMITER).getItem(0)
    return renamed_books(spark, data_dir).select(
        "isbn", first_part.alias("first_piece")
    )


TITLE_FIRST_PIECES_SQL = f"SELECT isbn, {sql.piece(1)} AS first_piece FROM raw_books"


def unshifted_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's year string, taken from the author column if the row is shifted."""
    year = F.when(is_four_digits(F.col("author")), F.col("author")).otherwise(
        F.col("year")
    )
    return renamed_books(spark, data_dir).select("isbn", year.alias("year_text"))


UNSHIFTED_YEARS_SQL = f"SELECT isbn, {sql.YEAR_TEXT} AS year_text FROM raw_books"


def repaired_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with shifted rows repaired, before any text cleaning."""
    return repair_books(load_table(spark, data_dir, "raw_books"))


REPAIRED_BOOKS_SQL = sql.repaired_books()


def titles_with_fixed_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the mojibake rules to each title."""
    return renamed_books(spark, data_dir).select(
        "isbn", fix_mojibake(F.col("title")).alias("title")
    )


TITLES_WITH_FIXED_ACCENTS_SQL = (
    f"SELECT isbn, {sql.fix_encoding('book_title')} AS title FROM raw_books"
)


def titles_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove backslashes and double quotes from each title."""
    return renamed_books(spark, data_dir).select(
        "isbn", F.translate("title", '\\"', "").alias("title")
    )


TITLES_WITHOUT_QUOTES_SQL = (
    f"SELECT isbn, {sql.strip_quotes('book_title')} AS title FROM raw_books"
)


def titles_with_single_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each title to a single space, without trimming."""
    return renamed_books(spark, data_dir).select(
        "isbn", F.regexp_replace("title", r"\s+", " ").alias("title")
    )


TITLES_WITH_SINGLE_SPACES_SQL = f"""
    SELECT isbn, regexp_replace(book_title, '{sql.WHITESPACE_PATTERN}+', ' ', 'g') AS title FROM raw_books"""


def trimmed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each title. Tabs and non-breaking spaces are kept."""
    return renamed_books(spark, data_dir).select("isbn", F.trim("title").alias("title"))


TRIMMED_TITLES_SQL = "SELECT isbn, trim(book_title, ' ') AS title FROM raw_books"


def normalized_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all text normalisation steps to each title, without the mojibake rules."""
    return renamed_books(spark, data_dir).select(
        "isbn", normalize_text(F.col("title")).alias("title")
    )


NORMALIZED_TITLES_SQL = (
    f"SELECT isbn, {sql.normalized('book_title')} AS title FROM raw_books"
)


def parsed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year string with its parsed integer value, or null if it cannot be parsed."""
    years_df = renamed_books(spark, data_dir).select(
        "isbn", F.col("year").alias("year_text")
    )
    return years_df.withColumn("year", text_to_int(F.col("year_text")))


PARSED_YEARS_SQL = f"""
    SELECT isbn, year_of_publication AS year_text, {sql.parse_int("year_of_publication")} AS year FROM raw_books"""


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per author after repair, treating null as its own group."""
    return value_counts(repaired_books(spark, data_dir), ["author"], name="n_books")


BOOKS_PER_AUTHOR_SQL = (
    f"SELECT {sql.AUTHOR} AS author, count(*) AS n_books FROM raw_books GROUP BY ALL"
)


def authors_by_book_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per author after repair, sorted by count descending."""
    return value_counts(
        repaired_books(spark, data_dir), ["author"], ordered=True, name="n_books"
    )


AUTHORS_BY_BOOK_COUNT_SQL = f"{BOOKS_PER_AUTHOR_SQL} ORDER BY n_books DESC, author"
