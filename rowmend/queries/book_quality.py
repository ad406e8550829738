"""Data quality profiles of the raw catalogue and audits of the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.functions.mojibake import DEFAULT_RULES
from rowmend.operators import profiling
from rowmend.plans import books, title_audits
from rowmend.queries import sql
from rowmend.sources.tables import BOOKS, load_table


def books_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ISBN is a unique key of the raw catalogue."""
    return profiling.profile_uniqueness(
        load_table(spark, data_dir, "raw_books"), "isbn"
    )


BOOKS_KEY_PROFILE_SQL = f"""
    SELECT count(*) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT isbn FROM raw_books)) AS n_distinct,
           {sql.count_if("isbn IS NULL")} AS n_null,
           (SELECT count(isbn) FROM (SELECT isbn FROM raw_books GROUP BY isbn HAVING count(*) > 1)) AS n_repeated,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_books)) AS n_distinct_rows
    FROM raw_books"""


def books_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw catalogue."""
    return profiling.null_counts(
        books.rename_books(load_table(spark, data_dir, "raw_books"))
    )


BOOKS_NULL_COUNTS_SQL = sql.union_all(
    f"SELECT '{clean_name}' AS column_name, count(*) - count({raw_name}) AS n_null FROM raw_books"
    for raw_name, clean_name in zip(BOOKS.columns, books.COLUMNS)
)


def books_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that appear to have merged fields or shifted columns, with a preview of the repaired values."""
    return books.find_suspect_rows(load_table(spark, data_dir, "raw_books"))


BOOKS_SUSPECT_ROWS_SQL = f"""
    SELECT isbn, book_title, book_author,
           CASE WHEN NOT {sql.IS_SHIFTED} THEN 'delimiter_only'
                WHEN {sql.HAS_MERGED_FIELDS} THEN 'fused' ELSE 'digits_only' END AS kind,
           coalesce(len(string_split(book_title, '";')), 0)::INTEGER AS n_pieces,
           {sql.TITLE} AS title_after, {sql.AUTHOR} AS author_after
    FROM raw_books WHERE {sql.IS_SHIFTED} OR {sql.HAS_MERGED_FIELDS}"""


def books_repeated_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ISBNs, distinguishing exact duplicates from conflicting records."""
    return profiling.find_duplicate_keys(
        load_table(spark, data_dir, "raw_books"), "isbn"
    )


BOOKS_REPEATED_ISBNS_SQL = f"""
    SELECT isbn, count(*) AS n_rows, count(DISTINCT [{sql.BOOK_COLUMNS}]) AS n_versions,
           {sql.matched_condition_names({name: f"count(DISTINCT [{name}]) > 1" for name in BOOKS.columns})} AS conflicts
    FROM raw_books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1"""

_UNPIVOTED_VALUES_SQL = sql.union_all(
    f"SELECT '{name}' AS column_name, {name} AS value FROM raw_books"
    for name in BOOKS.columns
)


def books_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values in each catalogue column to reveal placeholders and skew."""
    return profiling.top_values(load_table(spark, data_dir, "raw_books"))


BOOKS_TOP_VALUES_SQL = f"""
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value NULLS LAST)::INTEGER AS rank,
           value, n_rows, n_rows / (SELECT count(*) FROM raw_books) AS share
    FROM (SELECT column_name, value, count(*) AS n_rows FROM ({_UNPIVOTED_VALUES_SQL}) GROUP BY ALL)
    QUALIFY rank <= 20"""


def books_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value patterns in each catalogue column to detect misplaced values."""
    return profiling.profile_value_shapes(load_table(spark, data_dir, "raw_books"))


BOOKS_VALUE_SHAPES_SQL = rf"""
    SELECT column_name,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN {sql.blank("value")} THEN 'blank'
                WHEN {sql.four_digits("value")} THEN 'four_digits'
                WHEN regexp_full_match(value, '[0-9]+') THEN 'digits'
                WHEN regexp_matches(value, '^https?://') THEN 'url'
                WHEN regexp_matches(value, '[^\x00-\x7F]') THEN 'non_ascii'
                ELSE 'text' END AS shape,
           count(*) AS n_rows, min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length
    FROM ({_UNPIVOTED_VALUES_SQL}) GROUP BY ALL"""


def books_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles changed by each cleaning step."""
    return title_audits.audit_cleaning_steps(load_table(spark, data_dir, "raw_books"))


_CLEANING_STEPS = ("shift", "encoding", "quotes", "entity", "slash", "spaces")
BOOKS_CLEANING_AUDIT_SQL = f"""
    WITH traced AS (
        SELECT book_title AS t0, {sql.TITLE} AS t1, {sql.fix_encoding("t1")} AS t2, {sql.strip_quotes("t2")} AS t3,
               replace(t3, '&amp;', '&') AS t4, replace(t4, '/', ', ') AS t5, {sql.collapsed("t5")} AS t6
        FROM raw_books)
    """ + sql.union_all(
    f"""SELECT '{step}' AS step, {sql.count_if(f"t{i} <> t{i + 1}")} AS n_changed,
               coalesce(sum(length(t{i}) - length(t{i + 1})), 0)::BIGINT AS chars_removed FROM traced"""
    for i, step in enumerate(_CLEANING_STEPS)
)


def mojibake_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each mojibake rule's matches in titles to identify unused and overly broad rules."""
    return title_audits.count_rule_hits(load_table(spark, data_dir, "raw_books"))


MOJIBAKE_RULE_HITS_SQL = sql.union_all(
    f"""SELECT {i + 1} AS rule_no, '{pattern}' AS pattern, {sql.count_if("hits > 0")} AS n_rows,
               coalesce(sum(hits), 0)::BIGINT AS n_hits
        FROM (SELECT len(string_split({sql.fix_encoding("book_title", DEFAULT_RULES[:i])}, '{pattern}')) - 1 AS hits
              FROM raw_books)"""
    for i, (pattern, _) in enumerate(DEFAULT_RULES)
)


def mojibake_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mojibake sequences that remain in titles after the rules are applied."""
    return title_audits.find_residual_mojibake(load_table(spark, data_dir, "raw_books"))


MOJIBAKE_RESIDUE_SQL = rf"""
    SELECT residue, count(*) AS n_hits, count(DISTINCT row_no) AS n_rows, min(isbn) AS example_isbn
    FROM (SELECT row_no, isbn,
                 unnest(regexp_extract_all({sql.fix_encoding("book_title")}, '[\xC0-\xFF][\x80-\xBF]')) AS residue
          FROM (SELECT *, row_number() OVER () AS row_no FROM raw_books))
    GROUP BY residue"""


def books_title_redecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse any number of rounds of incorrect decoding in titles, without using replacement rules."""
    return title_audits.redecode_titles(load_table(spark, data_dir, "raw_books"))
