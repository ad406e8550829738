"""Batch jobs for the book catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.mojibake import DEFAULT_RULES, ReplacementRule
from rowmend.jobs.result import JobResult, finalize_job
from rowmend.operators.profiling import profile_keys
from rowmend.operators.repair import FUSED_DELIMITER, filter_rows_with_delimiter
from rowmend.operators.shaping import column, empty_as_null, preview
from rowmend.plans import books
from rowmend.plans.updates import (
    VERSION_COLUMNS,
    with_null_version,
    get_latest_updates,
    deduplicate_by_isbn,
)
from rowmend.sources.csv_input import Layout, read_text_columns
from rowmend.sources.files import store_parquet, write_csv, write_outputs
from rowmend.sources.keyed_table import KeyedTable
from rowmend.sources.storage import require_disjoint_paths

_MAX_MERGED_TITLE_EXAMPLES = 20


def export_clean_books(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    plain: bool = False,
    strict: bool = False,
    realign: bool = False,
    rules: Sequence[ReplacementRule] = DEFAULT_RULES,
    profile: bool = True,
    layout: Layout = Layout.ANY,
    fused_uri: str | None = None,
) -> JobResult:
    """Read the catalogue CSV, clean it and overwrite ``output_uri`` with fully or minimally quoted CSV.

    The row count, per-column null counts and merged-title counts before and after repair are collected
    as observed metrics during the write. With ``profile``, the report also includes preview rows, example
    merged titles and the exact distinct ISBN count, which requires a second pass. With ``fused_uri``,
    all rows with a merged title are written there unmodified. By default even a single large file is
    read in parallel; ``layout`` can select a cheaper read strategy for files that support it.
    """
    require_disjoint_paths(spark, input_uri, output_uri, *filter(None, [fused_uri]))
    raw_df = books.rename_books(read_text_columns(spark, input_uri, layout))
    repaired_df = books.repair_shifted_rows(raw_df, strict, realign)
    n_merged_titles = F.count_if(F.col("title").contains(FUSED_DELIMITER))
    null_counts = F.struct(
        *[F.count_if(column(name).isNull()).alias(name) for name in raw_df.columns]
    )

    raw_metrics = Observation()
    repaired_metrics = Observation()
    observed_df = raw_df.observe(
        raw_metrics,
        F.count("*").alias("n_rows"),
        null_counts.alias("nulls"),
        n_merged_titles.alias("n_fused"),
    )
    observed_df = books.repair_shifted_rows(observed_df, strict, realign).observe(
        repaired_metrics, n_merged_titles.alias("n_fused")
    )
    write_csv(
        books.clean_values(observed_df, strict, rules), output_uri, quote_all=not plain
    )
    if fused_uri:
        write_csv(
            filter_rows_with_delimiter(raw_df, "title"),
            fused_uri,
            quote_all=True,
            trim=False,
        )

    cleaned_df = books.clean_values(repaired_df, strict, rules)
    report = {
        "input_schema": dict(raw_df.dtypes),
        "output_schema": dict(cleaned_df.dtypes),
        "n_rows": raw_metrics.get["n_rows"],
        "n_null": raw_metrics.get["nulls"].asDict(),
        "n_fused_before": raw_metrics.get["n_fused"],
        "n_fused_after": repaired_metrics.get["n_fused"],
    }
    if profile:
        report |= {
            "n_distinct_isbns": profile_keys(raw_df, ["isbn"]).first().n_distinct,
            "preview": preview(raw_df),
            "fused_before": _preview_merged_titles(raw_df, report["n_fused_before"]),
            "fused_after": _preview_merged_titles(repaired_df, report["n_fused_after"]),
        }
    return finalize_job("books", cleaned_df, report)


def _preview_merged_titles(books_df: DataFrame, n_merged: int) -> list[dict]:
    # Capping the limit at the known match count lets the scan stop at the last match.
    return (
        preview(
            filter_rows_with_delimiter(books_df, "title"),
            min(n_merged, _MAX_MERGED_TITLE_EXAMPLES),
        )
        if n_merged
        else []
    )


def write_reports(
    raw_df: DataFrame, root_uri: str, after_year: int = 2000
) -> DataFrame:
    """Overwrite the recent_books and author_counts directories with CSV, and return the union of both reports."""
    reports = books.build_catalogue_reports(
        books.clean_books(empty_as_null(raw_df)), after_year
    )
    write_outputs(reports, root_uri)
    return books.union_reports(reports)


def get_or_create_catalogue_table(raw_df: DataFrame, table_uri: str) -> KeyedTable:
    """Return the raw catalogue table, keyed by ISBN, initializing it from ``raw_df`` if it does not exist."""
    initial_df = with_null_version(deduplicate_by_isbn(raw_df))
    table = KeyedTable(
        raw_df.sparkSession, table_uri, initial_df.schema, ["isbn"], VERSION_COLUMNS
    )
    table.initialize(initial_df)
    return table


def merge_updates(catalogue: KeyedTable, updates_df: DataFrame) -> None:
    """Upsert a batch of updates idempotently. A late-arriving update never overwrites a newer record."""
    catalogue.merge(get_latest_updates(updates_df, "isbn"))


def export_deduplicated(raw_df: DataFrame, output_uri: str) -> DataFrame:
    """Overwrite ``output_uri`` with the best row per ISBN as Parquet, and return the written table."""
    return store_parquet(books.deduplicate_by_isbn_key(raw_df), output_uri)
