"""Test queries against their reference SQL, where defined, on the sample tables plus edge-case rows."""

import inspect
import re

import pytest

from rowmend.queries import all_queries, get_query_sql
from tests.support import assert_same_rows, get_physical_plan, to_tuples

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", sorted(name for name, query in QUERIES.items() if get_query_sql(query))
)
def test_query_matches_reference_sql(spark, odd_dir, odd_sql, name):
    df = QUERIES[name](spark, odd_dir)
    result = df.toArrow()
    expected = odd_sql(get_query_sql(QUERIES[name]))
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "author_name_variants",
        "author_ratings",
        "book_edition_clusters",
        "books_catalog_upsert",
        "books_liked_together",
        "books_update_diff",
        "city_spelling_variants",
        "csv_file_audit",
        "ratings_enriched_export",
        "ratings_isbn_relink",
        "ratings_orphan_audit",
        "top_books_per_country",
        "users_country_backfill",
    ],
)
def test_join_queries_match_reference_sql_without_broadcast(
    spark, odd_dir, odd_sql, no_broadcasts, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_dir), odd_sql(get_query_sql(QUERIES[name]))
    )


@pytest.mark.parametrize(
    ("name", "n_rows", "example"),
    [
        ("books_key_profile", 1, (0, 0, 0, 0, 0)),
        ("books_null_counts", 8, ("isbn", 0)),
        ("users_missing_percent", 3, ("age", 0, None, None)),
        ("books_cleaning_audit", 6, ("shift", 0, 0)),
        ("mojibake_rule_hits", 18, (18, "Ã", 0, 0)),
        ("trips_column_profile", 11, ("extra", 0, 0, 0, 0, None, None, None)),
        ("raw_landing", 14, ("books", "isbn", 0, 0, 0, 0)),
        ("dataset_refresh", 5, ("transformed", "users", 6, 0)),
        ("approx_distinct_profile", 14, ("users", "age", 0, 0, 0)),
    ],
)
def test_profiles_return_all_summary_rows_for_empty_tables(
    spark, empty_dir, name, n_rows, example
):
    rows = to_tuples(QUERIES[name](spark, empty_dir))
    assert len(rows) == n_rows
    assert example in rows


@pytest.mark.parametrize(
    "name",
    [
        "users_per_place",
        "approx_frequent_isbns",
        "trips_sample_export",
        "trips_top_fares_parquet",
        "trips_month_reload",
        "book_edition_clusters",
        "book_recommendations",
        "trip_fare_model",
        "stream_trips_hourly",
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert to_tuples(QUERIES[name](spark, empty_dir)) == []


def test_all_queries_have_docstrings():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []
