"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from rowmend.queries import all_queries
from tests.support import get_physical_plan, session_settings

QUERIES = all_queries()


@pytest.fixture
def plan(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["books_clean", "users_clean", "books_text_repair", "books_csv_scan"]
)
def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "books_null_counts",
        "users_missing_percent",
        "trips_column_profile",
        "mojibake_rule_hits",
    ],
)
def test_profiling_uses_single_scan_regardless_of_column_count(plan, name):
    assert plan(name).count("FileScan") == 1


def test_title_cleaning_uses_single_regexp_replace(plan):
    assert plan("books_clean").count("regexp_replace") == 1


def test_top_fares_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("trips_top_fares_per_zone")
    assert "GreaterThan(fare_amount,10.0)" in plan_text
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert columns == [
        "trip_id",
        "tpep_pickup_datetime",
        "pu_location_id",
        "fare_amount",
    ]


@pytest.mark.parametrize(
    "name", ["trips_top_fares_per_zone", "books_top_values", "publisher_top_authors"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_reader_activity_shuffles_and_sorts_each_table_once(plan, no_broadcasts):
    plan_text = plan("reader_activity")
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Sort ["),
    ) == (2, 2, 2)
    assert "HashAggregate" not in plan_text and "Broadcast" not in plan_text


def test_ordered_limit_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("first_trips")


@pytest.mark.parametrize(
    "name", ["ratings_orphan_audit", "top_books_per_country", "books_update_diff"]
)
def test_joins_do_not_force_broadcast_of_growing_tables(plan, no_broadcasts, name):
    plan_text = plan(name)
    assert "Broadcast" not in plan_text and "Cartesian" not in plan_text
