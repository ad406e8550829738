"""Test that each stream produces the same table regardless of batch boundaries or batch replay."""

import random
import re
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowmend.operators.copies import deduplicate_stream
from rowmend.plans.books import clean_books
from rowmend.plans.trips import aggregate_hourly_totals
from rowmend.plans.updates import daily_quality
from rowmend.sources.files import read_parquet
from rowmend.sources.tables import BOOKS, SCHEMAS, USERS
from rowmend.streaming.books import append_clean_books, monitor_quality
from rowmend.streaming.deliveries import ingest_files
from rowmend.streaming.ratings import book_scores, keep_book_scores
from rowmend.streaming.runner import (
    StreamJob,
    materialize_aggregate,
    read_parquet_stream,
)
from rowmend.streaming.trips import keep_hourly_totals
from rowmend.streaming.users import upsert_users
from tests import odd_rows
from tests.odd_rows import book
from tests.support import assert_same_rows, make_df, session_settings, write_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Run two batches, simulating a restart after the first is written but before its checkpoint commit."""

    def run(build_job, table_name, first_batch, second_batch):
        input_dir = tmp_path / "inbox"
        schema = SCHEMAS[table_name]
        target = tmp_path / "table"
        write_rows(input_dir / "first.parquet", first_batch, schema)
        build_job(
            read_parquet_stream(spark, str(input_dir), schema), str(target)
        ).catch_up()
        for name in ("0", ".0.crc"):
            (target / "_checkpoint" / "commits" / name).unlink(missing_ok=True)
        write_rows(input_dir / "second.parquet", second_batch, schema)
        return build_job(
            read_parquet_stream(spark, str(input_dir), schema), str(target)
        ).catch_up()

    return run


def test_each_update_is_cleaned_and_appended_once(spark, run_with_a_stop):
    updates = odd_rows.BOOK_UPDATES
    result = run_with_a_stop(
        append_clean_books, "book_updates", updates[8:], updates[:12]
    )
    assert_same_rows(
        result, clean_books(make_df(spark, set(updates), SCHEMAS["book_updates"]))
    )


def test_daily_quality_counts_all_records_including_duplicates(spark, run_with_a_stop):
    first_batch = odd_rows.BOOK_UPDATES[8:]
    second_batch = odd_rows.BOOK_UPDATES[:15]
    result = run_with_a_stop(monitor_quality, "book_updates", first_batch, second_batch)
    assert_same_rows(
        result,
        daily_quality(
            make_df(spark, first_batch + second_batch, SCHEMAS["book_updates"])
        ),
    )


def test_hourly_totals_include_late_trips_and_ignore_duplicates(spark, run_with_a_stop):
    trips = odd_rows.TRIPS
    result = run_with_a_stop(keep_hourly_totals, "taxi_trips", trips[20:], trips[:30])
    assert_same_rows(
        result, aggregate_hourly_totals(make_df(spark, trips, SCHEMAS["taxi_trips"]))
    )


def test_upsert_users_ignores_stale_updates(spark, run_with_a_stop):
    users = make_df(
        spark,
        [(1, "nyc, ny, usa", 30.0), (2, "porto", 40.0), (3, "leeds", 50.0)],
        USERS.schema,
    )
    result = run_with_a_stop(
        lambda updates, uri: upsert_users(updates, users, uri),
        "user_updates",
        [
            (10, LATE, 1, "la, ca, usa", None),
            (11, EARLY, 4, "first", 1.0),
            (12, EARLY, None, "nobody", 1.0),
        ],
        [
            (13, EARLY, 1, "late", 2.0),
            (14, EARLY, 4, "second", 2.9),
            (15, None, 2, "no time", 3.0),
        ],
    )
    assert_same_rows(
        result.select("user_id", "update_id", "age", "city"),
        [
            (1, 10, None, "LA"),
            (2, 15, 3, "No Time"),
            (3, None, 50, "Leeds"),
            (4, 14, 2, "Second"),
        ],
    )


def test_book_scores_use_highest_rating_per_user(spark, run_with_a_stop):
    catalogue = make_df(
        spark,
        [book(isbn, "Title") for isbn in ("a", "a", "b", "c", None)],
        BOOKS.schema,
    )
    result = run_with_a_stop(
        lambda ratings, uri: keep_book_scores(ratings, catalogue, uri),
        "raw_ratings",
        [
            (1, "a", 3),
            (2, "a", 9),
            (3, "a", 0),
            (1, "b", 0),
            (1, "unknown", 5),
            (None, "c", 5),
        ],
        [
            (1, "a", 8),
            (2, "a", 4),
            (2, "a", 9),
            (3, "a", 1),
            (4, "a", 0),
            (1, "c", 11),
            (1, None, 5),
        ],
    )
    assert_same_rows(result, [("a", 4, 3, 6.0), ("b", 1, 0, None)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_book_scores_are_correct_across_batches_without_python_udfs(
    spark, tmp_path, broadcast_limit
):
    rng = random.Random(3)
    schema = SCHEMAS["raw_ratings"]
    max_ratings = {}
    for i in range(4):
        rows = [
            (rng.randrange(12), rng.choice("aaabc"), rng.randint(0, 10))
            for _ in range(30)
        ]
        write_rows(tmp_path / "inbox" / f"{i}.parquet", rows, schema)
        for user_id, isbn, rating in rows:
            max_ratings[user_id, isbn] = max(
                rating, max_ratings.get((user_id, isbn), 0)
            )
    expected = []
    for isbn in "abc":
        book_ratings = [
            rating
            for (_, rated_isbn), rating in max_ratings.items()
            if rated_isbn == isbn
        ]
        explicit_ratings = [rating for rating in book_ratings if rating]
        expected.append(
            (
                isbn,
                len(book_ratings),
                len(explicit_ratings),
                statistics.fmean(explicit_ratings),
            )
        )

    catalogue = make_df(spark, [book(isbn, "Title") for isbn in "abc"], BOOKS.schema)
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), schema, max_files=1)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_same_rows(
            keep_book_scores(stream_df, catalogue, str(tmp_path / "table")).catch_up(),
            expected,
        )
        plan = (
            book_scores(stream_df, catalogue)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
    assert "Deduplicate" in plan and not any(
        udf_type in plan for udf_type in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_ratings_are_shuffled_before_exploding_into_levels(
    spark, tmp_path, broadcast_limit
):
    schema = SCHEMAS["raw_ratings"]
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (1, "a", 11),
        (2, "a", 0),
        (3, "a", None),
        (None, "a", 5),
        (1, None, 5),
    ]
    stream_df = read_parquet_stream(
        spark,
        write_rows(tmp_path / "inbox" / "one.parquet", [*rows, (1, "", 1)], schema),
        schema,
    )
    catalogue = make_df(
        spark, [book(isbn, "Title") for isbn in ("a", "a", "", None)], BOOKS.schema
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        job = keep_book_scores(stream_df, catalogue, str(tmp_path / "table"))
        query = job.start()
        query.awaitTermination()

    assert_same_rows(job.read(), [("a", 2, 1, 10.0), ("", 1, 1, 1.0)])
    downstream_plan, upstream_plan = query._jsq.explainInternal(False).split(
        "Generate explode"
    )
    assert "hashpartitioning(user_id" not in downstream_plan
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\w+, isbn#\w+, \d+\)", upstream_plan
    )


@pytest.mark.parametrize("began_by_level", [False, True])
def test_ratings_state_is_recovered_after_session_config_changes(
    spark, tmp_path, began_by_level
):
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["raw_ratings"]
    target = str(tmp_path / "table")
    catalogue = make_df(spark, [book("a", "Title")], BOOKS.schema)

    def stream_ratings(rating):
        write_rows(
            input_dir / f"{rating}.parquet",
            [(user_id, "a", rating) for user_id in range(40)],
            schema,
        )
        return read_parquet_stream(spark, str(input_dir), schema)

    if began_by_level:
        # By default, Spark partitions the state by user, book and rating level.
        materialize_aggregate(
            book_scores(stream_ratings(3), catalogue), ["isbn"], target
        ).catch_up()
    else:
        keep_book_scores(stream_ratings(3), catalogue, target).catch_up()
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.requireAllClusterKeysForDistribution": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for rating, (name, value) in enumerate(conf_overrides.items(), 4):
        with session_settings(spark, {name: value}):
            conf_before = spark.conf.getAll
            assert_same_rows(
                keep_book_scores(stream_ratings(rating), catalogue, target).catch_up(),
                [("a", 40, 40, rating)],
            )
            assert spark.conf.getAll == conf_before


def test_empty_catalogue_produces_no_book_scores(spark, tmp_path):
    schema = SCHEMAS["raw_ratings"]
    stream_df = read_parquet_stream(
        spark,
        write_rows(tmp_path / "inbox" / "one.parquet", [(1, "a", 5)], schema),
        schema,
    )
    catalogue = read_parquet(
        spark, write_rows(tmp_path / "books.parquet", [], BOOKS.schema)
    )
    assert_same_rows(
        keep_book_scores(stream_df, catalogue, str(tmp_path / "table")).catch_up(), []
    )


def test_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    rows = [(7 if i % 3 else i, None if i % 3 else "own") for i in range(3000)] + [
        (None, "no key")
    ] * 2
    schema = "key bigint, value string"
    stream_df = read_parquet_stream(
        spark, write_rows(tmp_path / "inbox" / "copies.parquet", rows, schema), schema
    )
    writer = (
        deduplicate_stream(stream_df, ["key"])
        .writeStream.format("parquet")
        .option("path", str(tmp_path / "rows"))
    )
    query = StreamJob(spark, writer, str(tmp_path), lambda: None).start()
    query.awaitTermination()
    assert_same_rows(read_parquet(spark, tmp_path / "rows"), set(rows))
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        == 0
    )


def test_files_are_ingested_once_and_malformed_records_are_quarantined(
    spark, tmp_path, run_with_a_stop
):
    # The malformed records are synthetic.
    users = 'User-ID,Location,Age\n1,"a,\nb",\n2,short\n'
    ratings = "User-ID,ISBN,Book-Rating\r\n1,007,5\r\n1,007,5"
    summary = run_with_a_stop(
        ingest_files,
        "landed_files",
        [
            (5, "Users.csv", EARLY, users),
            (6, "Users.csv", EARLY, users),
            (7, "Books.csv.tmp", EARLY, "ISBN\n1"),
        ],
        [
            (1, "Users.csv", LATE, users),
            (2, "Ratings.csv", LATE, ratings),
            (3, "Users.csv", LATE, "User-ID"),
        ],
    )
    assert_same_rows(summary, [("Users.csv", 4, 2, 1, 1), ("Ratings.csv", 1, 1, 2, 0)])

    def read_output(name):
        return read_parquet(spark, tmp_path / "table" / name).drop("batch")

    assert_same_rows(read_output("users"), [(5, "1", "a,\nb", None)])
    assert_same_rows(read_output("ratings"), [(2, "1", "007", "5")] * 2)
    assert_same_rows(
        read_output("quarantine").select("file_id", F.col("record")), [(5, "2,short")]
    )
