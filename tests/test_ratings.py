"""Test the ratings jobs. The corrupt records in this file are synthetic."""

import random
import re
from collections import Counter

import pytest

from rowmend.jobs.ratings import export_k_core, export_clean_ratings
from rowmend.plans.ratings import aggregate_reader_activity, aggregate_ratings_by_author
from rowmend.sources.files import read_parquet
from rowmend.sources.tables import BOOKS, RATINGS, USERS
from tests.odd_rows import book
from tests.support import assert_same_rows, read_csv_records, make_df, get_physical_plan

RATINGS_CSV = """\
User-ID,ISBN,Book-Rating
1,080442957X,0
1,0-8044-2957-x,7
1,080442957X,0
2,0306406152,0
,0306406152,5
3,junk,11
four,0306406152,5
"""


def test_export_keeps_highest_rating_and_quarantines_invalid_rows(spark, tmp_path):
    source = tmp_path / "Ratings.csv"
    source.write_text(RATINGS_CSV)
    clean_df, report = export_clean_ratings(
        spark, str(source), str(tmp_path / "clean"), str(tmp_path / "rejected")
    )

    assert_same_rows(clean_df, [(1, "080442957X", 7, 3), (2, "0306406152", 0, 1)])
    assert report == {"n_accepted": 4, "n_rejected": 3, "n_exported": 2}
    header, *rejected = read_csv_records(tmp_path / "rejected")
    assert header == ["user_id", "isbn", "book_rating", "unparsed", "reasons"]
    assert [record[-1] for record in rejected] == [
        "no_user",
        "bad_isbn,bad_rating",
        "no_user",
    ]
    assert rejected[2][3].strip() == "four,0306406152,5"


def reference_k_core(pairs: set, min_degree: int) -> set:
    user_degrees = Counter(user for user, _ in pairs)
    book_degrees = Counter(isbn for _, isbn in pairs)
    remaining_pairs = {
        (user, isbn)
        for user, isbn in pairs
        if min(user_degrees[user], book_degrees[isbn]) >= min_degree
    }
    return (
        pairs
        if remaining_pairs == pairs
        else reference_k_core(remaining_pairs, min_degree)
    )


def test_k_core_matches_reference_implementation(spark, tmp_path, no_broadcasts):
    rng = random.Random(3)
    pairs = {(rng.randrange(40), f"b{rng.randrange(40)}") for _ in range(100)}
    pairs |= {(user, "bestseller") for user in range(60)}
    # Add a chain that is pruned from its leaf node, one edge per iteration.
    pairs |= {
        (100 + i, f"chain{i + offset}") for i in range(3) for offset in (0, 1)
    } | {(0, "chain0")}
    rows = [
        (*pair, rng.randint(0, 10)) for pair in [*sorted(pairs), *sorted(pairs)[:20]]
    ]
    rows += [(None, "b1", 5), (1, None, 5), (1, "chain3", 11), (2, "chain3", None)]

    summary = export_k_core(
        make_df(spark, rows, RATINGS.schema), str(tmp_path), min_degree=2
    )
    core = reference_k_core(pairs, 2)
    initial_degrees = Counter(isbn for _, isbn in pairs)
    assert 0 < len(core) < len(pairs)
    assert_same_rows(read_parquet(spark, tmp_path), core)
    assert_same_rows(
        summary,
        [
            (isbn, n, initial_degrees[isbn])
            for isbn, n in Counter(isbn for _, isbn in core).items()
        ],
    )


def test_author_ratings_count_distinct_readers(spark, no_broadcasts):
    book_authors = [
        ("a", "Ada"),
        ("a", "Ada"),
        ("b", "Ada"),
        ("c", "Ada"),
        ("a", "Bo"),
        ("d", "Cy"),
        (None, "Di"),
    ]
    catalogue = make_df(
        spark,
        [book(isbn, "Title", author) for isbn, author in book_authors],
        BOOKS.schema,
    )
    ratings = [
        (1, "a", 2),
        (1, "a", 4),
        (2, "a", 6),
        (3, "a", 8),
        (1, "b", 10),
        (4, "b", 1),
        (4, "c", 1),
        (5, "d", 0),
    ]
    assert_same_rows(
        aggregate_ratings_by_author(make_df(spark, ratings, RATINGS.schema), catalogue),
        [("Ada", 3, 6, 4, 5.0), ("Bo", 1, 3, 3, 6.0), ("Cy", 1, 0, 0, None)],
    )


@pytest.mark.parametrize("n_repeats", [1, 100])
def test_reader_activity_metrics_are_unaffected_by_key_skew(
    spark, no_broadcasts, n_repeats
):
    user_rows = [
        (1, "b", 9),
        (1, "a", 2),
        (1, "a", 9),
        (1, "a", 9),
        (1, "a", 11),
        (1, "a", None),
        (1, "", 3),
        (1, "c", 0),
    ]
    edge_cases = [(1, None, 10), (None, "a", 5), (2, "a", -1), (3, None, 5)]
    ratings = make_df(
        spark,
        [*user_rows * n_repeats, *edge_cases, *[(i, "a", 5) for i in range(10, 1000)]],
        RATINGS.schema,
    )
    users = make_df(
        spark,
        [(user_id, None, None) for user_id in (1, 1, 2, 3, 10, None)],
        USERS.schema,
    )
    activity = aggregate_reader_activity(ratings, users)

    is_partitioned_by_isbn = bool(
        re.search(r"hashpartitioning\(user_id#\w+, isbn", get_physical_plan(activity))
    )
    assert is_partitioned_by_isbn == (n_repeats > 1)
    inactive = [(user_id, 0, 0, None, None) for user_id in (3, None)]
    assert_same_rows(
        activity,
        [
            *[(1, 4, 3, 7.0, "a")] * 2,
            (2, 1, 0, None, None),
            (10, 1, 1, 5.0, "a"),
            *inactive,
        ],
    )


def test_reader_activity_has_zero_counts_when_ratings_are_empty(spark):
    activity = aggregate_reader_activity(
        make_df(spark, [], RATINGS.schema),
        make_df(spark, [(1, None, None)], USERS.schema),
    )
    assert_same_rows(activity, [(1, 0, 0, None, None)])
