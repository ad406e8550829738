"""Tests for incremental loads into the warehouse star schema."""

import pytest

from rowmend.jobs.warehouse import (
    check_referential_integrity,
    load_warehouse,
    summarize_dimensions,
)
from rowmend.sources.tables import BOOKS, RATINGS, USERS
from tests.odd_rows import book
from tests.support import assert_same_rows, make_df, to_tuples

FIRST = "0306406152"
SECOND = "080442957X"
THIRD = "0000000019"


def test_incremental_load_preserves_surrogate_keys_fills_placeholders_and_is_idempotent(
    spark, tmp_path
):
    def load_batch(books, users, ratings):
        dimension_dfs = make_df(spark, books, BOOKS.schema), make_df(
            spark, users, USERS.schema
        )
        warehouse = load_warehouse(
            *dimension_dfs, make_df(spark, ratings, RATINGS.schema), str(tmp_path)
        )
        rows = to_tuples(summarize_dimensions(warehouse))
        return (
            warehouse,
            {row[:2]: row[2] for row in rows},
            [(*row[:2], *row[3:]) for row in rows],
        )

    ratings = [
        (1, FIRST, 4),
        (1, "0-306-40615-2", 8),
        (2, FIRST, 0),
        (2, SECOND, 5),
        (None, FIRST, 9),
        (1, "junk", 9),
    ]
    books = [
        book(FIRST, "Tea/Cake"),
        book("0-306-40615-2", "Worse", None),
        book("odd", ""),
        book(None, "No Key"),
    ]
    _, initial_keys, members = load_batch(
        books, [(1, "nyc, ny, usa", 30.0), (3, None, None)], ratings
    )
    assert_same_rows(
        members,
        [
            ("book", FIRST, False, "Tea, Cake", 2, 8.0),
            ("book", "ODD", False, None, 0, None),
            ("book", SECOND, True, None, 1, 5.0),
            ("reader", "1", False, "USA", 1, 8.0),
            ("reader", "2", True, None, 2, 5.0),
            ("reader", "3", False, "Unknown", 0, None),
        ],
    )

    second_batch = (
        [book(SECOND, "Found")],
        [(2, "a, b, uk", 20.0)],
        [(1, FIRST, 6), (2, THIRD, 0)],
    )
    load_batch(*second_batch)
    warehouse, final_keys, members = load_batch(*second_batch)
    assert initial_keys.items() < final_keys.items()
    assert len({(dimension, key) for (dimension, _), key in final_keys.items()}) == len(
        members
    )
    assert_same_rows(
        members,
        [
            ("book", FIRST, False, "Tea, Cake", 2, 6.0),
            ("book", "ODD", False, None, 0, None),
            ("book", SECOND, False, "Found", 1, 5.0),
            ("book", THIRD, True, None, 1, None),
            ("reader", "1", False, "USA", 1, 6.0),
            ("reader", "2", False, "UK", 3, 5.0),
            ("reader", "3", False, "Unknown", 0, None),
        ],
    )
    with pytest.raises(ValueError, match="book_key"):
        check_referential_integrity(
            warehouse._replace(books=warehouse.books.filter("NOT placeholder"))
        )
