"""Test reports against hand-computed results, covering ties, nulls and duplicates. The mojibake is synthetic."""

from datetime import datetime

import pytest

from rowmend.queries import all_queries
from rowmend.sources.tables import SCHEMAS
from tests.odd_rows import NAN, book
from tests.support import assert_same_rows, to_tuples, write_rows

QUERIES = all_queries()
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            write_rows(tmp_path / f"{table}.parquet", rows, SCHEMAS[table])
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_adjusted_scores_after_ten_iterations(run):
    ratings = [
        (1, "a", 10),
        (1, "a", 3),
        (2, "b", 4),
        (2, "c", 0),
        (None, "a", 1),
        (3, None, 5),
    ]
    # The global mean is 7. The two retained ratings are 3 above and 3 below it, with no user or book in common.
    book_bias = user_bias = 0.0
    for _ in range(10):
        book_bias = (3 - user_bias) / 11
        user_bias = (3 - book_bias) / 16
    expected = [("a", 1, 10.0, 7 + book_bias), ("b", 1, 4.0, 7 - book_bias)]
    assert_same_rows(run("book_adjusted_scores", raw_ratings=ratings), expected)


def test_top_rated_books_require_ten_votes_and_break_ties_by_votes_then_isbn(run):
    vote_counts = {"b": 10, "a": 10, "c": 11, "few": 9, "uncatalogued": 12}
    ratings = [
        (user_id, isbn, 8) for isbn, n in vote_counts.items() for user_id in range(n)
    ]
    ratings += [(0, "few", 8), (20, "few", 0), (None, "few", 9), (0, "a", 2)]
    books = [
        book("a", "Zoo"),
        book("a", "CafÃ©/Bar"),
        book("a", '""'),
        book("b", None),
        book("c", 'Cut";Bo', "1999"),
    ]
    assert_same_rows(
        run(
            "top_rated_books",
            raw_ratings=ratings,
            raw_books=[*books, book("few", "Few")],
        ),
        [
            (1, "c", "Cut", 11, 8.0),
            (2, "a", "Café, Bar", 10, 8.0),
            (3, "b", None, 10, 8.0),
        ],
    )


def test_top_books_per_country_counts_known_users_once(run):
    users = [
        (1, "a, b, usa", None),
        (2, "c, d, usa", None),
        (3, None, None),
        (4, "a, b, USA", None),
    ]
    ratings = [
        (1, "x", 2),
        (1, "x", 4),
        (2, "x", 6),
        (1, "z", 9),
        (2, "y", 9),
        (1, "w", 10),
        (3, "x", 1),
        (4, "x", 0),
    ]
    assert_same_rows(
        run(
            "top_books_per_country",
            raw_ratings=[*ratings, (9, "x", 9)],
            raw_users=users,
        ),
        [
            ("USA", 1, "x", 2, 5.0),
            ("USA", 2, "w", 1, 10.0),
            ("USA", 3, "y", 1, 9.0),
            ("USA", 4, "z", 1, 9.0),
        ]
        + [("Unknown", 1, "x", 1, 1.0)],
    )


def test_reader_activity_includes_users_without_ratings(run):
    ratings = [(1, "b", 9), (1, "a", 9), (1, "a", 2), (1, "c", 3), (1, "d", None)]
    ratings += [(1, None, 5), (2, "a", 11), (9, "a", 5)]
    assert_same_rows(
        run(
            "reader_activity",
            raw_ratings=ratings,
            raw_users=[(i, None, None) for i in (1, 2, 3)],
        ),
        [(1, 4, 3, 7.0, "a"), (2, 1, 0, None, None), (3, 0, 0, None, None)],
    )


def test_orphan_audit_classifies_each_rating_once(run):
    ratings = [
        (1, "12X", 5),
        (1, "12X", None),
        (1, "1-2 x", 5),
        (2, "12x", 5),
        (None, "99", 5),
        (1, None, 5),
    ]
    books = [book("12X", "a"), book("12X", "b"), book(None, "c")]
    assert_same_rows(
        run(
            "ratings_orphan_audit",
            raw_ratings=ratings,
            raw_books=books,
            raw_users=[(1, None, None)],
        ),
        [
            ("matched", "matched", 2, 1, 1),
            ("fixable", "matched", 1, 1, 1),
            ("fixable", "unknown", 1, 1, 1),
            ("unknown", "missing", 1, 1, 0),
            ("missing", "matched", 1, 0, 1),
        ],
    )


def test_enriched_ratings_use_first_catalogue_row_in_sort_order(run):
    books = [
        book("a", None),
        book("a", "T/U", None, "1"),
        book("a", "T/U", "Bo", "x"),
        book(None, "No Key"),
    ]
    ratings = [(1, "a", 11), (1, "a", 11), (2, "b", 5), (None, None, None)]
    matched_row = (1, "a", 11, True, "T, U", "Bo", None, True, 30, "UK")
    unmatched_rows = [
        (*rating, False, None, None, None, False, None, None) for rating in ratings[2:]
    ]
    result_df = run(
        "ratings_enriched_export",
        raw_ratings=ratings,
        raw_books=books,
        raw_users=[(1, "a, b, uk", 30.9)],
    )
    assert_same_rows(result_df, [matched_row, matched_row, *unmatched_rows])


def test_update_diff_compares_latest_update_with_all_existing_rows(run):
    books = [book("a", "One", None), book("a", "Two", "Bo"), book("b", "Same")]
    updates = [
        (1, LATE, *book("a", "Two", None)),
        (2, EARLY, *book("a", "Late")),
        (3, LATE, *book("b", "Same")),
        *[(4, LATE, *book("b", "same", year=None))] * 2,
        (5, None, *book("b", "No Time")),
        (6, None, *book("c", "New")),
        (7, LATE, *book(None, "No Key")),
    ]
    assert_same_rows(
        run("books_update_diff", raw_books=books, book_updates=updates),
        [
            ("a", 1, "unchanged", ""),
            ("b", 4, "changed", "book_title,year_of_publication"),
            ("c", 6, "new", None),
        ],
    )


def test_top_three_authors_per_publisher(run):
    isbn_author_pairs = [
        ("1", "Di"),
        ("1", "Di"),
        ("2", "Di"),
        ("2", "Cy"),
        ("3", "ada"),
        (None, "Ed"),
        ("5", None),
    ]
    books = [
        book(isbn, "Title", author, publisher="P") for isbn, author in isbn_author_pairs
    ] + [book("4", 'T";Bo', "1999", "P")]
    expected = [("P", 1, "Di", 2, 4), ("P", 2, "Bo", 1, 4), ("P", 3, "Cy", 1, 4)]
    assert_same_rows(run("publisher_top_authors", raw_books=books), expected)


def test_books_per_year_running_total_excludes_null_year(run):
    isbn_year_pairs = [
        ("a", " 1999\t"),
        ("a", "+1999"),
        (None, "0"),
        ("b", "1999.0"),
        ("c", "99999999999"),
        ("d", "-5"),
    ]
    books = [book(isbn, "Title", year=year) for isbn, year in isbn_year_pairs] + [
        book("e", "Title", "1999", "Press")
    ]
    expected = [(-5, 1, 1, 1), (0, 1, 0, 2), (1999, 3, 2, 5), (None, 2, 2, None)]
    assert_same_rows(run("books_per_year", raw_books=books), expected)


def test_country_backfill_matches_city_and_region_and_breaks_ties_alphabetically(run):
    locations = [
        "york, north, usa",
        "york, north, uk",
        "york, north",
        "york, south, n/a",
    ]
    locations += ["york, n/a", "york, n/a, uk", None]
    assert_same_rows(
        run(
            "users_country_backfill",
            raw_users=[(i, location, None) for i, location in enumerate(locations)],
        ),
        [
            (2, "York", "North", "UK", 2, 1),
            (3, "York", "South", "Unknown", 0, 0),
            (4, "York", "Unknown", "Unknown", 0, 0),
            (6, "Unknown", "Unknown", "Unknown", 0, 0),
        ],
    )


def test_age_by_country_truncates_ages_before_validation(run):
    ages = [5.0, 100.9, 20.5, 31.0, 4.9, 101.0, NAN, None]
    users = [(i, "a, b, uk", age) for i, age in enumerate(ages)] + [(9, None, 0.0)]
    expected = [("UK", 8, 1, 3, 39.0, 25.5), ("Unknown", 1, 0, 1, None, None)]
    assert_same_rows(run("users_age_by_country", raw_users=users), expected)


def test_reports_mojibake_missed_or_introduced_by_repair_rules(run):
    books = [
        book("b", "Ã¼ber MÃ¼ller"),
        book("a", "Ã¼"),
        book("a", "Ã¼"),
        book(None, "Â£5 cafÃ©"),
        book("c", None),
    ]
    assert_same_rows(
        run("mojibake_residue", raw_books=books),
        [("í¼", 4, 3, "a"), ("Â£", 1, 1, None)],
    )


def test_inferred_types_fit_all_values_across_files(run):
    files = [
        (2, "Users.csv", EARLY, 'A,B,C,D,E\r\n-2,3000000000,1e3," 4",,surplus\r\n'),
        (1, "Users.csv", LATE, 'a,b,c,d,e\n1,1,1,1,""\n\n1\n'),
        (3, "Users.csv.tmp", LATE, "a\ntext"),
    ]
    column_types = [
        ("a", "int", 3),
        ("b", "bigint", 2),
        ("c", "double", 2),
        ("d", "string", 2),
        ("e", "string", 0),
    ]
    expected = [
        ("Users.csv", position, *row) for position, row in enumerate(column_types, 1)
    ]
    assert_same_rows(run("csv_infer_schema", landed_files=files), expected)


def test_loads_only_records_with_three_fields_and_valid_id(run):
    csv_text = 'User-ID,Location,Age\n+1,"a,\n""b""",1e1\n2,,old\n2,,old\n'
    csv_text += "3,short\n4,a,1,long\nx,a,1\n9223372036854775808,a,1"
    files = [(7, "Users.csv", EARLY, csv_text), (8, "Books.csv", EARLY, csv_text)]
    expected = [(7, 1, 'a,\n"b"', 10.0), (7, 2, None, None), (7, 2, None, None)]
    assert_same_rows(run("users_csv_to_parquet", landed_files=files), expected)


def test_spark_csv_reader_infers_landed_users_schema(run):
    schema_df = run(
        "landed_users_schema",
        raw_users=[(3_000_000_000, "leeds", 1.5), (1, None, None)],
    )
    assert to_tuples(schema_df) == [
        (1, "User-ID", "bigint"),
        (2, "Location", "string"),
        (3, "Age", "double"),
    ]
