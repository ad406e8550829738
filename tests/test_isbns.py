"""Test ISBN repair for the catalogue and ratings. The malformed ISBNs are synthetic."""

from rowmend.plans.isbns import relink_ratings, repair_isbns
from rowmend.sources.tables import BOOKS, RATINGS
from tests.odd_rows import book
from tests.support import assert_same_rows, make_df, get_physical_plan

FIRST, SECOND = "0306406152", "080442957X"


def make_cover_urls(isbn):
    return (None, f"http://covers.example/{isbn}.m.jpg", None)


def test_repair_selects_highest_priority_valid_isbn(spark):
    cases = [
        (book(FIRST, "valid", covers=make_cover_urls(SECOND)), FIRST, "as_given"),
        (
            book(" 0-8044-2957-x", "untidy", covers=make_cover_urls(FIRST)),
            SECOND,
            "tidied",
        ),
        (book(None, "no key", covers=make_cover_urls(FIRST)), FIRST, "from_cover"),
        (
            book("0306406153", "wrong check digit", covers=make_cover_urls(FIRST)),
            FIRST,
            "from_cover",
        ),
        (
            book(None, "empty first cover", covers=("", *make_cover_urls(FIRST)[1:])),
            FIRST,
            "from_cover",
        ),
        (
            book(
                None,
                "last cover",
                covers=(
                    "s",
                    make_cover_urls("0306406153")[1],
                    make_cover_urls(SECOND)[1],
                ),
            ),
            SECOND,
            "from_cover",
        ),
        (book("306406152", "lost zero"), FIRST, "padded"),
        (
            book(
                "306406153",
                "lost zero and wrong check digit",
                covers=make_cover_urls("0306406153"),
            ),
            None,
            None,
        ),
        (book("0", "nothing but a zero"), None, None),
        ((None,) * 8, None, None),
    ]
    repaired_df = repair_isbns(
        make_df(spark, [row for row, _, _ in cases], BOOKS.schema)
    )
    assert_same_rows(
        repaired_df, [(*row, valid_isbn, method) for row, valid_isbn, method in cases]
    )
    assert "Exchange" not in get_physical_plan(repaired_df)


def test_relink_returns_each_rating_once_with_matched_isbn(spark, no_broadcasts):
    catalogue = [
        book(FIRST, "a"),
        book(FIRST, "a again"),
        book("0-8044-2957-x", "b"),
        book(None, "c"),
    ]
    cases = [
        *[(FIRST, FIRST, "as_given")] * 50,
        (SECOND, SECOND, "as_given"),
        ("0-8044-2957-x", SECOND, "tidied"),
        ("80442957X", SECOND, "padded"),
        ("0306406150", FIRST, "check_digit"),
        ("306406150", None, None),
        ("0000000019", None, None),
        ("", None, None),
        (None, None, None),
    ]
    ratings_df = make_df(spark, [(1, isbn, 5) for isbn, _, _ in cases], RATINGS.schema)
    relinked_df = relink_ratings(ratings_df, make_df(spark, catalogue, BOOKS.schema))
    assert_same_rows(
        relinked_df,
        [(1, isbn, 5, matched_isbn, method) for isbn, matched_isbn, method in cases],
    )
