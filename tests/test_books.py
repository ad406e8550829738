"""Tests for catalogue cleaning and its jobs. The corrupted rows in this file are synthetic test data."""

import random
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from rowmend.jobs.books import (
    get_or_create_catalogue_table,
    export_clean_books,
    merge_updates,
    write_reports,
)
from rowmend.jobs.quarantine import write_validated
from rowmend.operators.validation import ValidationError
from rowmend.plans import books
from rowmend.plans.book_matching import find_similar_titles
from rowmend.plans.title_audits import redecode_titles
from rowmend.sources.files import read_csv
from rowmend.sources.tables import BOOKS, SCHEMAS
from tests import odd_rows
from tests.odd_rows import book
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_df,
    list_part_files,
    to_tuples,
)

BOOKS_CSV = """\
ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L
000000001X,Plain Title,Ada Reed,2000,North Press,s1,m1,l1
0000000002,"Fused Tale\\"";Bo Lind\""",2003,South Press,s2,m2,l2,
0000000003,CafÃ© &amp; Tea/Cake,Ada Reed,2001,A &amp; B,s3,m3,l3
0000000004,"Two
  Lines, ""Quoted\""",,0,,s4,m4,l4
0000000004,"Odd"";Title",Cy Moss,1999,North Press,s5,m5,l5
"""
EXPECTED_BOOKS = [
    ("000000001X", "Plain Title", "Ada Reed", 2000, "North Press", "s1", "m1", "l1"),
    ("0000000002", "Fused Tale", 'Bo Lind"', 2003, "South Press", "m2", "l2", "l2"),
    ("0000000003", "Café & Tea, Cake", "Ada Reed", 2001, "A &amp; B", "s3", "m3", "l3"),
    ("0000000004", "Two Lines, Quoted", None, 0, None, "s4", "m4", "l4"),
    ("0000000004", "Odd;Title", "Cy Moss", 1999, "North Press", "s5", "m5", "l5"),
]


@pytest.fixture
def catalogue(tmp_path):
    path = tmp_path / "Books.csv"
    path.write_text(BOOKS_CSV, encoding="utf-8")
    return str(path)


def test_export_cleans_profiles_and_overwrites_previous_output(
    spark, catalogue, tmp_path
):
    output_path = str(tmp_path / "clean")
    export_clean_books(spark, catalogue, output_path, plain=True, profile=False)
    assert (
        '0000000002,Fused Tale,"Bo Lind\\"",2003'
        in list_part_files(output_path)[0].read_text()
    )

    cleaned_df, report = export_clean_books(spark, catalogue, output_path)
    assert to_tuples(cleaned_df) == EXPECTED_BOOKS
    expected_records = [
        ["" if value is None else str(value) for value in row] for row in EXPECTED_BOOKS
    ]
    assert read_csv_records(output_path) == [list(books.COLUMNS), *expected_records]
    assert (
        '"0000000002","Fused Tale","Bo Lind""","2003"'
        in list_part_files(output_path)[0].read_text()
    )

    assert (report["input_schema"]["year"], report["output_schema"]["year"]) == (
        "string",
        "int",
    )
    assert (report["n_rows"], report["n_distinct_isbns"], len(report["preview"])) == (
        5,
        4,
        5,
    )
    assert report["n_null"] == dict.fromkeys(books.COLUMNS, 0) | {
        "author": 1,
        "publisher": 1,
        "image_url_large": 1,
    }
    assert (report["n_fused_before"], report["n_fused_after"]) == (2, 1)
    assert [row["isbn"] for row in report["fused_before"]] == [
        "0000000002",
        "0000000004",
    ]
    assert [row["title"] for row in report["fused_after"]] == ['Odd";Title']


def test_export_rejects_overlapping_input_and_output_paths(spark, catalogue, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        export_clean_books(spark, catalogue, str(tmp_path))


def test_realign_restores_image_urls_and_author(spark, catalogue):
    realigned_row = (
        "0000000002",
        "Fused Tale",
        "Bo Lind",
        2003,
        "South Press",
        "s2",
        "m2",
        "l2",
    )
    assert to_tuples(books.clean_books(read_csv(spark, catalogue), realign=True)) == [
        EXPECTED_BOOKS[0],
        realigned_row,
        *EXPECTED_BOOKS[2:],
    ]


@pytest.mark.parametrize(
    ("row", "author_and_year", "message"),
    [
        (book("1", "No Delimiter", "1984"), (None, 1984), "does not split"),
        (
            book("1", "Title", year="unknown"),
            ("Ada Reed", None),
            "not a 32-bit integer",
        ),
    ],
)
def test_malformed_row_yields_null_or_raises_in_strict_mode(
    spark, row, author_and_year, message
):
    raw_df = make_df(spark, [row], BOOKS.schema)
    assert to_tuples(books.clean_books(raw_df).select("author", "year")) == [
        author_and_year
    ]
    with pytest.raises(PySparkException, match=message):
        books.clean_books(raw_df, strict=True).collect()


def test_clean_books_accepts_integer_year_column(spark):
    schema = BOOKS.schema.replace(
        "year_of_publication string", "year_of_publication int"
    )
    assert (
        books.clean_books(make_df(spark, [book("1", "Title", year=1999)], schema))
        .first()
        .year
        == 1999
    )


def test_reports_share_output_root_and_sort_by_count_descending(
    spark, catalogue, tmp_path
):
    write_reports(read_csv(spark, catalogue), str(tmp_path / "reports"))
    recent_df = read_csv(spark, tmp_path / "reports" / "recent_books", plain=True)
    assert_same_rows(
        recent_df,
        [("Fused Tale", 'Bo Lind"', "2003"), ("Café & Tea, Cake", "Ada Reed", "2001")],
    )
    [counts_file] = list_part_files(tmp_path / "reports" / "author_counts")
    assert counts_file.read_text().splitlines() == [
        "author,n_books",
        "Ada Reed,2",
        '"Bo Lind\\"",1',
        "Cy Moss,1",
        ",1",
    ]


def test_validation_loses_no_rows_and_valid_rows_pass_strict_cleaning(spark, tmp_path):
    raw_df = make_df(spark, odd_rows.BOOKS, BOOKS.schema)
    valid_df, quarantined_df = write_validated(
        books.validate_books(raw_df), str(tmp_path)
    )
    assert_same_rows(
        valid_df.unionByName(quarantined_df.drop("reasons")), odd_rows.BOOKS
    )
    assert (
        len(to_tuples(books.clean_books(valid_df, strict=True))) == valid_df.count() > 0
    )


def test_strict_validation_failure_writes_nothing(spark, tmp_path):
    with pytest.raises(ValidationError, match="no_isbn"):
        write_validated(
            books.validate_books(make_df(spark, [book(None, "T")], BOOKS.schema)),
            str(tmp_path),
            strict=True,
        )
    assert list(tmp_path.iterdir()) == []


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    raw_df = make_df(spark, odd_rows.BOOKS, BOOKS.schema)
    updates = odd_rows.BOOK_UPDATES

    def merge_batches(table_dir, batches):
        for batch in batches:
            table = get_or_create_catalogue_table(raw_df, str(tmp_path / table_dir))
            merge_updates(table, make_df(spark, batch, SCHEMAS["book_updates"]))
        return to_tuples(table.read())

    single_batch_rows = merge_batches("at-once", [updates])
    assert [row[1] for row in single_batch_rows if row[0] == "odd-new"] == [
        "Changed Last"
    ]
    assert_same_rows(
        merge_batches("in-parts", [updates[::2], updates[1::2], updates[::2]]),
        single_batch_rows,
    )


def test_redecode_returns_only_changed_titles(spark):
    titles = ["cafÃ©", "cafÃ©", "mÃ?Â¨re", "café", "SÃO", "Ã?Â", None]
    raw_df = make_df(spark, [book("1", title) for title in titles], BOOKS.schema)
    assert_same_rows(
        redecode_titles(raw_df),
        [("cafÃ©", "café", 1, 2), ("mÃ?Â¨re", "mère", 2, 1), ("Ã?Â", "ÃÂ", 1, 1)],
    )


def test_similar_titles_match_brute_force(spark, no_broadcasts):
    rng = random.Random(1)

    def generate_variants(length):
        title = "".join(rng.choices("abcdefghij", k=length))
        return [title, title + "s", title[1:], title[:5] + "z" + title[6:]]

    work_counts = {"Busy Author": 500, "middling author": 9, "quiet author": 1}
    titles_by_author = {
        author: {t for _ in range(n) for t in generate_variants(rng.randint(8, 60))}
        for author, n in work_counts.items()
    }
    titles_by_author["quiet author"] |= {"abc", "abcd", "x" * 5000, "x" * 5001}
    rows = [
        book("1", title.upper() + "!", author)
        for author in titles_by_author
        for title in titles_by_author[author]
    ]
    rows += [
        book("1", "ab"),
        book("1", None),
        book("1", "abcdefgh", None),
        book("1", "abcdefgh", "1984"),
        *rows[:9],
    ]

    trigrams = {
        t: {t[i : i + 3] for i in range(len(t) - 2)}
        for titles in titles_by_author.values()
        for t in titles
    }

    def jaccard_similarity(a, b):
        n_shared = len(trigrams[a] & trigrams[b])
        return n_shared / (len(trigrams[a]) + len(trigrams[b]) - n_shared)

    expected_pairs = {
        (author.lower().replace(" ", ""), a, b, jaccard_similarity(a, b))
        for author in titles_by_author
        for a, b in combinations(sorted(titles_by_author[author]), 2)
        if jaccard_similarity(a, b) >= 0.7
    }
    actual_pairs = to_tuples(find_similar_titles(make_df(spark, rows, BOOKS.schema)))
    assert len(expected_pairs) > 1000
    assert_same_rows(actual_pairs, expected_pairs)
