"""Test raw data landing, the end-to-end dataset refresh and the CLI."""

from datetime import datetime

import pytest

from rowmend import cli
from rowmend.jobs.books import get_or_create_catalogue_table
from rowmend.jobs.landing import land_tables, read_raw_table
from rowmend.jobs.refresh import refresh_dataset
from rowmend.sources.files import read_parquet
from rowmend.sources.tables import BOOKS, DATASETS, SCHEMAS, USERS, table_uri
from rowmend.steps import StepFailed, run_steps
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_df,
    list_part_files,
    write_rows,
)


@pytest.fixture
def sources(tmp_path):
    return {
        name: write_rows(
            tmp_path / "in" / f"{name}.parquet",
            odd_rows.EDGE_CASE_ROWS[dataset.table],
            dataset.schema,
        )
        for name, dataset in DATASETS.items()
    }


def test_landing_preserves_values_and_source_headers(spark, sources, tmp_path):
    root = str(tmp_path / "lake")
    land_tables(
        spark, {"books": make_df(spark, odd_rows.BOOKS[:3], BOOKS.schema)}, root
    )
    uris = land_tables(spark, sources, root)
    for name, dataset in DATASETS.items():
        assert read_csv_records(uris[name])[0] == dataset.headers
        rows = [
            [None if value == "" else value for value in row]
            for row in odd_rows.EDGE_CASE_ROWS[dataset.table]
        ]
        assert_same_rows(read_raw_table(spark, name, root), rows)


def test_refresh_stops_on_failure_and_completes_on_rerun(spark, sources, tmp_path):
    root = tmp_path / "lake"
    with pytest.raises(StepFailed) as exc_info:
        refresh_dataset(
            spark, {**sources, "users": str(tmp_path / "absent.csv")}, str(root)
        )
    assert (exc_info.value.step, exc_info.value.completed) == (
        "land users",
        ("land books", "land ratings"),
    )
    assert not (root / "transformed").exists()

    n_books = len(odd_rows.BOOKS)
    n_users = len(odd_rows.USERS)
    n_ratings = len(odd_rows.RATINGS)
    landed = [
        ("raw", "books", 8, n_books),
        ("raw", "users", 3, n_users),
        ("raw", "ratings", 3, n_ratings),
    ]
    cleaned = [
        ("transformed", "books", 8, n_books),
        ("transformed", "users", 6, n_users),
    ]
    assert_same_rows(refresh_dataset(spark, sources, str(root)), landed + cleaned)
    assert_same_rows(refresh_dataset(spark, {}, str(root), ["users"]), cleaned[1:])


def test_refresh_rejects_unknown_jobs_before_writing(spark, sources, tmp_path):
    with pytest.raises(ValueError, match="unknown jobs"):
        refresh_dataset(spark, sources, str(tmp_path / "lake"), ["authors"])
    assert not (tmp_path / "lake").exists()


def test_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_steps(
            spark,
            {name: lambda: sc.getLocalProperty("spark.jobGroup.id") for name in "ab"},
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"a": "nightly", "b": "nightly"}


def test_cli_lands_source_file_and_exports_clean_users(spark, tmp_path):
    source = tmp_path / "Users.csv"
    source.write_text('User-ID,Location,Age\n1,"nyc, new\nyork, usa",30.5\n')
    assert (
        cli.main(
            [
                "land",
                "--table",
                f"users={source}",
                "--root",
                f"{tmp_path}/lake",
                "--strict-quotes",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "users",
                "--input",
                f"{tmp_path}/lake/raw/users",
                "--output",
                f"{tmp_path}/clean",
            ]
        )
        == 0
    )
    assert read_csv_records(tmp_path / "clean")[1] == [
        "1",
        "nyc, new\nyork, usa",
        "30",
        "NYC",
        "New\nyork",
        "USA",
    ]


def test_cli_runs_queries_and_streams_by_name(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "query",
                "count_books",
                "--data",
                sample_dir,
                "--output",
                f"{tmp_path}/count",
            ]
        )
        == 0
    )
    assert len(list_part_files(tmp_path / "count")) == 1
    updates = write_rows(
        tmp_path / "inbox" / "1.parquet", odd_rows.USER_UPDATES, SCHEMAS["user_updates"]
    )
    base = table_uri(sample_dir, USERS.table)
    assert (
        cli.main(
            [
                "stream",
                "users",
                "--input",
                updates,
                "--base",
                base,
                "--output",
                f"{tmp_path}/readers",
            ]
        )
        == 0
    )
    assert cli.main(["list"]) == 0
    assert "books_clean_export" in capsys.readouterr().out


def test_cli_merges_catalogue_batches_and_deduplicates_isbns(spark, tmp_path):
    rows = [
        odd_rows.book("1", "Old"),
        odd_rows.book("1-", "Older", None),
        odd_rows.book("2", "Kept"),
    ]
    base = write_rows(tmp_path / "base.parquet", rows, BOOKS.schema)
    for day in (2, 1):
        update = (day, datetime(2024, 1, day), *odd_rows.book("1", f"Day {day}"))
        batch = write_rows(
            tmp_path / f"day-{day}.parquet", [update], SCHEMAS["book_updates"]
        )
        assert (
            cli.main(
                [
                    "books-merge",
                    "--base",
                    base,
                    "--input",
                    batch,
                    "--output",
                    f"{tmp_path}/merged",
                ]
            )
            == 0
        )
    merged = get_or_create_catalogue_table(
        read_parquet(spark, base), f"{tmp_path}/merged"
    ).read()
    assert_same_rows(
        merged.select("isbn", "book_title"),
        [("1", "Day 2"), ("1-", "Older"), ("2", "Kept")],
    )

    assert (
        cli.main(["books-dedupe", "--input", base, "--output", f"{tmp_path}/unique"])
        == 0
    )
    assert_same_rows(
        read_parquet(spark, tmp_path / "unique").select("book_title", "n_rows"),
        [("Old", 2), ("Kept", 1)],
    )


def test_file_audit_writes_report_and_quarantines_short_records(spark, tmp_path):
    # The record with a missing field is synthetic.
    files = [
        (i, "Users.csv", datetime(2024, 1, 1), "User-ID,Location,Age\n1,a,2\n2,short")
        for i in (1, 2)
    ]
    landed = write_rows(tmp_path / "landed.parquet", files, SCHEMAS["landed_files"])
    output_args = ["--output", f"{tmp_path}/audit", "--quarantine", f"{tmp_path}/short"]
    assert cli.main(["audit-files", "--input", landed, *output_args]) == 0
    assert_same_rows(
        read_parquet(spark, tmp_path / "audit"),
        [(i, "Users.csv", 2, 1, 0, 1) for i in (1, 2)],
    )
    assert_same_rows(
        read_parquet(spark, tmp_path / "short").select("record"), [("2,short",)] * 2
    )


def test_cli_failure_prints_error_and_returns_exit_code_one(
    spark, sources, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "validate",
                "books",
                "--strict",
                "--input",
                sources["books"],
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert "failed validation" in capsys.readouterr().err
    assert (
        cli.main(
            [
                "books",
                "--input",
                f"{tmp_path}/absent.csv",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert "absent.csv" in capsys.readouterr().err


def test_spark_conf_includes_storage_settings_for_gcs_uri():
    command = "books --input in.csv --output gs://bucket/clean --keyfile key.json --conf spark.executor.cores=4"
    conf = cli.build_spark_conf(cli.parse_arguments(command.split()))
    assert (
        conf["spark.hadoop.google.cloud.auth.service.account.json.keyfile"]
        == "key.json"
    )
    assert conf["spark.executor.cores"] == "4"
