"""Test that landing preserves source data unchanged. The malformed files are synthetic."""

import hashlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from rowmend import cli
from rowmend.jobs.landing import land_table, read_raw_table, read_source
from rowmend.jobs.raw_files import land_files
from rowmend.sources.tables import SCHEMAS
from tests.support import assert_same_rows, make_df, session_settings, write_rows


@pytest.mark.parametrize("strict_quotes", [True, False])
def test_landing_preserves_embedded_line_breaks_in_crlf_file(
    spark, tmp_path, strict_quotes
):
    locations = ["a\r\nb", "a\nb", "a\rb", "\r\n", "ends\r"]
    records = "".join(f'{i},"{location}",3\r\n' for i, location in enumerate(locations))
    (tmp_path / "Users.csv").write_bytes(
        f"\ufeffUser-ID,Location,Age\r\n{records}\r\n9,plain,4".encode()
    )
    land_table(
        spark,
        "users",
        str(tmp_path / "Users.csv"),
        str(tmp_path / "lake"),
        strict_quotes,
    )
    expected = [(i, location, 3.0) for i, location in enumerate(locations)] + [
        (9, "plain", 4.0)
    ]
    assert_same_rows(read_raw_table(spark, "users", str(tmp_path / "lake")), expected)


def test_lenient_quoting_reads_records_after_stray_quote(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n5" disk,1\nx,2\n')
    land_table(
        spark,
        "disks",
        str(tmp_path / "t.csv"),
        str(tmp_path / "lake"),
        strict_quotes=False,
    )
    assert_same_rows(
        read_raw_table(spark, "disks", str(tmp_path / "lake")),
        [('5" disk', "1"), ("x", "2")],
    )


def test_file_with_stray_quotes_is_read_in_parallel(spark, tmp_path):
    block = '5" disk,"two\n\nlines"\n"a\n""b",3" and 4"\n"x\ny","z\n"\n' * 60
    (tmp_path / "t.csv").write_text(f'\na,b\n{block}1,"cut off\n' + 'plain,""\n' * 200)
    rows = [('5" disk', "two\n\nlines"), ('a\n"b', '3" and 4"'), ("x\ny", "z\n")] * 60
    conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf):
        df = read_source(spark, str(tmp_path / "t.csv"), strict_quotes=False)
        assert_same_rows(df, [*rows, ("1", '"cut off'), *[("plain", None)] * 200])
        assert len(df.inputFiles()) > 5


def test_land_files_is_byte_exact_and_idempotent_after_interrupted_run(spark, tmp_path):
    bodies = {1: '\ufeffa,"b\r\n\r"\n\nshort', 2: "", 3: "é\r\n", 4: "é\r\n"}
    rows = [
        (file_id, "Users.csv", datetime(2024, 1, 1), body)
        for file_id, body in bodies.items()
    ]
    rows += [
        (5, "Users.csv.tmp", datetime(2024, 1, 1), "cut"),
        (6, "users.csv", datetime(2024, 1, 1), "other"),
    ]
    root = tmp_path / "a lake"
    (root / "raw/files/1").mkdir(parents=True)
    (root / "_incoming/stopped").mkdir(parents=True)
    (root / "_incoming/stopped/part-0").write_text("left by a stopped run")

    manifest_df = land_files(make_df(spark, rows, SCHEMAS["landed_files"]), str(root))
    delivered = {file_id: body.encode() for file_id, body in bodies.items()}
    expected = [
        (file_id, "Users.csv", len(body), hashlib.sha256(body).hexdigest())
        for file_id, body in delivered.items()
    ]
    assert_same_rows(manifest_df, expected)
    source = write_rows(tmp_path / "deliveries.parquet", rows, SCHEMAS["landed_files"])
    assert cli.main(["land-files", "--input", source, "--root", str(root)]) == 0
    files = [
        path
        for path in (root / "raw").rglob("*")
        if path.is_file() and path.suffix != ".crc"
    ]
    stored = {str(path.relative_to(root)): path.read_bytes() for path in files}
    assert stored == {
        f"raw/files/{file_id}/Users.csv": body for file_id, body in delivered.items()
    }


def deliveries(spark, files):
    return make_df(
        spark,
        [(file_id, "Users.csv", body) for file_id, body in files],
        "file_id long, file_name string, body binary",
    )


def test_driver_makes_no_per_file_py4j_calls_on_mounted_root(
    spark, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    files = [(i, bytes([i % 256]) * (i % 3)) for i in range(2000)]
    deliveries_df = deliveries(spark, files)
    with monkeypatch.context() as patch:
        # Py4J commands starting with "m" only release objects, including those from earlier tests.
        patch.setattr(
            client,
            "send_command",
            lambda command, **kwargs: calls.append(command[0])
            or original_send(command, **kwargs),
        )
        manifest_df = land_files(deliveries_df, tmp_path.as_uri())
    assert len(calls) - calls.count("m") < len(files)
    assert_same_rows(
        manifest_df,
        [
            (file_id, "Users.csv", len(body), hashlib.sha256(body).hexdigest())
            for file_id, body in files
        ],
    )
    assert all(
        (tmp_path / f"raw/files/{file_id}/Users.csv").read_bytes() == body
        for file_id, body in files
    )


def test_rerun_completes_landing_after_partial_failure(spark, tmp_path):
    files = [(i, b"a,b\n" * i) for i in range(40)]
    root = tmp_path / "lake"
    land_files(deliveries(spark, files[:10]), str(root))
    (root / "raw/files/17").write_text("a file where a folder belongs")
    with pytest.raises(PythonException):
        land_files(deliveries(spark, files), str(root))
    (root / "raw/files/17").unlink()
    landed_inodes = {
        path: path.stat().st_ino for path in root.glob("raw/files/*/Users.csv")
    }
    assert (
        10 <= len(landed_inodes) < 40
        and land_files(deliveries(spark, files), str(root)).count() == 40
    )
    stored = {
        path: path.read_bytes() for path in (root / "raw").rglob("*") if path.is_file()
    }
    assert stored == {
        root / f"raw/files/{file_id}/Users.csv": body for file_id, body in files
    }
    assert landed_inodes == {path: path.stat().st_ino for path in landed_inodes}


@pytest.mark.parametrize(
    ("stored", "delivered"), [(b"bode", b"body"), (b"", b"body"), (b"other", b"")]
)
def test_content_mismatch_on_mounted_root_fails_without_overwriting(
    spark, tmp_path, stored, delivered
):
    (tmp_path / "raw/files/1").mkdir(parents=True)
    (tmp_path / "raw/files/1/Users.csv").write_bytes(stored)
    with pytest.raises(ValueError, match="files/1/Users.csv differs"):
        land_files(deliveries(spark, [(1, delivered)]), str(tmp_path))
    assert (tmp_path / "raw/files/1/Users.csv").read_bytes() == stored
    assert not any((tmp_path / "_incoming").iterdir())


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_duplicate_or_null_file_ids_fail_before_any_write(spark, tmp_path, ids):
    with pytest.raises(ValueError, match="file_id of its own"):
        land_files(
            deliveries(spark, [(file_id, b"body") for file_id in ids]), str(tmp_path)
        )
    assert not any(tmp_path.iterdir())
