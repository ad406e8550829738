"""Test copying and landing on a Hadoop-only storage root, using a ViewFS mount table in the session config."""

import hashlib
import os
import shutil
import uuid
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pytest

from rowmend import cli
from rowmend.jobs import transfer
from rowmend.jobs.landing import land_tables, read_raw_table, read_source
from rowmend.jobs.raw_files import land_files
from rowmend.jobs.refresh import refresh_dataset
from rowmend.jobs.users import export_clean_users
from rowmend.queries import files, get_query_sql
from rowmend.sources.files import is_parquet, write_parquet
from rowmend.sources.storage import FileStore, storage_access
from rowmend.sources.tables import SCHEMAS, USERS
from tests.support import (
    assert_same_rows,
    make_df,
    to_tuples,
    shared_folder_at,
    write_rows,
)

USER_ROWS = [(1, " a\r\nb ", 3.5), (2, None, None), (2, None, None)]
USERS_CSV = b'User-ID,Location,Age\r\n1," a\r\nb ",3.5\r\n2,,\r\n2,,\r\n'
FILE_CONTENTS = {
    1: '\ufeffa,"b\r\n\r"\n\nshort',
    2: "",
    3: "é\r\n",
    4: "é\r\n",
    5: "ends in é",
    -6: "\n",
    7: "a\x00",
}


class Mount(NamedTuple):
    uri: str
    folder: Path
    options: dict[str, str]


@pytest.fixture
def mount(tmp_path):
    name = f"m{uuid.uuid4().hex}"
    folder = tmp_path / "mounted"
    folder.mkdir()
    return Mount(
        f"viewfs://{name}/lake",
        folder,
        {f"fs.viewfs.mounttable.{name}.link./lake": folder.as_uri()},
    )


@pytest.fixture
def remote(spark, mount):
    with storage_access(spark, mount.uri, extra=mount.options):
        yield mount


def make_delivery_rows(contents_by_id):
    return [
        (file_id, "Users.csv", datetime(2024, 1, 1), content)
        for file_id, content in contents_by_id.items()
    ]


def deliveries(spark, contents_by_id):
    return make_df(spark, make_delivery_rows(contents_by_id), SCHEMAS["landed_files"])


def assert_folder_contents(folder, contents_by_id):
    """Assert that the folder holds exactly the expected files and contents, ignoring Hadoop checksum files."""
    paths = [
        path for path in folder.rglob("*") if path.is_file() and path.suffix != ".crc"
    ]
    actual = {str(path.relative_to(folder)): path.read_bytes() for path in paths}
    assert actual == {
        f"raw/files/{file_id}/Users.csv": content.encode()
        for file_id, content in contents_by_id.items()
    }


def test_copy_table_round_trips_through_remote_root(spark, remote, tmp_path):
    source = write_rows(tmp_path / "readers.parquet", USER_ROWS, USERS.schema)
    remote_copy = transfer.copy_table(spark, source, f"{remote.uri}/readers.parquet")
    local_copy = transfer.copy_table(
        spark, f"{remote.uri}/readers.parquet", (tmp_path / "back").as_uri()
    )
    assert all(uri.startswith("viewfs://") for uri in remote_copy.table.inputFiles())
    assert remote_copy.report == local_copy.report and local_copy.report["n_rows"] == 3
    assert_same_rows(local_copy.table, USER_ROWS)


def test_copy_table_preserves_partition_layout_and_merges_schemas(
    spark, remote, tmp_path
):
    source = tmp_path / "by month"
    schema = "id long, year string, month string"
    old_rows = [
        (1, "2024", "01"),
        (1, "2024", "01"),
        (2, "2024", None),
        (3, "a/b c", "007"),
    ]
    make_df(spark, old_rows, schema).write.parquet(
        str(source), partitionBy=["year", "month"]
    )
    new_df = make_df(spark, [(4, "2025", "02", 1.5)], f"{schema}, tip double")
    new_df.write.parquet(str(source), "append", ["year", "month"])
    copy = transfer.copy_table(spark, str(source), f"{remote.uri}/copy")

    def get_partition_dirs(root):
        return {path.parent.relative_to(root) for path in root.rglob("*.parquet")}

    assert (
        get_partition_dirs(remote.folder / "copy") == get_partition_dirs(source)
        and len(get_partition_dirs(source)) == 4
    )
    assert (copy.report["partition_by"], copy.report["n_rows"]) == (
        ["year", "month"],
        5,
    )
    assert_same_rows(
        copy.table.select(new_df.columns),
        [*[(*row, None) for row in old_rows], (4, "2025", "02", 1.5)],
    )


def test_copy_table_preserves_nested_values_and_detects_reordered_nulls(
    spark, remote, tmp_path, monkeypatch
):
    nested_exprs = (
        "map('a', array(id, null)) AS tags",
        "array(id, null) AS pair",
        "parse_json('[1, null]') AS extra",
    )
    spark.range(3).selectExpr(*nested_exprs).write.parquet(
        source := str(tmp_path / "nested")
    )
    copied_df = transfer.copy_table(spark, source, f"{remote.uri}/copy").table
    assert sorted(row.tags["a"][0] for row in copied_df.collect()) == [0, 1, 2]

    def write_with_reversed_array(df, uri, **_):
        write_parquet(df.selectExpr("tags", "reverse(pair) AS pair", "extra"), uri)

    monkeypatch.setattr(transfer, "write_parquet", write_with_reversed_array)
    with pytest.raises(ValueError, match="differs from"):
        transfer.copy_table(spark, source, f"{remote.uri}/copy")


def test_source_format_is_detected_from_file_contents(spark, remote):
    write_parquet(make_df(spark, USER_ROWS, USERS.schema), f"{remote.uri}/a table")
    text_files = {
        "readers": USERS_CSV,
        "look-alike": b"PAR1,PAR2\n1,2\n",
        "short": b"a\n",
        "void": b"",
    }
    for name, content in text_files.items():
        (remote.folder / name).mkdir()
        (remote.folder / name / "part").write_bytes(content)
        assert not is_parquet(spark, f"{remote.uri}/{name}")
    assert is_parquet(spark, f"{remote.uri}/a t*")
    assert_same_rows(read_source(spark, f"{remote.uri}/a table"), USER_ROWS)
    assert read_source(spark, f"{remote.uri}/readers").columns == list(USERS.columns)


def test_copy_table_fails_on_read_back_mismatch(spark, tmp_path, monkeypatch):
    source = write_rows(tmp_path / "readers.parquet", USER_ROWS, USERS.schema)
    monkeypatch.setattr(
        transfer,
        "write_parquet",
        lambda df, uri, **_: write_parquet(df.fillna(""), uri),
    )
    with pytest.raises(ValueError, match="differs"):
        transfer.copy_table(spark, source, str(tmp_path / "copy"))


def test_refresh_lands_and_cleans_tables_on_remote_root(spark, remote):
    (remote.folder / "Users.csv").write_bytes(USERS_CSV)
    land_tables(
        spark,
        {"users": make_df(spark, [(9, "replaced", None)], USERS.schema)},
        remote.uri,
    )
    summary = refresh_dataset(
        spark, {"users": f"{remote.uri}/Users.csv"}, remote.uri, ["users"]
    )
    assert_same_rows(summary, [("raw", "users", 3, 3), ("transformed", "users", 6, 3)])
    assert_same_rows(read_raw_table(spark, "users", remote.uri), USER_ROWS)


@pytest.mark.parametrize("files_per_batch", [3, 1000])
def test_land_files_preserves_bytes_on_remote_root(spark, remote, files_per_batch):
    manifest = land_files(
        deliveries(spark, FILE_CONTENTS), remote.uri, files_per_batch=files_per_batch
    )
    encoded = {file_id: content.encode() for file_id, content in FILE_CONTENTS.items()}
    expected = [
        (i, "Users.csv", len(content), hashlib.sha256(content).hexdigest())
        for i, content in encoded.items()
    ]
    assert_same_rows(manifest, expected)
    assert_folder_contents(remote.folder, FILE_CONTENTS)


def test_land_files_read_back_uses_fewer_tasks_than_files(spark, remote):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert (
            land_files(
                deliveries(spark, dict.fromkeys(range(200), "a\n")), remote.uri
            ).count()
            == 200
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) < 200


def test_rerun_after_interruption_lands_only_missing_files(spark, remote, monkeypatch):
    original_move = FileStore.move

    def move_with_interruption(store, source, target):
        if "/files/3/" in target:
            raise InterruptedError
        original_move(store, source, target)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FileStore, "move", move_with_interruption)
        land_files(deliveries(spark, FILE_CONTENTS), remote.uri)
    landed_inodes = {
        path: path.stat().st_ino for path in remote.folder.rglob("Users.csv")
    }
    assert 0 < len(landed_inodes) < len(FILE_CONTENTS)
    assert len(
        to_tuples(land_files(deliveries(spark, FILE_CONTENTS), remote.uri))
    ) == len(FILE_CONTENTS)
    assert_folder_contents(remote.folder, FILE_CONTENTS)
    assert landed_inodes == {path: path.stat().st_ino for path in landed_inodes}


@pytest.mark.parametrize(
    ("stored", "delivered"), [("other", "body"), ("", "body"), ("other", "")]
)
def test_land_files_fails_without_overwriting_conflicting_file(
    spark, remote, stored, delivered
):
    (remote.folder / "raw/files/1").mkdir(parents=True)
    (remote.folder / "raw/files/1/Users.csv").write_text(stored)
    with pytest.raises(ValueError, match="files/1/Users.csv differs"):
        land_files(deliveries(spark, {1: delivered}), remote.uri)
    assert_folder_contents(remote.folder, {1: stored})


def test_cli_storage_options_propagate_to_writers(spark, mount, tmp_path):
    source = write_rows(
        tmp_path / "deliveries.parquet",
        make_delivery_rows(FILE_CONTENTS),
        SCHEMAS["landed_files"],
    )
    options = [
        f"--storage-option={name}={value}" for name, value in mount.options.items()
    ]
    assert (
        cli.main(["land-files", "--input", source, "--root", mount.uri, *options]) == 0
    )
    assert_folder_contents(mount.folder, FILE_CONTENTS)
    assert (
        cli.main(["copy", "--input", source, "--output", f"{mount.uri}/copy", *options])
        == 0
    )
    assert (mount.folder / "copy/_SUCCESS").exists()


def test_local_files_are_uploaded_idempotently_and_cleaned_on_remote_root(
    spark, remote, tmp_path
):
    (tmp_path / "download/unzipped").mkdir(parents=True)
    (tmp_path / "download/unzipped/Users.csv").write_bytes(USERS_CSV)
    (tmp_path / "download/archive.zip").write_bytes(b"not a table")
    for _ in range(2):
        assert (
            cli.main(
                [
                    "land-files",
                    "--from-files",
                    f"--input={tmp_path}/download",
                    f"--root={remote.uri}",
                ]
            )
            == 0
        )
    assert [path.read_bytes() for path in remote.folder.glob("raw/files/*/[!.]*")] == [
        USERS_CSV
    ]
    users = export_clean_users(
        spark, f"{remote.uri}/raw/files/*/Users.csv", f"{remote.uri}/clean"
    ).table
    assert_same_rows(users.select(USERS.columns), [(1, " a\r\nb ", 3), *USER_ROWS[1:]])


@pytest.mark.parametrize(
    "query", [files.copy_users_by_uri, files.raw_landing, files.raw_file_landing]
)
def test_queries_match_reference_sql_with_remote_inputs_and_outputs(
    spark, remote, odd_dir, odd_sql, query
):
    shutil.copytree(odd_dir, remote.folder / "tables")
    with shared_folder_at(spark, f"{remote.uri}/shared"):
        assert_same_rows(
            query(spark, f"{remote.uri}/tables"), odd_sql(get_query_sql(query))
        )
    assert any((remote.folder / "shared").iterdir())


def test_keyfile_is_scoped_to_context_manager_and_leaves_environment_unchanged(spark):
    conf_key = "google.cloud.auth.service.account.json.keyfile"
    original_env = dict(os.environ)
    # The bucket and key file are placeholders.
    with storage_access(spark, "gs://bucket/lake", "/keys/made-up.json"):
        assert (
            spark._jsparkSession.sessionState().newHadoopConf().get(conf_key)
            == "/keys/made-up.json"
        )
    assert spark.conf.get(conf_key, None) is None and dict(os.environ) == original_env
