"""Land delivered files in the raw zone byte for byte, on any file system that Spark can write to.

Each file is written to a temporary path unique to its task attempt, renamed, and read back to compute its size and
checksum. If the root is mounted on every node, all three steps run in executor tasks, so the driver does no
per-file work.

Other roots are accessible only through Spark's own writer and reader, which apply the session's storage settings.
The text writer appends a line separator to every row, so each file is written as a single row without its last
byte, using that byte as the separator. This takes one job per distinct last byte. As in any Spark commit, the
driver only renames completed files.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowmend.session import fallback_settings, get_shuffle_partitions
from rowmend.sources.files import read_parquet, write_parquet
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.storage import (
    FileStore,
    delete_folder,
    join_uri,
    get_local_path,
    storage_access,
)
from rowmend.sources.tables import DATASETS
from rowmend.steps import run_steps

_FILE_KEY = ["file_id", "file_name"]
_MANIFEST_SCHEMA = "file_id bigint, file_name string, n_bytes bigint, sha256 string, delivered_sha256 string"
_EMPTY_FILE_MARKER = -1
_MAX_CONCURRENT_CALLS = 32
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_deliveries(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively read the non-empty files at ``uri`` (up to 2 GB each) as rows of file_id, file_name and body.

    The ID is a hash of the path and content, so a rerun skips files already landed and treats changed files as new.
    """
    files = spark.read.format("binaryFile").load(str(uri), recursiveFileLookup=True)
    return files.select(
        F.shiftrightunsigned(F.xxhash64("path", "content"), 1).alias("file_id"),
        F.split_part("path", F.lit("/"), F.lit(-1)).alias("file_name"),
        F.col("content").alias("body"),
    )


def land_files(
    deliveries_df: DataFrame,
    root_uri: str,
    keyfile: str | None = None,
    files_per_batch: int = 50_000,
) -> DataFrame:
    """Write each delivery (file_id, file_name, body) to ``<root>/raw/files/<file_id>/<file_name>``.

    Only the three known file names are landed, which excludes incomplete uploads. Returns a manifest of
    file_id, file_name, n_bytes and sha256 computed from the stored files, and raises ``ValueError`` on a
    checksum mismatch. A file is renamed to its final path only once complete and is never overwritten, so a
    rerun writes only the missing files. A killed run may leave a staging directory in ``<root>/_incoming``,
    which is never read.

    ``keyfile`` is the service account key for a ``gs://`` root and must be readable on every node. Unless the
    root is a mounted directory, the driver holds about ``files_per_batch`` file names in memory at a time.
    """
    spark = deliveries_df.sparkSession
    body = F.coalesce(F.col("body").cast("binary"), F.lit(b""))
    known_df = deliveries_df.filter(
        F.col("file_name").isin([dataset.file_name for dataset in DATASETS.values()])
    )
    files = known_df.select(
        F.col("file_id").cast("long"),
        "file_name",
        F.sha2(body, 256).alias("delivered_sha256"),
        body.alias("body"),
    )
    n_files, n_distinct_ids = files.agg(
        F.count("*"), F.count_distinct("file_id")
    ).first()
    if n_distinct_ids < n_files:
        raise ValueError("every delivery needs a file_id of its own")
    manifest_uri = new_scratch_uri(spark, "landed-files")
    with storage_access(spark, root_uri, keyfile):
        if folder := get_local_path(spark, root_uri):
            _land_on_executors(files, folder, manifest_uri)
        else:
            _land_in_batches(
                files, root_uri, manifest_uri, -(-n_files // files_per_batch) or 1
            )
    manifest_df = read_parquet(spark, manifest_uri, _MANIFEST_SCHEMA)
    if mismatch := manifest_df.filter(
        F.col("sha256") != F.col("delivered_sha256")
    ).first():
        raise ValueError(
            f"{_get_raw_file_uri(root_uri, mismatch)} differs from its delivery"
        )
    return manifest_df.drop("delivered_sha256")


def _get_raw_file_uri(root_uri: str, file: Row) -> str:
    return join_uri(root_uri, "raw", "files", str(file.file_id), file.file_name)


def _land_on_executors(files: DataFrame, folder: str, manifest_uri: str) -> None:
    spark = files.sparkSession
    incoming = join_uri(folder, "_incoming", uuid.uuid4().hex)
    # Use a fixed partition count, because the cost scales with the number of files rather than their size.
    partitioned_df = files.repartition(get_shuffle_partitions(spark), "file_id")
    # Create the staging directory on the driver, so a node without the mount fails instead of writing to local disk.
    Path(incoming).mkdir(parents=True)
    try:
        with fallback_settings(spark, _SMALL_BATCH_CONF):
            write_parquet(
                partitioned_df.mapInArrow(
                    partial(_land_partition, folder, incoming), _MANIFEST_SCHEMA
                ),
                manifest_uri,
            )
    finally:
        delete_folder(spark, f"file://{incoming}")


def _land_partition(
    folder: str, incoming: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the partition's missing files and yield the size and checksum of every file in it."""
    temp_path = Path(incoming, uuid.uuid4().hex, "draft")
    temp_path.parent.mkdir()
    for batch in batches:
        sizes, checksums = [], []
        for file, body in zip(batch.select(_FILE_KEY).to_pylist(), batch["body"]):
            if not (
                target_path := Path(_get_raw_file_uri(folder, Row(**file)))
            ).exists():
                temp_path.write_bytes(body.as_buffer())
                target_path.parent.mkdir(parents=True, exist_ok=True)
                temp_path.rename(target_path)
            with target_path.open("rb") as stream:
                checksums.append(hashlib.file_digest(stream, "sha256").hexdigest())
                sizes.append(stream.tell())
        stats_columns = {
            "n_bytes": pa.array(sizes, pa.int64()),
            "sha256": pa.array(checksums, pa.string()),
        }
        key_columns = {name: batch[name] for name in _FILE_KEY}
        yield pa.record_batch(
            {
                **key_columns,
                **stats_columns,
                "delivered_sha256": batch["delivered_sha256"],
            }
        )


def _land_in_batches(
    deliveries_df: DataFrame, root_uri: str, manifest_uri: str, n_batches: int
) -> None:
    spark = deliveries_df.sparkSession
    files = _partition_by_last_byte(deliveries_df, n_batches)
    # Cap the task count. By default, Spark launches one listing task per file and one read task per few files.
    task_limit_keys = (
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        "spark.sql.files.maxPartitionNum",
    )
    with fallback_settings(
        spark, dict.fromkeys(task_limit_keys, str(get_shuffle_partitions(spark)))
    ):
        for batch_id in range(n_batches):
            _land_batch(files.filter(F.col("batch") == batch_id), root_uri).write.mode(
                "append"
            ).parquet(manifest_uri)


def _partition_by_last_byte(deliveries_df: DataFrame, n_batches: int) -> DataFrame:
    """Stage the deliveries partitioned by batch and last byte, so each job reads only its own partition."""
    body = F.col("body")
    last_byte = F.coalesce(
        F.conv(F.hex(F.substring(body, -1, 1)), 16, 10).cast("int"),
        F.lit(_EMPTY_FILE_MARKER),
    )
    files = deliveries_df.select(
        *_FILE_KEY,
        "delivered_sha256",
        F.substring(body, 1, F.length(body) - 1).alias("head"),
        F.pmod(F.hash("file_id"), F.lit(n_batches)).alias("batch"),
        last_byte.alias("last_byte"),
    )
    uri = new_scratch_uri(deliveries_df.sparkSession, "deliveries")
    write_parquet(files, uri, partition_by=["batch", "last_byte"])
    return read_parquet(deliveries_df.sparkSession, uri, files.schema)


def _land_batch(files: DataFrame, root_uri: str) -> DataFrame:
    """Write the batch's missing files and return the size and checksum of every file in it."""
    spark = files.sparkSession
    file_rows = files.select(*_FILE_KEY, "last_byte").collect()
    store = FileStore(spark, root_uri)
    incoming = join_uri(root_uri, "_incoming", uuid.uuid4().hex)
    uris, pending_df = [_get_raw_file_uri(root_uri, file) for file in file_rows], files
    missing_files = [
        file
        for file, exists in zip(file_rows, _parallel_map(store.exists, uris))
        if not exists
    ]
    if len(missing_files) < len(file_rows):
        # The broadcast is bounded: it holds at most one batch of IDs.
        missing_ids_df = F.broadcast(
            spark.createDataFrame(
                [(file.file_id,) for file in missing_files], "file_id long"
            )
        )
        pending_df = files.join(missing_ids_df, "file_id", "left_semi")
    last_bytes = sorted(
        {file.last_byte for file in missing_files} - {_EMPTY_FILE_MARKER}
    )
    try:
        run_steps(
            spark,
            {
                f"files ending in {byte}": partial(
                    _write_temp_files, pending_df, byte, incoming
                )
                for byte in last_bytes
            },
        )
        _parallel_map(partial(_commit_file, store, incoming, root_uri), missing_files)
    finally:
        delete_folder(spark, incoming)
    return _compute_file_checksums(files, uris)


def _parallel_map(func: Callable, items: Sequence) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def _write_temp_files(files: DataFrame, last_byte: int, incoming_uri: str) -> None:
    content_df = files.filter(F.col("last_byte") == last_byte).select(
        "file_id", F.col("head").cast("string")
    )
    writer = content_df.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id"
    ).write.partitionBy("file_id")
    writer.option("encoding", "ISO-8859-1").text(
        join_uri(incoming_uri, str(last_byte)), "none", chr(last_byte)
    )


def _commit_file(store: FileStore, incoming_uri: str, root_uri: str, file: Row) -> None:
    if file.last_byte == _EMPTY_FILE_MARKER:
        store.create_empty(_get_raw_file_uri(root_uri, file))
        return
    partition_uri = join_uri(
        incoming_uri, str(file.last_byte), f"file_id={file.file_id}"
    )
    [part_file] = [
        name for name in store.list_names(partition_uri) if name.startswith("part-")
    ]
    store.move(join_uri(partition_uri, part_file), _get_raw_file_uri(root_uri, file))


def _compute_file_checksums(files: DataFrame, uris: list[str]) -> DataFrame:
    """Return each stored file's size and checksum. Spark's reader fails on missing files and skips empty ones."""
    expected_df = files.select(*_FILE_KEY, "delivered_sha256")
    reader = files.sparkSession.read.format("binaryFile")
    stored_df = (
        reader.load(uris)
        if uris
        else files.select(F.lit("").alias("path"), F.col("head").alias("content"))
    )
    stats_df = stored_df.select(
        F.split_part("path", F.lit("/"), F.lit(-2)).try_cast("long").alias("file_id"),
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    empty_file_stats = {"n_bytes": 0, "sha256": hashlib.sha256().hexdigest()}
    return expected_df.join(stats_df, "file_id", "left").fillna(empty_file_stats)
