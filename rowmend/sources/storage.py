"""URI and file system utilities for local and remote storage."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from rowmend.session import fallback_settings

# Hadoop settings for the Google Cloud Storage connector: implementation classes and key file authentication.
_GCS_FILE_SYSTEMS = {
    "fs.gs.impl": "com.google.cloud.hadoop.fs.gcs.GoogleHadoopFileSystem",
    "fs.AbstractFileSystem.gs.impl": "com.google.cloud.hadoop.fs.gcs.GoogleHadoopFS",
}
_GCS_KEYFILE_AUTH = {
    "google.cloud.auth.service.account.enable": "true",
    "fs.gs.auth.type": "SERVICE_ACCOUNT_JSON_KEYFILE",
}
_GCS_KEYFILE = "google.cloud.auth.service.account.json.keyfile"


def storage_options(
    uri: str, keyfile: str | None = None, extra: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the session settings needed to access ``uri``. Local paths need none.

    For ``gs://``, configure the connector and, given a ``keyfile`` that every node can read, service account
    authentication. ``extra`` adds Hadoop settings for any scheme, such as transport options.
    """
    options: dict[str, str] = {}
    if urlparse(uri).scheme == "gs":
        options |= _GCS_FILE_SYSTEMS
        if keyfile:
            options |= {**_GCS_KEYFILE_AUTH, _GCS_KEYFILE: keyfile}
    options |= extra or {}
    return {f"spark.hadoop.{name}": value for name, value in options.items()}


def storage_access(
    spark: SparkSession,
    uri: str,
    keyfile: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> AbstractContextManager[None]:
    """Apply ``storage_options`` to a running session and its tasks for the duration of the block."""
    options = storage_options(uri, keyfile, extra)
    return fallback_settings(
        spark,
        {name.removeprefix("spark.hadoop."): value for name, value in options.items()},
    )


def join_uri(root: str, *segments: str) -> str:
    """Append path segments to the ``root`` URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def _get_filesystem_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class FileStore:
    """Thread-safe wrapper around a URI's Hadoop file system, for reuse across many small operations."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._file_system, _ = _get_filesystem_and_path(spark, uri)
        self._path = spark._jvm.org.apache.hadoop.fs.Path

    def exists(self, uri: str) -> bool:
        return self._file_system.exists(self._path(str(uri)))

    def list_names(self, uri: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(str(uri)))
        )

    def read_bytes(self, uri: str, offset: int, n_bytes: int) -> bytes:
        """Read a small byte range from a file, such as its magic bytes."""
        stream = self._file_system.open(self._path(str(uri)))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def create_empty(self, uri: str) -> None:
        self._file_system.create(self._path(uri), False).close()

    def move(self, source_uri: str, target_uri: str) -> None:
        """Move a file written by this run. The target must not already exist."""
        target = self._path(target_uri)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._path(source_uri), target):
            raise OSError(f"cannot move {source_uri} to {target_uri}")


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    return file_system.makeQualified(path).toString()


def get_local_path(spark: SparkSession, uri: str) -> str | None:
    """Return the local path if Spark resolves ``uri`` to the ``file:`` scheme, otherwise ``None``."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    resolved = file_system.makeQualified(path).toUri()
    return resolved.getPath() if resolved.getScheme() == "file" else None


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    return FileStore(spark, uri).exists(uri)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` is a single file rather than a directory or glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    return file_system.isFile(path)


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    store = FileStore(spark, uri)
    return store.list_names(uri) if store.exists(uri) else []


def get_folder_size(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the file count and total bytes under a directory, or zeros if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    if not file_system.exists(path):
        return 0, 0
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def delete_folder(spark: SparkSession, uri: str) -> None:
    """Recursively delete a directory created by this run."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    file_system.delete(path, True)


def require_disjoint_paths(
    spark: SparkSession, input_uri: str, *output_uris: str
) -> None:
    """Raise ``ValueError`` if an output path overlaps the input or another output."""
    paths = [
        qualify_uri(spark, uri).rstrip("/") + "/" for uri in (input_uri, *output_uris)
    ]
    for i, path in enumerate(paths):
        for other in paths[:i]:
            if path.startswith(other) or other.startswith(path):
                raise ValueError(
                    f"{other} and {path} overlap; give each table a folder of its own"
                )
