"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, and Spark plans later joins by its true size.
Each one gets a new sub-folder, which stays unless it was made within ``released_scratch``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowmend.sources.files import store_parquet
from rowmend.sources.storage import delete_folder, join_uri

# The scratch URIs allocated within each active ``released_scratch`` block.
_scratch_uri_stack: list[list[str]] = []


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowmend-"))
    return sc.getCheckpointDir()


def new_scratch_uri(spark: SparkSession, label: str) -> str:
    """Return a unique URI under the scratch root."""
    uri = join_uri(get_scratch_root(spark), "rowmend", f"{label}-{uuid.uuid4().hex}")
    for scope_uris in _scratch_uri_stack[-1:]:
        scope_uris.append(uri)
    return uri


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that any thread created within the block.

    DataFrames backed by those tables become unreadable, so write any results before the block exits.
    """
    _scratch_uri_stack.append([])
    try:
        yield
    finally:
        for uri in _scratch_uri_stack.pop():
            delete_folder(spark, uri)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    return store_parquet(df, new_scratch_uri(df.sparkSession, label))


class IterationStateTable:
    """The state of an iterative job. Writes alternate between two directories to bound storage use."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._root = new_scratch_uri(spark, label)
        self._turn = 0

    def advance(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Write the next state and return it with its row count. Only the last two states remain readable."""
        self._turn = 1 - self._turn
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        return (
            store_parquet(observed_df, join_uri(self._root, str(self._turn))),
            observation.get["n_rows"],
        )
