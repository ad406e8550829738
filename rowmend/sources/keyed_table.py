"""A merge-on-read Parquet table with one current row per key, supporting upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.sources.files import read_parquet
from rowmend.sources.storage import exists, get_folder_size, join_uri, list_names

_GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot plus a change log, stored in ``<root>/generation-N/{snapshot,changes}``.

    Merges are append-only, so their cost scales with batch size rather than table size. A key's
    current row is the one with the highest ``version`` values, with nulls sorting lowest. Batches
    can therefore arrive out of order, be replayed, or be retried after a partial write without
    changing the result.

    Once the change log grows large, it is compacted into the snapshot of a new generation, which
    becomes visible only when fully written. Older generations are never read again and may be
    expired. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    max_change_files: int = 5000
    min_compaction_bytes: int = 1 << 30

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot unless one already exists. ``df`` must have one row per key."""
        generation = self._generation()
        if not self._has_snapshot(generation):
            self._write_snapshot(df, generation)

    def is_started(self) -> bool:
        """Return whether a snapshot or any changes have been written."""
        generation = self._generation()
        return self._has_snapshot(generation) or self._has_changes(generation)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert a batch of rows by appending it to the change log, then compact if needed."""
        generation = self._generation()
        changes_df.select(self.schema.names).write.mode("append").parquet(
            self._folder(generation, "changes")
        )
        if self._needs_compaction(generation):
            self.compact()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        generation = self._generation()
        changes_df = (
            self._read(generation, "changes") if self._has_changes(generation) else None
        )
        if not self._has_snapshot(generation):
            return self._empty() if changes_df is None else self._newest(changes_df)
        snapshot_df = self._read(generation, "snapshot")
        if changes_df is None:
            return snapshot_df
        # Deduplicate only the changed keys. When there are few enough, Spark broadcasts them and
        # avoids shuffling the snapshot.
        changed_keys_df = changes_df.select(F.struct(*self.keys).alias("_key"))
        join_condition = F.struct(*self.keys) == changed_keys_df["_key"]
        candidates_df = snapshot_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).unionByName(changes_df)
        return snapshot_df.join(
            changed_keys_df, join_condition, "left_anti"
        ).unionByName(self._newest(candidates_df))

    def compact(self) -> None:
        """Merge the current snapshot and change log into a new generation's snapshot."""
        self._write_snapshot(self.read(), self._generation() + 1)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in self.schema.names
            if name not in (*self.keys, *self.version)
        ]
        latest_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.version, *value_columns)).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(self.schema.names)

    def _needs_compaction(self, generation: int) -> bool:
        n_files, n_bytes = get_folder_size(
            self.spark, self._folder(generation, "changes")
        )
        if n_files > self.max_change_files:
            return True
        if n_bytes <= self.min_compaction_bytes:
            return False
        return (
            4 * n_bytes
            > get_folder_size(self.spark, self._folder(generation, "snapshot"))[1]
        )

    def _generation(self) -> int:
        dir_names = [
            name
            for name in list_names(self.spark, self.root)
            if name.startswith(_GENERATION_PREFIX)
        ]
        generations = sorted(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in dir_names),
            reverse=True,
        )
        return next(
            (
                generation
                for generation in generations
                if self._has_snapshot(generation)
            ),
            0,
        )

    def _folder(self, generation: int, subdir: str) -> str:
        return join_uri(self.root, f"{_GENERATION_PREFIX}{generation}", subdir)

    def _has_snapshot(self, generation: int) -> bool:
        return exists(
            self.spark, join_uri(self._folder(generation, "snapshot"), "_SUCCESS")
        )

    def _has_changes(self, generation: int) -> bool:
        return exists(self.spark, self._folder(generation, "changes"))

    def _write_snapshot(self, df: DataFrame, generation: int) -> None:
        writer = df.select(self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(generation, "snapshot"))

    def _read(self, generation: int, subdir: str) -> DataFrame:
        return read_parquet(self.spark, self._folder(generation, subdir), self.schema)

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)
