"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Rows are hash-partitioned into shards by id, so large labels and heavily duplicated vectors do not skew any one
task. Every block of queries is searched against every shard using an R-tree built within the task, and the
per-shard results are merged by a top-k ranking that is trimmed before the shuffle. One such pass finds the
positives, and a second finds the negatives in each positive's score window. Integer scores keep the results exact.

Shards are searched in waves that grow eightfold. Each wave uses the k-th best result so far as a lower bound, so
its trees prune from the first bounding box, and a query emits about 8 * k rows per wave rather than k per shard.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import value_lengths
from rowmend.llm.rtree import NO_SCORE, SearchQueries, RTree
from rowmend.llm.staging import MAX_DOC_ID, stage
from rowmend.operators.ranking import top_per_group
from rowmend.session import get_shuffle_partitions

_TILE_KEY = ["dimensions", "block", "shard"]
_SEARCH_KEY = ["anchor_id", "positive_id"]
_WAVE_GROWTH = 8
_MAX_LONG = 2**63 - 1
_EXACT_IN_DOUBLES = 2**53


class _Tiling(NamedTuple):
    """Number of row shards and anchor blocks that the search is partitioned into."""

    n_shards: int
    n_blocks: int

    def waves(self) -> Iterator[range]:
        start = 0
        while start < self.n_shards:
            end = min(max(start, 1) * _WAVE_GROWTH, self.n_shards)
            yield range(start, end)
            start = end


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    shard_rows: int = 1 << 13,
    block_rows: int = 1 << 13,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from (vec_id, embedding, label) rows.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Each component is quantised to floor(``scale`` * x), and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, then ascending id. For each row matching ``is_anchor``, the positives are
    the top ``n_positives`` other rows with the same label. Each positive gets the top ``n_negatives`` rows with a
    different label whose score is within ``window_percent`` of its own, inclusive: lower-scoring rows add little
    training signal, and higher-scoring ones are often mislabelled. Fewer rows may qualify, and a positive with a
    score below zero gets no negatives.

    A row is skipped if its id, label or vector is null, or if a component is null, non-finite or overflows a long.
    Scores that overflow a long are skipped too. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the smallest (label, vector), so duplicates have no effect. Other columns are ignored,
    and empty input returns no rows. ``shard_rows`` and ``block_rows`` control task size and never affect the result.
    """
    if not 0 <= window_percent[0] <= window_percent[1] <= 100:
        raise ValueError("the window must lie between 0 and 100 percent")
    rows = stage(_prepare_vectors(vectors, is_anchor, scale), "integer-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    tiling = _Tiling(-(-n_rows // shard_rows) or 1, -(-n_anchors // block_rows) or 1)
    anchors = rows.filter("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), "label", "vector"
    )
    rows = rows.drop("is_anchor")

    unbounded_window = {
        "positive_id": F.col("anchor_id"),
        "lowest": F.lit(-_MAX_LONG),
        "highest": F.lit(_MAX_LONG),
    }
    nearest = _search_top_k(
        anchors,
        anchors.select("anchor_id").withColumns(unbounded_window),
        rows,
        n_positives,
        True,
        tiling,
    )
    positives = nearest.select("anchor_id", "vec_id", "score").toDF(
        *_SEARCH_KEY, "positive_score"
    )
    one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
    min_score = F.ceil(one_percent * window_percent[0])
    max_score = F.floor(one_percent * window_percent[1])
    windows = positives.withColumns(
        {"lowest": min_score.cast("long"), "highest": max_score.cast("long")}
    )

    negatives = _search_top_k(
        anchors,
        windows.filter(F.col("lowest") <= F.col("highest")),
        rows,
        n_negatives,
        False,
        tiling,
    )
    return negatives.join(positives, _SEARCH_KEY).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows, quantise the vectors and return one (vec_id, label, vector, is_anchor) row per id."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        scaled.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    fits_in_long = F.forall("vector", lambda x: F.abs(x) < float(_MAX_LONG))
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits_in_long
    )
    min_record = F.min(
        F.struct("label", F.transform("vector", lambda x: F.floor(x)).alias("vector"))
    ).alias("least")
    deduplicated = valid_rows.groupBy("vec_id").agg(
        min_record, F.bool_or("is_anchor").alias("is_anchor")
    )
    return deduplicated.select("vec_id", "least.*", "is_anchor")


def _search_top_k(
    anchors: DataFrame,
    windows: DataFrame,
    rows: DataFrame,
    k: int,
    same_label: bool,
    tiling: _Tiling,
) -> DataFrame:
    """Return the top ``k`` rows in each score window as (anchor_id, positive_id, vec_id, score, rank)."""
    top_k = None
    narrowed_windows = windows.withColumn("last_id", F.lit(MAX_DOC_ID))
    for wave in tiling.waves():
        # Collect each anchor's windows (at most one per positive) into one row to avoid shuffling a vector per window.
        anchor_windows = F.collect_list(
            F.struct("positive_id", "lowest", "highest", "last_id")
        ).alias("windows")
        searches = anchors.join(
            narrowed_windows.groupBy("anchor_id").agg(anchor_windows), "anchor_id"
        )
        candidates = _search_wave(searches, rows, k, same_label, wave, tiling)
        candidates = (
            candidates if top_k is None else candidates.union(top_k.drop("rank"))
        )
        top_k = stage(
            top_per_group(candidates, _SEARCH_KEY, [F.desc("score"), "vec_id"], k),
            "best-rows",
        )
        narrowed_windows = windows.join(
            top_k.filter(F.col("rank") == k), _SEARCH_KEY, "left"
        ).withColumns(
            {
                "lowest": F.coalesce("score", "lowest"),
                "last_id": F.coalesce("vec_id", F.lit(MAX_DOC_ID)),
            }
        )
    return top_k


def _search_wave(
    searches: DataFrame,
    rows: DataFrame,
    k: int,
    same_label: bool,
    shards: range,
    tiling: _Tiling,
) -> DataFrame:
    """Return the top ``k`` rows per window from each shard. Ties at a window's lower bound need an id <= last_id."""
    dimensions = F.size("vector").alias("dimensions")
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    searches = searches.toDF(*searches.columns)
    searches = searches.select(
        "*", dimensions, _hash_bucket("anchor_id", tiling.n_blocks).alias("block")
    )
    rows = rows.select(
        "*", dimensions, _hash_bucket("vec_id", tiling.n_shards).alias("shard")
    )
    rows = rows.filter(F.col("shard").between(shards[0], shards[-1]))
    sides = searches.withColumn("shard", _explode_range(shards)), rows.withColumn(
        "block", _explode_range(range(tiling.n_blocks))
    )
    # Fix the partition count: adaptive query execution would size partitions by bytes rather than search cost.
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    left, right = (
        side.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY) for side in sides
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, same_label)

    return left.cogroup(right).applyInArrow(
        search_tile, "anchor_id long, positive_id long, vec_id long, score long"
    )


def _hash_bucket(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    columns = [np.zeros(0, np.int64)] * 4
    if len(block) and len(shard):
        windows = block["windows"].combine_chunks()
        anchor_idx = np.repeat(np.arange(len(block)), value_lengths(windows))
        positive_ids, min_scores, max_scores, last_ids = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        anchor_vectors, shard_vectors = _to_exact_matrices(
            block["vector"], shard["vector"]
        )
        distinct_labels = pc.unique(shard["label"])
        anchor_labels, shard_labels = (
            pc.index_in(table["label"], distinct_labels).fill_null(-1).to_numpy()
            for table in (block, shard)
        )
        queries = SearchQueries(
            anchor_vectors[anchor_idx],
            block["anchor_id"].to_numpy()[anchor_idx],
            anchor_labels[anchor_idx],
            min_scores,
            max_scores,
        )
        scores, ids = RTree(
            shard_vectors, shard["vec_id"].to_numpy(), shard_labels, same_label
        ).search(queries, k)
        passes_cutoff = (scores > min_scores[:, None]) | (ids <= last_ids[:, None])
        query_idx, result_idx = np.nonzero(passes_cutoff & (scores != NO_SCORE))
        columns = [
            queries.ids[query_idx],
            positive_ids[query_idx],
            ids[query_idx, result_idx],
            scores[query_idx, result_idx],
        ]
    return pa.table(columns, [*_SEARCH_KEY, "vec_id", "score"])


def _to_exact_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer vectors to matrices of doubles if all inner products stay exact, or of Python ints otherwise."""
    matrices = [
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(column), len(column[0]))
        for column in vector_columns
    ]
    left_max_abs, right_max_abs = (
        int(np.abs(matrix).max(initial=0)) for matrix in matrices
    )
    exact_dtype = (
        float
        if left_max_abs * right_max_abs * matrices[0].shape[1] < _EXACT_IN_DOUBLES
        else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
