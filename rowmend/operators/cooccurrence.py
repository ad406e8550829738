"""Exact item-item Jaccard similarity over shared owners, computed as a tiled sparse matrix product.

Items are hash-partitioned into blocks, and each pair of blocks forms a tile. The tile count roughly matches the
task count, regardless of the number of items. Each (owner, item) link is replicated to one tile per block in which
its owner has an item. An owner with many items therefore costs O(items * blocks) rather than O(items^2), and is
never collected in a single task. Each tile counts its pairs sparsely, in small chunks of items, and emits matching
pairs immediately. Worker memory is thus linear in the bounded size of one tile, regardless of the number of pairs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.profiling import value_counts
from rowmend.operators.ranking import top_per_group
from rowmend.session import get_shuffle_partitions
from rowmend.sources.scratch import materialize

_TILE = ["low", "high"]
_PAIRS_AT_ONCE = 1 << 16


class _PairFilter(NamedTuple):
    """Criteria for keeping a pair: it must meet both thresholds and rank in its item's top ``k``."""

    min_shared: int
    min_similarity: float = 0
    k: float = math.inf


def find_top_k_neighbours(
    links: DataFrame, k: int, tile_links: int = 1 << 21
) -> DataFrame:
    """Return each item's top ``k`` neighbours with at least two shared owners, given distinct (owner, item) links.

    The output has item, rank, other, n_both and similarity (the Jaccard index of the items' owners).
    Ties are broken by descending n_both, then ascending other. Counts are exact and include every owner.
    """
    pairs = _find_cooccurring_pairs(links, _PairFilter(min_shared=2, k=k), tile_links)
    top_k = top_per_group(
        pairs, ["item"], [F.desc("similarity"), F.desc("n_both"), "other"], k
    )
    return top_k.select("item", "rank", "other", "n_both", "similarity")


def find_similar_items(
    links: DataFrame, min_similarity: float, min_shared: int, tile_links: int = 1 << 21
) -> DataFrame:
    """Return (item, other, n_both, similarity) in both directions for all pairs that meet both thresholds.

    ``links`` must contain distinct (owner, item) rows.
    """
    pairs = _find_cooccurring_pairs(
        links, _PairFilter(min_shared, min_similarity), tile_links
    )
    return pairs.select("item", "other", "n_both", "similarity")


def assign_links_to_tiles(
    links: DataFrame, min_shared: int, tile_links: int
) -> DataFrame:
    """Return the links needed by each (low, high) tile: owner, item, the item's owner count ``n`` and its block.

    Tiles with more than ``tile_links`` links are split by owner, and their rows are assigned a ``part``. The hot
    items that cause this go in a dedicated block, so that partial counts are needed for only a few pairs.
    """
    links = materialize(links, "links")
    item_counts = materialize(
        value_counts(links, ["item"], name="n").filter(F.col("n") >= min_shared),
        "items",
    )
    n_blocks, max_tile_links = _plan_blocks(links, tile_links)
    block = F.col("block")
    other_block = F.col("other_block")
    block_id = F.when(F.col("n") > tile_links / 4, n_blocks).otherwise(
        F.pmod(F.hash("item"), F.lit(n_blocks))
    )
    with_blocks = salted_join(links, item_counts, ["item"]).withColumn(
        "block", block_id
    )

    owner_blocks = with_blocks.groupBy("owner").agg(
        F.collect_set(block).alias("blocks"), F.count("*").alias("n_items")
    )
    owner_blocks = materialize(
        owner_blocks.filter(F.col("n_items") > 1).drop("n_items"), "owner-blocks"
    )
    replicated = salted_join(
        with_blocks, owner_blocks, ["owner"], hot=HotKeys(links, "owner")
    )
    replicated = replicated.withColumn("other_block", F.explode("blocks"))
    low = F.least(block, other_block).alias("low")
    high = F.greatest(block, other_block).alias("high")
    tiled = replicated.select("owner", "item", "n", block, low, high)
    if max_tile_links <= tile_links:
        return tiled.withColumn("part", F.lit(None).cast("long"))
    part_counts = tiled.groupBy(*_TILE).agg(
        F.ceil(F.count("*") / tile_links).alias("n_parts")
    )
    with_part_counts = salted_join(
        tiled,
        materialize(part_counts.filter(F.col("n_parts") > 1), "large-tiles"),
        _TILE,
        "left",
    )
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("owner"), "n_parts")
    ).drop("n_parts")


def _plan_blocks(links: DataFrame, tile_links: int) -> tuple[int, int]:
    """Return (block count, link count), with enough blocks for a tile per task and tiles at most half full on average."""
    size_bin = F.pow(F.lit(2), F.ceil(F.log2("count")))
    by_owner_size = (
        value_counts(links, ["owner"]).groupBy(size_bin).agg(F.sum("count")).collect()
    )
    n_blocks = math.ceil(math.sqrt(2 * get_shuffle_partitions(links.sparkSession)))
    while (
        4 * sum(n_links * min(size, n_blocks) for size, n_links in by_owner_size)
        > tile_links * n_blocks**2
    ):
        n_blocks += n_blocks // 8 + 1
    return n_blocks, sum(n_links for _, n_links in by_owner_size)


def _find_cooccurring_pairs(
    links: DataFrame, pair_filter: _PairFilter, tile_links: int
) -> DataFrame:
    """Return the pairs that match ``pair_filter``. With a finite ``k``, the result is a superset of the top ``k``."""
    item_type = links.schema["item"].dataType.simpleString()

    def count_pairs(
        key: tuple[pa.Scalar, ...], tile: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        low, high, part = key
        # Each part of a split tile has only partial counts, so it cannot filter out any pairs.
        return _count_tile_pairs(
            tile,
            low == high,
            _PairFilter(min_shared=1) if part.is_valid else pair_filter,
        )

    # Fix the partition count: adaptive query execution would size partitions by bytes, not by compute cost.
    tiled = assign_links_to_tiles(links, pair_filter.min_shared, tile_links)
    tiles = tiled.repartition(
        get_shuffle_partitions(links.sparkSession), *_TILE, "part"
    ).groupBy(*_TILE, "part")
    partial_counts = tiles.applyInArrow(
        count_pairs, f"item {item_type}, other {item_type}, n_summed long, n_both long"
    )
    pair_counts = partial_counts.groupBy("item", "other", "n_summed").agg(
        F.sum("n_both").alias("n_both")
    )
    scored = pair_counts.withColumn(
        "similarity", F.col("n_both") / (F.col("n_summed") - F.col("n_both"))
    )
    return scored.filter(
        (F.col("n_both") >= pair_filter.min_shared)
        & (F.col("similarity") >= pair_filter.min_similarity)
    )


def _count_tile_pairs(
    tile: Iterator[pa.RecordBatch], is_diagonal: bool, pair_filter: _PairFilter
) -> Iterator[pa.RecordBatch]:
    """Count co-occurring item pairs within one tile.

    Items are bucketed by (owner, block). Each link probes its owner's bucket in the other block, or its own
    bucket if the tile is on the diagonal.
    """
    item_values, n_owners, item_codes, bucket_ids = _encode_tile(tile)
    bucket_sizes = np.bincount(bucket_ids, minlength=bucket_ids.max() + 2).astype(
        np.int32
    )
    bucket_offsets = np.cumsum(bucket_sizes, dtype=np.int32) - bucket_sizes
    item_offsets = np.r_[0, np.cumsum(np.bincount(item_codes))]
    probe_buckets = _pack_and_sort_pairs(
        item_codes, bucket_ids if is_diagonal else bucket_ids ^ 1
    ).astype(np.int32)
    bucket_items = _pack_and_sort_pairs(bucket_ids, item_codes)
    del item_codes, bucket_ids

    # A pair with two or more shared owners also occurs outside the item's largest bucket, so that bucket
    # only needs a binary search instead of a full scan.
    skip_largest = pair_filter.min_shared > 1
    for start, end in _split_item_ranges(
        bucket_sizes[probe_buckets], item_offsets, skip_largest
    ):
        item_codes = np.repeat(
            np.arange(start, end), np.diff(item_offsets[start : end + 1])
        )
        chunk_buckets = probe_buckets[item_offsets[start] : item_offsets[end]]
        chunk_buckets = chunk_buckets[
            np.lexsort((bucket_sizes[chunk_buckets], item_codes))
        ]
        sizes = bucket_sizes[chunk_buckets]
        largest_idx = item_offsets[start + 1 : end + 1] - item_offsets[start] - 1
        if skip_largest:
            sizes[largest_idx] = 0
        shifts = bucket_offsets[chunk_buckets] - (np.cumsum(sizes) - sizes)
        other_codes = bucket_items[
            np.repeat(shifts, sizes) + np.arange(sizes.sum())
        ].astype(np.int32)
        pairs, counts = np.unique(
            _pack_pair(np.repeat(item_codes, sizes), other_codes), return_counts=True
        )
        # A single item may pair with every other item in the tile. With a finite k, each slice emits its own top k.
        for offset in range(0, len(pairs), 2 * _PAIRS_AT_ONCE):
            pair_slice, n_both = (
                values[offset : offset + 2 * _PAIRS_AT_ONCE]
                for values in (pairs, counts)
            )
            left = pair_slice >> 32
            right = pair_slice.astype(np.int32)
            if skip_largest:
                lookup_keys = _pack_pair(
                    chunk_buckets[largest_idx[left - start]], right
                )
                n_both += (
                    bucket_items.take(
                        np.searchsorted(bucket_items, lookup_keys), mode="clip"
                    )
                    == lookup_keys
                )
            matches = _filter_pairs(
                pair_filter,
                np.array([left, right, n_owners[left] + n_owners[right], n_both]),
            )
            if matches.size:
                columns = [
                    item_values.take(matches[0]),
                    item_values.take(matches[1]),
                    *matches[2:],
                ]
                yield pa.record_batch(
                    columns, names=["item", "other", "n_summed", "n_both"]
                )


def _encode_tile(
    tile: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct items, their owner counts, and each link's item code and bucket ID."""
    items, owners, counts, is_high = [], [], [], []
    for batch in tile:
        # Copy the columns, since a reference to one would keep its whole batch in memory.
        items.append(pa.concat_arrays([batch["item"]], pa.system_memory_pool()))
        owners.append(pa.concat_arrays([batch["owner"]], pa.system_memory_pool()))
        counts.append(
            batch["n"].to_numpy().astype(np.min_scalar_type(pc.max(batch["n"]).as_py()))
        )
        is_high.append(batch["block"].to_numpy() != batch["low"].to_numpy())
    item_values, item_codes = _dictionary_encode(items)
    order = pc.sort_indices(item_values).to_numpy()
    n_owners = np.zeros(len(item_values), np.int64)
    n_owners[item_codes] = np.concatenate(counts)
    del items, counts
    bucket_ids = 2 * _dictionary_encode(owners)[1] + np.concatenate(is_high)
    return (
        item_values.take(order),
        n_owners[order],
        np.argsort(order).astype(np.int32)[item_codes],
        bucket_ids,
    )


def _dictionary_encode(chunks: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    # Use the system allocator: Arrow's default pool retains freed memory, so NumPy could not reuse it.
    encoded = pc.dictionary_encode(
        pa.chunked_array(chunks), memory_pool=pa.system_memory_pool()
    ).chunks
    return encoded[0].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded]
    )


def _pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two codes into an int64 that sorts like the pair. Casting to int32 recovers ``second``."""
    pairs = first.astype(np.int64)
    pairs <<= 32
    pairs |= second
    return pairs


def _pack_and_sort_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = _pack_pair(first, second)
    pairs.sort()
    return pairs


def _split_item_ranges(
    probe_sizes: np.ndarray, item_offsets: np.ndarray, skip_largest: bool
) -> Iterator[tuple[int, int]]:
    """Split items into ranges of similar cost, given each link's probed bucket size and each item's first link offset."""
    costs = np.add.reduceat(probe_sizes, item_offsets[:-1], dtype=np.int32) + np.diff(
        item_offsets
    )
    if skip_largest:
        costs -= np.maximum.reduceat(probe_sizes, item_offsets[:-1])
    boundaries = np.flatnonzero(
        np.diff((np.cumsum(costs) - costs) // _PAIRS_AT_ONCE, prepend=-1)
    )
    return pairwise([*boundaries, len(costs)])


def _filter_pairs(pair_filter: _PairFilter, pairs: np.ndarray) -> np.ndarray:
    """Apply ``pair_filter`` to an array with one column per pair.

    The rows of ``pairs`` are item, other, n_summed and n_both. Its columns must be sorted by (item, other).
    """
    item, other, n_summed, n_both = pairs
    similarity = n_both / (n_summed - n_both)
    valid_idx = np.flatnonzero(
        (item != other)
        & (n_both >= pair_filter.min_shared)
        & (similarity >= pair_filter.min_similarity)
    )
    ranked_idx = valid_idx[
        np.lexsort((-n_both[valid_idx], -similarity[valid_idx], item[valid_idx]))
    ]
    return pairs[
        :,
        ranked_idx[
            np.arange(len(valid_idx))
            - np.searchsorted(item[valid_idx], item[valid_idx])
            < pair_filter.k
        ],
    ]
