"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of ``min_length`` bytes. Each shard's suffix array finds the duplicate windows
within that shard, so all copies of a window must be routed to the same shard:

1. A window's anchor is its minimizer (the substring with the lowest hash), which all its copies share.
   Windows whose anchor is unique in the corpus cannot be duplicates and are not shuffled.
2. The remaining windows are partitioned by their anchor's owner: a document segment containing the anchor.
   Adjacent windows usually have the same owner, so they are shuffled together as one span of text.
3. Owners are packed into shards, and each shard's suffix array is built by induced sorting. Identical
   spans are deduplicated first, keeping the earliest.
4. Skewed owners, whose spans exceed one shard, are salted across several. The first occurrences in each of
   those shards go through another iteration, with the whole window as the anchor, until no owner is too large.

Hashes are used only for partitioning. Every removal is based on a byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    GOLDEN_GAMMA,
    build_string_array,
    flatten_strings,
    splitmix64,
    counts_to_offsets,
    ranges,
    find_run_starts,
    value_lengths,
    iter_slices,
)
from rowmend.llm.staging import DOC_KEY, doc_key_columns, join_texts, stage
from rowmend.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from rowmend.session import get_shuffle_partitions

# A span is a contiguous byte range of a document, stored as the document key, start offset and bytes.
_SPAN_KEY = [*DOC_KEY, "start"]
_ANCHORS_SCHEMA = (
    "id long, tag int, start long, first long, end long, anchor long, twice boolean"
)
_ASSIGNED_SPANS_SCHEMA = "id long, tag int, start long, data binary, owner long"
_WINDOWS_SCHEMA = "id long, tag int, start long, end long, data binary"
_POSITION_BITS = 17
_WINDOWS_PER_BATCH = 1 << 16
_MAX_SLICE_BYTES = 8 << 20
# Separates the spans in a shard. This byte never appears in UTF-8, and windows containing it are ignored.
_SEPARATOR = 0xFF


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove duplicate substrings and return doc_id, n_bytes, spans and kept for every input row.

    ``spans`` lists the maximal removed byte ranges as (start, end), and ``kept`` holds the remaining bytes.
    A byte of the UTF-8 text is removed if it lies in a ``min_length``-byte substring that also starts earlier,
    in the same document or one with a smaller id. Matches are evaluated against the original input, may overlap,
    and never cross document boundaries. A removal may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document,
    and each receives that document's result. Different texts with the same id are ordered by hash. Text is
    never truncated, other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= min_length <= min(shard_bytes // 4, _WINDOWS_PER_BATCH):
        raise ValueError(
            f"min_length must lie from 1 to a quarter of shard_bytes, and to {_WINDOWS_PER_BATCH}"
        )
    texts = docs.select(
        "doc_id",
        *doc_key_columns(),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    spans = texts.select(*DOC_KEY, F.lit(0).cast("long").alias("start"), "data")
    anchor_length = -(-min_length // 3)
    duplicate_dfs = []
    while True:
        windows = _find_duplicate_windows(
            _assign_candidate_spans(spans, min_length, anchor_length, shard_bytes),
            min_length,
            shard_bytes,
        )
        duplicate_dfs.append(windows.filter(F.col("data").isNull()).drop("data"))
        spans = windows.filter(F.col("data").isNotNull()).drop("end")
        anchor_length = min_length
        if spans.isEmpty():
            break

    byte_range = F.struct("start", (F.col("end") + min_length - 1).alias("end"))
    runs = F.sort_array(F.collect_list(byte_range)).alias("runs")
    runs_by_doc = reduce(DataFrame.union, duplicate_dfs).groupBy(*DOC_KEY).agg(runs)
    removed_spans = stage(
        runs_by_doc.select(*DOC_KEY, _merge_intervals(F.col("runs")).alias("spans")),
        "repeated-spans",
    )
    spans = F.coalesce("spans", F.array().cast(removed_spans.schema["spans"].dataType))
    return join_texts(texts, removed_spans, DOC_KEY, "left").select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("data"), spans).alias("kept"),
    )


def _merge_intervals(intervals: Column) -> Column:
    """Merge adjacent or overlapping intervals. Both their starts and their ends must be in ascending order."""
    starts = F.filter(
        intervals,
        lambda interval, i: F.coalesce(
            interval["start"] > F.get(intervals, i - 1)["end"], F.lit(True)
        ),
    )
    ends = F.filter(
        intervals,
        lambda interval, i: F.coalesce(
            F.get(intervals, i + 1)["start"] > interval["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        starts, ends, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data).cast("long")))
    kept_parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(kept_parts, "").cast("binary")


def _assign_candidate_spans(
    spans: DataFrame, min_length: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return the sub-spans whose windows may be duplicates, each assigned to an owner."""
    # This segment length limits the distinct windows per owner, so a salted owner shrinks on every iteration.
    stretch = shard_bytes // (2 * min_length)
    anchors = stage(
        spans.mapInArrow(
            partial(_find_minimizers, min_length, anchor_length, stretch),
            _ANCHORS_SCHEMA,
        ),
        "anchors",
    )
    segment_id = F.xxhash64(
        *DOC_KEY, F.floor((F.col("start") + F.col("first")) / stretch)
    )
    n_occurrences = F.sum(F.col("twice").cast("int") + 1)
    anchor_counts = anchors.groupBy("anchor").agg(
        n_occurrences.alias("n"), F.min(segment_id).alias("owner")
    )
    owners = stage(anchor_counts.filter(F.col("n") > 1).drop("n"), "owners")

    runs = F.sort_array(F.collect_set(F.struct("first", "end", "owner"))).alias("runs")
    runs_by_span = stage(
        anchors.join(owners, "anchor").groupBy(*_SPAN_KEY).agg(runs), "owned-runs"
    )
    candidate_spans = (
        join_texts(spans, runs_by_span, _SPAN_KEY)
        .dropDuplicates(_SPAN_KEY)
        .select(*_SPAN_KEY, "data", "runs")
    )
    return stage(
        candidate_spans.mapInArrow(
            partial(_extract_span_text, min_length, stretch), _ASSIGNED_SPANS_SCHEMA
        ),
        "owned-spans",
    )


def _find_duplicate_windows(
    spans: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return ranges of window starts. Rows with null ``data`` are duplicates; the rest need another iteration."""
    shard_counts = spans.groupBy("owner").agg(
        F.ceil(F.sum(F.octet_length("data") + 1) / shard_bytes).alias("n_shards")
    )
    with_shard_counts = spans.join(
        stage(shard_counts.filter(F.col("n_shards") > 1), "large-owners"),
        "owner",
        "left",
    )
    salted_df = with_shard_counts.select(
        *_SPAN_KEY,
        "data",
        F.xxhash64("owner", F.pmod(F.xxhash64(*_SPAN_KEY), "n_shards")).alias("group"),
        F.col("n_shards").isNotNull().alias("is_split"),
    )
    # Fix the partition count: adaptive query execution would size partitions by bytes, not by sorting cost.
    partitioned_df = salted_df.repartition(
        get_shuffle_partitions(spans.sparkSession), "group"
    ).sortWithinPartitions("group")
    return stage(
        partitioned_df.mapInArrow(
            partial(_search_shards, min_length, shard_bytes), _WINDOWS_SCHEMA
        ),
        "windows",
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by recursively combining half-length hashes."""
    if length == 1:
        return data.astype(np.uint64)
    half_length = length // 2
    half_hashes = _rolling_hashes(data, half_length)
    hashes = half_hashes[:-half_length] * np.uint64(
        pow(int(GOLDEN_GAMMA), half_length, 2**64)
    )
    hashes += half_hashes[half_length:]
    return hashes[:-1] * GOLDEN_GAMMA + data[length - 1 :] if length % 2 else hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_minimizer_runs(
    data: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the leftmost minimizer changes, and each minimizer's hash."""
    run_starts = [np.zeros(0, np.intp)]
    anchors = [np.zeros(0, np.uint64)]
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    previous_position = -1
    for start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
        hashes = splitmix64(
            _rolling_hashes(
                data[start : start + _WINDOWS_PER_BATCH + min_length - 1], anchor_length
            )
        )
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minima(packed_hashes, min_length - anchor_length + 1)
        change_points = find_run_starts(minima)
        positions = (minima[change_points] & position_mask).astype(np.intp)
        is_new = positions + start != previous_position
        run_starts.append(change_points[is_new] + start)
        anchors.append(hashes[positions[is_new]])
        previous_position = positions[-1] + start
    return np.concatenate(run_starts), np.concatenate(anchors).view(np.int64)


def _find_minimizers(
    min_length: int, anchor_length: int, stretch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per run of windows sharing an anchor, with its offsets in the span and whether the anchor recurs in the run."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(value_lengths(batch["data"]), _MAX_SLICE_BYTES)
    ):
        data, offsets = flatten_strings(rows["data"])
        change_points, anchors = _compute_minimizer_runs(
            data, min_length, anchor_length
        )
        # Also split runs at the start of each span and just after its last window start.
        window_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
        boundaries = np.concatenate([change_points, offsets, window_limits])
        boundaries.sort()
        boundaries = boundaries[find_run_starts(boundaries)]
        span_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_idx = np.flatnonzero(boundaries[:-1] < window_limits[span_idx])
        span_idx, anchors = (
            span_idx[valid_idx],
            anchors[np.searchsorted(change_points, boundaries[valid_idx], "right") - 1],
        )
        run_starts = boundaries[valid_idx] - offsets[span_idx]
        run_ends = boundaries[valid_idx + 1] - offsets[span_idx]

        # In periodic text, consecutive runs can have the same anchor. Merge them and set the "twice" flag.
        group_starts = find_run_starts(span_idx, anchors, run_starts // stretch)
        n_merged = np.diff(group_starts, append=len(span_idx))
        columns = {
            "first": run_starts[group_starts],
            "end": run_ends[group_starts + n_merged - 1],
            "anchor": anchors[group_starts],
        }
        keys = {name: rows[name].take(span_idx[group_starts]) for name in _SPAN_KEY}
        yield pa.record_batch({**keys, **columns, "twice": n_merged > 1})


def _extract_span_text(
    min_length: int, stretch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each span's runs, merging adjacent runs with the same owner up to about ``stretch`` bytes."""
    for batch in batches:
        data, offsets = flatten_strings(batch["data"])
        span_idx = np.repeat(np.arange(len(batch)), value_lengths(batch["runs"]))
        run_starts, run_ends, owners = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        group_starts = find_run_starts(
            span_idx,
            owners,
            run_starts // stretch,
            np.cumsum(run_starts != np.roll(run_ends, 1)),
        )
        span_idx, run_starts, run_ends, owners = (
            span_idx[group_starts],
            run_starts[group_starts],
            np.maximum.reduceat(run_ends, group_starts),
            owners[group_starts],
        )
        for chunk in iter_slices(
            run_ends - run_starts + min_length, _MAX_SLICE_BYTES // 8
        ):
            keys = {name: batch[name].take(span_idx[chunk]) for name in DOC_KEY}
            texts = _extract_substrings(
                data,
                offsets[span_idx[chunk]] + run_starts[chunk],
                run_ends[chunk] - run_starts[chunk] + min_length - 1,
            )
            starts = batch["start"].to_numpy()[span_idx[chunk]] + run_starts[chunk]
            yield pa.record_batch(
                {**keys, "start": starts, "data": texts, "owner": owners[chunk]}
            )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return build_string_array(
        data[ranges(starts, lengths)], counts_to_offsets(lengths)
    ).cast(pa.binary())


def _search_shards(
    min_length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack whole groups into shards and search each. A batch's last shard is buffered, as its final group may be incomplete."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        group_starts = find_run_starts(rows["group"].to_numpy())
        group_sizes = np.add.reduceat(value_lengths(rows["data"]) + 1, group_starts)
        *complete_shards, last_shard = iter_slices(group_sizes, shard_bytes)
        for shard in complete_shards:
            yield from _search_shard(
                rows[group_starts[shard.start] : group_starts[shard.stop]], min_length
            )
        buffered = [rows[group_starts[last_shard.start] :]]
    for rows in buffered:
        yield from _search_shard(rows, min_length)


def _search_shard(rows: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    # Sort into corpus order so that the earliest copy of a window has the smallest offset in the shard.
    rows = rows.sort_by([(name, "ascending") for name in _SPAN_KEY])
    is_first_span = np.zeros(len(rows), bool)
    is_first_span[
        np.unique(
            rows["data"].dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
    ] = True
    duplicate_spans, rows = rows.filter(~is_first_span), rows.filter(is_first_span)
    ends = (
        duplicate_spans["start"].to_numpy()
        + value_lengths(duplicate_spans["data"])
        - min_length
        + 1
    )
    keys = {name: duplicate_spans[name] for name in _SPAN_KEY}
    yield pa.record_batch(
        {**keys, "end": ends, "data": pa.nulls(len(duplicate_spans), pa.binary())}
    )

    data, offsets = flatten_strings(rows["data"])
    text = np.insert(data, offsets[1:], _SEPARATOR)
    lengths = np.diff(offsets)
    offsets = offsets + np.arange(len(offsets))
    is_window_start = np.zeros(len(text), bool)
    is_window_start[ranges(offsets[:-1], lengths - min_length + 1)] = True

    suffix_array = build_suffix_array(text)
    is_new_prefix = (
        build_permuted_lcp_array(text, suffix_array)[suffix_array] < min_length
    )
    first_positions = np.minimum.reduceat(
        np.where(is_window_start[suffix_array], suffix_array, len(text)),
        np.flatnonzero(is_new_prefix),
    )
    is_first_window = np.zeros(len(text) + 1, bool)
    is_first_window[first_positions] = True
    is_first_window = is_first_window[:-1]

    is_split = np.repeat(rows["is_split"].to_numpy(zero_copy_only=False), lengths + 1)
    for is_unresolved, window_mask in (
        (False, is_window_start & ~is_first_window),
        (True, is_first_window & is_split),
    ):
        starts, ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
        )
        span_idx = np.searchsorted(offsets, starts, "right") - 1
        offset_shift = rows["start"].to_numpy()[span_idx] - offsets[span_idx]
        texts = (
            _extract_substrings(text, starts, ends - starts + min_length - 1)
            if is_unresolved
            else pa.nulls(len(span_idx), pa.binary())
        )
        keys = {name: rows[name].take(span_idx) for name in DOC_KEY}
        yield pa.record_batch(
            {
                **keys,
                "start": starts + offset_shift,
                "end": ends + offset_shift,
                "data": texts,
            }
        )
