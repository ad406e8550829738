"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within edit distance k become equal after deleting at most k units from each. Each line therefore
emits its deletion variants as hashed join keys, and the edit distance of each matching pair is verified.

Three lossless optimisations limit the cost. First, exact duplicates are reduced to their first occurrence. Second,
k edits leave at least one of a line's k + 1 segments intact, so lines that share no segment emit no variants.
Third, a single edit must lie in a block whose removal makes two lines match, so deletions are limited to those blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    GOLDEN_GAMMA,
    expand_group_indices,
    build_list_array,
    splitmix64,
    counts_to_offsets,
    value_lengths,
    iter_slices,
    split_at_white_space,
    split_words,
    sanitize_utf8,
)
from rowmend.llm.staging import DOC_KEY, doc_key_columns, join_texts, shared_keys, stage

_LINE_KEY = [*DOC_KEY, "number"]
_SUMMARIES_SCHEMA = (
    "id long, tag int, number int, fingerprint binary, segments array<long>"
)
_BLOCKS_SCHEMA = "id long, tag int, number int, block int, rest long"
_VARIANTS_SCHEMA = "id long, tag int, number int, variant long, gaps array<int>"
_MAX_SLICE_BYTES = 1 << 19
_UNITS_PER_BLOCK = 32
_VARIANTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class _EditThreshold:
    """Edit distance limit within which two lines are near duplicates."""

    unit: str
    max_edits: int
    units_per_edit: int

    def edits(self, n_units: np.ndarray | int) -> np.ndarray:
        return np.minimum(self.max_edits, n_units // self.units_per_edit)


def remove_near_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    unit: str = "character",
    units_per_edit: int = 20,
) -> DataFrame:
    """Remove lines that duplicate or nearly duplicate an earlier line.

    Returns doc_id, n_lines, removed (zero-based line numbers) and the deduplicated text for every input row.

    A line is removed if an earlier line, in the same document or one with a smaller id, is within
    min(``max_edits``, n // ``units_per_edit``) edits of it, where n is the length of the shorter line. By
    default, two lines may differ by one character if that is at most 5% of their length. An edit inserts, deletes
    or substitutes one ``unit``: a ``character``, or a ``word``, in which case whitespace is ignored. Lines are
    split on line feeds, and blank lines are always kept. A line generates up to n ** ``max_edits`` variants.
    Exact duplicates are identified by a 128-bit fingerprint.

    Null text stays null and has no lines, and null ids sort last. Rows with the same id and text are treated as
    one document, and each receives its result. Different texts with the same id are ordered by hash. Texts and
    lines are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if unit not in ("word", "character") or max_edits < 0 or units_per_edit < 2:
        raise ValueError(
            "unit must be word or character, max_edits at least 0 and units_per_edit at least 2"
        )
    bound = _EditThreshold(unit, max_edits, units_per_edit)
    texts = docs.select("doc_id", *doc_key_columns(), "text")
    fingerprint_fn = partial(_fingerprint_lines, bound)
    lines = stage(
        texts.drop("doc_id").mapInArrow(fingerprint_fn, _SUMMARIES_SCHEMA), "lines"
    )

    fingerprinted = lines.select("fingerprint", _line_key_struct())
    earliest = shared_keys(
        fingerprinted, "fingerprint", F.min("line").alias("earliest")
    )
    duplicates = fingerprinted.join(earliest, "fingerprint").filter(
        F.col("line") != F.col("earliest")
    )
    removed = stage(duplicates.select("line.*"), "equal-lines")
    if max_edits:
        candidates = _find_candidate_lines(
            texts, lines.join(removed, _LINE_KEY, "left_anti")
        )
        removed = removed.union(
            _find_near_duplicate_lines(_add_candidate_blocks(candidates, bound), bound)
        )

    by_doc = removed.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )
    removed_numbers = F.coalesce("removed", F.array().cast("array<int>"))
    split_docs = join_texts(
        texts, stage(by_doc, "removed-lines"), DOC_KEY, "left"
    ).withColumn("lines", F.split("text", "\n"))
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed_numbers),
        lambda i: F.get("lines", i),
    )
    return split_docs.select(
        "doc_id",
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        removed_numbers.alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
    )


def is_within_edit_distance(left: list, right: list, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_idx is None or max_edits == 0:
        return mismatch_idx is None and abs(len(left) - len(right)) <= max_edits
    steps = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[mismatch_idx + a :], right[mismatch_idx + b :], max_edits - 1
        )
        for a, b in steps
    )


def _line_key_struct() -> Column:
    return F.struct(*_LINE_KEY).alias("line")


def _find_candidate_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the key and text of each line that shares a segment with another line."""
    segments = lines.select(*_LINE_KEY, F.explode("segments").alias("segment"))
    shared_segments = segments.join(
        shared_keys(segments, "segment"), "segment", "left_semi"
    )
    candidate_numbers = stage(
        shared_segments.groupBy(*DOC_KEY).agg(F.collect_set("number").alias("numbers")),
        "wanted-lines",
    )
    candidate_docs = join_texts(texts, candidate_numbers, DOC_KEY).select(
        *DOC_KEY, "numbers", F.split("text", "\n").alias("lines")
    )
    line_structs = F.transform(
        "numbers",
        lambda i: F.struct(i.alias("number"), F.get("lines", i).alias("text")),
    )
    return stage(
        candidate_docs.select(*DOC_KEY, F.inline(line_structs)), "candidate-lines"
    )


def _add_candidate_blocks(lines: DataFrame, bound: _EditThreshold) -> DataFrame:
    """Add the ``blocks`` that could contain a single edit, dropping lines that have none.

    If more than one edit is allowed, the edits can be anywhere, so the input is returned unchanged.
    """
    if bound.max_edits > 1:
        return lines
    deletion_hashes = stage(
        lines.mapInArrow(
            partial(_emit_block_deletion_hashes, bound.unit), _BLOCKS_SCHEMA
        ),
        "line-rests",
    )
    shared_hashes = deletion_hashes.join(
        shared_keys(deletion_hashes, "rest"), "rest", "left_semi"
    )
    blocks = stage(
        shared_hashes.groupBy(*_LINE_KEY).agg(F.collect_set("block").alias("blocks")),
        "edited-blocks",
    )
    return stage(join_texts(lines, blocks, _LINE_KEY), "candidate-lines")


def _find_near_duplicate_lines(lines: DataFrame, bound: _EditThreshold) -> DataFrame:
    """Return the keys of lines that are within the edit threshold of an earlier line.

    Whether two lines that share a variant match depends only on their gaps (deletion positions): each gap is
    one edit, but a gap in both lines is a single substitution. For each subset of its gaps, a line is therefore
    joined only to the earliest lines with that subset, regardless of how many lines and gaps produce the variant.
    """
    variants = stage(
        lines.mapInArrow(partial(_emit_deletion_variants, bound), _VARIANTS_SCHEMA),
        "variants",
    )
    shared_variants = variants.join(
        shared_keys(variants, "variant"), "variant", "left_semi"
    )
    n_gaps = F.size("gaps")
    subset_mask = F.col("subset")
    subsets = shared_variants.withColumn(
        "subset", F.explode(F.sequence(F.lit(0), F.pow(2, n_gaps).cast("int") - 1))
    )
    common_gaps = F.filter("gaps", lambda _, i: F.getbit(subset_mask, i) == 1).alias(
        "common"
    )
    shared_variants = stage(
        subsets.select(
            "variant", common_gaps, n_gaps.alias("n_gaps"), _line_key_struct()
        ),
        "shared-variants",
    )
    earliest = shared_variants.groupBy(
        "variant", "common", F.col("n_gaps").alias("n_other")
    ).agg(F.min("line").alias("other"))
    n_edits = F.col("n_gaps") + F.col("n_other") - F.size("common")
    matches = shared_variants.join(
        stage(earliest, "earliest-variants"), ["variant", "common"]
    )
    pairs = matches.filter(
        (F.col("other") < F.col("line")) & (n_edits <= bound.max_edits)
    ).select("line", "other")

    line_texts = lines.select(_line_key_struct(), "text")
    pair_texts = (
        stage(pairs.distinct(), "line-pairs")
        .join(line_texts, "line")
        .join(line_texts.toDF("other", "other_text"), "other")
    )
    verified = pair_texts.select("line.*", "text", "other_text").mapInArrow(
        partial(_verify_candidate_pairs, bound), "id long, tag int, number int"
    )
    return stage(verified, "near-lines")


class _HashedSequences:
    """Lines encoded as sequences of units, with prefix sums for hashing any range in constant time."""

    def __init__(self, lines: pa.Array, unit: str) -> None:
        if unit == "word":
            words = split_words(lines)
            self.values = words.hashes()
            self.offsets = words.offsets
        else:
            strings = lines.to_pylist()
            self.values = np.frombuffer(
                "".join(strings).encode("utf-32-le"), np.uint32
            ) + np.uint32(1)
            self.offsets = counts_to_offsets(np.fromiter(map(len, strings), np.int64))
        self.lengths = np.diff(self.offsets)
        self._sums = self._powers(int(GOLDEN_GAMMA))
        self._sums[1:] *= self.values
        np.cumsum(self._sums, out=self._sums)
        self._inverses = self._powers(pow(int(GOLDEN_GAMMA), -1, 2**64))

    def _powers(self, base: int) -> np.ndarray:
        powers = np.full(len(self.values) + 1, base, np.uint64)
        return np.cumprod(powers, out=powers)

    def stretch(
        self, start: np.ndarray, end: np.ndarray, origin: np.ndarray
    ) -> np.ndarray:
        """Return the polynomial hash of the units in [``start``, ``end``), with positions relative to ``origin``."""
        return (self._sums[end] - self._sums[start]) * self._inverses[origin]

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each line."""
        spans = pairwise(self.offsets.tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.values[start:end]) for start, end in spans],
            pa.binary(),
        )

    def segment_keys(self, line_idx: np.ndarray, max_edits: int) -> np.ndarray:
        """Return blocking keys for each line, such that lines within ``max_edits`` share at least one.

        For each possible length of the shorter line, each of its segments is hashed at every
        position where it could occur in this line (Li, Deng, Wang and Feng, 2011).
        """
        keys = []
        line_start = self.offsets[line_idx]
        line_end = self.offsets[line_idx + 1]
        n_segments = max_edits + 1
        for length_diff in range(n_segments):
            length = self.lengths[line_idx] - length_diff
            for segment in range(n_segments):
                segments_after = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - segments_after),
                    min(segment, length_diff + segments_after) + 1,
                ):
                    start, end = (
                        np.clip(
                            line_start + length * boundary // n_segments + shift,
                            line_start,
                            line_end,
                        )
                        for boundary in (segment, segment + 1)
                    )
                    salt = splitmix64((length * n_segments + segment).astype(np.uint64))
                    keys.append(self.stretch(start, end, start) + salt)
        return np.column_stack(keys).view(np.int64)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(value_lengths(batch["text"]), max_bytes)
    )


def _fingerprint_lines(
    bound: _EditThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, _MAX_SLICE_BYTES):
        lines_by_doc = pc.split_pattern(sanitize_utf8(batch["text"]), "\n")
        doc_idx, line_number = expand_group_indices(value_lengths(lines_by_doc))
        sequences = _HashedSequences(lines_by_doc.flatten(), bound.unit)
        allows_edits = bound.edits(sequences.lengths) > 0
        keys = sequences.segment_keys(np.flatnonzero(allows_edits), bound.max_edits)
        columns = {name: batch[name].take(doc_idx) for name in DOC_KEY}
        columns |= {
            "number": line_number.astype(np.int32),
            "fingerprint": sequences.fingerprints(),
        }
        columns["segments"] = build_list_array(
            keys.reshape(-1), counts_to_offsets(allows_edits * keys.shape[1])
        )
        yield pa.record_batch(columns).filter(
            value_lengths(pc.utf8_trim_whitespace(lines_by_doc.flatten())) > 0
        )


def _emit_block_deletion_hashes(
    unit: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each line with one block removed at a time, both with and without an assumed insertion in that block."""
    for batch in _slice_batches(batches, _MAX_SLICE_BYTES):
        sequences = _HashedSequences(sanitize_utf8(batch["text"]), unit)
        for n_inserted in (0, 1):
            line_idx, block_idx = expand_group_indices(
                (sequences.lengths - n_inserted) // _UNITS_PER_BLOCK + 1
            )
            line_start = sequences.offsets[line_idx]
            line_end = sequences.offsets[line_idx + 1]
            block_start = line_start + block_idx * _UNITS_PER_BLOCK
            block_end = np.minimum(
                block_start + _UNITS_PER_BLOCK + n_inserted, line_end
            )
            prefix_hash = splitmix64(
                sequences.stretch(line_start, block_start, line_start)
                + (line_end - line_start - n_inserted).astype(np.uint64)
            )
            deletion_hash = (
                prefix_hash + sequences.stretch(block_end, line_end, block_end)
            ).view(np.int64)
            keys = {name: batch[name].take(line_idx) for name in _LINE_KEY}
            yield pa.record_batch(
                keys | {"block": block_idx.astype(np.int32), "rest": deletion_hash}
            )


def _enumerate_deletions(
    lengths: np.ndarray, n_deleted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate every way to delete ``n_deleted`` units from each line.

    Returns the line index and the ascending gap positions in the remaining sequence for each variant.
    """
    line_idx = np.arange(len(lengths))
    gaps = np.zeros((len(lengths), 1), np.intp)
    for _ in range(n_deleted):
        parent_idx, step = expand_group_indices(
            lengths[line_idx] - n_deleted + 1 - gaps[:, -1]
        )
        line_idx = line_idx[parent_idx]
        gaps = np.column_stack([gaps[parent_idx], gaps[parent_idx, -1] + step])
    return line_idx, gaps[:, 1:]


def _emit_deletion_variants(
    bound: _EditThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_variants = np.minimum(
            (value_lengths(batch["text"]) + 1.0) ** bound.max_edits, _VARIANTS_PER_BATCH
        )
        for row_slice in iter_slices(n_variants.astype(int), _VARIANTS_PER_BATCH):
            sequences = _HashedSequences(
                sanitize_utf8(batch["text"][row_slice]), bound.unit
            )
            yield from (
                _build_variant_batch(batch[row_slice], sequences, bound, n_deleted)
                for n_deleted in range(bound.max_edits + 1)
            )


def _build_variant_batch(
    batch: pa.RecordBatch,
    sequences: _HashedSequences,
    bound: _EditThreshold,
    n_deleted: int,
) -> pa.RecordBatch:
    eligible_lines = np.flatnonzero(bound.edits(sequences.lengths) >= n_deleted)
    eligible_idx, gaps = _enumerate_deletions(
        sequences.lengths[eligible_lines], n_deleted
    )
    line_idx = eligible_lines[eligible_idx]
    if n_deleted and "blocks" in batch.schema.names:
        block_keys = (
            expand_group_indices(value_lengths(batch["blocks"]))[0] << 32
            | batch["blocks"].flatten().to_numpy()
        )
        is_in_block = np.isin(
            line_idx << 32 | gaps[:, 0] // _UNITS_PER_BLOCK, block_keys
        )
        line_idx, gaps = line_idx[is_in_block], gaps[is_in_block]
    line_start = sequences.offsets[line_idx]
    deleted_idx = sequences.offsets[line_idx, None] + gaps + np.arange(n_deleted)
    starts = [line_start, *(deleted_idx + 1).T]
    ends = [*deleted_idx.T, sequences.offsets[line_idx + 1]]
    variant_hash = sum(
        sequences.stretch(starts[i], ends[i], line_start + i)
        for i in range(n_deleted + 1)
    )
    # Number repeated gaps at the same position so that each can be matched separately with another line's gaps.
    occurrence_idx = np.tril(gaps[:, :, None] == gaps[:, None, :], -1).sum(2)
    gap_ids = (gaps * bound.max_edits + occurrence_idx).astype(np.int32).reshape(-1)
    columns = {name: batch[name].take(line_idx) for name in _LINE_KEY} | {
        "variant": variant_hash.view(np.int64)
    }
    return pa.record_batch(
        columns
        | {"gaps": build_list_array(gap_ids, np.arange(len(line_idx) + 1) * n_deleted)}
    )


def _verify_candidate_pairs(
    bound: _EditThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_sequences(lines: pa.Array) -> list:
        lines = sanitize_utf8(lines)
        if bound.unit == "character":
            return lines.to_pylist()
        return [
            [word for word in words if word]
            for words in split_at_white_space(lines).to_pylist()
        ]

    for batch in _slice_batches(batches, _MAX_SLICE_BYTES):
        pairs = zip(to_sequences(batch["text"]), to_sequences(batch["other_text"]))
        is_near_duplicate = [
            is_within_edit_distance(*pair, int(bound.edits(min(map(len, pair)))))
            for pair in pairs
        ]
        yield batch.select(_LINE_KEY).filter(is_near_duplicate)
