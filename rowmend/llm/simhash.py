"""Near-duplicate detection: connected components of SimHash fingerprints (Charikar, 2002) within a Hamming radius.

Only distinct fingerprints are compared, so exact duplicates add no work. If the bits are split into radius + 1
blocks, two fingerprints within the radius agree on at least one (Manku, Jain and Das Sarma, 2007), so each block's
value serves as a bucket key. Oversized buckets are split recursively on the bits that vary within them. This loses
no edges and bounds the work per task, both in a huge corpus and in a dense cluster of near-duplicates. Comparisons
within a bucket use bit slicing, and each task emits only a spanning forest of the components it finds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    expand_group_indices,
    group_sums,
    counts_to_offsets,
    value_lengths,
    sliced_udf,
    iter_slices,
)
from rowmend.llm.bit_planes import find_hamming_pairs
from rowmend.llm.exact_dedup import ascii_lower
from rowmend.llm.staging import (
    DOC_KEY,
    doc_key_columns,
    filter_docs_by_keys,
    shared_keys,
    stage,
)
from rowmend.operators.graphs import connected_components, merge_roots
from rowmend.operators.shaping import union_by_name
from rowmend.session import get_shuffle_partitions

_MAX_BUCKET_SIZE = 2048
_MAX_SLICE_HASHES = 1 << 17
_MAX_SLICE_FINGERPRINTS = 1 << 16
# Summing masked hashes counts eight bit positions at once, one per byte, for up to 255 hashes.
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_UINT8_MAX = 255


def find_simhash_components(
    docs: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    max_bucket_size: int = _MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint (64 bits, as a long), component_id, component_size and kept for every row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in the XXH64
    of more than half of the text's shingles, counting repeats; a tie gives 0. Fingerprints that differ in at most
    ``radius`` bits share an edge. Each connected component is identified by its smallest doc_id, whose row is
    marked ``kept``. ``max_bucket_size`` bounds the work per task and never affects the result.

    Texts are never truncated, and a text shorter than a shingle is treated as one shingle. Null or blank text has
    fingerprint 0, which is matched like any other. Null ids sort last. Duplicate rows are all counted and
    returned, with identical results. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, radius, shingle_words, max_bucket_size).drop(
        *DOC_KEY
    )


def drop_simhash_duplicates(
    docs: DataFrame, radius: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each component of ``find_simhash_components``."""
    representatives = _assign_components(
        docs, radius, shingle_words, _MAX_BUCKET_SIZE
    ).filter("kept")
    return filter_docs_by_keys(
        docs, stage(representatives.select(*DOC_KEY), "simhash-kept")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket_size: int = _MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) that connect all fingerprints within ``radius``. Input ``fingerprint`` values must be unique."""
    if not 0 <= radius < 64 or max_bucket_size < 2**radius:
        raise ValueError(
            "the radius must lie from 0 to 63, and max_bucket must be at least 2 ** radius"
        )
    initial_masks = np.array(
        [sum(1 << bit for bit in range(i, 64, radius + 1)) for i in range(radius + 1)],
        np.uint64,
    )
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in initial_masks.view(np.int64).tolist()]
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), masks.alias("parts")
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    is_final = F.col("parts").isNull()
    final_buckets = []
    while not final_buckets or not pending.isEmpty():
        exploded = pending.withColumn("part", F.explode("parts"))
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("part"))
        members = exploded.select(
            "fingerprint", F.xxhash64("bucket", "part", masked_bits).alias("bucket")
        )
        next_masks = F.when(
            (F.count("*") > max_bucket_size) & (varying_bits != 0),
            _split_mask(varying_bits, radius),
        ).alias("parts")
        members = stage(
            members.join(shared_keys(members, "bucket", next_masks), "bucket"),
            "bucket-members",
        )
        final_buckets.append(members.filter(is_final))
        pending = members.filter(~is_final)
    # Fix the partition count: AQE would size partitions by bytes rather than by comparison cost.
    repartitioned = union_by_name(final_buckets).repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket"
    )
    buckets = repartitioned.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("fingerprints")
    )
    return buckets.mapInArrow(partial(_emit_bucket_edges, radius), "a long, b long")


def _assign_components(
    docs: DataFrame, radius: int, shingle_words: int, max_bucket_size: int
) -> DataFrame:
    fingerprinted = stage(_compute_fingerprints(docs, shingle_words), "fingerprints")
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    nodes = stage(
        fingerprinted.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("n_docs")
        ),
        "different-fingerprints",
    )
    components = connected_components(
        build_fingerprint_edges(nodes, radius, max_bucket_size)
    )
    members = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = stage(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "component-members",
    )
    component_stats = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("n_docs").alias("component_size")
    )
    assignments = stage(
        members.drop("first").join(stage(component_stats, "components"), "component"),
        "component-heads",
    )
    is_representative = (F.col("id") == F.col("head.id")) & (
        F.col("tag") == F.col("head.tag")
    )
    component_id = F.col("head.doc_id").alias("component_id")
    return fingerprinted.join(assignments, "fingerprint").select(
        "doc_id",
        "fingerprint",
        component_id,
        "component_size",
        is_representative.alias("kept"),
        *DOC_KEY
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    words = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )
    tokenized = docs.select("doc_id", *doc_key_columns(), words.alias("words"))
    start_words = F.slice(
        "words", 1, F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )

    def hash_shingle(word: Column, index: Column) -> Column:
        # Spark's xxhash64 is XXH64 with seed 42. Out-of-range words are null, which concat_ws skips.
        return F.xxhash64(
            F.concat_ws(
                " ",
                word,
                *[F.get("words", index + offset) for offset in range(1, shingle_words)]
            )
        )

    majority_udf = sliced_udf(lambda: _majority_bits, "long", _MAX_SLICE_HASHES)
    return tokenized.select(
        "doc_id",
        *DOC_KEY,
        majority_udf(F.transform(start_words, hash_shingle)).alias("fingerprint")
    )


def _majority_bits(lists: pa.Array) -> pa.Array:
    """Return, for each list of hashes, the bits that are set in more than half of them."""
    hashes = lists.flatten().to_numpy().view(np.uint64)
    sizes = value_lengths(lists)
    n_chunks = -(-sizes // _UINT8_MAX)
    list_idx, chunk_idx = expand_group_indices(n_chunks)
    chunk_offsets = np.append(
        counts_to_offsets(sizes)[list_idx] + chunk_idx * _UINT8_MAX, len(hashes)
    )
    packed_counts = [
        group_sums(hashes >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE, chunk_offsets)
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [packed.astype("<u8").view(np.uint8) for packed in packed_counts], axis=1
    ).reshape(-1, 64)
    cumulative_counts = np.vstack(
        [np.zeros(64, np.int64), np.cumsum(chunk_counts, axis=0, dtype=np.int64)]
    )
    is_set = (
        2 * np.diff(cumulative_counts[counts_to_offsets(n_chunks)], axis=0)
        > sizes[:, None]
    )
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _split_mask(mask: Column, radius: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin over ``radius`` + 1 masks."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    single_bit_masks = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda bit: F.call_function("shiftleft", one, bit),
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_block_mask(block_idx: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % (radius + 1) == block_idx)
        return F.aggregate(block_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), build_block_mask)


def _emit_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(
            value_lengths(batch["fingerprints"]), _MAX_SLICE_FINGERPRINTS
        ):
            buckets = batch["fingerprints"][row_slice]
            fingerprints = buckets.flatten().to_numpy()
            sizes = value_lengths(buckets)
            nodes, node_idx = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            bucket_ends = np.repeat(counts_to_offsets(sizes)[1:], sizes)
            for left, right in find_hamming_pairs(
                fingerprints.view(np.uint64), bucket_ends, radius
            ):
                roots = merge_roots(roots, node_idx[left], node_idx[right])
            yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
                nodes != nodes[roots]
            )
