"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Two texts share an edge if the weighted Jaccard similarity of their word shingles reaches a threshold,
and each connected component is a cluster. The cost of a group of near duplicates is linear in its size, not quadratic:

1. Texts with identical shingles are collapsed into one node.
2. Nodes whose signatures match in a band share a bucket. Buckets of two nodes are compared directly.
   Each node is also compared with its hub, the best-connected node in its buckets, and takes the
   hub's label if they are similar.
3. Larger buckets that still contain several labels are resolved by an exact prefix filter, which pairs only
   nodes with different labels that share rare shingles. A passage quoted by many texts produces no pairs.
4. The filter first pairs each node with a small sample of the nodes containing each such shingle, then grows the
   sample until it covers them all. Between rounds, connected nodes are given one label, so a single edge stops
   further comparisons between them. Only groups just below the threshold need a full pairwise cross-comparison.

Every edge is verified against the shingles. With the default bands, the probability that a pair shares no
bucket is 5 in 100,000 at a similarity of 0.8, and 4 in 10 million at 0.85.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    build_list_array,
    splitmix64,
    sliced_udf,
)
from rowmend.llm.darts import (
    compute_band_keys,
    build_shingle_sets,
    compute_minhash_signatures,
    to_unweighted_sets,
)
from rowmend.llm.staging import (
    DOC_KEY,
    doc_key_columns,
    join_texts,
    filter_docs_by_keys,
    shared_keys,
    stage,
)
from rowmend.operators.graphs import connected_components

_SLICE_BYTES = 2 << 20
# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_SLACK = 1e-9
# Number of nodes sampled per shingle in the first round, and the growth factor for each later round.
_FIRST_DRAW = 6
_DRAW_GROWTH = 16


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns doc_id, class_id (the smallest doc_id in the cluster), class_size and kept for every input row.

    Words are split on whitespace and lowercased. A text shorter than one shingle matches only texts
    with the same words, and null or blank texts form a single cluster. Null ids sort last.
    Duplicate rows are all counted and returned, with the same result. The threshold is inclusive.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, threshold, shingle_words, n_bands, band_rows).drop(
        *DOC_KEY
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Return the row with the smallest doc_id, unchanged, from each ``find_near_duplicates`` cluster."""
    representatives = _assign_clusters(
        docs, threshold, shingle_words, n_bands, band_rows
    ).filter("kept")
    return filter_docs_by_keys(
        docs, stage(representatives.select(*DOC_KEY), "near-kept")
    )


def _assign_clusters(
    docs: DataFrame, threshold: float, shingle_words: int, n_bands: int, band_rows: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    schema = "fingerprint binary, bands array<long>"
    sketch_udf = sliced_udf(
        lambda: partial(_compute_sketches, shingle_words, n_bands, band_rows),
        schema,
        _SLICE_BYTES,
    )
    sketched = docs.select(
        "doc_id", *doc_key_columns(), sketch_udf(F.col("text")).alias("sketch")
    )
    sketches = stage(sketched.select("doc_id", *DOC_KEY, "sketch.*"), "sketches")
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    by_shingles = sketches.groupBy("fingerprint", "bands").agg(
        first_doc, F.count("*").alias("n_docs")
    )
    nodes = stage(
        by_shingles.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    edges, unresolved = _build_hub_edges(docs, nodes, threshold, shingle_words)
    components = nodes.join(
        _resolve_components(edges, unresolved, threshold), "node", "left"
    )
    members = stage(
        components.select(
            "fingerprint", "first", "n_docs", _coalesce_with_node("component")
        ),
        "class-members",
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("n_docs").alias("class_size")
    )
    clusters = stage(
        members.join(stage(cluster_stats, "classes"), "component").drop("first"),
        "node-classes",
    )
    is_representative = (F.col("id") == F.col("head.id")) & (
        F.col("tag") == F.col("head.tag")
    )
    return sketches.join(clusters, "fingerprint").select(
        "doc_id",
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        is_representative.alias("kept"),
        *DOC_KEY,
    )


def _coalesce_with_node(name: str) -> Column:
    return F.coalesce(name, "node").alias(name)


def _build_hub_edges(
    docs: DataFrame, nodes: DataFrame, threshold: float, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges (a, b) to hubs, and (node, cells, label) rows for buckets that still have several labels."""
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    members = stage(
        banded.join(shared_keys(banded, "bucket"), "bucket"), "bucket-members"
    )
    connectivity = stage(
        members.groupBy("node").agg(F.sum("n_rows").alias("reach")), "reach"
    )
    shingles = _load_node_shingles(
        docs, nodes.join(connectivity, "node", "left_semi"), shingle_words
    )

    hub_candidates = members.join(connectivity, "node").select(
        "bucket", F.struct("reach", "node").alias("hub")
    )
    hubs = stage(
        hub_candidates.groupBy("bucket").agg(F.max("hub").alias("hub")), "hubs"
    )
    is_pair_bucket = F.col("n_rows") == 2
    hub = F.col("hub.node")
    selected_hubs = F.array_union(
        F.array(F.max("hub")["node"]), F.collect_set(F.when(is_pair_bucket, hub))
    )
    hubs_by_node = (
        members.join(hubs, "bucket")
        .groupBy(F.col("node").alias("a"))
        .agg(selected_hubs.alias("partners"))
    )
    pairs = hubs_by_node.select(
        "a", F.posexplode("partners").alias("choice", "b")
    ).filter(F.col("a") != F.col("b"))
    hub_edges = _verify_candidate_pairs(pairs, shingles, threshold)

    labels = hub_edges.filter(F.col("choice") == 0).select(
        F.col("a").alias("node"), F.col("b").alias("label")
    )
    large_bucket_members = members.filter(~is_pair_bucket).join(labels, "node", "left")
    labelled = stage(
        large_bucket_members.select("bucket", "node", _coalesce_with_node("label")),
        "labelled",
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = (
        labelled.join(stage(mixed_buckets, "mixed-buckets"), "bucket", "left_semi")
        .select("node", "label")
        .distinct()
    )
    return hub_edges.drop("choice"), stage(
        shingles.join(unresolved, "node"), "unsettled"
    )


def _resolve_components(
    edges: DataFrame, unresolved: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, component) rows for the graph of ``edges`` plus all edges between unresolved nodes."""
    probes = _prefixes(unresolved, threshold)
    sample_size = _FIRST_DRAW
    components = None
    # The first shingle that a pair has in common must lie in this shorter indexing prefix of the smaller set.
    in_index_prefix = F.col("remaining") >= _min_required_overlap(
        F.col("size"), F.col("size"), threshold
    )
    while True:
        n_indexed_nodes = F.when(
            F.min("label") != F.max("label"), F.count_if(in_index_prefix)
        ).alias("n_holders")
        mixed_shingles = stage(
            probes.groupBy("cell").agg(n_indexed_nodes).filter(F.col("n_holders") > 0),
            "contested-shingles",
        )
        if mixed_shingles.isEmpty():
            return connected_components(edges) if components is None else components
        is_sampled = (F.xxhash64("node") / 2.0**64 + 0.5) * F.col(
            "n_holders"
        ) <= sample_size
        sampled = stage(
            probes.filter(in_index_prefix)
            .join(mixed_shingles, "cell")
            .filter(is_sampled)
            .select(probes.columns),
            "drawn",
        )
        new_edges = _verify_candidate_pairs(
            _prefix_filter_pairs(probes, sampled, threshold), unresolved, threshold
        )
        is_last_round = mixed_shingles.filter(
            F.col("n_holders") > sample_size
        ).isEmpty()
        if components is None or not new_edges.isEmpty():
            components = connected_components(edges.union(new_edges))
            edges = components.toDF("a", "b")
            if not is_last_round:
                labelled = probes.join(components, "node", "left").withColumn(
                    "label", _coalesce_with_node("component")
                )
                probes = stage(labelled.select(probes.columns), "prefixes")
        if is_last_round:
            return components
        sample_size *= _DRAW_GROWTH


def _load_node_shingles(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (node, cells) rows, where cells holds the hashed shingles of the node's first document."""
    first_doc_keys = stage(
        nodes.select("node", "first.id", "first.tag"), "node-documents"
    )
    texts = join_texts(
        docs.select(*doc_key_columns(), "text"), first_doc_keys, DOC_KEY
    ).dropDuplicates(DOC_KEY)
    shingle_udf = sliced_udf(
        lambda: partial(_hash_shingles, shingle_words), "array<long>", _SLICE_BYTES
    )
    return stage(
        texts.select("node", shingle_udf(F.col("text")).alias("cells")), "shingles"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    def alias_shingles(name: str) -> DataFrame:
        return shingles.select(
            F.col("node").alias(name), F.col("cells").alias(f"cells_{name}")
        )

    pair_shingles = (
        stage(pairs, "pairs")
        .join(alias_shingles("a"), "a")
        .join(alias_shingles("b"), "b")
    )
    overlap = F.size(F.array_intersect("cells_a", "cells_b"))
    is_similar = overlap >= _min_required_overlap(
        F.size("cells_a"), F.size("cells_b"), threshold
    )
    return stage(pair_shingles.filter(is_similar).select(pairs.columns), "links")


def _min_required_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    """Return the minimum overlap that two sets of these sizes need to reach the Jaccard threshold."""
    return (size + other_size) * (threshold / (1 + threshold)) - _SLACK


def _prefixes(rest: DataFrame, threshold: float) -> DataFrame:
    """Return each node's prefix shingles, such that similar nodes with different labels share at least one.

    Shingles that occur under only one label cannot contribute to such a pair's overlap. The others are
    sorted rarest first. The overlap is bounded by the number of shingles left in either set from the first
    shared shingle onwards, so only shingles with enough remaining after them need to be joined.
    """
    shingles = rest.select(
        "node", "label", F.size("cells").alias("size"), F.explode("cells").alias("cell")
    )
    counts = shingles.groupBy("cell").agg(
        F.count("*").alias("n"), (F.min("label") != F.max("label")).alias("is_common")
    )
    common_shingles = stage(
        counts.filter("is_common").drop("is_common"), "common-shingles"
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("n", "cell")))["cell"].alias(
        "cells"
    )
    by_node = (
        shingles.join(common_shingles, "cell")
        .groupBy("node", "label", "size")
        .agg(sorted_shingles)
    )
    size = F.col("size")
    remaining = F.col("remaining")
    prefix_length = F.size("cells") - F.ceil(size * threshold - _SLACK).cast("int") + 1
    prefixes = by_node.filter(prefix_length > 0).select(
        "node",
        "label",
        "size",
        F.size("cells").alias("n_common"),
        F.posexplode(F.slice("cells", 1, prefix_length)),
    )
    prefixes = prefixes.withColumns(
        {"cell": F.col("col"), "remaining": F.col("n_common") - F.col("pos")}
    )
    return stage(
        prefixes.select("cell", "node", "label", "size", "remaining"), "prefixes"
    )


def _prefix_filter_pairs(
    probes: DataFrame, sampled: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs (a, b) of a probe and a sampled node that share a shingle but differ in label."""
    sampled = sampled.toDF("cell", "b", "label_b", "size_b", "remaining_b")
    can_reach_threshold = F.least("remaining", "remaining_b") >= _min_required_overlap(
        F.col("size"), F.col("size_b"), threshold
    )
    # Join probes to per-label aggregates first, so that nodes with the same label are never paired.
    bound_aggs = F.min("size_b").alias("size_b"), F.max("remaining_b").alias(
        "remaining_b"
    )
    label_bounds = sampled.groupBy("cell", "label_b").agg(*bound_aggs)
    candidate_labels = probes.join(stage(label_bounds, "label-bounds"), "cell").filter(
        (F.col("label") != F.col("label_b")) & can_reach_threshold
    )
    pairs = (
        candidate_labels.drop("size_b", "remaining_b")
        .join(sampled, ["cell", "label_b"])
        .filter(can_reach_threshold)
    )
    return pairs.select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")
    ).distinct()


def _compute_sketches(
    shingle_words: int, n_bands: int, band_rows: int, texts: pa.Array
) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, shingle_words)
    entry_hashes = splitmix64(
        shingle_sets.elements + shingle_sets.weights.astype(np.uint64) * GOLDEN_GAMMA
    )
    hash_pairs = np.column_stack(
        [
            group_sums(entry_hashes, shingle_sets.offsets),
            group_sums(splitmix64(entry_hashes), shingle_sets.offsets),
        ]
    )
    band_keys = compute_band_keys(
        compute_minhash_signatures(shingle_sets, n_bands * band_rows), n_bands
    )
    fingerprints = pa.array(
        [hash_pair.tobytes() for hash_pair in hash_pairs], pa.binary()
    )
    bands = build_list_array(band_keys.reshape(-1), np.arange(len(texts) + 1) * n_bands)
    return pa.StructArray.from_arrays([fingerprints, bands], ["fingerprint", "bands"])


def _hash_shingles(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingle_hashes, offsets = to_unweighted_sets(
        build_shingle_sets(texts, shingle_words)
    )
    return build_list_array(shingle_hashes.view(np.int64), offsets)
