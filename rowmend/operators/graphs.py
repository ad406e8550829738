"""Graph algorithms implemented as iterative joins. Each iteration is materialized, so executor loss costs at most one."""

from collections.abc import Iterator
from itertools import count, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.profiling import value_counts
from rowmend.session import get_shuffle_partitions
from rowmend.sources.scratch import IterationStateTable, materialize


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Return (node, component) for every node in the edge list (a, b), ignoring self-loops.

    The component ID is an arbitrary node of that component. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the lowest hash,
    which shrinks the graph by a constant factor, so even long chains converge in few iterations.
    Before each iteration, every task replaces its ``edges_per_task`` edges with star graphs of the
    same connectivity, which avoids a long tail of iterations once the graph is small. The first
    iteration uses at least the shuffle partition count, so only an already contracted graph can
    end up in a single task.
    """
    edge_state = IterationStateTable(edges.sparkSession, "edges")
    contractions = []
    for seed in count():
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, n_edges = edge_state.advance(
            canonical_edges.filter(F.col("a") != F.col("b")).distinct()
        )
        if n_edges == 0:
            break
        min_tasks = 1 if contractions else get_shuffle_partitions(edges.sparkSession)
        partitioned_edges = edges.repartition(
            max(-(-n_edges // edges_per_task), min_tasks)
        ).select("a", "b", *_endpoint_hashes(seed))
        edges = materialize(
            partitioned_edges.mapInArrow(_contract_local_components, edges.schema),
            "stars",
        )
        min_endpoint = F.least(_node_sort_key("a", seed), _node_sort_key("b", seed))
        endpoints = edges.select(
            min_endpoint.alias("lowest"), F.explode(F.array("a", "b")).alias("node")
        )
        parents = materialize(
            endpoints.groupBy("node").agg(F.min("lowest")["id"].alias("component")),
            "parents",
        )
        hot_keys = HotKeys(endpoints, "node")
        edges = _relabel(
            _relabel(edges, "a", parents, hot_keys), "b", parents, hot_keys
        )
        contractions.append(parents)

    if not contractions:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Compose the mappings from last (smallest) to first (largest), so the largest is joined only once.
    components = contractions.pop()
    for parents in reversed(contractions):
        components = materialize(
            _relabel(parents, "component", components), "components"
        )
    return components.select("node", "component")


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges (a, b) into the in-memory union-find array ``roots`` and return each node's lowest connected node."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node in a partition to the lowest-hash node of its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["hash_a"], edges["hash_b"]]
    )
    order = np.lexsort((pc.rank(endpoints.dictionary).to_numpy(), hashes))
    roots = merge_roots(
        np.arange(len(order)),
        *np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1),
    )
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    nodes = endpoints.dictionary.take(order)
    yield pa.record_batch({"a": nodes.take(leaves), "b": nodes.take(roots[leaves])})


def _endpoint_hashes(seed: int) -> list[Column]:
    return [_node_sort_key(end, seed)["hash"].alias(f"hash_{end}") for end in "ab"]


def _node_sort_key(end: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("id"))


def _relabel(
    df: DataFrame, name: str, parents: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    lookup = parents.select(
        F.col("node").alias(name), F.col("component").alias("_parent")
    )
    joined = salted_join(df, lookup, [name], "left", hot)
    return joined.withColumn(name, F.coalesce("_parent", name)).drop("_parent")


def bipartite_core(
    pairs: DataFrame, left: str, right: str, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest subset of distinct pairs in which every node has degree >= ``min_degree``.

    Alternates between the two sides, pruning low-degree nodes and decrementing their neighbours' degrees.
    Only the degree tables are rewritten. ``pairs`` should be materialized, as it is rescanned in every
    iteration. It is not shuffled in the many late iterations that prune few enough nodes to broadcast.
    """
    spark, sides = pairs.sparkSession, (left, right)
    hot_keys = {side: HotKeys(pairs, side) for side in sides}
    degree_state = {side: IterationStateTable(spark, "degrees") for side in sides}
    pruned_state = IterationStateTable(spark, "dropped")
    degrees = {
        side: degree_state[side].advance(value_counts(pairs, [side], name="degree"))[0]
        for side in sides
    }
    is_low_degree = F.col("degree") < min_degree
    for iteration, (side, other) in enumerate(cycle([sides, sides[::-1]])):
        pruned_nodes, n_pruned = pruned_state.advance(
            degrees[side].filter(is_low_degree).select(side)
        )
        if n_pruned == 0 and iteration > 0:
            break
        degrees[side] = degrees[side].filter(~is_low_degree)
        decrements = value_counts(
            salted_join(pairs, pruned_nodes, [side], "left_semi", hot_keys[side]),
            [other],
            name="lost",
        )
        new_degree = (F.col("degree") - F.coalesce("lost", F.lit(0))).alias("degree")
        degrees[other], _ = degree_state[other].advance(
            degrees[other].join(decrements, other, "left").select(other, new_degree)
        )

    for side in sides:
        pairs = salted_join(
            pairs, degrees[side].select(side), [side], "left_semi", hot_keys[side]
        )
    return pairs.select(left, right)
