"""Test the generic operators against plain Python, using data with key skew, nulls and duplicates."""

import random
import statistics
import tracemalloc
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowmend.functions.numbers import magnitude_bucket
from rowmend.operators import cooccurrence, graphs, profiling, ranking, shaping
from rowmend.operators.cooccurrence import (
    find_top_k_neighbours,
    find_similar_items,
    assign_links_to_tiles,
)
from rowmend.operators.graphs import connected_components
from rowmend.operators.history import build_validity_periods
from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.pairs import generate_candidate_pairs
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    to_tuples,
    session_settings,
)


def test_rename_columns_is_simultaneous_and_ignores_case_and_missing_columns(spark):
    df = make_df(spark, [(1, 2, 3)], "a int, b int, `Book.Title` int")
    renamed = shaping.rename_columns(
        df, {"a": "b", "b": "a", "book.title": "title", "absent": "x"}
    )
    assert renamed.first().asDict() == {"b": 1, "a": 2, "title": 3}


def test_profiling_counts_null_keys_and_handles_dotted_column_names(spark):
    rows = [("a", None), ("a", ""), (None, None), (None, "x"), ("b", "x"), ("c", "x")]
    df = make_df(spark, rows, "k string, `v.1` string")
    assert to_tuples(profiling.profile_keys(df, ["k"])) == [(6, 4)]
    assert_same_rows(
        profiling.missing_percent(df), [("k", 2, 100 / 3, 33), ("v.1", 2, 100 / 3, 33)]
    )
    assert to_tuples(profiling.value_counts(df, ["k"], ordered=True)) == [
        ("a", 2),
        (None, 2),
        ("b", 1),
        ("c", 1),
    ]


def test_null_drift_equal_to_threshold_is_not_flagged(spark):
    null_counts = {"1": 2, "2": 5, "3": 9}
    rows = [
        (period, None if i < n else 1)
        for period, n in null_counts.items()
        for i in range(60)
    ]
    drift = profiling.detect_null_drift(
        make_df(spark, rows, "period string, v int"), "period"
    )
    assert_same_rows(
        drift.select("period", "jumped"), [("1", False), ("2", False), ("3", True)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    keys = (
        ["hot"] * 100
        + ["hot but absent"] * 100
        + [None] * 60
        + [f"k{i}" for i in range(40)]
    )
    facts = make_df(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key string, fact int"
    )
    lookup = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, detail int",
    )
    salted = salted_join(facts, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(salted)
    assert_same_rows(salted, facts.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcasts):
    facts = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    lookup = spark.range(-1, 30_000).toDF("key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            salted_join(facts, lookup, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 0.2 * 30_000


def test_salt_count_scales_with_key_frequency(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, -1).when(id_col % 50 == 1, -2).otherwise(id_col)
    facts = spark.range(30_000).select(key.alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        hashes_by_salt_count = HotKeys(facts, "key").by_salts
    top_key_hash, second_key_hash = (
        row[0] for row in spark.range(-1, -3, -1).select(F.xxhash64("id")).collect()
    )
    assert hashes_by_salt_count == {1024: [top_key_hash], 64: [second_key_hash]}


def test_salted_join_skips_salting_for_small_lookup(spark):
    joined = salted_join(
        spark.range(1000).withColumn("id", F.lit(1).cast("bigint")),
        spark.range(5),
        ["id"],
    )
    assert "_salt" not in get_physical_plan(joined) and joined.count() == 1000


def test_top_distinct_per_group_deduplicates_across_partitions(spark):
    rows = (
        [("a", 9)] * 200
        + [("a", value) for value in range(9)] * 2
        + [(None, 1), (None, 1), ("b", None)]
    )
    df = make_df(spark, rows, "key string, value int").repartition(5)
    top = ranking.top_distinct_per_group(df, ["key"], [F.desc("value")], 3)
    assert_same_rows(
        top, [("a", 9, 1), ("a", 8, 2), ("a", 7, 3), (None, 1, 1), ("b", None, 1)]
    )


def test_top_per_group_can_exceed_window_group_limit_threshold(spark):
    df = spark.range(6000, numPartitions=3).withColumn("key", F.col("id") % 2)
    top = ranking.top_per_group(df, ["key"], ["id"], 1500)
    assert_same_rows(top, [(i, i % 2, i // 2 + 1) for i in range(3000)])


def test_medians_from_running_totals_are_exact(spark, no_broadcasts):
    rng = random.Random(2)
    group_sizes = {"hot": 1001, "even": 10, None: 4, "one": 1}
    values = {
        key: [round(rng.gauss(0, 50)) / 4 for _ in range(n)]
        for key, n in group_sizes.items()
    }
    weighted_rows = [
        (key, value, n) for key in values for value, n in Counter(values[key]).items()
    ]
    df = make_df(spark, weighted_rows, "key string, value double, n bigint")
    totals = ranking.running_total(
        df, ["key"], "value", "n", magnitude_bucket(F.col("value"))
    )
    medians = totals.groupBy("key").agg(ranking.weighted_median("value"))
    assert_same_rows(
        medians, [(key, float(statistics.median(values[key]))) for key in values]
    )


def test_candidate_pairs_are_complete_and_unique_across_blocks(spark):
    buckets = {"large": range(40), "small": range(3), "alone": range(1)}
    members = [
        (bucket, len(items), item)
        for bucket, items in buckets.items()
        for item in items
    ]
    pairs = generate_candidate_pairs(
        make_df(spark, members, "bucket string, size int, item int"), block_size=7
    )
    assert_same_rows(
        pairs,
        [
            (bucket, *pair)
            for bucket, items in buckets.items()
            for pair in combinations(items, 2)
        ],
    )


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_connected_components_handles_chains_stars_and_loops(spark, edges_per_task):
    expected = [range(60), range(100, 200), range(300, 302)]
    edges = (
        [(i, i + 1) for i in range(59)]
        + [(100, i) for i in expected[1]]
        + [(301, 300), (300, 301), (400, 400)]
    )
    members = defaultdict(list)
    for node, component in to_tuples(
        connected_components(make_df(spark, edges, "a int, b int"), edges_per_task)
    ):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [list(nodes) for nodes in expected]


def test_graph_stays_partitioned_until_contracted(spark, monkeypatch):
    task_counts = defaultdict(list)
    materialize = graphs.materialize

    def spy_materialize(df, label):
        materialized = materialize(df, label)
        task_counts[label].append(len(materialized.inputFiles()))
        return materialized

    monkeypatch.setattr(graphs, "materialize", spy_materialize)
    components = to_tuples(
        connected_components(
            make_df(spark, [(i, i + 1) for i in range(200)], "a int, b int")
        )
    )
    assert (
        len(components) == 201 and len({component for _, component in components}) == 1
    )
    assert task_counts["stars"][0] >= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize("options", [{}, {"tile_links": 10}])
def test_cooccurrence_counts_are_exact_for_any_tile_size(spark, options):
    rng = random.Random(5)
    items_by_owner = [rng.sample(range(90), n) for n in (70, 40, 17, 5, 2, 1)]
    links = [
        (owner, item) for owner, items in enumerate(items_by_owner) for item in items
    ]
    expected = Counter(
        pair for items in items_by_owner for pair in permutations(items, 2)
    )
    result = find_similar_items(
        make_df(spark, links, "owner int, item int"),
        min_similarity=0,
        min_shared=1,
        **options,
    )
    assert_same_rows(
        result.drop("similarity"),
        [(*pair, n_both) for pair, n_both in expected.items()],
    )


@pytest.mark.parametrize("options", [{}, {"tile_links": 100}, {"tile_links": 30}])
def test_top_k_neighbours_are_exact_for_any_tile_size(spark, no_broadcasts, options):
    rng = random.Random(4)
    sizes = [70, 60, 50, 30, 20, 12, *[rng.randint(1, 7) for _ in range(80)]]
    links = [
        (owner, f"i{item}")
        for owner, n in enumerate(sizes)
        for item in rng.sample(range(80), n)
    ]
    links += [(owner, "bestseller") for owner in range(300)]
    owners = defaultdict(set)
    for owner, item in links:
        owners[item].add(owner)

    candidates = defaultdict(list)
    for a, b in permutations(owners, 2):
        if (n_both := len(owners[a] & owners[b])) >= 2:
            candidates[a].append((-n_both / len(owners[a] | owners[b]), -n_both, b))
    expected = [
        (item, rank, other, -n_both, -similarity)
        for item in candidates
        for rank, (similarity, n_both, other) in enumerate(
            sorted(candidates[item])[:3], 1
        )
    ]
    assert_same_rows(
        find_top_k_neighbours(
            make_df(spark, links, "owner int, item string"), 3, **options
        ),
        expected,
    )


@pytest.mark.parametrize("n_items", [2000, 200_000])
def test_link_replication_factor_does_not_grow_with_item_count(spark, n_items):
    links = spark.range(2 * n_items).selectExpr(
        "id div 1000 AS owner", f"id % {n_items} AS item"
    )
    assert (
        assign_links_to_tiles(links, min_shared=2, tile_links=1 << 21).count()
        == 4 * links.count()
    )


def test_owner_linked_to_all_items_does_not_cause_pair_explosion(spark):
    n_items = 300_000
    links = spark.range(2 * n_items).selectExpr(
        f"if(id < {n_items}, -1, id div 2) AS owner", f"id % {n_items} AS item"
    )
    neighbours = find_top_k_neighbours(links, 5)
    assert to_tuples(
        neighbours.groupBy(F.expr("item ^ other"), "rank", "n_both").count()
    ) == [(1, 1, 2, n_items)]


@pytest.mark.parametrize(
    ("n_owners", "n_each", "min_shared"), [(1, 2000, 1), (250_000, 4, 2)]
)
def test_worker_peak_memory_scales_with_links_not_pairs(n_owners, n_each, min_shared):
    owner, item = np.divmod(np.arange(n_owners * n_each), n_each)
    item += n_each * (owner // 10)
    block = np.zeros(len(item), np.int32)
    tile = pa.table(
        {
            "owner": owner,
            "item": item,
            "n": np.bincount(item)[item],
            "block": block,
            "low": block,
        }
    )
    tracemalloc.start()
    try:
        batches = cooccurrence._count_tile_pairs(
            iter(tile.to_batches(10_000)), True, cooccurrence._PairFilter(min_shared)
        )
        n_cooccurrences = sum(batch["n_both"].to_numpy().sum() for batch in batches)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_cooccurrences == n_owners * n_each * (n_each - 1)
    assert peak < 20_000_000 + 30 * len(tile)


def test_top_k_neighbours_are_exact_when_candidates_exceed_batch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_PAIRS_AT_ONCE", 2)
    links = [(owner, item) for owner in range(2) for item in range(100)] + [
        (2, 0),
        (2, 99),
    ]
    neighbours = find_top_k_neighbours(
        make_df(spark, links, "owner int, item int"), 2
    ).filter("item IN (0, 50)")
    assert_same_rows(
        neighbours,
        [
            (0, 1, 99, 3, 1.0),
            (0, 2, 1, 2, 2 / 3),
            (50, 1, 1, 2, 1.0),
            (50, 2, 2, 2, 1.0),
        ],
    )


def test_validity_periods_merge_runs_across_range_partitions(spark):
    rng = random.Random(5)
    records, expected = [], []
    for key, n_records in enumerate([400, 30, 5, 1, 1]):
        seconds = sorted(rng.sample(range(3000), n_records))
        times = [
            datetime(2023, 12, 31, 23, 30) + timedelta(seconds=second)
            for second in seconds
        ]
        change_log = list(
            zip(
                [None] * (key % 2) + times,
                rng.choices(["a", "b", None], [8, 1, 1], k=n_records + 1),
            )
        )
        records += [(key, *record) for record in change_log]
        starts = [
            next(run) for _, run in groupby(change_log, key=lambda record: record[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, i + 1, value, time, ends[i]) for i, (time, value) in enumerate(starts)
        ]
    rng.shuffle(records)
    change_log = make_df(spark, records, "key int, time timestamp_ntz, value string")
    assert_same_rows(
        build_validity_periods(change_log, "key", "time", "value"), expected
    )


def test_hot_key_changes_within_one_second_are_distributed_across_partitions(
    spark, no_broadcasts
):
    time_expr = "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2024-01-01 00:00:00')"
    change_log = spark.range(40_000).selectExpr(
        "7 AS key", f"{time_expr} AS time", "id div 3 % 2 AS value"
    )
    partition_sizes = (
        ranking.with_range_partition_id(change_log, ["key", "time"], "range_no")
        .groupBy("range_no")
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 40_000 / 4
    periods = build_validity_periods(change_log, "key", "time", "value").select(
        "version", "value", "valid_from", "valid_to"
    )
    times = [datetime(2024, 1, 1, microsecond=i) for i in range(0, 40_000, 3)]
    assert_same_rows(
        periods,
        [
            (i + 1, i % 2, *bounds)
            for i, bounds in enumerate(zip(times, [*times[1:], None]))
        ],
    )
