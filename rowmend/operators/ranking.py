"""Skew-resistant ranks, running totals and medians that never require a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.session import get_shuffle_partitions
from rowmend.sources.scratch import materialize

# Largest rank limit for which Spark applies the window group limit before the shuffle as well as after it.
_MAX_RANK_PUSHDOWN = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Each input partition shuffles at most k rows per group."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if k > _MAX_RANK_PUSHDOWN:
        local_rank = F.row_number().over(
            Window.partitionBy("_task", *keys).orderBy(*order)
        )
        locally_ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
            "_place", local_rank
        )
        df = locally_ranked.filter(F.col("_place") <= k).drop("_task", "_place")
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= k)


def top_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` distinct rows per group. Only exact duplicates may tie in ``order``.

    Deduplicating first would shuffle the whole table. Instead, each partition keeps its own top k
    distinct rows per group, and only those candidates are shuffled and deduplicated.
    """
    local_window = Window.partitionBy("_task", *keys).orderBy(*order)
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
        "_rank", F.dense_rank().over(local_window)
    )
    return top_per_group(
        ranked.filter(F.col("_rank") <= k).drop("_task", "_rank").distinct(),
        keys,
        order,
        k,
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that make ``F.min`` order rows by these columns with nulls last."""
    return [
        field
        for name in names
        for field in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))
    ]


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.struct(
            (-F.col(count_column)).alias("rarity"), F.col(value_column).alias("value")
        )
    )["value"]


def with_range_partition_id(
    df: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Range-partition the rows by ``order`` and add each row's partition ID as column ``name``.

    Range boundaries are sampled and can differ between runs, so the result is materialized to give
    all consumers the same IDs.
    """
    partitioned = df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *order)
    return materialize(partitioned.withColumn(name, F.spark_partition_id()), "ranges")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    weight: str,
    band: Column,
    total_column: str = "group_total",
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per group as ``running_total``, and the group's sum as ``total_column``.

    ``band`` splits each group into ranges; rows are sorted by band, then by ``order``. One window
    runs over the band totals and another within each band, so a window partition holds either one
    band or one row per band. Null keys are treated like any other key.
    """
    banded = df.withColumn("_band", F.struct(*keys, band.alias("_position")))
    group_window = Window.partitionBy(
        F.struct(F.lit(0), *[F.col("_band")[key] for key in keys])
    )
    cumulative_window = group_window.orderBy("_band._position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = (
        banded.groupBy("_band")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_band",
            (F.sum("_weight").over(cumulative_window) - F.col("_weight")).alias(
                "_before"
            ),
            F.sum("_weight").over(group_window).alias(total_column),
        )
    )
    band_window = (
        Window.partitionBy("_band")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        banded.withColumn("_within", F.sum(weight).over(band_window))
        .join(offsets, "_band")
        .withColumn("running_total", F.col("_before") + F.col("_within"))
        .drop("_band", "_before", "_within")
    )


def weighted_median(value_column: str, total_column: str = "group_total") -> Column:
    """Return an aggregate that computes the exact weighted median from the output of ``running_total``."""
    doubled_running_total = 2 * F.col("running_total")
    lower = F.min(
        F.when(doubled_running_total >= F.col(total_column), F.col(value_column))
    )
    upper = F.min(
        F.when(doubled_running_total > F.col(total_column), F.col(value_column))
    )
    return lower / 2 + upper / 2
