"""Single-pass approximate aggregations using fixed-size sketches, for tables too large to count exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.operators.shaping import explode_to_rows, column

# 2**15 registers give a standard error of 0.6%.
_HLL_BITS = 15
_MERGE_TASKS = 256


def _merge_bucket() -> Column:
    # Merge sketches in two stages so that no single task receives a sketch from every input partition.
    return (F.spark_partition_id() % _MERGE_TASKS).alias("lane")


def frequent_values(df: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Return the non-null values that make up at least ``min_share`` of a column (heavy hitters).

    The result has the columns ``col_name``, rows_estimate and n_total, and at most 2 / ``min_share`` rows.
    There are no false negatives, and no value below 70% of ``min_share`` is reported. Counts are
    overestimated by at most 15% of ``min_share`` times the exact ``n_total``.
    """
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    partial_sketches = (
        df.filter(column(col_name).isNotNull())
        .groupBy(_merge_bucket())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", column(col_name), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant so that empty partitions emit no sketch; Spark 4.1 fails to merge an empty one.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    candidates = merged.select(
        F.inline(top_k).alias(col_name, "rows_estimate"), "n_total"
    )
    return candidates.filter(
        F.col("rows_estimate") >= F.col("n_total") * (0.85 * min_share)
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column using HyperLogLog.

    Returns one row per column: column_name, exact n_rows and n_null, and distinct_estimate.
    """
    col_names = df.columns
    hashes = [
        F.when(column(name).isNotNull(), F.xxhash64(column(name))) for name in col_names
    ]
    partial_sketches = df.groupBy(_merge_bucket()).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count(column(name)).alias(f"filled_{i}")
            for i, name in enumerate(col_names)
        ],
        *[
            F.hll_sketch_agg(hashed, _HLL_BITS).alias(f"sketch_{i}")
            for i, hashed in enumerate(hashes)
        ],
    )
    merged = partial_sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[
            F.coalesce(F.sum(f"filled_{i}"), F.lit(0)).alias(f"filled_{i}")
            for i in range(len(col_names))
        ],
        *[
            F.hll_union_agg(f"sketch_{i}").alias(f"sketch_{i}")
            for i in range(len(col_names))
        ],
    )
    metrics = {
        name: {
            "n_rows": F.col("n_rows"),
            "n_null": F.col("n_rows") - F.col(f"filled_{i}"),
            # Union the sketch with itself so that the estimate depends only on the set of values,
            # not on the input order.
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_union(f"sketch_{i}", f"sketch_{i}")
            ),
        }
        for i, name in enumerate(col_names)
    }
    return merged.select(explode_to_rows("column_name", metrics))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return n_rows and the named approximate quantiles for each group.

    Each estimate is an observed value whose rank is within ``rank_error`` of the requested quantile.
    """
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(4 / rank_error)
    )
    return (
        df.groupBy(*keys)
        .agg(F.count(value_col).alias("n_rows"), estimates.alias("_estimates"))
        .select(
            *keys,
            "n_rows",
            *[F.get("_estimates", i).alias(name) for i, name in enumerate(quantiles)],
        )
    )
