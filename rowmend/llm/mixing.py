"""Mix sources to target weights using deterministic hash-based sampling.

Each source reaches its target through full passes plus one partial pass, which samples the documents
whose hash is below a threshold. The threshold is found with histograms, so documents are never sorted.
Samples are nested: every document selected under a smaller budget is also selected under a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.llm.staging import stage

_BUCKET_BITS = 10
_POSITION_BITS = 60


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.array(*[F.lit(float(weight)) for weight in weights]),
        source_idx % len(weights),
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def compute_mix_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix contains.

    Returns doc_id, size, source_size, target, taken (words, including repeats) and copies for every input row.

    The budget is ``budget_share`` of the total word count, allocated by the (source, weight) rows in ``weights``.
    Each target is capped at ``max_repeats`` times the source's size, and the excess goes to the other sources.
    Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or empty
    text has size 0. Rows with the same id and text each count, and are included or excluded together; they are
    included if both choices are equally close to the target. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    sizes = _compute_doc_sizes(docs, seed)
    sizes_with_plan = sizes.join(
        _build_sampling_plan(sizes, weights, budget_share, max_repeats), "key"
    )
    copies = _copies()
    return sizes_with_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated the number of times given by ``compute_mix_counts``."""
    plan = _build_sampling_plan(
        _compute_doc_sizes(docs, seed), weights, budget_share, max_repeats
    )
    docs_with_plan = docs.select(
        _source_key(), _position(seed), F.struct("*").alias("row")
    ).join(plan, "key")
    return docs_with_plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies()))
    ).select("row.*")


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _position(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _POSITION_BITS
    ).alias("position")


def _copies() -> Column:
    return F.col("passes") + (F.col("position") < F.col("threshold")).cast("int")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return stage(docs.select("doc_id", _source_key(), _position(seed), size), "sizes")


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return key, source_size, target, passes and threshold for each source.

    While ``missing`` is positive, ``threshold`` is the start of the bucket that contains the exact threshold.
    """
    plan = stage(
        _allocate_source_targets(sizes, weights, budget_share, max_repeats), "targets"
    )
    for shift in range(_POSITION_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        unresolved = plan.filter(F.col("missing") > 0).select(
            "key", "threshold", "missing"
        )
        if unresolved.isEmpty():
            break
        refined = _refine_thresholds(sizes, unresolved, shift)
        updated_columns = {
            name: F.coalesce(f"new_{name}", name) for name in ("threshold", "missing")
        }
        plan = stage(
            plan.join(refined, "key", "left")
            .withColumns(updated_columns)
            .select(plan.columns),
            "thresholds",
        )
    return plan.drop("missing")


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets its weight times a common level, up to its cap."""
    weights_by_key = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_by_key, "key", "left")
    )
    size = F.col("source_size")
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    cap = F.when(weight.isNotNull(), size * max_repeats).otherwise(0)

    # For each source, compute the level assuming only the preceding sources are capped. The maximum is the true level.
    saturation_window = Window.orderBy(size / weight, "key")
    capped_total = F.coalesce(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy((size / weight).desc(), F.desc("key")).rowsBetween(
            Window.unboundedPreceding, 0
        )
    )
    global_window = Window.partitionBy()
    levels = sources.withColumn(
        "level",
        (F.sum(size).over(global_window) * budget_share - capped_total)
        / uncapped_weight,
    )
    target = F.least(cap.cast("double"), F.max("level").over(global_window) * weight)

    passes = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    return levels.select("key", "source_size", target.alias("target")).withColumns(
        {
            "passes": passes,
            "threshold": F.lit(0).cast("long"),
            "missing": F.col("target") - passes * size,
        }
    )


def _refine_thresholds(
    sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each source's boundary bucket into smaller buckets and find the one that contains the threshold."""
    bucket = F.shiftright(F.col("position") - F.col("threshold"), shift)
    histogram = (
        sizes.filter(F.col("size") > 0)
        .join(unresolved, "key")
        .filter(bucket.between(0, 2**_BUCKET_BITS - 1))
        .groupBy(
            "key",
            "missing",
            (F.col("threshold") + F.shiftleft(bucket, shift)).alias("start"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("start")
    ) - F.col("words")
    remaining_words = F.col("rest")
    bucket_words = F.col("words")
    boundary = histogram.withColumn("rest", F.col("missing") - preceding_words).filter(
        (remaining_words > 0) & (remaining_words <= bucket_words)
    )
    has_single_position = F.col("first") == F.col("last")
    nearest_threshold = F.when(
        2 * remaining_words >= bucket_words, F.col("last") + 1
    ).otherwise(F.col("first"))
    return boundary.select(
        "key",
        F.when(has_single_position, nearest_threshold)
        .otherwise(F.col("start"))
        .alias("new_threshold"),
        F.when(has_single_position, 0.0)
        .otherwise(remaining_words)
        .alias("new_missing"),
    )
