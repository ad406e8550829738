"""Build SCD Type 2 validity periods from a change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.operators.ranking import with_range_partition_id


def build_validity_periods(
    records: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Collapse each key's consecutive records with equal values into (key, version, value, valid_from, valid_to).

    Expects at most one record per key and time; null times sort first. The log is range-partitioned by
    key and time. Runs of equal values are found within each partition, then merged across partition
    boundaries using one summary row per key and partition. A heavily skewed key is therefore spread
    over many tasks, however tightly its timestamps are clustered.
    """
    range_window = Window.partitionBy(key, "range_no").orderBy("valid_from")
    # Wrap the value in a struct to distinguish a null value from "no previous record".
    state = F.struct(F.col(value_column).alias("value"))
    change_log = records.select(
        key, F.col(time_column).alias("valid_from"), state.alias("state")
    )
    runs = (
        with_range_partition_id(change_log, [key, "valid_from"], "range_no")
        .withColumn(
            "is_repeat", F.col("state").eqNullSafe(F.lag("state").over(range_window))
        )
        .filter(~F.col("is_repeat"))
        .withColumns(
            {
                "run_no": F.row_number().over(range_window),
                "run_end": F.lead("valid_from").over(range_window),
            }
        )
        .withColumn("slot", F.struct(key, "range_no"))
    )
    range_summaries = runs.groupBy(key, "range_no").agg(
        F.count("*").alias("n_runs"),
        F.min_by(F.struct("state", "valid_from", "run_end"), "run_no").alias("opening"),
        F.max_by("state", "run_no").alias("closing_state"),
    )

    key_window = Window.partitionBy(key).orderBy("range_no")
    # Sort descending to use an unbounded-preceding frame, which Spark evaluates in linear time.
    later_ranges_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("range_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_previous_run = F.col("opening.state").eqNullSafe(
        F.lag("closing_state").over(key_window)
    )
    first_change = F.when(F.col("carried"), F.col("opening.run_end")).otherwise(
        F.col("opening.valid_from")
    )
    n_changes = F.col("n_runs") - F.col("carried").cast("int")
    cumulative_changes = F.sum(n_changes).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    boundary_adjustments = range_summaries.withColumn(
        "carried", continues_previous_run
    ).select(
        F.struct(key, "range_no").alias("slot"),
        "carried",
        (cumulative_changes - F.col("n_runs")).alias("version_offset"),
        F.min(first_change).over(later_ranges_window).alias("next_change"),
    )
    return (
        runs.join(boundary_adjustments, "slot")
        .filter((F.col("run_no") > 1) | ~F.col("carried"))
        .select(
            key,
            (F.col("version_offset") + F.col("run_no")).cast("int").alias("version"),
            F.col("state.value").alias(value_column),
            "valid_from",
            F.coalesce("run_end", "next_change").alias("valid_to"),
        )
    )
