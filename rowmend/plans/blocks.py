"""Parse a very large CSV file stored as consecutive text blocks, with columns block_id and body.

A block boundary can fall anywhere, even inside an escaped (doubled) quote. A block starts inside a
quoted field if and only if an odd number of quotes precedes it, so running totals of a few per-block
counts are enough to locate record boundaries. Only fragments of records that span blocks are grouped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.csv_text import (
    count_quotes,
    split_at_record_boundaries,
    unquote_field,
    split_fields,
)
from rowmend.operators.ranking import running_total
from rowmend.sources.scratch import materialize
from rowmend.sources.tables import Dataset

_BAND_BITS = 16


def read_blocks(blocks: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse blocks into data records with a ``record_no`` and string columns mapped by position.

    The header is record 0. Short records are padded with nulls and long records are truncated.
    Empty lines count towards ``record_no`` but produce no row.
    """
    fragments = blocks.join(_compute_block_offsets(blocks), "block_id").select(
        "block_id",
        "ends_before",
        "n_ends",
        F.posexplode(
            split_at_record_boundaries(F.col("body"), F.col("in_quotes"))
        ).alias("place", "record"),
    )
    fragments = fragments.withColumn("record_no", F.col("ends_before") + F.col("place"))
    is_complete = (F.col("place") > 0) & (F.col("place") < F.col("n_ends"))
    sorted_fragments = F.array_sort(F.collect_list(F.struct("block_id", "record")))[
        "record"
    ]
    reassembled = (
        fragments.filter(~is_complete)
        .groupBy("record_no")
        .agg(F.array_join(sorted_fragments, "").alias("record"))
    )
    records = (
        fragments.filter(is_complete).select("record_no", "record").union(reassembled)
    )

    record = F.regexp_replace("record", r"\r?\n\z", "")
    parsed = records.filter(
        (F.col("record_no") > 0) & ~F.col("record").isin("", "\n", "\r\n")
    ).select("record_no", F.explode(F.array(split_fields(record))).alias("fields"))
    field_cols = [
        unquote_field(F.get("fields", i)).alias(name)
        for i, name in enumerate(dataset.columns)
    ]
    return parsed.select("record_no", *field_cols)


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the quote state and record offset of each block.

    ``in_quotes`` flags blocks that start inside a quoted field. ``n_ends`` counts the record terminators
    in the block, and ``ends_before`` counts those in all preceding blocks.
    """

    def with_exclusive_prefix_sum(df: DataFrame, col_name: str) -> DataFrame:
        totals = running_total(
            df, [], "block_id", col_name, F.shiftright("block_id", _BAND_BITS)
        )
        return totals.withColumn(
            "before", F.col("running_total") - F.col(col_name)
        ).drop("running_total", "group_total")

    line_feed = F.lit("\n")
    counts = blocks.select(
        "block_id",
        count_quotes(F.col("body")).alias("n_quotes"),
        F.regexp_count("body", line_feed).alias("n_feeds"),
        F.regexp_count(F.regexp_replace("body", '"[^"]*+"?', ""), line_feed).alias(
            "n_unquoted"
        ),
    )
    in_quotes = F.col("before") % 2 == 1
    # If a block starts inside quotes, its quoted and unquoted line feed counts are swapped.
    n_ends = F.when(in_quotes, F.col("n_feeds") - F.col("n_unquoted")).otherwise(
        F.col("n_unquoted")
    )
    block_states = with_exclusive_prefix_sum(
        materialize(counts, "block-counts"), "n_quotes"
    )
    block_states = block_states.select(
        "block_id", in_quotes.alias("in_quotes"), n_ends.alias("n_ends")
    )
    return materialize(
        with_exclusive_prefix_sum(block_states, "n_ends").withColumnRenamed(
            "before", "ends_before"
        ),
        "block-starts",
    )
