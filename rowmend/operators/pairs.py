"""Candidate pair generation for the similarity operators, using blocks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.session import get_shuffle_partitions

BLOCK_SIZE = 256


def generate_candidate_pairs(
    members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Given rows (bucket, size, item), return (bucket, a, b) for every pair of items in a bucket, with a < b.

    Callers should choose buckets that are small by design. A bucket that still exceeds ``block_size``
    is hash-partitioned into blocks, and each pair of blocks is aggregated into its own row. This
    produces every pair without any single task having to hold or cross join a large bucket.
    """
    n_blocks = F.ceil(F.col("size") / block_size).cast("int")
    block = F.col("block")
    low = F.col("low")
    high = F.col("high")
    replicated_members = members.filter(F.col("size") > 1).select(
        "bucket",
        "item",
        F.pmod(F.hash("item"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other_block"),
    )
    block_pairs = (
        replicated_members.withColumns(
            {
                "low": F.least(block, "other_block"),
                "high": F.greatest(block, "other_block"),
            }
        )
        # Fix the partition count: AQE would coalesce partitions based on their small pre-explode size.
        .repartition(
            get_shuffle_partitions(members.sparkSession), "bucket", "low", "high"
        )
        .groupBy("bucket", "low", "high")
        .agg(
            F.collect_list(F.when(block == low, F.col("item"))).alias("lows"),
            F.collect_list(F.when(block == high, F.col("item"))).alias("highs"),
        )
    )
    return (
        block_pairs.withColumn("x", F.explode("lows"))
        .withColumn("y", F.explode("highs"))
        .filter((low < high) | (F.col("x") < F.col("y")))
        .select("bucket", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
