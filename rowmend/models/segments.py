"""Cluster readers into segments by age, country and taste."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.places import UNKNOWN_PLACE
from rowmend.models.ages import estimate_ages
from rowmend.models.recommendations import get_catalogued_reads
from rowmend.models.taste import (
    N_GROUPS,
    get_most_read_books,
    compute_taste_profiles,
    share_columns,
)
from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.locations import parse_location_tolerant
from rowmend.operators.profiling import value_counts
from rowmend.operators.ranking import most_frequent, first_per_group
from rowmend.plans.books import clean_books
from rowmend.plans.users import plausible_age
from rowmend.sources.scratch import materialize

# Countries are hashed into a sparse vector of this size, so that every country is represented.
_N_FEATURES = 1 << 12
# Feature scaling: ten years of age, or a taste share of 0.5, equals one unit of a one-hot country feature.
_AGE_SCALE_YEARS = 10
_TASTE_WEIGHT = 2


def assign_segments(
    users: DataFrame,
    reads: DataFrame,
    k: int = 8,
    seed: int = 0,
    n_taste_groups: int = N_GROUPS,
) -> DataFrame:
    """Return each reader's age, country, n_reads and k-means ``segment``. ``reads`` should be materialized.

    Missing ages are imputed from the reader's country and books. Readers with no books have zero taste
    shares, and readers with an unknown country are equidistant from all countries.
    """
    with_ages = estimate_ages(
        users.select("user_id", "location", plausible_age(F.col("age")).alias("age")),
        reads,
    )
    readers = parse_location_tolerant(with_ages, "location").select(
        "user_id", "age", "estimated_age", "country"
    )
    seeds = get_most_read_books(
        value_counts(reads, ["isbn"], name="n_reads"), n_taste_groups
    )
    share_cols = share_columns(len(seeds))
    if seeds:
        hot_keys = {key: HotKeys(reads, key) for key in ("user_id", "isbn")}
        readers = readers.join(
            compute_taste_profiles(reads, seeds, hot_keys), "user_id", "left"
        ).fillna(0, ["n_reads", *share_cols])
    else:
        readers = readers.withColumn("n_reads", F.lit(0).cast("bigint"))
    readers = materialize(readers, "readers")

    output_cols = ("user_id", "age", "country", "n_reads")
    if readers.isEmpty():
        return readers.select(*output_cols, F.lit(0).alias("segment"))
    features = {
        "years": F.coalesce("age", "estimated_age") / _AGE_SCALE_YEARS,
        "place": F.nullif("country", F.lit(UNKNOWN_PLACE)),
        **{name: F.col(name) * _TASTE_WEIGHT for name in share_cols},
    }
    hasher = FeatureHasher(
        numFeatures=_N_FEATURES, inputCols=list(features), outputCol="features"
    )
    feature_vectors = hasher.transform(readers.withColumns(features)).select(
        *output_cols, "features"
    )
    model = KMeans(k=k, seed=seed, maxIter=15, tol=0.02, predictionCol="segment").fit(
        feature_vectors
    )
    return model.transform(feature_vectors).drop("features")


def describe_segments(
    members: DataFrame, reads: DataFrame, raw_books: DataFrame
) -> DataFrame:
    """Summarise each segment, largest first: size, age, top country, mean reads and most typical book.

    The typical book is the one whose read count in the segment most exceeds the count expected from
    the segment's share of all reads.
    """
    global_window = Window.partitionBy()
    segment_stats = members.groupBy("segment").agg(
        F.count("*").alias("n_readers"),
        F.median("age").alias("median_age"),
        (F.count("age") / F.count("*")).alias("share_with_age"),
        F.avg("n_reads").alias("mean_books"),
        F.sum("n_reads").alias("segment_reads"),
    )
    # There is only one row per segment, so the unpartitioned windows and broadcasts stay small.
    segment_stats = segment_stats.withColumns(
        {
            "share": F.col("n_readers") / F.sum("n_readers").over(global_window),
            "share_of_reads": F.try_divide(
                "segment_reads", F.sum("segment_reads").over(global_window)
            ),
        }
    )
    top_countries = (
        value_counts(members, ["segment", "country"])
        .groupBy("segment")
        .agg(
            most_frequent("country", "count").alias("top_country"),
            (F.max("count") / F.sum("count")).alias("top_country_share"),
        )
    )
    read_counts = value_counts(
        salted_join(reads, members.select("user_id", "segment"), ["user_id"]),
        ["segment", "isbn"],
    )
    excess_reads = F.col("count") - F.col("book_reads") * F.col("share_of_reads")
    book_stats = read_counts.withColumn(
        "book_reads", F.sum("count").over(Window.partitionBy("isbn"))
    ).join(F.broadcast(segment_stats.select("segment", "share_of_reads")), "segment")
    typical_isbns = first_per_group(
        book_stats, ["segment"], [excess_reads.desc(), "isbn"]
    ).select("segment", "isbn")
    typical_books = (
        clean_books(raw_books.join(F.broadcast(typical_isbns), "isbn"))
        .groupBy("segment")
        .agg(F.min("isbn").alias("typical_isbn"), F.min("title").alias("typical_title"))
    )
    return (
        segment_stats.join(top_countries, "segment")
        .join(typical_books, "segment", "left")
        .select(
            F.row_number()
            .over(Window.orderBy(F.desc("n_readers"), "segment"))
            .alias("segment"),
            "n_readers",
            "share",
            "median_age",
            "share_with_age",
            "top_country",
            "top_country_share",
            "mean_books",
            "typical_isbn",
            "typical_title",
        )
    )


def segment_readers(
    users: DataFrame, ratings: DataFrame, raw_books: DataFrame, k: int = 8
) -> DataFrame:
    """Cluster all readers into at most ``k`` segments and summarise each segment."""
    reads = materialize(get_catalogued_reads(ratings, raw_books), "reads")
    return describe_segments(
        materialize(assign_segments(users, reads, k), "segments"), reads, raw_books
    )
