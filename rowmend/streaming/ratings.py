"""Streaming jobs for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.plans.ratings import filter_by_min_rating
from rowmend.session import can_broadcast
from rowmend.sources.scratch import materialize
from rowmend.streaming.runner import StreamJob, materialize_aggregate


def keep_book_scores(
    ratings: DataFrame, raw_books: DataFrame, table_uri: str
) -> StreamJob:
    """Maintain each catalogue book's reader count, vote count and mean score, using each user's highest rating."""
    return materialize_aggregate(
        book_scores(ratings, raw_books), ["isbn"], table_uri
    )._replace(partitions_state=True)


def book_scores(ratings: DataFrame, raw_books: DataFrame) -> DataFrame:
    """Compute the running n_readers, n_votes and mean_score per isbn, keeping all state in the JVM.

    A rating of r is exploded into levels 0 to r, which are deduplicated per user and book. The number of positive
    levels then equals the user's highest rating, so a higher rating needs no retraction:
    level 0 adds a reader, level 1 adds a vote, and each level from 1 up adds one point.
    """
    catalog_isbns = materialize(raw_books.select("isbn").distinct(), "catalogued")
    level = F.col("level")
    valid_ratings = filter_by_min_rating(ratings, 0)
    is_broadcastable = can_broadcast(catalog_isbns)
    if is_broadcastable:
        # Keep unknown books out of the state store. A shuffle join would be skewed by bestsellers.
        valid_ratings = valid_ratings.join(
            F.broadcast(catalog_isbns), "isbn", "left_semi"
        )
    # Shuffle each rating as one row, and only explode it in the task that holds its deduplication state.
    partitioned = valid_ratings.repartition("user_id", "isbn")
    levels = partitioned.select(
        "user_id", "isbn", F.explode(F.sequence(F.lit(0), "book_rating")).alias("level")
    )
    n_votes = F.count_if(level == 1)
    scores = (
        levels.dropDuplicates()
        .groupBy("isbn")
        .agg(
            F.count_if(level == 0).alias("n_readers"),
            n_votes.alias("n_votes"),
            F.try_divide(F.count_if(level > 0), n_votes).alias("mean_score"),
        )
    )
    return (
        scores if is_broadcastable else scores.join(catalog_isbns, "isbn", "left_semi")
    )
