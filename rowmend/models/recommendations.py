"""Book recommendations based on taste group popularity and item-item similarity.

The ranking is exact without scoring each reader against the whole catalogue. A book that is not similar to any
of a reader's books is scored only by its share of the reads in the reader's taste group. Among such books, only
the group's top-ranked unread ones can reach the top k, so the cost scales with the number of reads.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.models.taste import (
    N_GROUPS,
    dominant_group,
    get_most_read_books,
    compute_taste_profiles,
)
from rowmend.operators.cooccurrence import find_similar_items
from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.profiling import value_counts
from rowmend.operators.ranking import top_per_group
from rowmend.operators.shaping import union_by_name
from rowmend.plans.ratings import reader_book_pairs
from rowmend.sources.scratch import materialize
from rowmend.steps import run_steps

# Global popularity is only used to break ties and pad lists that would otherwise be short.
_EVERYONE_WEIGHT = 1e-6
_FIRST_DEPTH_PER_PICK = 50


def get_catalogued_reads(ratings: DataFrame, raw_books: DataFrame) -> DataFrame:
    """Return distinct (user_id, isbn) pairs for books in the catalogue, regardless of rating."""
    catalogue_isbns = raw_books.select("isbn").distinct()
    reads = salted_join(
        reader_book_pairs(ratings),
        catalogue_isbns,
        ["isbn"],
        "left_semi",
        HotKeys(ratings, "isbn"),
    )
    return reads.select("user_id", "isbn")


def recommend(
    reads: DataFrame,
    k: int = 10,
    n_bestsellers: int = 20,
    n_groups: int = N_GROUPS,
    min_similarity: float = 0.3,
    min_shared: int = 3,
) -> DataFrame:
    """Recommend ``k`` unread books, or all that remain, to each reader of at least one non-bestseller.

    Returns user_id, rank and isbn. Bestsellers contribute to taste profiles but are not recommended. A
    book's score is its share of the reads in the reader's taste group (one of ``n_groups``) plus its mean
    similarity to the reader's books. Ties are broken by ascending ISBN.

    Similarity is the Jaccard index of two books' readers. It only counts for pairs that reach
    ``min_similarity`` with at least ``min_shared`` shared readers, such as volumes of a series; weaker
    overlap is mostly noise. As a result, even books with few readers can be recommended.
    """
    reads = materialize(reads, "reads")
    top_books = get_most_read_books(
        value_counts(reads, ["isbn"], name="n_reads"), max(n_bestsellers + 1, n_groups)
    )
    if len(top_books) <= n_bestsellers:
        return reads.select("user_id", F.lit(1).alias("rank"), "isbn").limit(0)
    seeds = dict(list(top_books.items())[:n_groups])
    is_candidate = ~F.col("isbn").isin(*list(top_books)[:n_bestsellers])
    hot_keys = {key: HotKeys(reads, key) for key in ("user_id", "isbn")}

    groups = compute_taste_profiles(reads, seeds, hot_keys).select(
        "user_id", "n_reads", dominant_group(len(seeds)).alias("group")
    )
    group_reads = materialize(
        salted_join(
            reads.filter(is_candidate), groups, ["user_id"], hot=hot_keys["user_id"]
        ),
        "grouped",
    )
    book_shares = _compute_group_shares(group_reads, len(seeds))
    steps = {
        "offers by taste": partial(
            _generate_group_candidates, group_reads, book_shares, k
        ),
        "offers of companions": partial(
            _generate_similar_book_candidates,
            group_reads,
            book_shares,
            min_similarity,
            min_shared,
        ),
    }
    candidates = union_by_name(run_steps(reads.sparkSession, steps).values())

    # Round so that floating-point summation order does not affect tie-breaking.
    score = (F.max("share") + F.round(F.sum("similarity"), 12)).alias("score")
    unread = (
        candidates.groupBy("user_id", "isbn")
        .agg(score)
        .join(group_reads, ["user_id", "isbn"], "left_anti")
    )
    return top_per_group(unread, ["user_id"], [F.desc("score"), "isbn"], k).select(
        "user_id", "rank", "isbn"
    )


def _compute_group_shares(read: DataFrame, n_groups: int) -> DataFrame:
    """Return a ``shares`` array per book, holding its share of each group's reads."""
    totals = dict(value_counts(read, ["group"]).collect())
    global_share = _EVERYONE_WEIGHT * F.count("*") / sum(totals.values())
    shares = [
        F.count_if(F.col("group") == group) / totals.get(group, 1) + global_share
        for group in range(n_groups)
    ]
    return materialize(
        read.groupBy("isbn").agg(F.array(*shares).alias("shares")), "group-shares"
    )


def _generate_group_candidates(read: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Return enough of each reader's group ranking to include ``k`` unread books, or the entire ranking.

    The ranking depth is increased until it is sufficient for every reader.
    """
    shares = books.select("isbn", F.posexplode("shares").alias("group", "share"))
    depth = _FIRST_DEPTH_PER_PICK * k
    while True:
        top_books = materialize(
            top_per_group(shares, ["group"], [F.desc("share"), "isbn"], depth, "place"),
            "list-heads",
        )
        # Already-read books cannot push a top-k unread book beyond rank n_reads + k.
        n_already_read = F.count_if(F.col("place") < F.col("n_reads") + k)
        ranked_reads = salted_join(read, top_books, ["group", "isbn"], "left")
        reader_depths = materialize(
            ranked_reads.groupBy("user_id", "group").agg(
                (n_already_read + k).alias("depth")
            ),
            "depths",
        )
        if reader_depths.filter(F.col("depth") > depth).isEmpty():
            break
        depth *= 8
    reader_ranks = reader_depths.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int")))
    )
    candidates = salted_join(reader_ranks, top_books, ["group", "place"])
    return candidates.select("user_id", "isbn", "share", F.lit(0.0).alias("similarity"))


def _generate_similar_book_candidates(
    read: DataFrame, books: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return similar books for each read, with their group share and contribution to the reader's mean similarity."""
    similar_books = find_similar_items(
        read.select("user_id", "isbn").toDF("owner", "item"), min_similarity, min_shared
    )
    with_shares = similar_books.join(books.withColumnRenamed("isbn", "other"), "other")
    candidates = materialize(
        with_shares.withColumnRenamed("item", "isbn"), "companions"
    )
    return salted_join(read, candidates, ["isbn"]).select(
        "user_id",
        F.col("other").alias("isbn"),
        F.get("shares", F.col("group")).alias("share"),
        (F.col("similarity") / F.col("n_reads")).alias("similarity"),
    )
