"""Cleaning for the ratings, and reports that join them to books and users.

A rating of 0 is implicit: the book was read but not scored. Ratings can be heavily skewed towards one
book or user, so they are pre-aggregated by user and book and then joined with salting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.isbn import is_well_formed_isbn, isbn_key
from rowmend.functions.text import empty_to_null
from rowmend.operators.cooccurrence import find_top_k_neighbours
from rowmend.operators.joins import HotKeys, salted_join
from rowmend.operators.profiling import sum_where, value_counts
from rowmend.operators.ranking import first_per_group, nulls_last, top_per_group
from rowmend.operators.shaping import empty_as_null, take_first_rows, rename_columns
from rowmend.operators.validation import ValidationResult, validate
from rowmend.plans.books import clean_books, repair_books
from rowmend.plans.users import clean_users
from rowmend.sources.scratch import materialize
from rowmend.sources.tables import RATINGS

MIN_SCORE, MAX_SCORE = 1, 10
MIN_LIKED_RATING = 8


def rename_ratings(raw: DataFrame) -> DataFrame:
    """Rename the ratings' CSV headers to the dataset's column names."""
    return rename_columns(raw, dict(zip(RATINGS.headers, RATINGS.columns)))


def filter_by_min_rating(ratings: DataFrame, lowest: int) -> DataFrame:
    """Keep rows with a non-null user_id and isbn and a rating from ``lowest`` to 10."""
    has_keys = F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
    return ratings.filter(has_keys & F.col("book_rating").between(lowest, MAX_SCORE))


def reader_book_pairs(ratings: DataFrame, lowest: int | None = None) -> DataFrame:
    """Return distinct (user_id, isbn) pairs, limited to ratings from ``lowest`` to 10 if ``lowest`` is given."""
    filtered = ratings if lowest is None else filter_by_min_rating(ratings, lowest)
    return filtered.select("user_id", "isbn").dropna().distinct()


def votes(ratings: DataFrame) -> DataFrame:
    """Return the highest explicit rating (1 to 10) per user and book as user_id, isbn and score."""
    return (
        filter_by_min_rating(ratings, MIN_SCORE)
        .groupBy("user_id", "isbn")
        .agg(F.max("book_rating").alias("score"))
    )


def _vote_aggregates() -> list[Column]:
    return [F.count("score").alias("n_votes"), F.avg("score").alias("mean_score")]


def validate_ratings(ratings: DataFrame) -> ValidationResult:
    """Quarantine rows that lack a user ID, a well-formed ISBN or a rating from 0 to 10."""
    rating = F.col("book_rating")
    return validate(
        ratings,
        {
            "no_user": F.col("user_id").isNull(),
            "bad_isbn": ~is_well_formed_isbn(isbn_key(F.col("isbn"))),
            "bad_rating": rating.isNull() | ~rating.between(0, MAX_SCORE),
        },
    )


def clean_ratings(valid_ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and normalized ISBN, keeping the highest rating and counting source rows in n_rows."""
    return valid_ratings.groupBy("user_id", isbn_key(F.col("isbn")).alias("isbn")).agg(
        F.max("book_rating").alias("rating"), F.count("*").alias("n_rows")
    )


def enrich_ratings(
    ratings: DataFrame, raw_books: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Left join cleaned book and user attributes to the ratings, keeping exactly one row per rating."""
    book_cols = ("title", "author", "year")
    books = (
        clean_books(empty_as_null(raw_books))
        .groupBy("isbn")
        .agg(F.min(F.struct(*nulls_last(*book_cols))).alias("book"))
        .select(
            "isbn",
            F.lit(True).alias("book_found"),
            *[F.col("book")[name].alias(name) for name in book_cols]
        )
    )
    users = clean_users(raw_users).select(
        "user_id", F.lit(True).alias("user_found"), "age", "country"
    )
    # Join users first so that the wide title column goes through one fewer shuffle.
    with_users = salted_join(ratings, users, ["user_id"], "left")
    return (
        salted_join(with_users, books, ["isbn"], "left", HotKeys(ratings, "isbn"))
        .fillna(False, ["book_found", "user_found"])
        .select(
            *RATINGS.columns, "book_found", *book_cols, "user_found", "age", "country"
        )
    )


def audit_orphan_ratings(
    ratings: DataFrame, raw_books: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Count ratings by book and user match status: matched, fixable (books only), unknown or missing."""
    catalogue_isbns = raw_books.select("isbn").dropna().distinct()
    known_keys = catalogue_isbns.select(
        isbn_key(F.col("isbn")).alias("key"), F.lit(True).alias("by_key")
    ).distinct()
    unmatched_isbns = (
        ratings.select("isbn")
        .dropna()
        .distinct()
        .join(catalogue_isbns, "isbn", "left_anti")
    )
    # Only ISBNs with no exact match in the catalogue need a status, and there are few of them.
    unmatched_status = (
        unmatched_isbns.withColumn("key", isbn_key(F.col("isbn")))
        .join(known_keys, "key", "left")
        .select(
            "isbn",
            F.when(F.col("by_key"), "fixable")
            .otherwise("unknown")
            .alias("stray_status"),
        )
    )
    known_users = raw_users.select("user_id", F.lit("matched").alias("known_status"))
    labelled = salted_join(
        ratings.select("user_id", "isbn"), unmatched_status, ["isbn"], "left"
    )
    labelled = salted_join(
        labelled, known_users, ["user_id"], "left", HotKeys(ratings, "user_id")
    )
    book_status = F.when(F.col("isbn").isNull(), "missing").otherwise(
        F.coalesce("stray_status", F.lit("matched"))
    )
    user_status = F.when(F.col("user_id").isNull(), "missing").otherwise(
        F.coalesce("known_status", F.lit("unknown"))
    )
    return labelled.groupBy(
        book_status.alias("book_status"), user_status.alias("user_status")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("isbn").alias("n_isbns"),
        F.count_distinct("user_id").alias("n_users"),
    )


def get_top_rated_books(
    ratings: DataFrame, raw_books: DataFrame, k: int = 100, min_votes: int = 10
) -> DataFrame:
    """Return the top ``k`` catalogue books by mean score, each with its lexicographically first cleaned title."""
    sort_order = [F.desc("mean_score"), F.desc("n_votes"), "isbn"]
    book_stats = (
        votes(ratings)
        .groupBy("isbn")
        .agg(*_vote_aggregates())
        .filter(F.col("n_votes") >= min_votes)
    )
    top_books = take_first_rows(
        book_stats.join(raw_books.select("isbn").distinct(), "isbn", "left_semi"),
        k,
        sort_order,
    )
    # At most k books remain, which bounds the broadcast and the unpartitioned window.
    return (
        clean_books(raw_books.join(F.broadcast(top_books), "isbn"))
        .groupBy("isbn", "n_votes", "mean_score")
        .agg(F.min(empty_to_null(F.col("title"))).alias("title"))
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("rank"),
            "isbn",
            "title",
            "n_votes",
            "mean_score",
        )
    )


def aggregate_ratings_by_author(ratings: DataFrame, raw_books: DataFrame) -> DataFrame:
    """Return each author's book count, vote count, distinct voter count and mean score.

    Distinct voters are computed as the vote count of the author's most-voted book plus the users
    who voted only on the author's other books. This avoids fanning out a bestseller's votes to
    every author the catalogue lists for it.
    """
    user_votes = materialize(votes(ratings), "votes")
    book_stats = user_votes.groupBy("isbn").agg(
        F.count("*").alias("votes"), F.sum("score").alias("points")
    )
    author_isbns = repair_books(raw_books).select("author", "isbn").dropna().distinct()
    books = materialize(
        salted_join(
            author_isbns, book_stats, ["isbn"], "left", HotKeys(raw_books, "isbn")
        ),
        "books",
    )
    author_stats = books.groupBy("author").agg(
        F.count("*").alias("n_books"),
        sum_where("votes").alias("n_votes"),
        (F.sum("points") / F.sum("votes")).alias("mean_score"),
        F.max(F.struct("votes", "isbn")).alias("lead"),
    )
    most_voted_books = author_stats.select(
        "author", F.col("lead.isbn").alias("lead_isbn")
    )
    other_books = salted_join(
        books.filter(F.col("votes") > 0).select("author", "isbn"),
        most_voted_books,
        ["author"],
    )
    other_books = other_books.filter(F.col("isbn") != F.col("lead_isbn"))
    additional_readers = (
        salted_join(user_votes.select("user_id", "isbn"), other_books, ["isbn"])
        .select("author", "user_id", F.col("lead_isbn").alias("isbn"))
        .join(user_votes, ["user_id", "isbn"], "left_anti")
        .groupBy("author")
        .agg(F.count_distinct("user_id").alias("further"))
    )
    n_readers = F.coalesce("lead.votes", F.lit(0)) + F.coalesce("further", F.lit(0))
    return author_stats.join(additional_readers, "author", "left").select(
        "author", "n_books", "n_votes", n_readers.alias("n_readers"), "mean_score"
    )


def get_top_books_per_country(
    ratings: DataFrame, raw_users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` books per country by number of votes from users in that country."""
    user_countries = clean_users(raw_users).select("user_id", "country")
    book_stats = (
        salted_join(
            votes(ratings), user_countries, ["user_id"], hot=HotKeys(ratings, "user_id")
        )
        .groupBy("country", "isbn")
        .agg(*_vote_aggregates())
    )
    top_books = top_per_group(
        book_stats, ["country"], [F.desc("n_votes"), F.desc("mean_score"), "isbn"], k
    )
    return top_books.select("country", "rank", "isbn", "n_votes", "mean_score")


def aggregate_reader_activity(ratings: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return books read, vote count, mean score and top-rated book for every user, including inactive ones.

    The per-book deduplication, the aggregation and the join share a single shuffle on user_id. Only hot
    users, whose ratings would fill a task, are partitioned by user and book first.
    """
    regular_ratings, hot_ratings = HotKeys(
        ratings.dropna(subset=["user_id"]), "user_id"
    ).split()
    regular_stats = _aggregate_reader_stats(regular_ratings.repartition("user_id"))
    hot_stats = _aggregate_reader_stats(hot_ratings)
    # There are at most 20,000 hot users, with one row each, which bounds the broadcast.
    users = raw_users.join(regular_stats, "user_id", "left").join(
        F.broadcast(hot_stats), "user_id", "left"
    )
    metrics = [
        F.coalesce(regular_stats[name], hot_stats[name]).alias(name)
        for name in hot_stats.drop("user_id").columns
    ]
    return users.select("user_id", *metrics).fillna(0, ["n_books", "n_votes"])


def _aggregate_reader_stats(ratings: DataFrame) -> DataFrame:
    rating = F.col("book_rating")
    score = F.col("score")
    scored = ratings.dropna(subset=["isbn"]).withColumn(
        "score", F.when(rating.between(MIN_SCORE, MAX_SCORE), rating)
    )
    best_isbn = F.min(F.when(score.isNotNull(), F.struct(-score, "isbn")))["isbn"]
    # The aggregation and the join reuse this ranking's sort. With groupBy, each task would also hold a hash table.
    deduplicated = first_per_group(
        scored, ["user_id", "isbn"], [score.desc_nulls_last()]
    )
    return deduplicated.groupBy("user_id").agg(
        F.count("*").alias("n_books"), *_vote_aggregates(), best_isbn.alias("best_isbn")
    )


def find_co_liked_books(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return each book's ``k`` most similar books, based on the users who rated both 8 or higher."""
    likes = reader_book_pairs(ratings, MIN_LIKED_RATING).toDF("owner", "item")
    return find_top_k_neighbours(likes, k).toDF(
        "isbn", "rank", "other_isbn", "n_both", "similarity"
    )


def count_core_readers(core: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each k-core book's readers, both in ``core`` and in the original ``pairs``."""
    original_counts = value_counts(pairs, ["isbn"], name="n_readers_before")
    return value_counts(core, ["isbn"], name="n_readers").join(original_counts, "isbn")
