"""Queries for approximate profiling and for models evaluated on a holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.numbers import is_finite
from rowmend.models.ages import impute_ages
from rowmend.models.encoding_rules import extract_catalogue_texts, learn_encoding_rules
from rowmend.models.fares import find_fare_outliers, predict_held_out_fares
from rowmend.models.holdout import is_held_out_pair
from rowmend.models.recommendations import get_catalogued_reads, recommend
from rowmend.models.scores import compute_adjusted_scores, predict_held_out_scores
from rowmend.models.segments import segment_readers
from rowmend.operators.shaping import union_by_name
from rowmend.operators.sketches import (
    estimate_distinct_counts,
    frequent_values,
    estimate_quantiles,
)
from rowmend.queries import sql
from rowmend.sources.tables import load_datasets, load_table, load_tables


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for every column of books, users and ratings, as a cheap uniqueness check."""
    return union_by_name(
        estimate_distinct_counts(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in load_datasets(spark, data_dir).items()
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 fares per pickup zone, to help choose fare thresholds."""
    fares = load_table(spark, data_dir, "taxi_trips").filter(
        is_finite(F.col("fare_amount"))
    )
    return estimate_quantiles(
        fares, ["pu_location_id"], "fare_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_frequent_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ISBNs that account for at least 0.2% of ratings, without counting every ISBN."""
    return frequent_values(
        load_table(spark, data_dir, "raw_ratings"), "isbn", min_share=0.002
    )


def book_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book scores adjusted for user bias and regularized for books with few ratings."""
    return compute_adjusted_scores(load_table(spark, data_dir, "raw_ratings"))


_BIAS_ITERATION_TEMPLATE = """,
    books_{n} AS (
        SELECT isbn, sum(score - m - bias) / (count(*) + 10) AS bias
        FROM votes JOIN readers_{before} USING (user_id) GROUP BY isbn),
    readers_{n} AS (
        SELECT user_id, sum(score - m - bias) / (count(*) + 15) AS bias
        FROM votes JOIN books_{n} USING (isbn) GROUP BY user_id)"""
BOOK_ADJUSTED_SCORES_SQL = f"""
    WITH votes AS MATERIALIZED (SELECT *, avg(score) OVER () AS m FROM ({sql.DEDUPLICATED_RATINGS})),
    readers_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM votes)
    {"".join(_BIAS_ITERATION_TEMPLATE.format(n=n, before=n - 1) for n in range(1, 11))}
    SELECT isbn, count(*) AS n_votes, avg(score) AS mean_score, any_value(m + bias) AS adjusted_score
    FROM votes JOIN books_10 USING (isbn) GROUP BY isbn"""


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rating model and predict scores for the held-out user-book pairs."""
    return predict_held_out_scores(load_table(spark, data_dir, "raw_ratings"))


def book_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread books per user, excluding bestsellers. Held-out pairs are not used for training."""
    ratings, raw_books = load_tables(spark, data_dir, "raw_ratings", "raw_books")
    return recommend(
        get_catalogued_reads(ratings.filter(~is_held_out_pair()), raw_books)
    )


def user_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and held-out user ages from location and reading history."""
    return impute_ages(*load_tables(spark, data_dir, "raw_users", "raw_ratings"))


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model and predict fares for the held-out trips."""
    return predict_held_out_fares(load_table(spark, data_dir, "taxi_trips"))


def trip_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is far above or below the expected fare for their tariff, distance and duration."""
    return find_fare_outliers(load_table(spark, data_dir, "taxi_trips"))


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by age, country and reading preferences, and summarize each segment."""
    return segment_readers(
        *load_tables(spark, data_dir, "raw_users", "raw_ratings", "raw_books")
    )


def mojibake_rule_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn mojibake repair rules by comparing corrupted words with their correct spellings in the catalogue."""
    return learn_encoding_rules(
        extract_catalogue_texts(
            *load_tables(spark, data_dir, "raw_books", "book_updates")
        )
    )
