"""Queries that clean ratings and join them to books and users."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.jobs.landing import land_table
from rowmend.jobs.ratings import export_k_core, export_clean_ratings
from rowmend.jobs.refresh import get_transformed_uri
from rowmend.plans import ratings
from rowmend.queries import sql
from rowmend.sources.files import store_parquet
from rowmend.sources.csv_input import Layout
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.storage import join_uri
from rowmend.sources.tables import load_table, load_tables


def ratings_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ratings as CSV, quarantine invalid rows, and export the rest deduplicated by user and book."""
    root = new_scratch_uri(spark, "ratings")
    landed_uri = land_table(
        spark, "ratings", load_table(spark, data_dir, "raw_ratings"), root
    )
    output_uris = get_transformed_uri(root, "ratings"), join_uri(root, "quarantine")
    return export_clean_ratings(spark, landed_uri, *output_uris, Layout.LANDED).table


RATINGS_CLEAN_EXPORT_SQL = f"""
    SELECT user_id, key AS isbn, max(book_rating) AS rating, count(*) AS n_rows
    FROM (SELECT user_id, {sql.isbn_key("isbn")} AS key, book_rating FROM raw_ratings)
    WHERE user_id IS NOT NULL AND regexp_full_match(key, '[0-9]{{9}}[0-9X]') AND book_rating BETWEEN 0 AND 10
    GROUP BY ALL"""


def ratings_enriched_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ratings, enriched with cleaned book and user attributes, as a denormalized Parquet table."""
    enriched_ratings = ratings.enrich_ratings(
        *load_tables(spark, data_dir, "raw_ratings", "raw_books", "raw_users")
    )
    return store_parquet(enriched_ratings, new_scratch_uri(spark, "enriched-ratings"))


RATINGS_ENRICHED_EXPORT_SQL = f"""
    WITH books AS (
        SELECT * FROM ({sql.CLEAN_BOOKS})
        QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY title, author, year) = 1)
    SELECT r.user_id, r.isbn, book_rating, b.isbn IS NOT NULL AS book_found, title, author, year,
           u.user_id IS NOT NULL AS user_found, {sql.whole("age")} AS age, country
    FROM raw_ratings r LEFT JOIN books b ON b.isbn = r.isbn LEFT JOIN ({sql.USERS_WITH_LOCATION}) u ON u.user_id = r.user_id"""


def ratings_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of ratings against books and users."""
    return ratings.audit_orphan_ratings(
        *load_tables(spark, data_dir, "raw_ratings", "raw_books", "raw_users")
    )


RATINGS_ORPHAN_AUDIT_SQL = f"""
    SELECT book_status, user_status, count(*) AS n_rows, count(DISTINCT isbn) AS n_isbns,
           count(DISTINCT user_id) AS n_users
    FROM (SELECT *,
                 CASE WHEN isbn IS NULL THEN 'missing'
                      WHEN isbn IN (SELECT isbn FROM raw_books) THEN 'matched'
                      WHEN {sql.isbn_key("isbn")} IN (SELECT {sql.isbn_key("isbn")} FROM raw_books) THEN 'fixable'
                      ELSE 'unknown' END AS book_status,
                 CASE WHEN user_id IS NULL THEN 'missing'
                      WHEN user_id IN (SELECT user_id FROM raw_users) THEN 'matched'
                      ELSE 'unknown' END AS user_status
          FROM raw_ratings)
    GROUP BY ALL"""


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-rated catalogue books that have at least ten ratings, with cleaned titles."""
    return ratings.get_top_rated_books(
        *load_tables(spark, data_dir, "raw_ratings", "raw_books")
    )


TOP_RATED_BOOKS_SQL = f"""
    SELECT row_number() OVER (ORDER BY mean_score DESC, n_votes DESC, isbn)::INTEGER AS rank,
           isbn, title, n_votes, mean_score
    FROM (SELECT isbn, count(*) AS n_votes, avg(score) AS mean_score FROM ({sql.DEDUPLICATED_RATINGS}) GROUP BY isbn)
    JOIN (SELECT isbn, min(nullif(title, '')) AS title FROM ({sql.clean_books("raw_books")}) GROUP BY isbn) USING (isbn)
    WHERE n_votes >= 10 QUALIFY rank <= 100"""


def author_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book, rating and distinct user counts and the mean score for each author."""
    return ratings.aggregate_ratings_by_author(
        *load_tables(spark, data_dir, "raw_ratings", "raw_books")
    )


AUTHOR_RATINGS_SQL = f"""
    SELECT author, count(DISTINCT isbn) AS n_books, count(score) AS n_votes,
           count(DISTINCT user_id) AS n_readers, avg(score) AS mean_score
    FROM (SELECT DISTINCT author, isbn FROM ({sql.repaired_books()}) WHERE author IS NOT NULL AND isbn IS NOT NULL)
    LEFT JOIN ({sql.DEDUPLICATED_RATINGS}) USING (isbn) GROUP BY author"""


def top_books_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently rated books among the users in each country."""
    return ratings.get_top_books_per_country(
        *load_tables(spark, data_dir, "raw_ratings", "raw_users")
    )


TOP_BOOKS_PER_COUNTRY_SQL = f"""
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY n_votes DESC, mean_score DESC, isbn)::INTEGER AS rank,
           isbn, n_votes, mean_score
    FROM (SELECT country, isbn, count(*) AS n_votes, avg(score) AS mean_score
          FROM ({sql.DEDUPLICATED_RATINGS}) JOIN ({sql.USERS_WITH_LOCATION}) USING (user_id) GROUP BY ALL)
    QUALIFY rank <= 10"""


def reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reading and rating activity per user, including users with no ratings."""
    return ratings.aggregate_reader_activity(
        *load_tables(spark, data_dir, "raw_ratings", "raw_users")
    )


READER_ACTIVITY_SQL = f"""
    SELECT user_id, coalesce(n_books, 0) AS n_books, coalesce(n_votes, 0) AS n_votes, mean_score, best_isbn
    FROM raw_users
    LEFT JOIN (SELECT user_id, count(DISTINCT isbn) AS n_books FROM raw_ratings GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) AS n_votes, avg(score) AS mean_score,
                      first(isbn ORDER BY score DESC, isbn) AS best_isbn
               FROM ({sql.DEDUPLICATED_RATINGS}) GROUP BY ALL) USING (user_id)"""


def books_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-liked books per book, ranked by Jaccard similarity of the users who liked them."""
    return ratings.find_co_liked_books(load_table(spark, data_dir, "raw_ratings"))


BOOKS_LIKED_TOGETHER_SQL = f"""
    WITH likes AS (SELECT user_id, isbn, count(*) OVER (PARTITION BY isbn) AS n FROM ({sql.DEDUPLICATED_RATINGS}) WHERE score >= 8)
    SELECT isbn,
           row_number() OVER (PARTITION BY isbn ORDER BY similarity DESC, n_both DESC, other_isbn)::INTEGER AS rank,
           other_isbn, n_both, similarity
    FROM (SELECT a.isbn, b.isbn AS other_isbn, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS similarity
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.isbn <> b.isbn
          GROUP BY a.isbn, b.isbn, a.n, b.n HAVING count(*) >= 2)
    QUALIFY rank <= 5"""


def ratings_active_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings k-core (at least five books per user and five users per book) and return its books."""
    return export_k_core(
        load_table(spark, data_dir, "raw_ratings"),
        new_scratch_uri(spark, "active-core"),
    )
