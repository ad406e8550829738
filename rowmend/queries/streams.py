"""Queries that run a streaming job over all available data in a raw table and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.operators.locations import PLACE_COLUMNS
from rowmend.queries import sql
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.tables import SCHEMAS, load_table, table_uri
from rowmend.streaming.books import append_clean_books, monitor_quality
from rowmend.streaming.deliveries import ingest_files
from rowmend.streaming.ratings import keep_book_scores
from rowmend.streaming.runner import read_parquet_stream
from rowmend.streaming.trips import keep_hourly_totals
from rowmend.streaming.users import upsert_users


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_uri(data_dir, table_name), SCHEMAS[table_name]
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the raw zone as they land, skipping incomplete uploads and duplicates."""
    return ingest_files(
        _read_table_stream(spark, data_dir, "landed_files"),
        new_scratch_uri(spark, "raw-zone"),
    ).catch_up()


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, sum(copies)::BIGINT AS n_files, count(*) AS n_loaded,
           sum(len([f FOR f IN lines[2:] IF len(f) = len(lines[1])]))::BIGINT AS n_records,
           sum(len([f FOR f IN lines[2:] IF len(f) <> len(lines[1])]))::BIGINT AS n_malformed
    FROM (SELECT file_name, body, lines, count(*) AS copies FROM ({sql.PARSED_FILES}) GROUP BY ALL)
    GROUP BY file_name"""


def stream_books_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and append catalogue updates as they arrive."""
    job = append_clean_books(
        _read_table_stream(spark, data_dir, "book_updates"),
        new_scratch_uri(spark, "clean-updates"),
    )
    return job.catch_up().select(
        "update_id", "changed_at", "isbn", "title", "author", "year"
    )


STREAM_BOOKS_CLEAN_SQL = f"""
    SELECT update_id, changed_at, isbn, {sql.normalized(sql.fix_encoding("t"))} AS title, author, {sql.parse_int("y")} AS year
    FROM (SELECT DISTINCT update_id, changed_at, isbn, {sql.TITLE} AS t, {sql.AUTHOR} AS author, {sql.YEAR_TEXT} AS y
          FROM book_updates)"""


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of account updates into the cleaned users table."""
    updates = _read_table_stream(spark, data_dir, "user_updates")
    raw_users = load_table(spark, data_dir, "raw_users")
    users = upsert_users(
        updates, raw_users, new_scratch_uri(spark, "readers")
    ).catch_up()
    return users.select("user_id", "update_id", "location", "age", *PLACE_COLUMNS)


STREAM_USERS_UPSERT_SQL = f"""
    WITH newest AS ({sql.latest_per_key("user_updates", "user_id")})
    SELECT user_id, update_id, location, {sql.whole("age")} AS age, {sql.LOCATION_COLUMNS}
    FROM (SELECT user_id, update_id, location, age FROM newest
          UNION ALL
          SELECT user_id, NULL, location, age FROM raw_users ANTI JOIN newest USING (user_id))"""


def stream_trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares above 10 by hour and pickup zone as trips arrive."""
    return keep_hourly_totals(
        _read_table_stream(spark, data_dir, "taxi_trips"),
        new_scratch_uri(spark, "hourly-fares"),
    ).catch_up()


STREAM_TRIPS_HOURLY_SQL = f"""
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pu_location_id,
           count(*) AS n_trips, sum(fare_amount) AS total_fare
    FROM ({sql.DISTINCT_TRIPS}) WHERE {sql.FARE_FILTER} AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""


def stream_missing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily counts of nulls, column-shifted rows and titles with mojibake as catalogue updates arrive."""
    return monitor_quality(
        _read_table_stream(spark, data_dir, "book_updates"),
        new_scratch_uri(spark, "daily-quality"),
    ).catch_up()


STREAM_MISSING_MONITOR_SQL = f"""
    SELECT changed_at::DATE AS change_date, count(*) AS n_rows, count(*) - count(isbn) AS n_null_isbn,
           count(*) - count(book_title) AS n_null_title, count(*) - count(book_author) AS n_null_author,
           count(*) - count(year_of_publication) AS n_null_year, count(*) - count(publisher) AS n_null_publisher,
           {sql.count_if(sql.IS_SHIFTED)} AS n_shifted, {sql.count_if("contains(book_title, 'Ã')")} AS n_garbled
    FROM book_updates GROUP BY ALL"""


def stream_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each catalogue book's distinct user count and mean score as ratings arrive."""
    ratings = _read_table_stream(spark, data_dir, "raw_ratings")
    raw_books = load_table(spark, data_dir, "raw_books")
    return keep_book_scores(
        ratings, raw_books, new_scratch_uri(spark, "book-scores")
    ).catch_up()


STREAM_BOOK_RATINGS_SQL = """
    SELECT isbn, count(*) AS n_readers, count(score) AS n_votes, avg(score) AS mean_score
    FROM (SELECT user_id, isbn, nullif(max(book_rating), 0) AS score FROM raw_ratings
          WHERE user_id IS NOT NULL AND book_rating BETWEEN 0 AND 10 AND isbn IN (SELECT isbn FROM raw_books)
          GROUP BY ALL)
    GROUP BY isbn"""
