"""Queries that apply incremental updates to the catalogue and user tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.jobs.books import get_or_create_catalogue_table, merge_updates
from rowmend.plans import updates
from rowmend.queries import sql
from rowmend.sources.files import store_parquet
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.tables import BOOKS, load_tables


def books_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalogue table, then upsert the updates in two batches split by ``update_id``."""
    raw_books_df, updates_df = load_tables(spark, data_dir, "raw_books", "book_updates")
    catalogue = get_or_create_catalogue_table(
        raw_books_df, new_scratch_uri(spark, "catalogue")
    )
    is_first_batch = (
        F.col("update_id")
        <= updates_df.agg(F.percentile_approx("update_id", 0.5, 100)).first()[0]
    )
    for batch_filter in (is_first_batch, ~is_first_batch):
        merge_updates(catalogue, updates_df.filter(batch_filter))
    return catalogue.read().drop("changed_at")


BOOKS_CATALOG_UPSERT_SQL = f"""
    WITH newest AS ({sql.latest_per_key("book_updates", "isbn")})
    SELECT {sql.BOOK_COLUMNS}, update_id FROM newest
    UNION ALL
    SELECT {sql.BOOK_COLUMNS}, NULL FROM raw_books ANTI JOIN newest USING (isbn) WHERE isbn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY {sql.BOOK_COLUMNS}) = 1"""


def books_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest update per ISBN against the catalogue to preview what a merge would insert or change."""
    return updates.diff_updates(
        *load_tables(spark, data_dir, "raw_books", "book_updates")
    )


_COLUMN_CHANGED = {
    name: f"NOT bool_or(b.{name} IS NOT DISTINCT FROM u.{name})"
    for name in BOOKS.columns[1:]
}
BOOKS_UPDATE_DIFF_SQL = f"""
    SELECT isbn, update_id,
           CASE WHEN changed_columns IS NULL THEN 'new' WHEN changed_columns = '' THEN 'unchanged'
                ELSE 'changed' END AS status,
           changed_columns
    FROM (SELECT u.isbn, update_id, CASE WHEN count(b.isbn) > 0 THEN {sql.matched_condition_names(_COLUMN_CHANGED)} END AS changed_columns
          FROM ({sql.latest_per_key("book_updates", "isbn")}) u LEFT JOIN raw_books b ON b.isbn = u.isbn
          GROUP BY u.isbn, update_id)"""


def users_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's location history as validity intervals (SCD Type 2)."""
    history_df = updates.location_history(
        *load_tables(spark, data_dir, "raw_users", "user_updates")
    )
    return store_parquet(history_df, new_scratch_uri(spark, "location-history"))


USERS_LOCATION_HISTORY_SQL = """
    WITH records AS (
        SELECT user_id, location, NULL::TIMESTAMP AS valid_from FROM raw_users
        UNION ALL
        SELECT user_id, location, changed_at FROM user_updates WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1),
    starts AS (
        SELECT * FROM records WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
        QUALIFY row_number() OVER w = 1 OR location IS DISTINCT FROM lag(location) OVER w)
    SELECT user_id, (row_number() OVER w)::INTEGER AS version, location, valid_from,
           lead(valid_from) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)"""
