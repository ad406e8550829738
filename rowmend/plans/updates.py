"""Change records for books and users. Each is a full-row upsert; there are no deletes.

The latest record for a key is chosen by change time (nulls count as oldest), then by arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.text import contains_text, is_four_digits, concat_matching_names
from rowmend.operators.history import build_validity_periods
from rowmend.operators.joins import salted_join
from rowmend.operators.ranking import first_per_group
from rowmend.operators.shaping import union_by_name

VERSION_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each non-null key."""
    return first_per_group(
        updates.dropna(subset=[key]),
        [key],
        [F.desc_nulls_last(name) for name in VERSION_COLUMNS],
    )


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to existing rows so that any update takes precedence."""
    return df.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def deduplicate_by_isbn(raw_books: DataFrame) -> DataFrame:
    """Keep the first row per non-null ISBN, ordering by the other columns ascending with nulls last."""
    sort_order = [
        F.asc_nulls_last(name) for name in raw_books.columns if name != "isbn"
    ]
    return first_per_group(raw_books.dropna(subset=["isbn"]), ["isbn"], sort_order)


def diff_updates(raw_books: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each ISBN's latest update as new, changed or unchanged, and list the changed columns.

    A column counts as changed if its new value matches none of the ISBN's existing rows.
    """
    value_columns = [name for name in raw_books.columns if name != "isbn"]
    latest_df = get_latest_updates(updates, "isbn").select(
        "isbn", "update_id", F.struct(*value_columns).alias("new")
    )
    change_conditions = {
        name: ~F.bool_or(F.col(name).eqNullSafe(F.col("new")[name]))
        for name in value_columns
    }
    diff_df = (
        salted_join(raw_books, latest_df, ["isbn"])
        .groupBy("isbn")
        .agg(concat_matching_names(change_conditions).alias("changed_columns"))
    )
    changed_columns = F.col("changed_columns")
    status = (
        F.when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return latest_df.join(diff_df, "isbn", "left").select(
        "isbn", "update_id", status.alias("status"), changed_columns
    )


def location_history(raw_users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each user's location history as versioned validity periods (SCD Type 2), starting from the existing row.

    Most users have no updates and therefore a single period, so they bypass the window functions.
    """
    change_key = ["user_id", "changed_at"]
    valid_updates_df = updates.dropna(subset=change_key)
    existing_df = raw_users.select("user_id", "location")
    changes_df = first_per_group(
        valid_updates_df, change_key, [F.desc("update_id")]
    ).select(*change_key, "location")
    updated_ids_df = valid_updates_df.select("user_id").distinct()
    history_df = union_by_name(
        [existing_df.join(updated_ids_df, "user_id", "left_semi"), changes_df]
    )
    unchanged_df = existing_df.join(updated_ids_df, "user_id", "left_anti").withColumn(
        "version", F.lit(1)
    )
    return union_by_name(
        [
            build_validity_periods(history_df, "user_id", "changed_at", "location"),
            unchanged_df,
        ]
    )


def daily_quality(book_updates: DataFrame) -> DataFrame:
    """Count rows, nulls in five columns, shifted rows and mojibake titles per change date. Supports streaming."""
    null_check_columns = {
        "isbn": "isbn",
        "title": "book_title",
        "author": "book_author",
        "year": "year_of_publication",
        "publisher": "publisher",
    }
    return book_updates.groupBy(
        F.col("changed_at").cast("date").alias("change_date")
    ).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(F.col(source_column).isNull()).alias(f"n_null_{name}")
            for name, source_column in null_check_columns.items()
        ],
        F.count_if(is_four_digits(F.col("book_author"))).alias("n_shifted"),
        F.count_if(contains_text(F.col("book_title"), "Ã")).alias("n_garbled"),
    )
