"""Load cleaned books, readers and ratings into a star schema with stable surrogate keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.operators.joins import salted_join
from rowmend.operators.shaping import empty_as_null, union_by_name
from rowmend.plans.books import deduplicate_by_isbn_key, clean_books
from rowmend.plans.ratings import clean_ratings, validate_ratings
from rowmend.plans.users import clean_users
from rowmend.sources.keyed_table import KeyedTable
from rowmend.sources.scratch import materialize
from rowmend.sources.storage import join_uri
from rowmend.steps import run_steps

_RATING_KEY = ["reader_key", "book_key"]


class Warehouse(NamedTuple):
    """The dimension and fact tables. Ratings reference books and readers by their surrogate key, ``member_key``."""

    books: DataFrame
    readers: DataFrame
    ratings: DataFrame


def load_warehouse(
    raw_books_df: DataFrame,
    raw_users_df: DataFrame,
    raw_ratings_df: DataFrame,
    root_uri: str,
) -> Warehouse:
    """Clean the three tables and upsert them into ``<root>/books``, ``readers`` and ``ratings``.

    A book or reader that appears in the ratings but not in its dimension is stored as a placeholder (an inferred
    member), which a later load fills in under the same surrogate key. Dimension rows are never deleted, and a
    reader's rating of a book overwrites the one from an earlier load. Only new and changed rows are written,
    dimensions before facts, so an interrupted load is safe to rerun. Raises ``ValueError`` if a stored rating
    references a missing dimension row.
    """
    spark = raw_ratings_df.sparkSession
    ratings_df = materialize(
        clean_ratings(validate_ratings(raw_ratings_df).accepted).drop("n_rows"),
        "clean-ratings",
    )
    books_df = clean_books(
        empty_as_null(deduplicate_by_isbn_key(raw_books_df).drop("n_rows"))
    )
    readers_df = clean_users(empty_as_null(raw_users_df)).filter(
        F.col("user_id").isNotNull()
    )
    rated_books_df = ratings_df.select(F.col("isbn").alias("isbn_key"))
    dimensions = run_steps(
        spark,
        {
            "books": lambda: _load_dimension(
                books_df, rated_books_df, "isbn_key", join_uri(root_uri, "books")
            ),
            "readers": lambda: _load_dimension(
                readers_df, ratings_df, "user_id", join_uri(root_uri, "readers")
            ),
        },
    )

    book_keys_df = dimensions["books"].select(
        F.col("isbn_key").alias("isbn"), F.col("member_key").alias("book_key")
    )
    reader_keys_df = dimensions["readers"].select(
        "user_id", F.col("member_key").alias("reader_key")
    )
    fact_df = salted_join(
        salted_join(ratings_df, reader_keys_df, ["user_id"]), book_keys_df, ["isbn"]
    )
    fact_df = fact_df.select(*_RATING_KEY, "rating")
    fact_table = _build_keyed_table(fact_df, _RATING_KEY, join_uri(root_uri, "ratings"))
    _upsert(fact_table, fact_df.join(fact_table.read(), fact_df.columns, "left_anti"))

    warehouse = Warehouse(
        dimensions["books"], dimensions["readers"], fact_table.read().drop("load")
    )
    check_referential_integrity(warehouse)
    return warehouse


def check_referential_integrity(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` unless every rating references an existing book and reader."""
    for foreign_key, dimension_df in (
        ("book_key", warehouse.books),
        ("reader_key", warehouse.readers),
    ):
        referenced_keys_df = warehouse.ratings.select(
            F.col(foreign_key).alias("member_key")
        ).distinct()
        if not referenced_keys_df.join(
            dimension_df, "member_key", "left_anti"
        ).isEmpty():
            raise ValueError(
                f"a stored rating has a {foreign_key} that no stored member has"
            )


def summarize_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return the keys, label, rating count and mean score of every book and reader, including those with no ratings."""

    def summarize(
        dimension: str, dimension_df: DataFrame, natural_key: str, label_col: str
    ) -> DataFrame:
        stats_df = warehouse.ratings.groupBy(
            F.col(f"{dimension}_key").alias("member_key")
        ).agg(
            F.count("*").alias("n_ratings"),
            F.avg(F.nullif("rating", F.lit(0))).alias("mean_score"),
        )
        return dimension_df.join(stats_df, "member_key", "left").select(
            F.lit(dimension).alias("dimension"),
            F.col(natural_key).cast("string").alias("source_key"),
            "member_key",
            "placeholder",
            F.col(label_col).alias("label"),
            F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
            "mean_score",
        )

    book_summary_df = summarize("book", warehouse.books, "isbn_key", "title")
    return union_by_name(
        [book_summary_df, summarize("reader", warehouse.readers, "user_id", "country")]
    )


def _load_dimension(
    source_df: DataFrame, fact_df: DataFrame, natural_key: str, uri: str
) -> DataFrame:
    """Upsert the source rows, plus placeholders for keys found only in the facts, and return the updated dimension."""
    attribute_cols = [name for name in source_df.columns if name != natural_key]
    incoming_df = source_df.withColumn("placeholder", F.lit(False)).join(
        fact_df.select(natural_key).distinct(), natural_key, "full"
    )
    incoming_df = incoming_df.select(
        natural_key, F.col("placeholder").isNull().alias("placeholder"), *attribute_cols
    )
    table = _build_keyed_table(
        incoming_df.withColumn("member_key", F.lit(0).cast("long")), [natural_key], uri
    )

    existing_df = table.read()
    attributes = F.struct("placeholder", *attribute_cols)
    next_key = (existing_df.agg(F.max("member_key")).first()[0] or 0) + 1
    joined_df = incoming_df.join(
        existing_df.select(natural_key, "member_key", attributes.alias("stored")),
        natural_key,
        "left",
    )
    is_changed = ~F.col("placeholder") & (attributes != F.col("stored"))
    changes_df = joined_df.filter(F.col("member_key").isNull() | is_changed).drop(
        "stored"
    )
    surrogate_key = F.coalesce("member_key", F.monotonically_increasing_id() + next_key)
    _upsert(table, changes_df.withColumn("member_key", surrogate_key))
    return table.read().drop("load")


def _build_keyed_table(df: DataFrame, keys: list[str], uri: str) -> KeyedTable:
    return KeyedTable(
        df.sparkSession, uri, df.withColumn("load", F.lit(0)).schema, keys, ["load"]
    )


def _upsert(table: KeyedTable, changes_df: DataFrame) -> None:
    last_load_id = table.read().agg(F.max("load")).first()[0]
    versioned_df = changes_df.withColumn("load", F.lit((last_load_id or 0) + 1))
    if table.is_started():
        table.merge(versioned_df)
    else:
        table.initialize(versioned_df)
