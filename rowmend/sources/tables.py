"""Schemas, source CSV definitions and loaders for the raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowmend.sources.files import read_parquet
from rowmend.sources.storage import join_uri


@dataclass(frozen=True)
class Dataset:
    """A table ingested from CSV. Each field is (column, CSV header, type)."""

    name: str
    file_name: str
    fields: tuple[tuple[str, str, str], ...]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [column for column, _, _ in self.fields]

    @property
    def headers(self) -> list[str]:
        return [header for _, header, _ in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, _, data_type in self.fields
        )

    @property
    def csv_schema(self) -> str:
        return ", ".join(
            f"`{header}` {data_type}" for _, header, data_type in self.fields
        )


BOOKS = Dataset(
    "books",
    "Books.csv",
    (
        ("isbn", "ISBN", "string"),
        ("book_title", "Book-Title", "string"),
        ("book_author", "Book-Author", "string"),
        ("year_of_publication", "Year-Of-Publication", "string"),
        ("publisher", "Publisher", "string"),
        ("image_url_s", "Image-URL-S", "string"),
        ("image_url_m", "Image-URL-M", "string"),
        ("image_url_l", "Image-URL-L", "string"),
    ),
)
USERS = Dataset(
    "users",
    "Users.csv",
    (
        ("user_id", "User-ID", "bigint"),
        ("location", "Location", "string"),
        ("age", "Age", "double"),
    ),
)
RATINGS = Dataset(
    "ratings",
    "Ratings.csv",
    (
        ("user_id", "User-ID", "bigint"),
        ("isbn", "ISBN", "string"),
        ("book_rating", "Book-Rating", "int"),
    ),
)
DATASETS = {dataset.name: dataset for dataset in (BOOKS, USERS, RATINGS)}

_UPDATE_METADATA_SCHEMA = "update_id bigint, changed_at timestamp_ntz"

SCHEMAS = {
    **{dataset.table: dataset.schema for dataset in DATASETS.values()},
    "book_updates": f"{_UPDATE_METADATA_SCHEMA}, {BOOKS.schema}",
    "user_updates": f"{_UPDATE_METADATA_SCHEMA}, {USERS.schema}",
    "landed_files": "file_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "catalog_blocks": "block_id bigint, body string",
    "taxi_trips": (
        "trip_id bigint, file_month string, vendor_id bigint, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
        "ratecode_id bigint, store_and_fwd_flag string, pu_location_id bigint, do_location_id bigint, "
        "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, "
        "tolls_amount double, improvement_surcharge double, total_amount double, "
        "congestion_surcharge double, airport_fee double"
    ),
}


def table_uri(data_dir: str, table: str) -> str:
    """Return a raw table's URI, ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return join_uri(data_dir, f"{table}.parquet")


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a raw table with its declared schema."""
    return read_parquet(spark, table_uri(data_dir, table), SCHEMAS[table])


def load_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Load several raw tables in the given order."""
    return [load_table(spark, data_dir, table) for table in tables]


def load_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the books, users and ratings tables, keyed by dataset name."""
    return {
        name: load_table(spark, data_dir, dataset.table)
        for name, dataset in DATASETS.items()
    }
