"""Parse and audit CSV files landed in the raw zone, stored one per row as file_id, file_name and body.

Only files named after a dataset are read, which excludes incomplete ``.tmp`` uploads. Each body is
parsed within its partition; only digests and counts are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.csv_text import (
    count_fields,
    unquote_field,
    split_fields,
    split_records,
    unquote,
)
from rowmend.functions.numbers import is_decimal, parse_decimal, parse_integer
from rowmend.operators.joins import salted_join
from rowmend.operators.validation import ValidationResult, validate
from rowmend.sources.tables import DATASETS, USERS, Dataset

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
_CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def filter_dataset_files(
    landed_files: DataFrame, datasets: Iterable[Dataset] = DATASETS.values()
) -> DataFrame:
    """Keep files whose name exactly matches the file name of one of the datasets."""
    return landed_files.filter(
        F.col("file_name").isin(*[dataset.file_name for dataset in datasets])
    )


def body_digest() -> Column:
    """Return the SHA-256 digest of the file body."""
    return F.sha2("body", 256)


def _with_records(files: DataFrame) -> DataFrame:
    """Add the header's field count as ``width`` and the array of data records as ``records``."""
    lines = F.col("lines")
    return (
        files.withColumn("lines", split_records(F.col("body")))
        .withColumns(
            {
                "width": count_fields(F.get(lines, 0)),
                "records": F.slice(lines, 2, F.array_size(lines)),
            }
        )
        .drop("lines")
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per data record: file_id, file_name, header width, record and fields."""
    # explode_outer stops Spark from splitting every body a second time to check for an empty array.
    records = _with_records(files).select(
        "file_id", "file_name", "width", F.explode_outer("records").alias("record")
    )
    return records.filter(F.col("record").isNotNull()).select(
        "*", F.explode(F.array(split_fields(F.col("record")))).alias("fields")
    )


def project_dataset_columns(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Select file_id and the dataset's columns by position, padding short records and truncating long ones."""
    field_cols = [
        unquote_field(F.get("fields", i)).alias(name)
        for i, name in enumerate(dataset.columns)
    ]
    return records.select("file_id", *field_cols)


def typed_users(landed_files: DataFrame) -> ValidationResult:
    """Parse user records with three fields and an integer ID into typed columns; quarantine the rest as raw text."""
    user_id, location, age = (
        unquote_field(F.get("fields", i)) for i in range(len(USERS.columns))
    )
    accepted, quarantined = validate(
        explode_records(filter_dataset_files(landed_files, [USERS])),
        {
            "field_count": F.array_size("fields") != len(USERS.columns),
            "bad_user_id": parse_integer(user_id, "bigint").isNull(),
        },
    )
    users = accepted.select(
        "file_id",
        parse_integer(user_id, "bigint").alias("user_id"),
        location.alias("location"),
        parse_decimal(age).alias("age"),
    )
    return ValidationResult(users, quarantined.select("file_id", "record", "reasons"))


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's digest, n_records and ``misfits`` (records whose field count differs from the header's)."""
    records_with_counts = F.transform(
        "records",
        lambda record: F.struct(
            record.alias("record"), count_fields(record).alias("n_fields")
        ),
    )
    return _with_records(files).select(
        "file_id",
        "file_name",
        body_digest().alias("digest"),
        "width",
        F.array_size("records").cast("bigint").alias("n_records"),
        F.filter(
            records_with_counts, lambda entry: entry["n_fields"] != F.col("width")
        ).alias("misfits"),
    )


def misfit_records(inspected_files: DataFrame) -> DataFrame:
    """Return records with too few or too many fields, with their file and the actual and expected field counts."""
    return inspected_files.select(
        "file_id", "file_name", F.inline("misfits"), F.col("width").alias("n_expected")
    )


def audit_files(inspected_files: DataFrame) -> DataFrame:
    """Return each file's short and long record counts, and the ID of the first file with the same name and body."""
    n_short = F.array_size(
        F.filter("misfits", lambda entry: entry["n_fields"] < F.col("width"))
    ).cast("bigint")
    file_stats = inspected_files.select(
        "file_id",
        "file_name",
        "digest",
        "n_records",
        n_short.alias("n_short"),
        (F.array_size("misfits") - n_short).alias("n_long"),
    )
    first_file_ids = inspected_files.groupBy("file_name", "digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    return salted_join(file_stats, first_file_ids, ["file_name", "digest"]).select(
        "file_id", "file_name", "n_records", "n_short", "n_long", "first_file_id"
    )


def infer_column_types(landed_files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column across all files with the same name.

    Columns are taken from the header of the first file with that name.
    """
    files = filter_dataset_files(landed_files)
    value = F.col("value")
    type_index = (
        F.when(parse_integer(value, "int").isNotNull(), 0)
        .when(parse_integer(value, "bigint").isNotNull(), 1)
        .when(is_decimal(value), 2)
        .when(value.isNotNull(), 3)
    )
    observed_types = (
        explode_records(files)
        .select("file_name", F.posexplode("fields").alias("offset", "field"))
        .withColumn("value", unquote_field(F.col("field")))
        .groupBy("file_name", "offset")
        .agg(F.max(type_index).alias("breadth"), F.count(value).alias("n_values"))
    )
    # There is one ID per dataset, so the broadcast is bounded and only those bodies are split again.
    first_file_ids = (
        files.groupBy("file_name")
        .agg(F.min("file_id").alias("file_id"))
        .select("file_id")
    )
    headers = files.join(F.broadcast(first_file_ids), "file_id").select(
        "file_name",
        F.posexplode(split_fields(F.get(split_records(F.col("body")), 0))).alias(
            "offset", "field"
        ),
    )
    return headers.join(observed_types, ["file_name", "offset"], "left").select(
        "file_name",
        (F.col("offset") + 1).alias("position"),
        unquote(F.col("field")).alias("column_name"),
        F.coalesce(
            F.get(F.lit(list(_CANDIDATE_TYPES)), "breadth"), F.lit("string")
        ).alias("data_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )
