"""CSV readers for the cleaning jobs, with three strategies for splitting the input across tasks."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from rowmend.sources.files import read_csv
from rowmend.sources.large_csv import read_large_csv

CORRUPT_RECORD_COLUMN = "unparsed"


class Layout(StrEnum):
    """Guarantees about the layout of CSV input files. Stronger guarantees allow cheaper reads.

    ``ANY``     No guarantees. Files of any size are read in parallel, and field values are preserved exactly.
    ``LANDED``  Moderately sized files with LF record terminators, as in the raw zone. Each is read by one task.
    ``LINES``   No field contains a line break, so files can be split at any line.
    """

    ANY = "any"
    LANDED = "landed"
    LINES = "lines"


def read_text_columns(
    spark: SparkSession, uri: str, layout: Layout = Layout.ANY
) -> DataFrame:
    """Read CSV with a header and doubled-quote escaping as string columns. Unescaped quotes are kept as data."""
    if Layout(layout) is Layout.ANY:
        return read_large_csv(spark, uri, strict=False)
    return read_csv(spark, uri, multiline=layout == Layout.LANDED)


def read_typed_columns(
    spark: SparkSession, uri: str, schema: str, layout: Layout = Layout.ANY
) -> DataFrame:
    """Read CSV like ``read_text_columns``, applying a schema whose field names match the header.

    Values that cannot be parsed as their type become null. An extra ``unparsed`` column holds the
    raw text of those records, and of records with too few or too many fields.
    """
    if Layout(layout) is Layout.ANY:
        return read_large_csv(
            spark, uri, schema, strict=False, unparsed=CORRUPT_RECORD_COLUMN
        )
    read_schema = f"{schema}, {CORRUPT_RECORD_COLUMN} string"
    return read_csv(
        spark,
        uri,
        read_schema,
        multiline=layout == Layout.LANDED,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
