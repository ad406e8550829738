"""Helpers for selecting, renaming and reshaping DataFrame columns and rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.text import empty_to_null


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns case-insensitively, ignoring missing ones. Renames apply simultaneously, so names can be swapped."""
    lookup = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*[lookup.get(name.lower(), name) for name in df.columns])


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip would."""
    return df.withColumns(
        {
            name: empty_to_null(column(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def take_first_rows(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` without a full sort, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview(df: DataFrame, n: int = 5) -> list[dict]:
    """Return ``n`` arbitrary rows as dictionaries. Spark stops scanning once it has enough rows."""
    return [row.asDict() for row in df.take(n)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_to_rows(
    label_column: str, rows: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that emits one row per entry of ``rows``, with its key in ``label_column``."""
    structs = [
        F.struct(
            F.lit(key).alias(label_column),
            *[value.alias(name) for name, value in values.items()]
        )
        for key, values in rows.items()
    ]
    return F.inline(F.array(*structs))


def labels(spark: SparkSession, name: str, values: Sequence[object]) -> DataFrame:
    """Create a DataFrame with one row per literal value. Union it with an aggregation's input to keep empty groups."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.array(*map(F.lit, values))).alias(name)
    )
