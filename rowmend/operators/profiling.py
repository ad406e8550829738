"""Exact data profiling. Each profile scans its input once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from rowmend.functions.numbers import is_finite
from rowmend.functions.text import concat_matching_names, classify_text_format
from rowmend.operators.ranking import top_per_group
from rowmend.operators.shaping import explode_to_rows, column, labels, union_by_name


def sum_where(count_column: str, condition: Column | None = None) -> Column:
    """Return an aggregate that sums ``count_column`` over rows matching ``condition``, or 0 if there are none."""
    matching_count = (
        F.col(count_column)
        if condition is None
        else F.when(condition, F.col(count_column))
    )
    return F.coalesce(F.sum(matching_count), F.lit(0))


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with n_rows."""
    return df.agg(F.count("*").alias("n_rows"))


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with n_rows and n_distinct keys. Null counts as one distinct value."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts.agg(
        sum_where("_rows").alias("n_rows"), F.count("*").alias("n_distinct")
    )


def profile_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return the ``profile_keys`` metrics plus n_null keys, n_repeated non-null keys and n_distinct_rows."""
    key_counts = (
        _versions(df)
        .groupBy(key)
        .agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_versions"))
    )
    return key_counts.agg(
        sum_where("_rows").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        sum_where("_rows", F.col(key).isNull()).alias("n_null"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("n_repeated"),
        sum_where("_versions").alias("n_distinct_rows"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its n_rows, n_versions (distinct rows) and conflicting columns."""

    def has_conflict(name: str) -> Column:
        # Wrap in a struct so that min and max treat null as a distinct value instead of skipping it.
        return F.min(F.struct(column(name))) != F.max(F.struct(column(name)))

    return (
        _versions(df.filter(F.col(key).isNotNull()))
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            concat_matching_names(
                {name: has_conflict(name) for name in df.columns if name != key}
            ).alias("conflicts"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_copies"))


def profile_nulls(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return column_name, n_rows and n_null per group and column. NaN and empty strings count as non-null."""
    names = (
        [name for name in df.columns if name not in by] if columns is None else columns
    )
    non_null_counts = [
        F.count(column(name)).alias(f"_filled_{index}")
        for index, name in enumerate(names)
    ]
    metrics = {
        name: {"n_null": F.col("n_rows") - F.col(f"_filled_{index}")}
        for index, name in enumerate(names)
    }
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *non_null_counts)
        .select(*by, "n_rows", explode_to_rows("column_name", metrics))
        .select(*by, "column_name", "n_rows", "n_null")
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return column_name and n_null for each column."""
    return profile_nulls(df, columns).drop("n_rows")


def missing_percent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return n_null, pct and pct_int (truncated) for each column. Percentages are null for an empty table."""
    truncated_percent = F.when(F.col("n_rows") > 0, F.expr("100 * n_null div n_rows"))
    return profile_nulls(df, columns).select(
        "column_name",
        "n_null",
        _percent_null().alias("pct"),
        truncated_percent.cast("int").alias("pct_int"),
    )


def detect_null_drift(df: DataFrame, period: str, max_increase: int = 5) -> DataFrame:
    """Return the null pct and previous_pct per period and column, flagging increases over ``max_increase`` points."""
    period_window = Window.partitionBy("column_name").orderBy(period)
    n_rows = F.col("n_rows").cast("decimal(16)")
    n_null = F.col("n_null").cast("decimal(16)")
    prev_n_rows = F.lag(n_rows).over(period_window)
    prev_n_null = F.lag(n_null).over(period_window)
    # Cross-multiply and compare integers, so rounding cannot flag an increase of exactly max_increase.
    exceeds_threshold = (
        100 * (n_null * prev_n_rows - prev_n_null * n_rows)
        > max_increase * n_rows * prev_n_rows
    )
    return profile_nulls(df, by=[period]).withColumns(
        {
            "pct": _percent_null(),
            "previous_pct": F.lag(_percent_null()).over(period_window),
            "jumped": F.coalesce(exceeds_threshold, F.lit(False)),
        }
    )


def _percent_null() -> Column:
    return F.try_divide(100 * F.col("n_null"), F.col("n_rows"))


def value_counts(
    df: DataFrame, keys: Sequence[str], ordered: bool = False, name: str = "count"
) -> DataFrame:
    """Count rows per key, including null keys. If ``ordered``, sort by descending count, then by key."""
    counts = df.groupBy(*keys).agg(F.count("*").alias(name))
    return (
        counts.orderBy(F.desc(name), *map(F.asc_nulls_last, keys))
        if ordered
        else counts
    )


def _unpivot_as_strings(df: DataFrame) -> DataFrame:
    return df.select(
        explode_to_rows(
            "column_name",
            {name: {"value": _cast_to_string(df, name)} for name in df.columns},
        )
    )


def _cast_to_string(df: DataFrame, name: str) -> Column:
    is_fractional = isinstance(df.schema[name].dataType, FractionalType)
    # Adding zero normalises -0.0 to 0.0.
    return (column(name) + 0 if is_fractional else column(name)).cast("string")


def top_values(df: DataFrame, k: int = 20) -> DataFrame:
    """Return rank, value, n_rows and share for the ``k`` most frequent values of each column, including null."""
    counts = value_counts(
        _unpivot_as_strings(df), ["column_name", "value"], name="n_rows"
    )
    top_counts = top_per_group(
        counts, ["column_name"], [F.desc("n_rows"), F.asc_nulls_last("value")], k
    )
    share = F.col("n_rows") / row_count(df).scalar()
    return top_counts.select(
        "column_name", "rank", "value", "n_rows", share.alias("share")
    )


def profile_value_shapes(df: DataFrame) -> DataFrame:
    """Return n_rows, min_length and max_length per column and text format (see ``classify_text_format``)."""
    value = F.col("value")
    return (
        _unpivot_as_strings(df)
        .select(
            "column_name",
            classify_text_format(value).alias("shape"),
            F.length(value).alias("length"),
        )
        .groupBy("column_name", "shape")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def profile_content(df: DataFrame) -> DataFrame:
    """Return n_rows, n_missing (null or empty), n_distinct (non-missing) and n_chars (strings only) per column.

    Useful for reconciliation: a copy of a table with a lost or changed value is very unlikely to match on all four.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    counts = value_counts(
        _unpivot_as_strings(df), ["column_name", "value"], name="copies"
    )
    n_chars = F.coalesce(F.sum(F.length("value") * F.col("copies")), F.lit(0))
    return (
        union_by_name([counts, labels(df.sparkSession, "column_name", df.columns)])
        .groupBy("column_name")
        .agg(
            sum_where("copies").alias("n_rows"),
            sum_where("copies", F.col("value").isNull() | (F.col("value") == "")).alias(
                "n_missing"
            ),
            F.count_if(F.col("value") != "").alias("n_distinct"),
            F.when(F.col("column_name").isin(*string_columns), n_chars).alias(
                "n_chars"
            ),
        )
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return min, max, mean and counts of missing (null, NaN or infinite), distinct, negative and zero values per column."""

    def build_value_fields(name: str) -> dict[str, Column]:
        double_value = column(name).cast("double")
        # Keep the exact integer too, since distinct large integers can round to the same double.
        integer_value = (
            column(name)
            if isinstance(df.schema[name].dataType, IntegralType)
            else F.lit(None)
        )
        return {
            "value": F.when(is_finite(double_value), double_value),
            "whole": integer_value.cast("bigint"),
        }

    unpivoted = df.select(
        explode_to_rows(
            "column_name", {name: build_value_fields(name) for name in columns}
        )
    )
    counts = value_counts(unpivoted, unpivoted.columns, name="copies")
    value, frequency = F.col("value"), F.col("copies")
    return (
        union_by_name([counts, labels(df.sparkSession, "column_name", columns)])
        .groupBy("column_name")
        .agg(
            sum_where("copies", value.isNull()).alias("n_missing"),
            F.count(value).alias("n_distinct"),
            sum_where("copies", value < 0).alias("n_negative"),
            sum_where("copies", value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (
                F.sum(value * frequency) / F.sum(F.when(value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
    )
