"""Repair malformed rows where a missed delimiter fused two fields and shifted the remaining columns left."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.text import split_text

# The characters left between two fields when a closing quote is misparsed in a semicolon-delimited export.
FUSED_DELIMITER = '";'


def filter_rows_with_delimiter(
    df: DataFrame, column: str, delimiter: str = FUSED_DELIMITER
) -> DataFrame:
    """Return the rows where ``column`` contains ``delimiter``."""
    return df.filter(F.col(column).contains(delimiter))


def repair_shifted_columns(
    df: DataFrame,
    condition: Column,
    fused_column: str,
    output_columns: Sequence[str],
    source_by_target: Mapping[str, str],
    delimiter: str = FUSED_DELIMITER,
    strict: bool = False,
) -> DataFrame:
    """Split a fused column and realign the shifted values in rows matching ``condition``.

    The parts of ``fused_column`` are assigned to ``output_columns``; extra parts are dropped. A missing
    part becomes null, or fails the job if ``strict``. ``source_by_target`` maps each target column to
    the column that currently holds its value. All values are read from the original row, and all
    updated columns are cast to string.
    """
    fused_value = F.col(fused_column)
    parts = split_text(fused_value, delimiter)
    if strict:
        split_error = F.raise_error(
            F.concat(
                F.lit(f"{fused_column} of a shifted row does not split: "), fused_value
            )
        )
        parts = F.when(
            F.array_size(parts) < len(output_columns), split_error
        ).otherwise(parts)
    repaired_values = {
        target: F.get(parts, index) for index, target in enumerate(output_columns)
    }
    repaired_values |= {
        target: F.col(source).cast("string")
        for target, source in source_by_target.items()
    }
    return df.withColumns(
        {
            target: F.when(condition, value).otherwise(F.col(target).cast("string"))
            for target, value in repaired_values.items()
        }
    )
