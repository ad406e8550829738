"""Test helpers for building small tables and comparing results."""

import csv
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_rows(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    result_df = make_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(column_fn(F.col("value")))
    return [result for (result,) in to_tuples(result_df)]


def _row_sort_key(row: tuple) -> tuple[str, str]:
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(
        ["float" if isinstance(value, float) else value for value in row]
    ), repr(floats)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can vary."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_part_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def read_csv_records(directory: Path | str) -> list[list[str]]:
    """Read a directory of CSV part files with Python's csv module, keeping only the first file's header row."""
    records: list[list[str]] = []
    for path in list_part_files(directory):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1 if records else 0 :]
    return records


@contextmanager
def shared_folder_at(spark: SparkSession, uri: str) -> Iterator[None]:
    """Temporarily set the session's shared checkpoint directory, which a cluster would configure at startup."""
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": uri}):
            yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
