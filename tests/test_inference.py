"""Test distributed type inference against Spark's built-in schema inference. The values are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from rowmend import cli
from rowmend.operators.inference import infer_types, with_inferred_types
from rowmend.sources.files import read_csv, read_parquet
from tests.support import assert_same_rows, list_part_files, to_tuples, session_settings


def write_records(path, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    return str(path)


def test_inferred_types_match_spark_for_all_value_pairs(spark, tmp_path):
    values = [
        "",
        "-7",
        "007",
        str(2**31),
        "9" * 25,
        "1e3",
        "NaN",
        "2024-02-29",
        "True",
        "a\nb",
    ]
    pairs = list(combinations_with_replacement(values, 2))
    uri = write_records(
        tmp_path / "t.csv", [[f"c{i}" for i in range(len(pairs))], *zip(*pairs)]
    )
    inferred_types = infer_types(read_csv(spark, uri), keep_zeros=False)
    spark_dtypes = read_csv(spark, uri, inferSchema=True).dtypes
    assert [
        (pair, inferred_types[name], expected)
        for pair, (name, expected) in zip(pairs, spark_dtypes)
        if inferred_types[name] != expected
    ] == []


def test_column_is_cast_only_when_no_value_is_lost(spark):
    columns = {
        "isbn": (["0123456789", "1234567890"], "string"),
        "zero": (["0", "-0.5"], "double"),
        "edge": ([str(-(2**31)), f"+{2**31 - 1}"], "int"),
        "huge": ([str(-(2**63) - 1), "1"], "decimal(19,0)"),
        "vast": (["9" * 39, "-Inf"], "double"),
        "padded": ([" 1", "2"], "string"),
        "no.day": (["2023-02-29", "2023-02-28"], "string"),
        "wall`clock": (["2024-03-31 02:30", "2024-03-31"], "timestamp_ntz"),
        "instant": (
            ["2024-03-31T02:30:00.5+02:00", "2024-03-31T02:30:00Z"],
            "timestamp",
        ),
        "mixed": (["2024-03-31T02:30:00Z", "2024-03-31T02:30:00"], "string"),
        "nanos": (["2024-03-31 02:30:00.123456789", None], "string"),
    }
    raw_df = spark.createDataFrame(
        list(zip(*[values for values, _ in columns.values()])), list(columns)
    )
    typed_df = with_inferred_types(raw_df.withColumn("kept", F.lit(1.5)))
    assert typed_df.dtypes == [
        *[(name, data_type) for name, (_, data_type) in columns.items()],
        ("kept", "double"),
    ]
    first, second = typed_df.collect()
    assert (first["huge"], first["wall`clock"]) == (
        Decimal(-(2**63) - 1),
        datetime(2024, 3, 31, 2, 30),
    )
    assert [name for name in columns if None in (first[name], second[name])] == [
        "nanos"
    ]


def test_inference_is_noop_without_rows_or_string_columns(spark):
    assert infer_types(spark.createDataFrame([], "a string, b int")) == {"a": "string"}
    assert to_tuples(with_inferred_types(spark.range(1))) == [(0,)]


def test_inference_includes_last_record_of_large_crlf_file(spark, tmp_path):
    rows = [(i, 'a\r\n"b"', i, date(2024, 1, 1 + i % 31)) for i in range(900)] + [
        (2**40, None, 0.5, None)
    ]
    source = write_records(tmp_path / "t.csv", [("id", "note", "age", "day"), *rows])
    output = tmp_path / "typed"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            cli.main(
                ["copy", f"--input={source}", f"--output={output}", "--infer-types"]
            )
            == 0
        )
    output_df = read_parquet(spark, str(output))
    assert output_df.dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("age", "double"),
        ("day", "date"),
    ]
    assert len(list_part_files(output)) > 5
    assert_same_rows(
        output_df, [(key, note, float(age), day) for key, note, age, day in rows]
    )
