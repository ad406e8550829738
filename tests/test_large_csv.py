"""Test parallel reads of large CSV files against Python's csv reader. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rowmend import cli
from rowmend.functions.csv_text import (
    is_well_quoted,
    lenient_field_value,
    parse_record,
    split_fields,
)
from rowmend.jobs.books import export_clean_books
from rowmend.jobs.users import export_clean_users
from rowmend.plans.blocks import read_blocks
from rowmend.sources.csv_input import Layout, read_typed_columns
from rowmend.sources.files import read_csv
from rowmend.sources.large_csv import read_large_csv
from rowmend.sources.tables import BOOKS, SCHEMAS, USERS
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_df,
    list_part_files,
    to_tuples,
    session_settings,
)

LINE_BREAK_VALUES = ["a\r\nb", "a\nb", "a\rb", 'a\r\n\r\n"b",\r\nc', "plain"]


def small_split_settings(spark, n_bytes, n_batch_rows=10_000):
    conf = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": n_batch_rows,
    }
    return session_settings(spark, {key: str(value) for key, value in conf.items()})


def to_crlf_csv(header, rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([header, *rows])
    return buffer.getvalue()


def reference_parse_csv(text, n_columns):
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return [
        tuple(field or None for field in (record + [""] * n_columns)[:n_columns])
        for record in records[1:]
    ]


def generate_random_csv(seed, header, n_records):
    """Generate CSV text with ragged rows whose fields contain quotes, line breaks and record-like lines."""
    rng = random.Random(seed)
    fragments = ["a", "1,2,3", ",", '"', "\n", "\r\n", "\n\n", "é📘", "\\", " "]
    field_sizes = [
        rng.choices([0, 1, 1, 2, 5, 40], k=rng.randint(0, 4)) for _ in range(n_records)
    ]
    rows = [
        ["".join(rng.choices(fragments, k=size)) for size in sizes]
        for sizes in field_sizes
    ]
    return to_crlf_csv(
        header, [*rows, ["x", "1,2,3\n" * 400, "z"], *[["1", "2", "3"]] * 400]
    )


@pytest.mark.parametrize(("n_bytes", "n_batch_rows"), [(431, 10_000), (1000, 3)])
def test_read_large_csv_matches_serial_reader_across_split_and_batch_sizes(
    spark, tmp_path, n_bytes, n_batch_rows
):
    texts = [generate_random_csv(seed + n_bytes, "abc", 200) for seed in range(2)]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with small_split_settings(spark, n_bytes, n_batch_rows):
        df = read_large_csv(spark, str(tmp_path))
    assert_same_rows(
        df, [row for text in texts for row in reference_parse_csv(text, 3)]
    )


def test_read_blocks_matches_serial_reader_for_arbitrary_block_boundaries(spark):
    text = generate_random_csv(0, USERS.headers, 400)
    rng = random.Random(0)
    boundaries = sorted(
        [0, len(text), *rng.choices(range(len(text)), k=len(text) // 12)]
    )
    rows = [
        (i * 977 - 10**6, text[start:end])
        for i, (start, end) in enumerate(pairwise(boundaries))
    ]
    blocks_df = make_df(spark, rows, SCHEMAS["catalog_blocks"])
    assert to_tuples(
        read_blocks(blocks_df, USERS).orderBy("record_no").drop("record_no")
    ) == reference_parse_csv(text, 3)


def test_books_job_reads_crlf_file_in_parallel_and_preserves_fields(spark, tmp_path):
    rows = [
        (
            f"{i:010}",
            "CafÃ©\r\nTea",
            LINE_BREAK_VALUES[i % 5],
            "1999",
            LINE_BREAK_VALUES[i % 3],
            "s",
            "m",
            "l",
        )
        for i in range(600)
    ]
    rows.append(("1", 'Fused\\";Bo', "2003", "South", "s", "m", "l", ""))
    (tmp_path / "Books.csv").write_bytes(to_crlf_csv(BOOKS.headers, rows).encode())
    with small_split_settings(spark, 4000):
        report = export_clean_books(
            spark, str(tmp_path / "Books.csv"), str(tmp_path / "clean")
        ).report
    assert (report["n_rows"], report["n_distinct_isbns"], report["n_fused_before"]) == (
        601,
        601,
        1,
    )
    assert len(list_part_files(tmp_path / "clean")) > 5
    expected = [(isbn, "Café Tea", *rest) for isbn, _, *rest in rows[:-1]]
    expected.append(("1", "Fused", "Bo", "2003", "South", "m", "l", "l"))
    assert_same_rows(read_csv_records(tmp_path / "clean")[1:], expected)


def test_users_command_reads_crlf_file_in_parallel_and_preserves_fields(
    spark, tmp_path
):
    rows = [(str(i), LINE_BREAK_VALUES[i % 5], "31.5") for i in range(900)] + [
        ("900", "x\r\ny", "old"),
        ("901", "short"),
    ]
    source = tmp_path / "Users.csv"
    output = tmp_path / "clean"
    source.write_bytes(to_crlf_csv(USERS.headers, rows).encode())
    with small_split_settings(spark, 2000):
        assert (
            cli.main(
                [
                    "users",
                    f"--input={source}",
                    f"--output={output}",
                    f"--quarantine={output}-not",
                ]
            )
            == 0
        )
    assert len(list_part_files(output)) > 5
    expected = [(*row[:2], "31" if row[-1] == "31.5" else "") for row in rows]
    assert_same_rows([record[:3] for record in read_csv_records(output)[1:]], expected)
    assert sorted(record[-1] for record in read_csv_records(f"{output}-not")[1:]) == [
        '900,"x\r\ny",old',
        "901,short",
    ]


def test_all_layouts_return_same_result_for_compatible_file(spark, tmp_path):
    records = [
        '1,"a, ""b""",3.5',
        "2,,",
        '3,"",1e3',
        "x,y,7",
        "4,y,old",
        "5,short",
        "6,a,1,long",
        "",
        "-7,\\,NaN",
    ]
    (tmp_path / "Users.csv").write_text(
        "\n".join(["user-id,LOCATION,Age", *records, "1.5,a,1", f"{2**63},a,1"])
    )
    baseline_df, *other_dfs = (
        read_typed_columns(spark, str(tmp_path), USERS.csv_schema, layout)
        for layout in Layout
    )
    assert baseline_df.filter(F.col("unparsed").isNotNull()).count() == 6
    for df in other_dfs:
        assert df.dtypes == baseline_df.dtypes
        assert_same_rows(df, baseline_df)


def test_malformed_quotes_and_invalid_utf8_match_spark_reader(spark, tmp_path):
    fields = [
        b'5" disk',
        b'"a"b',
        b'"a "b" c"',
        b'"a" ',
        b' "a"',
        b'"a""b"c',
        b'a""b',
        b'"a\\";b"',
        b'"" ',
        b'"a,b"c',
    ]
    records = [
        b"%s,%s\r\n" % (field, field) for field in (*fields, b"caf\xe9", b'"caf\xe9"')
    ]
    (tmp_path / "t.csv").write_bytes(b"".join([b"a,b\r\n", *records]))
    assert_same_rows(
        read_large_csv(spark, str(tmp_path), strict=False),
        read_csv(spark, str(tmp_path)),
    )


def test_spark_parser_matches_regex_parser(spark):
    rng = random.Random(0)
    fragments = [*'a,," \t\r\\\0#é📘\uffff\ufeff\x85', '""', ',"', '",']
    fuzzed_records = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(30_000)
    ]
    field_sizes, fragments = [rng.choices(range(4), k=3) for _ in fuzzed_records], [
        *fragments,
        "\r\n",
        "\n",
    ]
    valid_records = [
        to_crlf_csv(["".join(rng.choices(fragments, k=size)) for size in sizes], [])[
            :-2
        ]
        for sizes in field_sizes
    ]
    texts = [
        *fuzzed_records,
        *valid_records,
        "," * 20_478,
        "," * 20_479,
        "," * 30_000,
        f'"{"x" * 100_000}",1',
    ]
    record = F.col("record")
    regex_fields = F.transform(split_fields(record), lenient_field_value)
    records_df = spark.createDataFrame([(text,) for text in texts], "record string")
    results = records_df.select(
        record, parse_record(record, 3), regex_fields, is_well_quoted(record)
    ).collect()
    assert 0.5 < sum(well_quoted for *_, well_quoted in results) / len(results) < 0.9
    for text, (*values, ragged), expected, _ in results:
        assert (values, ragged is None) == (
            (expected + [None] * 3)[:3],
            len(expected) == 3,
        ), repr(text)


def test_header_mismatch_fails_before_overwriting_export(spark, tmp_path):
    source = tmp_path / "Users.csv"
    output = tmp_path / "clean"
    source.write_text("User-ID,Location,Age\n1,here,3\n")
    export_clean_users(spark, str(source), str(output), profile=False)
    source.write_text("Age,Location,User-ID\n3,here,1\n")
    with pytest.raises(ValueError, match="Users.csv: its header differs"):
        export_clean_users(spark, str(source), str(output))
    assert [record[0] for record in read_csv_records(output)] == ["user_id", "1"]


def test_reads_gzip_file_with_unnamed_column(spark, tmp_path):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b',a.b\r\n0,"x\r\ny"\r\n'))
    df = read_large_csv(spark, str(tmp_path))
    assert (df.columns, to_tuples(df)) == (["_c0", "a.b"], [("0", "x\r\ny")])
