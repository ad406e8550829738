"""Test column functions. The corrupted text in this file is synthetic."""

import csv
import io
import re
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowmend.functions import csv_text, isbn, mojibake, numbers, text, times
from rowmend.functions.places import normalize_place
from tests.odd_rows import INF, NAN
from tests.support import evaluate_column_function, session_settings

# Each Hypothesis example triggers a Spark job, so test a batch of values per example.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def text_batch_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=12).map("".join),
        min_size=60,
        max_size=60,
    )


# (raw title, expected with DEFAULT_RULES, expected with UNSHADOWED_RULES)
TITLES = [
    ("perí² caffí¨ cittí¡", "però caffè città", "però caffè città"),
    ("Ã?Â©tÃ?Â©", "été", "été"),
    ("voilÃ?Â", "voilà", "voilà"),
    ("mÃ?Â¨re", "mà¨re", "mère"),
    ("Ã?Âª Ã?Â« Ã?Â´ Ã?Â® Ã?Â¯ Ã?Â¹ Ã?Â§", "àª à« à´ à® à¯ à¹ à§", "ê ë ô î ï ù ç"),
    ("canciÃ³n niÃ±o mÃ¡s cafÃ©", "canción niño más café", "canción niño más café"),
    ("crÃ¨me", "crí¨me", "crème"),
    ("SÃO", "SíO", "SíO"),
    ("a &amp;amp; b &lt;", "a &amp; b &lt;", "a &amp; b &lt;"),
    ("this / that/", "this , that,", "this , that,"),
    ('  \\"x"\t\ny ', "x y", "x y"),
    ("\xa0kept\xa0", "\xa0kept\xa0", "\xa0kept\xa0"),
    ("", "", ""),
    (None, None, None),
]


@pytest.mark.parametrize(
    ("rules", "at"), [(mojibake.DEFAULT_RULES, 1), (mojibake.UNSHADOWED_RULES, 2)]
)
def test_title_cleaning(spark, rules, at):
    cleaned = evaluate_column_function(
        spark,
        lambda col: text.normalize_text(mojibake.fix_mojibake(col, rules)),
        [case[0] for case in TITLES],
    )
    assert cleaned == [case[at] for case in TITLES]


def test_default_and_unshadowed_rules_differ_only_in_order():
    assert sorted(mojibake.UNSHADOWED_RULES) == sorted(mojibake.DEFAULT_RULES)


@batch_settings
@given(
    text_batch_strategy(
        "a", " ", "\t", "\r\n", "\\", '"', "/", "&amp;", "&", "amp;", "\xa0"
    )
)
def test_normalize_text_removes_unwanted_characters_and_extra_whitespace(spark, values):
    for result in evaluate_column_function(spark, text.normalize_text, values):
        assert not re.search(r'[\\"/\t\r\n]|  |^ | $', result)


def redecode_by_hand(value: str) -> tuple[str, int]:
    def try_decode(chunk: str) -> str:
        try:
            return chunk.encode("latin-1").decode("utf-8")
        except UnicodeError:
            return ""

    result, pos = "", 0
    while pos < len(value):
        size = next(
            (
                n
                for n in (2, 3, 4)
                if pos + n <= len(value) and len(try_decode(value[pos : pos + n])) == 1
            ),
            1,
        )
        result += try_decode(value[pos : pos + size]) if size > 1 else value[pos]
        pos += size
    if result == value:
        return value, 0
    decoded, n_passes = redecode_by_hand(result)
    return decoded, n_passes + 1


def make_mojibake(value: str, n_passes: int = 1) -> str:
    for _ in range(n_passes):
        value = value.encode().decode("latin-1")
    return value


@batch_settings
@given(
    text_batch_strategy(
        "a",
        "\n",
        "é",
        "Ã",
        "Â",
        "\x83",
        "©",
        "À\x80",
        "í\xa0\x80",
        "霧",
        make_mojibake("é", 4),
        make_mojibake("📘", 2),
    )
)
def test_redecode_reverses_repeated_misencoding(spark, values):
    results = evaluate_column_function(spark, mojibake.redecode, values)
    assert [(result["decoded"], result["n_passes"]) for result in results] == list(
        map(redecode_by_hand, values)
    )


def test_is_four_digits_matches_exactly_four_ascii_digits(spark):
    values = ["1984", "1984\n", " 1984", "198", "19840", "١٩٨٤", "", None]
    assert (
        evaluate_column_function(spark, text.is_four_digits, values)
        == [True] + [False] * 7
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_converts_strings_and_doubles_to_int(spark, ansi):
    string_cases = {
        " +7\t": 7,
        "-0": 0,
        "007": 7,
        "7.0": None,
        "1e3": None,
        "2147483648": None,
        "": None,
        None: None,
    }
    double_cases = {
        34.9: 34,
        -0.5: 0,
        2147483647.5: 2147483647,
        3e9: None,
        NAN: None,
        INF: None,
        None: None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(
            spark, numbers.text_to_int, list(string_cases)
        ) == list(string_cases.values())
        assert evaluate_column_function(
            spark, numbers.to_int, list(double_cases), "double"
        ) == list(double_cases.values())


def test_strict_conversion_error_includes_invalid_value(spark):
    assert evaluate_column_function(
        spark, lambda value: numbers.text_to_int(value, strict=True), ["7", None]
    ) == [7, None]
    with pytest.raises(PySparkException, match="not a 32-bit integer: unknown"):
        evaluate_column_function(
            spark, lambda value: numbers.text_to_int(value, strict=True), ["unknown"]
        )


def test_parse_decimal_is_stricter_than_cast(spark):
    cases = {
        "1e2": 100.0,
        "-.5": -0.5,
        "5.": 5.0,
        "NaN": None,
        "1f": None,
        " 1": None,
        "0x10": None,
        ".": None,
    }
    assert evaluate_column_function(spark, numbers.parse_decimal, list(cases)) == list(
        cases.values()
    )


def test_isbn_normalization_and_check_digits(spark):
    keys = evaluate_column_function(
        spark,
        isbn.isbn_key,
        ["0-8044-2957-x", " 0306406152\n", "0306406153", "X306406152", "é", None],
    )
    assert keys == ["080442957X", "0306406152", "0306406153", "X306406152", "é", None]
    assert (
        evaluate_column_function(spark, isbn.isbn_status, keys)
        == ["valid", "valid", "bad_check"] + ["bad_format"] * 3
    )
    assert evaluate_column_function(spark, isbn.to_isbn13, keys[:2]) == [
        "9780804429573",
        "9780306406157",
    ]


def test_normalize_place_accepts_custom_acronyms_and_sentinels(spark):
    def normalize(col):
        return normalize_place(col, acronyms=["nz"], sentinels=["?"], default="-")

    assert evaluate_column_function(
        spark, normalize, ["nz", "usa", "?", "n/a", None]
    ) == ["NZ", "Usa", "-", "N A", "-"]


def test_calendar_fields_ignore_session_time_zone(spark):
    dst_gap_times = [datetime(2024, 3, 10, 2, 30)]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_column_function(
            spark, times.hour_start, dst_gap_times, "timestamp_ntz"
        ) == [datetime(2024, 3, 10, 2)]
        assert evaluate_column_function(
            spark, times.month_label, dst_gap_times, "timestamp_ntz"
        ) == ["2024-03"]


FIELDS = st.lists(
    st.sampled_from(["a", ",", '"', "\n", "\r\n", "\\", " ", "é"]), max_size=4
).map("".join)
FILES = st.tuples(
    st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=5),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)


@batch_settings
@given(st.lists(FILES, min_size=20, max_size=20))
def test_csv_text_round_trips_csv_writer_output(spark, files):
    contents = []
    for records, quoting, line_terminator in files:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        contents.append(buffer.getvalue())

    def parse(content):
        records = csv_text.split_records(content)
        return F.transform(
            records,
            lambda record: F.transform(csv_text.split_fields(record), csv_text.unquote),
        )

    assert evaluate_column_function(spark, parse, contents) == [
        records for records, _, _ in files
    ]
