"""Tests for user cleaning and the user export job."""

import csv

import pytest
from pyspark.errors import PySparkException

from rowmend.jobs.users import export_clean_users
from rowmend.operators.locations import parse_location, parse_location_tolerant
from rowmend.plans.users import find_city_variants, clean_users
from rowmend.sources.csv_input import Layout
from rowmend.sources.files import read_csv
from rowmend.sources.tables import USERS
from tests.support import assert_same_rows, read_csv_records, make_df, to_tuples

# Raw location and age, followed by the expected age, city, region and country.
USER_CASES = [
    ("nyc, new york, usa", None, None, "NYC", "New York", "USA"),
    ("stoke-on-trent, n/a, uk", 18.0, 18, "Stoke On Trent", "Unknown", "UK"),
    ("dubai, , u.a.e", 34.9, 34, "Dubai", "Unknown", "U.A.E"),
    ("porto", 0.0, 0, "Porto", "Unknown", "Unknown"),
    (None, None, None, "Unknown", "Unknown", "Unknown"),
    ("biel/bienne, N/A, USA", 244.0, 244, "Biel Bienne", "N A", "Usa"),
    ("soho, london, england, uk", 41.0, 41, "Soho", "London", "England"),
    ("o'fallon, missouri,", 27.0, 27, "O'fallon", "Missouri,", "Unknown"),
    ("sf, ,, eu", 52.0, 52, "SF", "Unknown", "EU"),
    ("la,  ny, uae", 30.0, 30, "LA", " Ny", "UAE"),
    ("dc, ny, u.s.a.", 63.0, 63, "DC", "NY", "U.s.a."),
    ("évora,alentejo", 22.0, 22, "Évora,alentejo", "Unknown", "Unknown"),
]


def write_users_csv(path, header=USERS.headers, readers=USER_CASES):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [header, *[(i, *user[:2]) for i, user in enumerate(readers)]]
        )
    return str(path)


def test_export_cleans_and_reports_truncated_percentages(spark, tmp_path):
    cleaned_df, report = export_clean_users(
        spark, write_users_csv(tmp_path / "Users.csv"), str(tmp_path / "clean")
    )
    assert to_tuples(cleaned_df) == [
        (i, user[0], *user[2:]) for i, user in enumerate(USER_CASES)
    ]
    assert read_csv_records(tmp_path / "clean")[:2] == [
        ["user_id", "location", "age", "city", "region", "country"],
        ["0", "nyc, new york, usa", "", "NYC", "New York", "USA"],
    ]
    assert report["missing_percent"] == {"user_id": 0, "location": 8, "age": 16}
    assert (len(report["preview_before"]), len(report["preview_after"])) == (5, 12)


def test_header_only_file_reports_null_missing_percentages(spark, tmp_path):
    result = export_clean_users(
        spark,
        write_users_csv(tmp_path / "Users.csv", readers=[]),
        str(tmp_path / "clean"),
    )
    assert result.report["missing_percent"] == dict.fromkeys(USERS.columns)


@pytest.mark.parametrize("layout", list(Layout))
def test_swapped_columns_fail_the_job(spark, tmp_path, layout):
    swapped_path = write_users_csv(
        tmp_path / "Users.csv", ["User-ID", "Age", "Location"]
    )
    with pytest.raises(
        Exception,
        match="header differs" if layout is Layout.ANY else "header does not conform",
    ):
        export_clean_users(spark, swapped_path, str(tmp_path / "clean"), layout=layout)


def test_non_numeric_age_is_null_unless_strict(spark, tmp_path):
    input_path = tmp_path / "Users.csv"
    input_path.write_text("User-ID,Location,Age\n1,leeds,forty\n")
    assert (
        export_clean_users(spark, str(input_path), str(tmp_path / "lenient"))
        .table.first()
        .age
        is None
    )
    with pytest.raises(Exception, match="forty"):
        export_clean_users(
            spark, str(input_path), str(tmp_path / "strict"), strict=True
        )


def test_malformed_records_are_counted_and_preserved(spark, tmp_path):
    # The malformed ID is synthetic test data.
    input_path = tmp_path / "Users.csv"
    output_path = tmp_path / "clean"
    input_path.write_text("User-ID,Location,Age\n1,leeds,40\nu-2,porto,30\n")
    assert (
        export_clean_users(spark, str(input_path), str(output_path)).report[
            "n_unparsed"
        ]
        == 1
    )
    assert [
        record[-1].strip() for record in read_csv_records(output_path / "_unparsed")
    ] == ["unparsed", "u-2,porto,30"]
    assert read_csv(spark, str(output_path)).count() == 2


def test_strict_cleaning_fails_on_age_integer_overflow(spark):
    with pytest.raises(PySparkException, match="not a 32-bit integer"):
        clean_users(
            make_df(spark, [(1, "x", 3e9)], USERS.schema), strict=True
        ).collect()


def test_parse_location_supports_custom_fields_and_delimiter(spark):
    parsed_df = parse_location(
        make_df(spark, [("uk|kent|x",), (None,)], "at string"),
        "at",
        ["country", "county"],
        "|",
    )
    assert to_tuples(parsed_df.drop("at")) == [("UK", "Kent"), ("Unknown", "Unknown")]


def test_tolerant_parsing_ignores_case_whitespace_and_extra_fields(spark):
    expected_by_location = {
        "NYC,NY ,\tUSA": ("NYC", "NY", "USA"),
        "soho, london, england, uk": ("London", "England", "UK"),
        "porto, portugal": ("Porto", "Unknown", "Portugal"),
        "N/A": ("Unknown",) * 3,
        None: ("Unknown",) * 3,
    }
    parsed_df = parse_location_tolerant(
        make_df(
            spark, [(location,) for location in expected_by_location], "location string"
        ),
        "location",
    )
    assert to_tuples(parsed_df.drop("location")) == list(expected_by_location.values())


def test_rare_city_variants_map_to_common_spelling(spark, no_broadcasts):
    city_counts = {
        "leeds": 10,
        "leads": 10,
        "leds": 2,
        "leedss": 1,
        "lee📘s": 1,
        "eleds": 1,
        "leedz": 3,
        "x" * 3000: 1,
    }
    locations = [
        f"{city}, r, uk" for city, n in city_counts.items() for _ in range(n)
    ] + ["leed, r, usa", "leed"]
    variants_df = find_city_variants(
        make_df(
            spark,
            [(i, location, None) for i, location in enumerate(locations)],
            USERS.schema,
        )
    )
    suggestions_df = variants_df.dropna().select("city", "suggested_city")
    assert_same_rows(
        suggestions_df, [("Leds", "Leads"), ("Leedss", "Leeds"), ("Lee📘s", "Leeds")]
    )
    assert variants_df.count() == len(city_counts) + 1
