"""Tests for trip exports, the month-partitioned table and monthly sampling."""

import random
import re
from datetime import datetime

from rowmend.jobs.quarantine import write_validated
from rowmend.jobs.trips import (
    export_by_month,
    export_sample,
    export_top_fares,
    load_mixed_files,
    load_monthly_files,
)
from rowmend.plans.trips import (
    MONTH_COLUMNS,
    audit_charges,
    deduplicate_trips,
    profile_late_arrivals,
    get_highest_fares,
    sample_trips_per_month,
    sample_trips,
    validate_trips,
)
from rowmend.sources.tables import SCHEMAS
from tests import odd_rows
from tests.odd_rows import INF, NAN, make_trip
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_df,
    list_part_files,
    get_physical_plan,
    to_tuples,
    session_settings,
    write_rows,
)

SCHEMA = SCHEMAS["taxi_trips"]
DECEMBER = datetime(2023, 12, 31, 23, 59, 59)
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 29, 12)
TRIPS = [
    make_trip(1, JANUARY, 10.0),
    make_trip(2, JANUARY, 10.01),
    make_trip(3, DECEMBER, 52.5),
    make_trip(4, FEBRUARY, None),
    make_trip(5, None, 20.0),
    make_trip(6, JANUARY, -15.0),
    make_trip(7, FEBRUARY, NAN),
]


def test_sample_keeps_fares_above_ten_and_adds_pickup_month(spark):
    sample_df = sample_trips(make_df(spark, TRIPS, SCHEMA), order_by=["trip_id"])
    assert to_tuples(sample_df.select("trip_id", *MONTH_COLUMNS)) == [
        (2, 2024, 1),
        (3, 2023, 12),
        (5, None, None),
        (7, 2024, 2),
    ]


def test_export_sample_returns_previews_and_writes_same_ten_rows(spark, tmp_path):
    for part in range(4):
        rows = [make_trip(100 * part + i, JANUARY, 5.0 + i) for i in range(10)]
        write_rows(tmp_path / "trips" / f"{part}.parquet", rows, SCHEMA)
    sample_df, report = export_sample(
        spark, str(tmp_path / "trips"), str(tmp_path / "sample")
    )

    returned_ids = sorted(row.trip_id for row in sample_df.collect())
    header, *records = read_csv_records(tmp_path / "sample")
    assert len(set(returned_ids)) == 10 and all(
        trip_id % 100 > 5 for trip_id in returned_ids
    )
    assert (
        returned_ids
        == sorted(row["trip_id"] for row in report["preview"])
        == sorted(int(r[0]) for r in records)
    )
    assert (
        header == sample_df.columns and len(list_part_files(tmp_path / "sample")) == 1
    )


def test_export_top_fares_writes_single_parquet_file(spark, tmp_path):
    input_path = write_rows(tmp_path / "trips.parquet", TRIPS, SCHEMA)
    assert_same_rows(
        export_top_fares(spark, input_path, str(tmp_path / "top"), n=2).select(
            "trip_id"
        ),
        [(3,), (5,)],
    )
    assert [path.suffix for path in list_part_files(tmp_path / "top")] == [".parquet"]


def test_top_fares_ignore_duplicates(spark):
    rows = (
        [make_trip(1, JANUARY, 99.0)] * 70
        + [make_trip(2, JANUARY, 98.0)] * 70
        + [make_trip(i, JANUARY) for i in (5, 4, 3)]
    )
    top_df = get_highest_fares(
        make_df(spark, [*rows, make_trip(9, JANUARY, INF)], SCHEMA), n=3
    )
    assert_same_rows(top_df.select("trip_id"), [(1,), (2,), (3,)])


def test_top_fares_break_ties_by_id_and_return_at_most_n_distinct_trips(spark):
    tied_df = make_df(
        spark,
        [make_trip(i, JANUARY, 50.0) for i in (-4, 6, 2) for _ in range(60)],
        SCHEMA,
    )
    for n, expected in ((0, []), (2, [(-4,), (2,)]), (5, [(-4,), (2,), (6,)])):
        assert_same_rows(get_highest_fares(tied_df, n=n).select("trip_id"), expected)


def test_export_by_month_overwrites_all_partitions(spark, tmp_path):
    output_path = tmp_path / "months"
    export_by_month(
        spark, write_rows(tmp_path / "all.parquet", TRIPS, SCHEMA), str(output_path)
    )
    assert (output_path / "pickup_year=2023" / "pickup_month=12").is_dir()
    stored_df = export_by_month(
        spark, write_rows(tmp_path / "one.parquet", TRIPS[:2], SCHEMA), str(output_path)
    )
    assert to_tuples(stored_df) == [(*TRIPS[1], 2024, 1)]


def test_monthly_load_preserves_existing_trips_and_is_idempotent(spark, tmp_path):
    january = [make_trip(1, JANUARY), make_trip(2, DECEMBER), make_trip(3, None)]
    february = [
        make_trip(i, pickup, month="2024-02")
        for i, pickup in [(4, FEBRUARY), (5, JANUARY), (5, JANUARY), (6, None)]
    ]
    load_monthly_files(make_df(spark, january, SCHEMA), str(tmp_path))
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in list_part_files(tmp_path)
    }
    for _ in range(2):
        stored_df = load_monthly_files(make_df(spark, february, SCHEMA), str(tmp_path))

    assert_same_rows(stored_df.drop(*MONTH_COLUMNS), {*january, *february})
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes


def test_small_month_is_written_to_one_file_regardless_of_task_count(spark, tmp_path):
    rows = [make_trip(i, JANUARY if i % 20 else DECEMBER) for i in range(1000)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_monthly_files(make_df(spark, rows, SCHEMA).repartition(5), str(tmp_path))
    assert len(list_part_files(tmp_path / "pickup_year=2023")) == 1


def test_load_shuffles_and_sorts_once_with_range_partitions_scaled_to_input(
    spark, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "rowmend.jobs.trips.replace_partitions",
        lambda df, *_: plans.append(get_physical_plan(df)),
    )
    for part in range(10):
        write_rows(
            tmp_path / "trips" / f"{part}.parquet",
            [make_trip(i, JANUARY) for i in range(100)],
            SCHEMA,
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        load_monthly_files(spark.read.parquet(str(tmp_path / "trips")), str(tmp_path))

    (plan,) = plans
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)
    assert re.search(r"Exchange rangepartitioning\(.*, 20\)", plan)


def test_load_drops_only_exact_duplicates_and_splits_skewed_month(spark, tmp_path):
    rows = [make_trip(i, JANUARY) for i in range(400)]
    rows += [
        make_trip(1, JANUARY, 99.0),
        make_trip(1, JANUARY, None),
        make_trip(1, DECEMBER),
        make_trip(2, JANUARY, month=None),
    ]
    rows += [
        make_trip(None, JANUARY),
        make_trip(None, JANUARY, 99.0),
        make_trip(-1, None, 0.0),
        make_trip(-1, None, -0.0),
    ]
    trips_df = make_df(spark, [*rows, *odd_rows.TRIPS] * 2, SCHEMA).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_monthly_files(trips_df, str(tmp_path))
    after_empty_load_df = load_monthly_files(make_df(spark, [], SCHEMA), str(tmp_path))

    # Compare by repr to distinguish -0.0 from 0.0.
    assert sorted(
        map(repr, to_tuples(after_empty_load_df.drop(*MONTH_COLUMNS)))
    ) == sorted(map(repr, to_tuples(trips_df.distinct())))
    assert (
        len(
            list_part_files(
                tmp_path / "pickup_year=2024" / "pickup_month=1" / "delivery=2024-01"
            )
        )
        > 4
    )


def test_heavily_duplicated_trip_is_deduplicated_before_range_partitioning(spark):
    rows = [make_trip(i, JANUARY) for i in range(100)]
    deduplicated_df = deduplicate_trips(
        make_df(spark, rows + rows[:1] * 50, SCHEMA), cluster_by=["file_month"]
    )
    assert (
        "HashAggregate"
        in get_physical_plan(deduplicated_df).split("Exchange rangepartitioning")[1]
    )
    assert_same_rows(deduplicated_df, rows)


def test_load_mixed_files_aligns_column_names_types_and_order(spark, tmp_path):
    standard_path = write_rows(tmp_path / "usual.parquet", TRIPS, SCHEMA)
    drifted_schema = (
        "note string, passenger_count double, Airport_fee double, TRIP_ID int"
    )
    drifted_path = write_rows(
        tmp_path / "other.parquet",
        [("a", 2.0, 1.5, 8), ("b", 2.5, None, 9)],
        drifted_schema,
    )
    result_df, report = load_mixed_files(
        spark, [standard_path, drifted_path], str(tmp_path / "all")
    )

    assert result_df.dtypes == make_df(spark, [], SCHEMA).dtypes
    assert_same_rows(result_df.filter("trip_id < 8"), TRIPS)
    aligned_df = result_df.filter("trip_id >= 8").select(
        "trip_id", "passenger_count", "airport_fee", "fare_amount"
    )
    assert_same_rows(aligned_df, [(8, 2, 1.5, None), (9, None, None, None)])
    assert not any(report[standard_path].values())
    assert report[drifted_path]["renamed"] == {
        "trip_id": "TRIP_ID",
        "airport_fee": "Airport_fee",
    }
    assert report[drifted_path]["converted"] == {
        "trip_id": "int",
        "passenger_count": "double",
    }
    assert (len(report[drifted_path]["absent"]), report[drifted_path]["ignored"]) == (
        18,
        ["note"],
    )


def test_every_trip_is_accepted_or_quarantined_once(spark, tmp_path):
    accepted_df, quarantined_df = write_validated(
        validate_trips(make_df(spark, odd_rows.TRIPS, SCHEMA)), str(tmp_path)
    )
    stored_df = accepted_df.unionByName(quarantined_df.drop("reasons"))
    assert_same_rows(stored_df, {row[0]: row for row in odd_rows.TRIPS}.values())


def test_monthly_sample_is_unbiased_and_independent_of_input_order(spark):
    rows = [make_trip(i, JANUARY) for i in range(2000)] + [
        make_trip(i, FEBRUARY) for i in range(5000, 5030)
    ]
    rows += [
        make_trip(-1, JANUARY, NAN),
        make_trip(-2, None),
        make_trip(-3, JANUARY, 10.0),
        *rows[:500],
    ]
    sample = sorted(to_tuples(sample_trips_per_month(make_df(spark, rows, SCHEMA))))
    january, february = sample[:200], sample[200:]

    assert february == [(2024, 2, i + 1, 5000 + i, 20.0, 30) for i in range(30)]
    assert [(row[2], row[5]) for row in january] == [(i + 1, 2000) for i in range(200)]
    sampled_ids = [row[3] for row in january]
    assert sampled_ids == sorted(set(sampled_ids)) and sampled_ids[0] >= 0
    assert 70 <= sum(trip_id < 1000 for trip_id in sampled_ids) <= 130
    random.Random(0).shuffle(rows)
    assert (
        sorted(
            to_tuples(
                sample_trips_per_month(make_df(spark, rows, SCHEMA).repartition(3))
            )
        )
        == sample
    )


def test_audit_charges_classifies_total_mismatches(spark):
    def make_billed_trip(trip_id, total, congestion):
        return (
            *make_trip(trip_id, None)[:12],
            20.0,
            0.0,
            0.5,
            0.0,
            0.0,
            1.0,
            total,
            congestion,
            0.0,
        )

    bills = [
        (24.0, 2.5),
        (21.5, None),
        (21.5, 2.5),
        (24.0, None),
        (30.0, 2.5),
        (None, 2.5),
        (NAN, 2.5),
    ]
    rows = [make_billed_trip(i, *bill) for i, bill in enumerate(bills)]
    audit_df = audit_charges(make_df(spark, rows * 2, SCHEMA))
    assert_same_rows(
        audit_df.select("finding", "n_trips", "total_gap"),
        [
            ("balanced", 2, 0.0),
            ("surcharge_left_out", 1, 2.5),
            ("charge_missing", 1, 2.5),
            ("unexplained", 1, 6.0),
            ("unusable", 2, None),
        ],
    )


def test_late_arrival_delay_is_measured_in_calendar_months(spark):
    pickups = [
        datetime(2024, 1, 31),
        datetime(2023, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        None,
    ]
    rows = [make_trip(i, pickup) for i, pickup in enumerate(pickups)] + [
        make_trip(9, pickups[0], month="January")
    ]
    delays_df = profile_late_arrivals(make_df(spark, rows + rows[:1], SCHEMA))
    assert_same_rows(
        delays_df,
        [
            *[("2024-01", months_late, 1, 0.25) for months_late in (0, 1, -12, None)],
            ("January", None, 1, 1.0),
        ],
    )
