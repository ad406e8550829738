"""Test sketches against exact statistics and evaluate models on held-out rows."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rowmend.models import recommendations
from rowmend.models.ages import impute_ages
from rowmend.models.encoding_rules import learn_encoding_rules
from rowmend.models.fares import find_fare_outliers, predict_held_out_fares
from rowmend.models.holdout import is_held_out, is_held_out_pair
from rowmend.models.recommendations import recommend
from rowmend.models.scores import predict_held_out_scores
from rowmend.models.segments import segment_readers
from rowmend.models.taste import N_GROUPS, dominant_group, compute_taste_profiles
from rowmend.operators.joins import HotKeys
from rowmend.operators.sketches import estimate_distinct_counts, frequent_values
from rowmend.queries import estimates, sql
from rowmend.sources.tables import (
    BOOKS,
    DATASETS,
    RATINGS,
    SCHEMAS,
    USERS,
    load_table,
    load_tables,
)
from tests.odd_rows import book, make_trip
from tests.support import assert_same_rows, make_df, to_tuples


def is_test_pair(user_id: int, isbn: str) -> bool:
    return (user_id + (ord(isbn[-1]) if isbn else 0)) % 5 == 0


def test_distinct_estimates_are_within_tolerance_and_counts_are_exact(
    spark, odd_dir, odd_sql
):
    profile = to_tuples(estimates.approx_distinct_profile(spark, odd_dir))
    assert len(profile) == 14
    for table, column, n_rows, n_null, estimate in profile:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {DATASETS[table].table}"
        [(expected_rows, expected_nulls, n_distinct)] = to_tuples(odd_sql(query))
        assert (n_rows, n_null) == (expected_rows, expected_nulls)
        assert abs(estimate - n_distinct) <= max(2, 0.03 * n_distinct)


def test_distinct_estimate_is_unaffected_by_duplicates(spark):
    unique_df = spark.range(200_000, numPartitions=1)
    duplicated_df = spark.range(600_000, numPartitions=7).select(
        (199_999 - F.col("id") % 200_000).alias("id")
    )
    estimate = estimate_distinct_counts(unique_df).first().distinct_estimate
    assert estimate == estimate_distinct_counts(duplicated_df).first().distinct_estimate
    assert abs(estimate - 200_000) < 0.03 * 200_000


def test_fare_quantiles_are_observed_values_within_rank_error(spark, odd_dir, odd_sql):
    query = (
        "SELECT pu_location_id, list(fare_amount ORDER BY fare_amount) FROM taxi_trips"
    )
    fares_by_zone = dict(
        to_tuples(odd_sql(f"{query} WHERE isfinite(fare_amount) GROUP BY ALL"))
    )
    zone_quantiles = to_tuples(estimates.approx_fare_quantiles(spark, odd_dir))
    assert len(zone_quantiles) == len(fares_by_zone)
    for zone, n_rows, *quantiles in zone_quantiles:
        assert n_rows == len(fares_by_zone[zone])
        for q, fare in zip((0.5, 0.9, 0.99), quantiles):
            assert fare in fares_by_zone[zone]
            assert bisect_left(fares_by_zone[zone], fare) <= (q + 0.001) * n_rows + 1
            assert bisect_right(fares_by_zone[zone], fare) >= (q - 0.001) * n_rows - 1


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col % 50 == 1, None)
        .when(id_col % 50 == 2, -2 - id_col % 7)
        .otherwise(id_col % 100_003)
    )
    df = spark.range(400_000, numPartitions=5).select(
        value.cast("string").alias("value")
    )
    counts = Counter(value for (value,) in to_tuples(df) if value is not None)
    n_total = counts.total()
    frequent = {
        value: (estimate, total)
        for value, estimate, total in to_tuples(frequent_values(df, "value", 0.0018))
    }

    assert {value for value, n in counts.items() if n >= 0.0018 * n_total} <= set(
        frequent
    ) and len(frequent) == 8
    for value, (estimate, total) in frequent.items():
        assert (
            total == n_total
            and 0 <= estimate - counts[value] <= 0.15 * 0.0018 * n_total
        )


def test_predicted_scores_beat_mean_baseline_without_label_leakage(
    spark, odd_dir, odd_sql
):
    ratings = to_tuples(odd_sql(sql.DEDUPLICATED_RATINGS))
    mean = statistics.fmean(
        score for user_id, isbn, score in ratings if not is_test_pair(user_id, isbn)
    )
    predictions = to_tuples(estimates.rating_prediction(spark, odd_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        [row for row in ratings if is_test_pair(*row[:2])],
    )
    assert all(1 <= predicted <= 10 for *_, predicted in predictions)
    scores = [row[2] for row in predictions]
    assert math.dist(scores, [row[3] for row in predictions]) < 0.92 * math.dist(
        scores, [mean] * len(scores)
    )

    rating = F.col("book_rating")
    flipped_rating = F.when(
        is_held_out_pair() & rating.between(1, 10), 11 - rating
    ).otherwise(rating)
    perturbed_df = load_table(spark, odd_dir, "raw_ratings").withColumn(
        "book_rating", flipped_rating
    )
    assert_same_rows(
        predict_held_out_scores(perturbed_df).drop("score"),
        [(*row[:2], row[3]) for row in predictions],
    )


def test_recommendations_are_unread_and_beat_popularity_baseline(
    spark, odd_dir, odd_sql
):
    catalogue_filter = "user_id IS NOT NULL AND isbn IN (SELECT isbn FROM raw_books)"
    interactions = to_tuples(
        odd_sql(
            f"SELECT DISTINCT user_id, isbn FROM raw_ratings WHERE {catalogue_filter}"
        )
    )
    held_out = {pair for pair in interactions if is_test_pair(*pair)}
    books_by_user = defaultdict(set)
    popularity = Counter()
    for user_id, isbn in set(interactions) - held_out:
        books_by_user[user_id].add(isbn)
        popularity[isbn] += 1
    candidates = sorted(popularity, key=lambda isbn: (-popularity[isbn], isbn))[20:]
    candidate_set = set(candidates)

    recs_by_user = defaultdict(dict)
    for user_id, rank, isbn in to_tuples(
        estimates.book_recommendations(spark, odd_dir)
    ):
        recs_by_user[user_id][rank] = isbn
    assert set(recs_by_user) == {
        user_id for user_id in books_by_user if books_by_user[user_id] & candidate_set
    }
    hits = baseline_hits = 0
    for user_id, ranked in recs_by_user.items():
        unread = [isbn for isbn in candidates if isbn not in books_by_user[user_id]]
        assert (
            sorted(ranked) == list(range(1, 11))
            and len(set(ranked.values()) & set(unread)) == 10
        )
        hits += sum((user_id, isbn) in held_out for isbn in ranked.values())
        baseline_hits += sum((user_id, isbn) in held_out for isbn in unread[:10])
    assert hits > 2 * baseline_hits > 0


def test_recommends_remaining_books_when_fewer_than_k_are_unread(spark):
    interactions = [(user_id, "bestseller") for user_id in range(10)] + [
        (0, f"b{i}") for i in range(28)
    ]
    interactions += [(1, f"b{i}") for i in range(30)] + [(2, "b0")]
    recs = to_tuples(
        recommend(
            make_df(spark, interactions, "user_id bigint, isbn string"),
            k=3,
            n_bestsellers=1,
        )
    )
    assert sorted((user_id, rank) for user_id, rank, _ in recs) == [
        (0, 1),
        (0, 2),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert {isbn for user_id, _, isbn in recs if user_id == 0} == {"b28", "b29"}


def test_recommends_lower_ranked_books_when_top_candidates_are_already_read(spark):
    interactions = [
        (user_id, f"b{i:04}")
        for user_id, n in enumerate([1000, 1003])
        for i in range(n)
    ]
    recs_df = recommend(
        make_df(spark, interactions, "user_id bigint, isbn string"),
        k=2,
        n_bestsellers=1,
    )
    assert_same_rows(recs_df, [(0, 1, "b1000"), (0, 2, "b1001")])


@pytest.mark.parametrize("n_readers", [2000, 4000])
def test_candidates_per_reader_do_not_grow_with_dataset_size(
    spark, monkeypatch, n_readers
):
    captured_dfs = []
    original_top_per_group = recommendations.top_per_group
    rng = random.Random(0)
    monkeypatch.setattr(
        recommendations,
        "top_per_group",
        lambda df, *args: captured_dfs.append(df) or original_top_per_group(df, *args),
    )
    interactions = [
        (user_id, f"b{i}")
        for user_id in range(n_readers)
        for i in rng.sample(range(n_readers), 6)
    ]
    recommend(make_df(spark, interactions, "user_id bigint, isbn string"))
    assert 10 * n_readers <= captured_dfs[-1].count() < 11 * n_readers


def test_recommends_long_tail_book_to_similar_reader(spark):
    rng = random.Random(0)
    interactions = [
        (user_id, f"b{i}")
        for user_id in range(4000)
        for i in rng.sample(range(2500), 5)
    ]
    interactions += [
        (user_id, isbn)
        for user_id in (5001, 5002, 5003)
        for isbn in ("rare", "rare sequel")
    ] + [(5004, "rare")]
    recs = to_tuples(
        recommend(make_df(spark, interactions, "user_id bigint, isbn string"))
    )
    assert (5004, 1, "rare sequel") in recs


def test_cooccurrence_includes_highly_active_readers(spark):
    interactions = [
        (user_id, f"b{user_id}-{i}") for user_id in range(3) for i in range(300)
    ]
    interactions += [
        (user_id, isbn) for user_id in range(3) for isbn in ("rare", "rare sequel")
    ] + [(3, "rare")]
    interactions += [(user_id, "as often read") for user_id in range(4, 7)]
    # Shared bestsellers put all readers in one taste group, so only co-occurrence distinguishes the sequel.
    interactions += [
        (user_id, f"bestseller {i}") for user_id in range(7) for i in range(16)
    ]
    recs = to_tuples(
        recommend(
            make_df(spark, interactions, "user_id bigint, isbn string"),
            k=1,
            n_bestsellers=16,
        )
    )
    assert (3, 1, "rare sequel") in recs


@pytest.mark.parametrize(
    "options", [{"min_similarity": 0.3}, {"min_similarity": 0.15, "n_groups": 5}]
)
def test_recommendations_match_brute_force_top_k(spark, options):
    rng = random.Random(1)
    history_sizes = [58, 45, 30, *[rng.randint(1, 14) for _ in range(90)]]
    interactions = [
        (user_id, f"b{i}")
        for user_id, n in enumerate(history_sizes)
        for i in rng.sample(range(60), n)
    ]
    df = make_df(spark, interactions, "user_id bigint, isbn string")
    popularity = Counter(isbn for _, isbn in interactions)
    isbns_by_popularity = sorted(popularity, key=lambda isbn: (-popularity[isbn], isbn))
    seeds = {
        isbn: popularity[isbn]
        for isbn in isbns_by_popularity[: options.get("n_groups", N_GROUPS)]
    }
    profiles_df = compute_taste_profiles(
        df, seeds, {key: HotKeys(df, key) for key in df.columns}
    )
    group_by_user = dict(
        to_tuples(profiles_df.select("user_id", dominant_group(len(seeds))))
    )

    books_by_user = defaultdict(list)
    counts_by_group = defaultdict(Counter)
    for user_id, isbn in interactions:
        if isbn not in isbns_by_popularity[:2]:
            books_by_user[user_id].append(isbn)
            counts_by_group[group_by_user[user_id]][isbn] += 1
    cooccurrences = defaultdict(Counter)
    global_counts = sum(counts_by_group.values(), Counter())
    for isbn, other_isbn in (
        pair for books in books_by_user.values() for pair in permutations(books, 2)
    ):
        cooccurrences[isbn][other_isbn] += 1

    def compute_score(user_id, isbn):
        group_counts = counts_by_group[group_by_user[user_id]]
        overlaps = [
            (cooccurrences[read_isbn][isbn], popularity[read_isbn])
            for read_isbn in books_by_user[user_id]
        ]
        similarities = [
            n_both / (n + popularity[isbn] - n_both)
            for n_both, n in overlaps
            if n_both >= 3
        ]
        similarity_sum = sum(
            similarity
            for similarity in similarities
            if similarity >= options["min_similarity"]
        )
        popularity_score = (
            group_counts[isbn] / group_counts.total()
            + 1e-6 * global_counts[isbn] / global_counts.total()
        )
        return popularity_score + round(similarity_sum / history_sizes[user_id], 12)

    expected = []
    for user_id, books in books_by_user.items():
        ranked = sorted(
            (-compute_score(user_id, isbn), isbn)
            for isbn in global_counts
            if isbn not in books
        )
        expected += [
            (user_id, rank, isbn) for rank, (_, isbn) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(recommend(df, k=3, n_bestsellers=2, **options), expected)


def test_imputed_ages_beat_median_baseline_without_label_leakage(
    spark, odd_dir, odd_sql
):
    age_sql = sql.whole("age")
    valid_age_sql = f"CASE WHEN {age_sql} BETWEEN 5 AND 100 THEN {age_sql} END"
    ages = dict(to_tuples(odd_sql(f"SELECT user_id, {valid_age_sql} FROM raw_users")))
    train_ages = {user_id: age for user_id, age in ages.items() if age and user_id % 5}
    result = to_tuples(estimates.user_age_imputation(spark, odd_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [user for user in ages.items() if user[0] not in train_ages],
    )
    assert all(5 <= estimate <= 100 for *_, estimate in result)
    median = statistics.median(train_ages.values())
    held_out = [row[1:] for row in result if row[1]]
    assert sum(abs(age - estimate) for age, estimate in held_out) < 0.88 * sum(
        abs(age - median) for age, _ in held_out
    )

    users_df, ratings_df = load_tables(spark, odd_dir, "raw_users", "raw_ratings")
    perturbed_df = users_df.withColumn(
        "age", F.when(is_held_out("user_id"), 99.0).otherwise(F.col("age"))
    )
    assert_same_rows(
        impute_ages(perturbed_df, ratings_df).drop("known_age"),
        [(row[0], row[2]) for row in result],
    )


def test_predicted_fares_beat_median_baseline(spark, odd_dir, odd_sql):
    valid_trips_sql = """
        SELECT DISTINCT trip_id, fare_amount FROM taxi_trips
        WHERE isfinite(fare_amount) AND fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100
          AND tpep_dropoff_datetime > tpep_pickup_datetime
          AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 3 HOUR"""
    fares = to_tuples(odd_sql(valid_trips_sql))
    median = statistics.median(fare for trip_id, fare in fares if trip_id % 5)
    result = to_tuples(estimates.trip_fare_model(spark, odd_dir))
    assert_same_rows(
        [row[:2] for row in result], [row for row in fares if row[0] % 5 == 0]
    )
    assert all(0 <= predicted < math.inf for *_, predicted in result)
    assert sum(abs(fare - predicted) for _, fare, predicted in result) < 0.5 * sum(
        abs(row[1] - median) for row in result
    )


def test_fare_model_is_robust_to_extreme_outlier(spark):
    trips = [(i, 1.0 + i % 9, 5 + i % 13) for i in range(1, 400)]
    rows = [
        make_trip(
            trip_id,
            datetime(2024, 1, 1),
            3 + 2.5 * miles + 0.5 * minutes,
            miles=miles,
            minutes=minutes,
        )
        for trip_id, miles, minutes in trips
    ]
    result_df = predict_held_out_fares(
        make_df(
            spark,
            [*rows, make_trip(1001, datetime(2024, 1, 1), 1e6)],
            SCHEMAS["taxi_trips"],
        )
    )
    assert (
        max(abs(fare - predicted) for _, fare, predicted in to_tuples(result_df)) < 0.05
    )


def test_only_injected_fare_errors_are_flagged_as_outliers(spark):
    pickup = datetime(2024, 1, 15)
    outlier_fares = {7: 900.0, 59: 1.0}
    rows = [
        make_trip(
            i,
            pickup,
            outlier_fares.get(i, 3 + 2.5 * (1 + i % 20) + i % 3),
            miles=1.0 + i % 20,
            minutes=5 + i % 7,
        )
        for i in range(200)
    ]
    invalid_rows = [
        make_trip(300, None, 900.0),
        make_trip(301, pickup, float("nan")),
        make_trip(302, pickup, 900.0, miles=0.0),
    ]
    outliers_df = find_fare_outliers(
        make_df(spark, rows + rows[:10] + invalid_rows, SCHEMAS["taxi_trips"])
    )
    assert_same_rows(
        outliers_df.select("trip_id", "fare_amount"), outlier_fares.items()
    )


def make_trip_with_rate_code(trip_id, rate_code, fare, miles, zone=7):
    row = make_trip(
        trip_id,
        datetime(2024, 1, 15),
        fare,
        zone=zone,
        miles=miles,
        minutes=5 + trip_id % 7,
    )
    return (*row[:7], rate_code, *row[8:])


def test_fare_model_fits_each_rate_code_separately(spark):
    rows = [
        make_trip_with_rate_code(
            i, i // 20, 5.0 + i // 20 * 3 * (1 + i % 9), 1.0 + i % 9
        )
        for i in range(40 * 20)
    ]
    result_df = predict_held_out_fares(make_df(spark, rows, SCHEMAS["taxi_trips"]))
    assert (
        max(abs(fare - predicted) for _, fare, predicted in to_tuples(result_df)) < 0.5
    )


def test_trip_with_null_rate_code_is_outlier_only_if_no_rate_code_fits(spark):
    metered_rows = [
        make_trip_with_rate_code(
            i, 1 if i % 5 else None, 3 + 2.5 * (1 + i % 6), 1.0 + i % 6
        )
        for i in range(300)
    ]
    flat_rate_rows = [
        make_trip_with_rate_code(i, 2 if i % 9 else None, 70.0, 1.0 + i % 6, zone=132)
        for i in range(300, 400)
    ]
    outlier_rows = [
        make_trip_with_rate_code(500, 1, 70.0, 2.0),
        make_trip_with_rate_code(501, 2, 8.0, 2.0, zone=132),
        make_trip_with_rate_code(502, None, 400.0, 2.0),
    ]
    outliers_df = find_fare_outliers(
        make_df(
            spark, metered_rows + flat_rate_rows + outlier_rows, SCHEMAS["taxi_trips"]
        )
    )
    assert_same_rows(outliers_df.select("trip_id"), [(500,), (501,), (502,)])


def test_encoding_rules_are_learned_from_clean_and_corrupted_word_pairs(spark):
    # The corrupted strings are synthetic test data.
    clean = ["Müller", "über alles", "café", "été", "Peña", "crème brève"]
    corrupted = [
        "MÃ¼ller",
        "Ã¼ber alles",
        "cafÃ©",
        "Ã©tÃ© rÃ©el",
        "réel",
        "PeÃ±a",
        "crÃ¨me brÃ¨ve",
        "unseenÃ¶",
    ]
    rules_df = learn_encoding_rules(
        make_df(
            spark, [(text,) for text in (*clean, *corrupted, None, "")], "text string"
        )
    )
    assert_same_rows(
        rules_df.select("pattern", "replacement", "n_words", "n_hits", "status"),
        [
            ("Ã¼", "ü", 2, 2, "new"),
            ("Ã©", "é", 2, 4, "known"),
            ("Ã¨", "è", 2, 2, "new"),
        ],
    )


def test_rules_learned_from_catalogue_reverse_latin1_decoding(spark, odd_dir):
    rules = (
        estimates.mojibake_rule_learning(spark, odd_dir)
        .filter("pattern LIKE 'Ã_'")
        .collect()
    )
    assert len(rules) >= 5
    assert all(
        rule.pattern.encode("latin-1").decode() == rule.replacement for rule in rules
    )


def test_segmentation_recovers_two_reader_clusters(spark):
    clusters = {
        "poetry": (range(60), "leeds, kent, uk", 20.0),
        "history": (range(60, 100), "nyc, ny, usa", 70.0),
    }
    users = [
        (user_id, location, age)
        for ids, location, age in clusters.values()
        for user_id in ids
    ]
    ratings = [
        (user_id, f"{genre}{user_id % 2}", 0)
        for genre, (ids, _, _) in clusters.items()
        for user_id in ids
    ]
    catalogue = [book(f"{genre}{i}", genre) for genre in clusters for i in range(2)]
    segments_df = segment_readers(
        make_df(spark, users, USERS.schema),
        make_df(
            spark, [*ratings, (None, None, None), (500, "poetry0", 5)], RATINGS.schema
        ),
        make_df(spark, catalogue, BOOKS.schema),
        k=2,
    )
    assert_same_rows(
        segments_df.select(
            "segment",
            "n_readers",
            "share",
            "median_age",
            "top_country",
            "typical_title",
        ),
        [(1, 60, 0.6, 20.0, "UK", "poetry"), (2, 40, 0.4, 70.0, "USA", "history")],
    )


def test_least_frequent_country_can_form_its_own_segment(spark):
    country_counts = {f"land{letter}": 30 - i for i, letter in enumerate("abcdefghij")}
    locations = [
        f"town, region, {country}"
        for country, n in country_counts.items()
        for _ in range(n)
    ]
    users_df = make_df(
        spark,
        [
            (i, location, None if i % 2 else 30.0)
            for i, location in enumerate(locations)
        ],
        USERS.schema,
    )
    segments_df = segment_readers(
        users_df,
        make_df(spark, [], RATINGS.schema),
        make_df(spark, [], BOOKS.schema),
        k=10,
    )
    expected = [(country.title(), n, 1.0) for country, n in country_counts.items()]
    assert_same_rows(
        segments_df.select("top_country", "n_readers", "top_country_share"), expected
    )
