"""Cleaning of the users table, and reports on user locations and ages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.numbers import to_int
from rowmend.functions.places import DEFAULT_SENTINELS, UNKNOWN_PLACE
from rowmend.functions.text import is_sentinel, split_text
from rowmend.operators.joins import salted_join
from rowmend.operators.locations import (
    LOCATION_DELIMITER,
    PLACE_COLUMNS,
    parse_location,
)
from rowmend.operators.profiling import sum_where, value_counts
from rowmend.operators.ranking import most_frequent
from rowmend.operators.shaping import rename_columns
from rowmend.operators.similarity import suggest_spelling_corrections
from rowmend.sources.scratch import materialize
from rowmend.sources.tables import USERS

MIN_AGE, MAX_AGE = 5, 100


def rename_users(raw_users: DataFrame) -> DataFrame:
    """Rename the CSV headers to the users table's column names."""
    return rename_columns(raw_users, dict(zip(USERS.headers, USERS.columns)))


def clean_users(raw_users: DataFrame, strict: bool = False) -> DataFrame:
    """Cast age to an integer and add city, region and country. Keeps every row and does not shuffle.

    An age that cannot be cast becomes null, or fails the job if ``strict``. Implausible ages are kept.
    """
    return parse_location(
        rename_users(raw_users).withColumn("age", to_int(F.col("age"), strict)),
        "location",
    )


def plausible_age(age: Column) -> Column:
    """Return the age as an integer if it is between 5 and 100 inclusive, otherwise null."""
    years = to_int(age)
    return F.when(years.between(MIN_AGE, MAX_AGE), years)


def audit_locations(users: DataFrame) -> DataFrame:
    """Count users, distinct locations and users missing each location field, by number of location parts."""
    location_parts = F.col("pieces")
    missing_counts = [
        sum_where(
            "n_users", is_sentinel(F.get(location_parts, i), DEFAULT_SENTINELS)
        ).alias(f"n_no_{name}")
        for i, name in enumerate(PLACE_COLUMNS)
    ]
    return (
        value_counts(users, ["location"], name="n_users")
        .withColumn("pieces", split_text(F.col("location"), LOCATION_DELIMITER))
        .groupBy(F.coalesce(F.array_size(location_parts), F.lit(0)).alias("n_pieces"))
        .agg(
            F.sum("n_users").alias("n_users"),
            F.count("location").alias("n_locations"),
            *missing_counts,
        )
    )


def count_per_place(users: DataFrame) -> DataFrame:
    """Count users per country, region and city (level 3), with subtotals up to the grand total (level 0)."""
    rollup_columns = ("country", "region", "city")
    # Pre-aggregate by city so that the rollup expands one row per city rather than one per user.
    city_counts_df = (
        parse_location(users, "location")
        .groupBy(*rollup_columns)
        .agg(F.count("*").alias("n_users"), F.count("age").alias("n_with_age"))
    )
    return (
        city_counts_df.rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("n_users").alias("n_users"),
            F.sum("n_with_age").alias("n_with_age"),
        )
        .select("level", *rollup_columns, "n_users", "n_with_age")
    )


def aggregate_ages_by_country(users: DataFrame) -> DataFrame:
    """Return per-country counts of users, missing and implausible ages, and the mean and exact median of valid ages."""
    # The histogram has at most 98 rows per country, which bounds the memory used by the exact median.
    histogram_df = value_counts(
        parse_location(users, "location").select(
            "country",
            F.col("age").isNull().alias("is_missing"),
            plausible_age(F.col("age")).alias("age"),
        ),
        ["country", "is_missing", "age"],
        name="n",
    )
    age = F.col("age")
    frequency = F.col("n")
    is_missing = F.col("is_missing")
    return histogram_df.groupBy("country").agg(
        F.sum(frequency).alias("n_users"),
        sum_where("n", is_missing).alias("n_missing"),
        sum_where("n", ~is_missing & age.isNull()).alias("n_implausible"),
        (F.sum(age * frequency) / F.sum(F.when(age.isNotNull(), frequency))).alias(
            "mean_age"
        ),
        F.percentile(age, 0.5, frequency).alias("median_age"),
    )


def backfill_countries(users: DataFrame) -> DataFrame:
    """Return users with an unknown country, imputing the most frequent country for their city and region."""
    locations_df = materialize(
        parse_location(users, "location").select("user_id", *PLACE_COLUMNS), "places"
    )
    known_city_region_df = locations_df.filter(
        (F.col("city") != UNKNOWN_PLACE) & (F.col("region") != UNKNOWN_PLACE)
    )
    country_lookup_df = (
        value_counts(
            known_city_region_df.filter(F.col("country") != UNKNOWN_PLACE),
            PLACE_COLUMNS,
            name="n",
        )
        .groupBy("city", "region")
        .agg(
            most_frequent("country", "n").alias("filled_country"),
            F.sum("n").alias("n_peers"),
            F.max("n").alias("n_agreeing"),
        )
    )
    unknown_country_df = locations_df.filter(F.col("country") == UNKNOWN_PLACE).select(
        "user_id", "city", "region"
    )
    return (
        salted_join(unknown_country_df, country_lookup_df, ["city", "region"], "left")
        .fillna({"filled_country": UNKNOWN_PLACE, "n_peers": 0, "n_agreeing": 0})
        .select("user_id", "city", "region", "filled_country", "n_peers", "n_agreeing")
    )


def find_city_variants(users: DataFrame, min_ratio: int = 5) -> DataFrame:
    """List each country's cities, suggesting a much more frequent spelling at edit distance 1 where one exists."""
    counts_df = value_counts(
        parse_location(users, "location"), ["country", "city"]
    ).toDF("group", "text", "n")
    cities_df = materialize(counts_df, "cities").filter(
        (F.col("group") != UNKNOWN_PLACE) & (F.col("text") != UNKNOWN_PLACE)
    )
    suggestions_df = cities_df.join(
        suggest_spelling_corrections(cities_df, min_ratio), ["group", "text"], "left"
    )
    return suggestions_df.toDF("country", "city", "n_users", "suggested_city")
