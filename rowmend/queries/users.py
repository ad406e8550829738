"""Queries that clean the user table and report on locations and ages."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.jobs.landing import land_table
from rowmend.jobs.refresh import get_transformed_uri
from rowmend.jobs.users import export_clean_users
from rowmend.operators.locations import PLACE_COLUMNS, parse_location_tolerant
from rowmend.operators.profiling import missing_percent
from rowmend.plans import users
from rowmend.queries import sql
from rowmend.sources.csv_input import Layout
from rowmend.sources.scratch import new_scratch_uri
from rowmend.sources.tables import USERS, load_table


def users_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the user table as CSV, profile missing values, parse locations, and export the result."""
    root_uri = new_scratch_uri(spark, "users")
    landed_uri = land_table(
        spark, "users", load_table(spark, data_dir, "raw_users"), root_uri
    )
    return export_clean_users(
        spark, landed_uri, get_transformed_uri(root_uri, "users"), layout=Layout.LANDED
    ).table


USERS_CLEAN_EXPORT_SQL = f"""
    SELECT * REPLACE (nullif(location, '') AS location, {sql.whole("age")} AS age) FROM ({sql.USERS_WITH_LOCATION})"""


def users_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the user table directly from Parquet in one scan, without shuffling or writing files."""
    return users.clean_users(load_table(spark, data_dir, "raw_users"))


USERS_CLEAN_SQL = (
    f"SELECT * REPLACE ({sql.whole('age')} AS age) FROM ({sql.USERS_WITH_LOCATION})"
)


def users_missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of nulls in each column of the user table."""
    return missing_percent(load_table(spark, data_dir, "raw_users"))


USERS_MISSING_PERCENT_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
               100 * n_null / nullif(count(*), 0) AS pct, (100 * n_null // nullif(count(*), 0))::INTEGER AS pct_int
        FROM raw_users""" for name in USERS.columns
)


def users_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the free-text locations conform to the ``city, region, country`` format."""
    return users.audit_locations(load_table(spark, data_dir, "raw_users"))


USERS_LOCATION_AUDIT_SQL = f"""
    SELECT coalesce(len(string_split(location, ', ')), 0)::INTEGER AS n_pieces,
           count(*) AS n_users, count(DISTINCT location) AS n_locations,
           {sql.count_if(sql.is_missing_place(sql.location_part(1)))} AS n_no_city,
           {sql.count_if(sql.is_missing_place(sql.location_part(2)))} AS n_no_region,
           {sql.count_if(sql.is_missing_place(sql.location_part(3)))} AS n_no_country
    FROM raw_users GROUP BY ALL"""


def users_location_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse locations, tolerating variations in case, whitespace and number of parts."""
    parsed_df = parse_location_tolerant(
        load_table(spark, data_dir, "raw_users"), "location"
    )
    return parsed_df.select("user_id", *PLACE_COLUMNS)


USERS_LOCATION_TOLERANT_SQL = f"""
    WITH split AS (
        SELECT user_id, [regexp_replace(piece, '^{sql.WHITESPACE_PATTERN}+|{sql.WHITESPACE_PATTERN}+$', '', 'g')
                         FOR piece IN string_split(lower(location), ',')] AS pieces
        FROM raw_users),
    aligned AS (
        SELECT user_id, CASE WHEN len(pieces) >= 3 THEN pieces[-3:]
                             WHEN len(pieces) = 2 THEN [pieces[1], NULL, pieces[2]] ELSE pieces END AS p
        FROM split)
    SELECT user_id, {sql.place("p[1]")} AS city, {sql.place("p[2]")} AS region, {sql.place("p[3]")} AS country
    FROM aligned"""


def users_country_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unknown countries from other users with the same city and region."""
    return users.backfill_countries(load_table(spark, data_dir, "raw_users"))


USERS_COUNTRY_BACKFILL_SQL = f"""
    WITH users AS ({sql.USERS_WITH_LOCATION}),
    verdicts AS (
        SELECT city, region, country AS verdict, count(*) AS n, sum(count(*)) OVER (PARTITION BY city, region) AS peers
        FROM users WHERE 'Unknown' NOT IN (city, region, country) GROUP BY city, region, country
        QUALIFY row_number() OVER (PARTITION BY city, region ORDER BY count(*) DESC, country) = 1)
    SELECT user_id, city, region, coalesce(verdict, 'Unknown') AS filled_country,
           coalesce(peers, 0)::BIGINT AS n_peers, coalesce(n, 0) AS n_agreeing
    FROM users LEFT JOIN verdicts USING (city, region) WHERE country = 'Unknown'"""


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare city spellings at edit distance 1 from a common spelling."""
    return users.find_city_variants(load_table(spark, data_dir, "raw_users"))


# DuckDB's edit distance counts bytes, so check for a single-character edit explicitly.
CITY_SPELLING_VARIANTS_SQL = f"""
    WITH cities AS (
        SELECT country, city, count(*) AS n_users FROM ({sql.USERS_WITH_LOCATION})
        WHERE 'Unknown' NOT IN (city, country) GROUP BY ALL)
    SELECT r.country, r.city, r.n_users, first(c.city ORDER BY c.n_users DESC, c.city) AS suggested_city
    FROM cities r LEFT JOIN cities c
      ON c.country = r.country AND c.n_users >= 5 * r.n_users AND abs(length(c.city) - length(r.city)) <= 1
     AND list_bool_or([
            left(c.city, i) = left(r.city, i)
            AND right(c.city, greatest(length(c.city), length(r.city)) - i - 1)
              = right(r.city, greatest(length(c.city), length(r.city)) - i - 1)
            FOR i IN range(greatest(length(c.city), length(r.city)))])
    GROUP BY ALL"""


def users_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per city, region and country, with rollup subtotals."""
    return users.count_per_place(load_table(spark, data_dir, "raw_users"))


USERS_PER_PLACE_SQL = f"""
    SELECT (3 - grouping(country) - grouping(region) - grouping(city))::INTEGER AS level, country, region, city,
           count(*) AS n_users, count(age) AS n_with_age
    FROM ({sql.USERS_WITH_LOCATION}) GROUP BY ROLLUP (country, region, city) HAVING count(*) > 0"""


def users_age_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user age statistics per country. Missing and implausible ages are excluded and counted separately."""
    return users.aggregate_ages_by_country(load_table(spark, data_dir, "raw_users"))


USERS_AGE_BY_COUNTRY_SQL = f"""
    SELECT country, count(*) AS n_users, count(*) - count(age) AS n_missing,
           count(age) - count(years) AS n_implausible, avg(years) AS mean_age, median(years) AS median_age
    FROM (SELECT *, CASE WHEN trunc(age) BETWEEN 5 AND 100 THEN trunc(age) END AS years FROM ({sql.USERS_WITH_LOCATION}))
    GROUP BY country"""
