"""The user cleaning steps as separate queries, for inspecting the effect of each on a new export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.places import (
    DEFAULT_ACRONYMS,
    DEFAULT_SENTINELS,
    UNKNOWN_PLACE,
    normalize_place,
)
from rowmend.functions.text import fill_sentinels, split_text
from rowmend.operators.locations import (
    LOCATION_DELIMITER,
    PLACE_COLUMNS,
    parse_location,
)
from rowmend.queries import sql
from rowmend.sources.tables import load_table


def _pieces() -> Column:
    return split_text(F.col("location"), LOCATION_DELIMITER)


def location_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each location into one row per part with its zero-based position, including empty parts."""
    return load_table(spark, data_dir, "raw_users").select(
        "user_id", F.posexplode(_pieces()).alias("position", "piece")
    )


LOCATION_PIECES_SQL = """
    SELECT user_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS position, unnest(pieces) AS piece
    FROM (SELECT user_id, string_split(location, ', ') AS pieces FROM raw_users)"""


def raw_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three parts of each location unmodified, padded with nulls if there are fewer."""
    place_columns = [
        F.get(_pieces(), index).alias(name) for index, name in enumerate(PLACE_COLUMNS)
    ]
    return load_table(spark, data_dir, "raw_users").select("user_id", *place_columns)


RAW_PLACES_SQL = f"""
    SELECT user_id, {sql.location_part(1)} AS city, {sql.location_part(2)} AS region,
           {sql.location_part(3)} AS country
    FROM raw_users"""


def regions_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw region, replacing missing and sentinel values with ``Unknown``."""
    region = fill_sentinels(F.col("region"), DEFAULT_SENTINELS, UNKNOWN_PLACE)
    return raw_places(spark, data_dir).select("user_id", region.alias("region"))


REGIONS_WITH_DEFAULT_SQL = f"""
    SELECT user_id, CASE WHEN {sql.is_missing_place("region")} THEN 'Unknown' ELSE region END AS region
    FROM ({RAW_PLACES_SQL})"""


def acronym_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose country exactly matches a known acronym."""
    return (
        raw_places(spark, data_dir)
        .filter(F.col("country").isin(*DEFAULT_ACRONYMS))
        .select("user_id", "country")
    )


ACRONYM_COUNTRIES_SQL = (
    f"SELECT user_id, country FROM ({RAW_PLACES_SQL}) WHERE {sql.is_acronym('country')}"
)


def upper_case_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each country to upper case, the format used for acronyms."""
    return raw_places(spark, data_dir).select(
        "user_id", F.upper("country").alias("country")
    )


UPPER_CASE_COUNTRIES_SQL = (
    f"SELECT user_id, upper(country) AS country FROM ({RAW_PLACES_SQL})"
)


def title_case_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each city to title case, using spaces as word boundaries."""
    return raw_places(spark, data_dir).select(
        "user_id", F.initcap("city").alias("city")
    )


TITLE_CASE_CITIES_SQL = (
    f"SELECT user_id, {sql.title_case('city')} AS city FROM ({RAW_PLACES_SQL})"
)


def normalized_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location part with its normalised place name."""
    return location_pieces(spark, data_dir).withColumn(
        "place", normalize_place(F.col("piece"))
    )


NORMALIZED_PIECES_SQL = (
    f"SELECT *, {sql.place('piece')} AS place FROM ({LOCATION_PIECES_SQL})"
)


def parsed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location with its parsed city, region and country."""
    return parse_location(
        load_table(spark, data_dir, "raw_users").drop("age"), "location"
    )


PARSED_LOCATIONS_SQL = f"SELECT * EXCLUDE (age) FROM ({sql.USERS_WITH_LOCATION})"
