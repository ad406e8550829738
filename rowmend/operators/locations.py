"""Parse free-text locations into place columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.places import normalize_place
from rowmend.functions.text import split_text, trim_whitespace

PLACE_COLUMNS = ("city", "region", "country")
LOCATION_DELIMITER = ", "


def parse_location(
    df: DataFrame,
    column: str,
    output_columns: Sequence[str] = PLACE_COLUMNS,
    delimiter: str = LOCATION_DELIMITER,
    **place_options: object,
) -> DataFrame:
    """Split ``column`` and assign the normalised parts to ``output_columns`` by position. Extra parts are ignored.

    ``place_options`` (``acronyms``, ``sentinels`` and ``default``) are passed to ``normalize_place``.
    """
    parts = F.col("_pieces")
    places = {
        name: normalize_place(F.get(parts, index), **place_options)
        for index, name in enumerate(output_columns)
    }
    return (
        df.withColumn("_pieces", split_text(F.col(column), delimiter))
        .withColumns(places)
        .drop("_pieces")
    )


def parse_location_tolerant(df: DataFrame, column: str) -> DataFrame:
    """Add city, region and country columns, tolerating variations in case, whitespace and number of parts.

    With three or more comma-separated parts, the last three are used. Two parts are read as city and country.
    """
    parts = F.col("_pieces")
    n_parts = F.array_size(parts)
    positions = {
        "city": F.greatest(n_parts - 3, F.lit(0)),
        "region": F.when(n_parts >= 3, n_parts - 2),
        "country": F.when(n_parts >= 2, n_parts - 1),
    }
    return (
        df.withColumn("_pieces", F.split(F.lower(column), ","))
        .withColumns(
            {
                name: trim_whitespace(F.get(parts, index))
                for name, index in positions.items()
            }
        )
        .withColumns({name: normalize_place(F.col(name)) for name in positions})
        .drop("_pieces")
    )
