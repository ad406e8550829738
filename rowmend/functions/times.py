"""Date and time helpers for timezone-naive (wall-clock) timestamps.

``F.date_trunc`` and ``F.date_format`` convert a ``timestamp_ntz`` through the session time zone,
which shifts times that fall in a daylight-saving gap. These functions use only the stored fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0)
    )


def month_label(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring_index(time.cast("date").cast("string"), "-", 2)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")
