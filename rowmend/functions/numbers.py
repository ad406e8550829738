"""Parse numbers from dirty values. Results are the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.functions.text import trim_whitespace

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _raise_on_failed_cast(converted: Column, original: Column) -> Column:
    error = F.raise_error(
        F.concat(F.lit("not a 32-bit integer: "), original.cast("string"))
    )
    return F.when(converted.isNull() & original.isNotNull(), error).otherwise(converted)


def to_int(number: Column, strict: bool = False) -> Column:
    """Cast to int, truncating toward zero. NaN, infinity and overflow yield null, or fail the job if ``strict``."""
    converted = number.try_cast("int")
    return _raise_on_failed_cast(converted, number) if strict else converted


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign. Return null if the text is invalid or overflows the type."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def text_to_int(text: Column, strict: bool = False) -> Column:
    """Trim whitespace and apply ``parse_integer``. With ``strict``, unparseable text fails the job."""
    converted = parse_integer(trim_whitespace(text))
    return _raise_on_failed_cast(converted, text) if strict else converted


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional exponent. Rejects ``NaN`` and ``1f``."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, or return null if the text is invalid."""
    return F.when(is_decimal(text), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that the number is not null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so this comparison rules out both.
    return number.isNotNull() & (F.abs(number) < float("inf"))


def clip(number: Column, lower: float, upper: float) -> Column:
    """Clamp the number to the inclusive range from ``lower`` to ``upper``."""
    return F.least(F.greatest(number, F.lit(float(lower))), F.lit(float(upper)))


def magnitude_bucket(number: Column) -> Column:
    """Map a finite number to an order-preserving, log-scale bucket about 0.025% wide."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number.cast("double"))) * 4096)
