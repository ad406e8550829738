"""Type inference for string columns, using all values in a single parallel pass.

Spark's built-in schema inference rereads a multi-line CSV file in a single task. Here each value is classified
as the narrowest kind it parses as, the kinds are combined per column with a bitwise OR, and only one row is
collected to the driver.
"""

from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowmend.functions.numbers import is_decimal
from rowmend.operators.shaping import column


class _ValueKind(IntFlag):
    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    DATE = auto()
    WALL_CLOCK = auto()
    INSTANT = auto()
    BOOLEAN = auto()
    TEXT = auto()


# The value kinds each Spark type can represent, ordered from narrowest to widest type.
_KINDS_BY_TYPE = {
    "int": _ValueKind.INT,
    "bigint": _ValueKind.INT | _ValueKind.BIGINT,
    "decimal({digits},0)": _ValueKind.INT | _ValueKind.BIGINT | _ValueKind.DECIMAL,
    "double": _ValueKind.INT
    | _ValueKind.BIGINT
    | _ValueKind.DECIMAL
    | _ValueKind.DOUBLE,
    "date": _ValueKind.DATE,
    "timestamp_ntz": _ValueKind.DATE | _ValueKind.WALL_CLOCK,
    "timestamp": _ValueKind.INSTANT,
    "boolean": _ValueKind.BOOLEAN,
}
_MAX_DECIMAL_DIGITS = 38
_NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def infer_types(df: DataFrame, keep_zeros: bool = True) -> dict[str, str]:
    """Return the narrowest type that can represent all values of each string column.

    Integers become int, bigint or decimal, and other numbers double. ISO dates become date, and ISO timestamps
    become timestamp if they have a time zone or timestamp_ntz if not. ``true`` and ``false`` (case-insensitive)
    become boolean. A column stays a string if it mixes these type families or contains any other value, including
    a number with surrounding whitespace. With ``keep_zeros``, a number with a leading zero also keeps its column
    a string, since casting would corrupt values such as ISBNs and postal codes.

    Nulls are compatible with every type, and all-null columns stay strings. Doubles round values beyond 15 digits.
    """
    string_columns = {
        field.name: column(field.name)
        for field in df.schema
        if field.dataType == StringType()
    }
    if not string_columns:
        return {}
    summaries = [
        F.struct(
            F.bit_or(_classify_value(text, keep_zeros)), F.max(_count_digits(text))
        )
        for text in string_columns.values()
    ]
    return {
        name: _narrowest_type(*summary)
        for name, summary in zip(string_columns, df.agg(*summaries).first())
    }


def with_inferred_types(df: DataFrame, keep_zeros: bool = True) -> DataFrame:
    """Cast string columns to the types returned by ``infer_types``. The casts never introduce nulls."""
    types = infer_types(df, keep_zeros)
    return df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


def _count_digits(text: Column) -> Column:
    return F.octet_length(text) - (text.startswith("-") | text.startswith("+")).cast(
        "int"
    )


def _classify_value(text: Column, keep_zeros: bool) -> Column:
    def parses_as(pattern: str, data_type: str) -> Column:
        return text.rlike(rf"^{pattern}\z") & text.try_cast(data_type).isNotNull()

    def first_matching_kind(
        default: _ValueKind, *cases: tuple[Column, _ValueKind]
    ) -> Column:
        return F.coalesce(
            *[F.when(condition, int(kind)) for condition, kind in cases],
            F.lit(int(default)),
        )

    numeric_kind = first_matching_kind(
        _ValueKind.DOUBLE,
        (text.rlike("^[+-]?0[0-9]") & F.lit(keep_zeros), _ValueKind.TEXT),
        (text.rlike("[.eE]"), _ValueKind.DOUBLE),
        (text.try_cast("int").isNotNull(), _ValueKind.INT),
        (text.try_cast("bigint").isNotNull(), _ValueKind.BIGINT),
        (_count_digits(text) <= _MAX_DECIMAL_DIGITS, _ValueKind.DECIMAL),
    )
    other_kind = first_matching_kind(
        _ValueKind.TEXT,
        (text.isin(*_NON_FINITE_LITERALS), _ValueKind.DOUBLE),
        (parses_as(_DATE_PATTERN, "date"), _ValueKind.DATE),
        (
            parses_as(_DATE_PATTERN + _TIME_PATTERN, "timestamp_ntz"),
            _ValueKind.WALL_CLOCK,
        ),
        (
            parses_as(_DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN, "timestamp"),
            _ValueKind.INSTANT,
        ),
        (text.rlike(r"(?i)^(?:true|false)\z"), _ValueKind.BOOLEAN),
    )
    return F.when(is_decimal(text), numeric_kind).when(text.isNotNull(), other_kind)


def _narrowest_type(kinds: int | None, digits: int | None) -> str:
    compatible_types = (
        name
        for name, supported_kinds in _KINDS_BY_TYPE.items()
        if kinds and _ValueKind(kinds) in supported_kinds
    )
    return next(compatible_types, "string").format(
        digits=min(digits or 1, _MAX_DECIMAL_DIGITS)
    )
