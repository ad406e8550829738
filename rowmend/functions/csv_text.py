"""Parse CSV content stored in a string column.

Spark's CSV reader silently pads short records and truncates long ones. Splitting the raw text
preserves each record's actual field count, which audit and quarantine jobs need.

Dialect: comma delimiter, LF or CRLF line endings, double quotes around fields that contain either, embedded
quotes escaped by doubling, and literal backslashes. An opening quote is only recognized at the start of a field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.functions.text import replace_text

# Possessive quantifiers keep regex matching iterative, so long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'

# Without the last option, Spark's parser treats NUL as an escape character and drops it before a quote.
DOUBLED_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
# On a single record, Spark's parser stops at U+FFFF, may drop a byte order mark, and limits the field count.
_PARSER_LINE_SEPARATOR = "\uffff"
_BYTE_ORDER_MARK = "\ufeff"
_PARSER_MAX_FIELDS = 20480


def split_records(content: Column) -> Column:
    """Split file content into records, header first, without line terminators. Empty lines are skipped."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them. Empty fields are kept, including trailing ones."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return F.array_size(split_fields(record))


def has_unbalanced_quotes(record: Column) -> Column:
    """Check whether a record has an odd number of double quotes."""
    return count_quotes(record) % 2 == 1


def ends_in_quoted_field(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given its initial quote state. Stray quotes are literal."""
    prefixed_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return prefixed_line.rlike(
        rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes. Unquoted fields are returned unchanged."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unescaped = replace_text(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(is_quoted, unescaped).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Unquote a field, returning null if it is empty, whether quoted or not."""
    return F.when(~field.isin("", '""'), unquote(field))


def lenient_field_value(field: Column) -> Column:
    """Like ``unquote_field``, but handle text after the closing quote as Spark's CSV reader does.

    The reader ignores trailing whitespace. If any other text follows, it keeps both enclosing quotes as literals.
    """
    may_have_suffix = field.startswith('"') & (
        F.locate('"', field, 2) < F.length(field)
    )
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)^"({_QUOTED_TEXT_PATTERN})"(.+)', group)
        for group in (1, 2)
    )
    unescaped = replace_text(quoted_text, '""', '"')
    recovered = F.when(
        suffix.rlike(r"[^\x00- ]"), F.concat(F.lit('"'), unescaped, F.lit('"'), suffix)
    ).when(quoted_text != "", unescaped)
    return F.when(may_have_suffix & (suffix != ""), recovered).otherwise(
        unquote_field(field)
    )


def parse_record(record: Column, n_fields: int) -> Column:
    """Parse a record into a struct of its first ``n_fields`` values, per ``lenient_field_value``, plus ``ragged``.

    Missing values are null. ``ragged`` holds the raw record if the field count is wrong, and is null otherwise.
    Well-formed records use Spark's built-in parser, which is several times faster than the regex fallback.
    """
    field_names = [f"value_{index}" for index in range(n_fields)]
    schema = ", ".join(f"{name} string" for name in (*field_names, "ragged"))
    spark_parsed = F.from_csv(
        record, schema, {**DOUBLED_QUOTE_OPTIONS, "columnNameOfCorruptRecord": "ragged"}
    )

    def to_struct(values: Column) -> Column:
        ragged = F.when(F.size(values) != n_fields, record).alias("ragged")
        return F.struct(
            *[
                F.get(values, index).alias(name)
                for index, name in enumerate(field_names)
            ],
            ragged,
        )

    # The single-element outer array binds the values to a lambda variable, so the record is split only once.
    regex_parsed = F.transform(
        F.array(F.transform(split_fields(record), lenient_field_value)), to_struct
    )[0]
    has_special_chars = record.contains(_PARSER_LINE_SEPARATOR) | record.startswith(
        _BYTE_ORDER_MARK
    )
    is_parser_safe = (
        F.octet_length(record).between(1, _PARSER_MAX_FIELDS - 1) & ~has_special_chars
    )
    return F.when(is_parser_safe & is_well_quoted(record), spark_parsed).otherwise(
        regex_parsed
    )


def is_well_quoted(record: Column) -> Column:
    """Check whether every quote in a record opens a field, closes one, or is escaped by doubling inside one."""
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
    return ~record.contains('"') | record.rlike(
        rf"^{field_pattern}(?:,{field_pattern})*+\z"
    )


def count_quotes(text: Column) -> Column:
    """Count the double quotes in a string."""
    return F.octet_length(text) - F.octet_length(replace_text(text, '"', ""))


def split_at_record_boundaries(chunk: Column, starts_in_quotes: Column) -> Column:
    """Split an arbitrary file chunk after each record-terminating line feed, keeping any incomplete remainder."""
    prefixed_chunk = F.when(starts_in_quotes, F.concat(F.lit('"'), chunk)).otherwise(
        chunk
    )
    segments = F.regexp_extract_all(
        prefixed_chunk, F.lit(r'(?:"[^"]*+"?|[^"\n]++)*+\n?'), 0
    )
    return F.transform(
        segments,
        lambda segment, index: F.substr(
            segment, 1 + (starts_in_quotes & (index == 0)).cast("int")
        ),
    )
