"""Text normalization and classification. Whitespace always means ASCII whitespace."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal string, in one pass."""
    return F.replace(text, F.lit(old), F.lit(new))


def split_text(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty strings, including trailing ones."""
    return F.split(text, "".join(c if c.isalnum() else "\\" + c for c in delimiter))


def trim_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``F.trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_quotes(text: Column) -> Column:
    """Remove backslashes and double quotes left over from CSV escaping."""
    return replace_text(replace_text(text, "\\", ""), '"', "")


def decode_ampersands(text: Column) -> Column:
    """Decode one level of ``&amp;`` to ``&``. Other HTML entities are left unchanged."""
    return replace_text(text, "&amp;", "&")


def slashes_to_commas(text: Column) -> Column:
    """Replace each slash with a comma and a space."""
    return replace_text(text, "/", ", ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


# The steps of ``normalize_text`` in order, keyed by the names used in audit reports.
NORMALIZE_STEPS = {
    "quotes": strip_quotes,
    "entity": decode_ampersands,
    "slash": slashes_to_commas,
    "spaces": collapse_whitespace,
}


def normalize_text(text: Column) -> Column:
    """Remove quotes and backslashes, decode ``&amp;``, replace slashes with commas and collapse whitespace."""
    for step in NORMALIZE_STEPS.values():
        text = step(text)
    return text


def normalize_alphanumeric(text: Column) -> Column:
    """Build a lowercase match key from ASCII letters and digits, dropping punctuation and accented characters."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def name_key(name: Column) -> Column:
    """Build a match key for names that ignores differences in case, periods and spacing."""
    return collapse_whitespace(strip_quotes(replace_text(F.lower(name), ".", "")))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, as a CSV reader would."""
    return F.nullif(text, F.lit(""))


def is_sentinel(text: Column, sentinels: Sequence[str]) -> Column:
    """Check whether the text is null or exactly matches a sentinel value. Never returns null."""
    return text.isNull() | text.isin(*sentinels)


def fill_sentinels(text: Column, sentinels: Sequence[str], default: str) -> Column:
    """Replace nulls and sentinel values with ``default``."""
    return F.when(is_sentinel(text, sentinels), default).otherwise(text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return text.isNull() | text.rlike(r"^\s*+\z")


def is_four_digits(text: Column) -> Column:
    """Check whether the text is exactly four ASCII digits, such as a year. Never returns null."""
    return text.isNotNull() & (F.octet_length(text) == 4) & text.rlike("^[0-9]{4}")


def contains_text(text: Column, substring: str) -> Column:
    """Check whether the text contains a literal substring. Never returns null."""
    return text.isNotNull() & text.contains(substring)


def has_non_ascii(text: Column) -> Column:
    """Check whether the text contains a character above U+007F."""
    return F.octet_length(text) > F.length(text)


def classify_text_format(text: Column) -> Column:
    """Return the first matching format: missing, blank, four_digits, digits, url, non_ascii or text."""
    return (
        F.when(text.isNull(), "missing")
        .when(is_blank(text), "blank")
        .when(is_four_digits(text), "four_digits")
        .when(text.rlike(r"^[0-9]++\z"), "digits")
        .when(text.startswith("http://") | text.startswith("https://"), "url")
        .when(has_non_ascii(text), "non_ascii")
        .otherwise("text")
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
