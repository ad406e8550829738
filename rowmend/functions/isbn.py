"""ISBN-10 normalization, check digit validation and conversion to ISBN-13 (ISO 2108)."""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.functions.text import WHITESPACE

_BOOKLAND_PREFIX = "978"


def is_well_formed_isbn(key: Column) -> Column:
    """Check whether the key is nine ASCII digits followed by a digit or X. Never returns null."""
    return key.isNotNull() & key.rlike(r"^[0-9]{9}[0-9X]\z")


def isbn_key(isbn: Column) -> Column:
    """Normalize an ISBN by removing whitespace and hyphens and uppercasing ASCII letters."""
    normalized = F.translate(
        isbn, string.ascii_lowercase + WHITESPACE + "-", string.ascii_uppercase
    )
    # Fast path: nearly all ISBNs are already normalized, and checking is cheaper than translating.
    return F.when(is_well_formed_isbn(isbn), isbn).otherwise(normalized)


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    terms = [
        (F.ascii(F.substring(digits, pos, 1)) - ord("0")) * weight
        for pos, weight in enumerate(weights, 1)
    ]
    return reduce(operator.add, terms)


def isbn_status(key: Column) -> Column:
    """Classify a key from ``isbn_key`` as ``valid``, ``bad_check`` or ``bad_format``."""
    check_digit = F.when(key.endswith("X"), 10).otherwise(
        F.ascii(F.substring(key, 10, 1)) - ord("0")
    )
    return (
        F.when(~is_well_formed_isbn(key), "bad_format")
        .when((_weighted_sum(key, range(10, 1, -1)) + check_digit) % 11 == 0, "valid")
        .otherwise("bad_check")
    )


def is_valid_isbn(key: Column) -> Column:
    """Check whether the key is a well-formed ISBN with a correct check digit. Never returns null."""
    return isbn_status(key) == "valid"


def restore_leading_zeros(key: Column, max_zeros: int = 5) -> Column:
    """Left-pad a key with up to ``max_zeros`` zeros, or return null if the result would not be well-formed.

    One in eleven short numbers passes the checksum by chance, so allowing more zeros adds false positives.
    """
    return F.when(
        key.rlike(rf"^[0-9]{{{max(9 - max_zeros, 0)},9}}[0-9X]\z"), F.lpad(key, 10, "0")
    )


def extract_isbn_from_url(url: Column) -> Column:
    """Extract the well-formed ISBN that starts a cover URL's file name, or an empty string if there is none."""
    return F.regexp_extract(url, r"/([0-9]{9}[0-9X])\.[^/]*+\z", 1)


def to_isbn13(key: Column) -> Column:
    """Convert a well-formed ISBN-10 key to ISBN-13."""
    base_digits = F.concat(F.lit(_BOOKLAND_PREFIX), F.substring(key, 1, 9))
    return F.concat(
        base_digits, F.pmod(-_weighted_sum(base_digits, (1, 3) * 6), 10).cast("string")
    )
