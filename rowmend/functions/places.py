"""Normalize the components of a free-text location."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.functions.text import is_sentinel, replace_text

# Place names that are written in uppercase.
DEFAULT_ACRONYMS = ("ny", "nyc", "la", "dc", "sf", "usa", "uk", "uae", "eu", "u.a.e")
# Sentinel values that indicate a missing place, and their replacement.
DEFAULT_SENTINELS = ("", "n/a", ",")
UNKNOWN_PLACE = "Unknown"


def normalize_place(
    piece: Column,
    acronyms: Sequence[str] = DEFAULT_ACRONYMS,
    sentinels: Sequence[str] = DEFAULT_SENTINELS,
    default: str = UNKNOWN_PLACE,
) -> Column:
    """Map sentinels to ``default``, uppercase acronyms, and title-case the rest, replacing - and / with spaces.

    Both lists require an exact, case-sensitive match, so ``USA`` becomes ``Usa``. Never returns null.
    """
    words = replace_text(replace_text(piece, "-", " "), "/", " ")
    return (
        F.when(is_sentinel(piece, sentinels), default)
        .when(piece.isin(*acronyms), F.upper(piece))
        .otherwise(F.initcap(words))
    )
