"""Repair mojibake: accented letters that were encoded as UTF-8 and then decoded as Latin-1."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.functions.text import replace_text

ReplacementRule = tuple[str, str]

# Encoding repair rules for the catalogue as (garbled text, replacement) pairs, applied in order.
DEFAULT_RULES: tuple[ReplacementRule, ...] = (
    ("í²", "ò"),
    ("í¨", "è"),
    ("í¡", "à"),
    ("Ã?Â©", "é"),
    ("Ã?Â", "à"),
    ("Ã?Â¨", "è"),
    ("Ã?Âª", "ê"),
    ("Ã?Â«", "ë"),
    ("Ã?Â´", "ô"),
    ("Ã?Â®", "î"),
    ("Ã?Â¯", "ï"),
    ("Ã?Â¹", "ù"),
    ("Ã?Â§", "ç"),
    ("Ã³", "ó"),
    ("Ã±", "ñ"),
    ("Ã¡", "á"),
    ("Ã©", "é"),
    ("Ã", "í"),
)

# In the default order, rule 5 shadows rules 6 to 13 by consuming their prefix, and rule 18 produces the
# patterns of rules 1 to 3 after they have run. This reordering makes every rule reachable.
UNSHADOWED_RULES: tuple[ReplacementRule, ...] = tuple(
    DEFAULT_RULES[rule_number - 1]
    for rule_number in (4, *range(6, 14), 5, *range(14, 19), 1, 2, 3)
)

# A lead character followed by a continuation character, which indicates an incomplete repair.
MOJIBAKE_RESIDUE_PATTERN = r"[\xC0-\xFF][\x80-\xBF]"

# One well-formed multi-byte UTF-8 sequence (Unicode standard, table 3-7), decoded as Latin-1.
_UTF8_SEQUENCE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def may_match_rules(text: Column, rules: Sequence[ReplacementRule]) -> Column:
    """Check whether the text contains any pattern's first character: a cheap prefilter with no false negatives."""
    first_chars = sorted({pattern[0] for pattern, _ in rules})
    return reduce(
        operator.or_, [text.contains(char) for char in first_chars], F.lit(False)
    )


def fix_mojibake(
    text: Column, rules: Sequence[ReplacementRule] = DEFAULT_RULES
) -> Column:
    """Apply literal replacements in order, each to the result of the previous one.

    The default rules are not idempotent, so apply them only once.
    """
    repaired = reduce(lambda acc, rule: replace_text(acc, *rule), rules, text)
    return F.when(may_match_rules(text, rules), repaired).otherwise(text)


def restore_lost_byte(text: Column) -> Column:
    """Restore the control character U+0083 that an export replaced with ``?`` in ``Ã?Â``."""
    return replace_text(text, "Ã?Â", "Ã\x83Â")


def has_mojibake(text: Column) -> Column:
    """Check whether the text contains characters whose Latin-1 bytes form a valid multi-byte UTF-8 sequence."""
    return text.rlike(_UTF8_SEQUENCE_PATTERN)


def decode_mojibake_once(text: Column) -> Column:
    """Decode one layer of mojibake, leaving all other characters unchanged."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf"(?s){_UTF8_SEQUENCE_PATTERN}|[^\xC2-\xF4]++|."), 0
    )
    decoded = F.transform(
        tokens,
        lambda token: F.when(
            has_mojibake(token), F.encode(token, "ISO-8859-1").cast("string")
        ).otherwise(token),
    )
    return F.array_join(decoded, "")


def redecode(text: Column) -> Column:
    """Decode all layers of mojibake and return a struct of ``decoded`` and ``n_passes``."""

    def make_state(decoded: Column, n_passes: Column) -> Column:
        return F.struct(decoded.alias("decoded"), n_passes.alias("n_passes"))

    def apply_pass(state: Column, pass_index: Column) -> Column:
        needs_decoding = (state["n_passes"] == pass_index) & has_mojibake(
            state["decoded"]
        )
        return F.when(
            needs_decoding,
            make_state(decode_mojibake_once(state["decoded"]), pass_index + 1),
        ).otherwise(state)

    # Each pass merges non-ASCII characters, so their count is an upper bound on the number of passes.
    max_passes = F.octet_length(text) - F.length(text)
    return F.aggregate(
        F.sequence(F.lit(0), max_passes), make_state(text, F.lit(0)), apply_pass
    )
