"""Audits of the changes made by title cleaning and the encoding errors that remain."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.mojibake import (
    DEFAULT_RULES,
    MOJIBAKE_RESIDUE_PATTERN,
    ReplacementRule,
    fix_mojibake,
    has_mojibake,
    may_match_rules,
    redecode,
    restore_lost_byte,
)
from rowmend.functions.text import (
    NORMALIZE_STEPS,
    is_four_digits,
    has_non_ascii,
    replace_text,
)
from rowmend.operators.profiling import value_counts
from rowmend.operators.repair import FUSED_DELIMITER
from rowmend.operators.shaping import explode_to_rows

CleaningStep = Callable[[Column], Column]


def _trace_cleaning_steps(raw: DataFrame, steps: Sequence[CleaningStep]) -> DataFrame:
    """Add the raw title as title_0, and the result of each step as title_1, title_2, and so on."""
    traced = raw.withColumn("title_0", F.col("book_title"))
    for i, step in enumerate(steps):
        traced = traced.withColumn(f"title_{i + 1}", step(F.col(f"title_{i}")))
    return traced


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def audit_cleaning_steps(raw: DataFrame) -> DataFrame:
    """Count the titles changed and the total characters removed by each cleaning step."""

    def repair_shifted_title(title: Column) -> Column:
        before_delimiter = F.substring_index(title, FUSED_DELIMITER, 1)
        return F.when(is_four_digits(F.col("book_author")), before_delimiter).otherwise(
            title
        )

    steps: Mapping[str, CleaningStep] = {
        "shift": repair_shifted_title,
        "encoding": fix_mojibake,
        **NORMALIZE_STEPS,
    }
    metrics = {}
    for i, name in enumerate(steps):
        before = F.col(f"title_{i}")
        after = F.col(f"title_{i + 1}")
        metrics[name] = {
            "n_changed": F.count_if(before != after),
            "chars_removed": _sum_or_zero(F.length(before) - F.length(after)),
        }
    return _trace_cleaning_steps(raw, list(steps.values())).select(
        explode_to_rows("step", metrics)
    )


def count_rule_hits(
    raw: DataFrame, rules: Sequence[ReplacementRule] = DEFAULT_RULES
) -> DataFrame:
    """Apply the encoding rules in order and count each rule's matching rows (n_rows) and total matches (n_hits)."""
    steps = [lambda title, rule=rule: replace_text(title, *rule) for rule in rules]
    traced = _trace_cleaning_steps(
        raw.filter(may_match_rules(F.col("book_title"), rules)), steps
    )
    metrics = {}
    for i, (pattern, _) in enumerate(rules):
        before = F.col(f"title_{i}")
        bytes_matched = F.octet_length(before) - F.octet_length(
            replace_text(before, pattern, "")
        )
        metrics[i + 1] = {
            "pattern": F.lit(pattern),
            "n_rows": F.count_if(bytes_matched > 0),
            "n_hits": F.call_function(
                "div", _sum_or_zero(bytes_matched), F.lit(len(pattern.encode()))
            ),
        }
    return traced.select(explode_to_rows("rule_no", metrics))


def find_residual_mojibake(
    raw: DataFrame, rules: Sequence[ReplacementRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the mojibake character pairs left in titles after applying the rules, with counts and an example ISBN."""
    matches = F.regexp_extract_all(
        fix_mojibake(F.col("book_title"), rules), F.lit(MOJIBAKE_RESIDUE_PATTERN), 0
    )
    n_hits = F.array_size(F.filter("found", lambda x: x == F.col("residue")))
    return (
        raw.filter(has_non_ascii(F.col("book_title")))
        .select("isbn", matches.alias("found"))
        .select("isbn", "found", F.explode(F.array_distinct("found")).alias("residue"))
        .groupBy("residue")
        .agg(
            F.sum(n_hits).alias("n_hits"),
            F.count("*").alias("n_rows"),
            F.min("isbn").alias("example_isbn"),
        )
    )


def redecode_titles(raw: DataFrame) -> DataFrame:
    """Return each distinct title containing mojibake with its re-decoded text, n_passes required and n_rows."""
    restored_title = restore_lost_byte(F.col("book_title"))
    title_counts = value_counts(
        raw.filter(has_mojibake(restored_title)), ["book_title"], name="n_rows"
    )
    return title_counts.select(
        "book_title", F.inline(F.array(redecode(restored_title))), "n_rows"
    )
