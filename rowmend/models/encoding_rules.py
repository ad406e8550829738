"""Learn mojibake replacement rules from words that occur in both corrupted and clean form.

A word's skeleton is the word with each run of non-ASCII characters replaced by a placeholder. When a
corrupted and a clean word share a skeleton, the corrupted run probably maps to the clean letter at the
same position. A candidate mapping becomes a rule when enough distinct words support it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.mojibake import DEFAULT_RULES, ReplacementRule, fix_mojibake
from rowmend.functions.text import has_non_ascii
from rowmend.operators.joins import salted_join
from rowmend.operators.profiling import value_counts
from rowmend.operators.ranking import most_frequent
from rowmend.operators.shaping import union_by_name
from rowmend.sources.scratch import materialize

# A question mark between two non-ASCII characters represents a byte lost during transcoding.
_NON_ASCII_RUN_PATTERN = r"[^\x00-\x7F](?:\??[^\x00-\x7F])*+"
_WORD_PATTERN = rf"(?:[A-Za-z]++|{_NON_ASCII_RUN_PATTERN})++"
# Mojibake is a Latin-1 letter followed by at least one misdecoded UTF-8 continuation byte.
_MOJIBAKE_PATTERN = r"^[\xC0-\xFF][?\x80-\xFF]*[\x80-\xBF]\z"
_LETTER_PATTERN = r"^\p{L}\z"


def learn_encoding_rules(
    texts: DataFrame,
    min_words: int = 2,
    min_confidence: float = 0.6,
    known_rules: Sequence[ReplacementRule] = DEFAULT_RULES,
) -> DataFrame:
    """Learn replacement rules supported by at least ``min_words`` distinct words in the ``text`` column.

    Returns each ``pattern`` with its ``replacement``, ``n_words`` (supporting skeletons), ``confidence``
    (their share of all votes for the pattern), ``n_hits`` (occurrences in all texts), an ``example`` and
    ``current_result`` (the output of ``known_rules``). ``status`` is "known" if that output equals the
    replacement, "corrects" if it is a different letter, and "new" otherwise. Apply longer patterns first.
    """
    words = texts.filter(has_non_ascii(F.col("text"))).select(
        F.explode(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)).alias("word")
    )
    runs = value_counts(
        words.filter(has_non_ascii(F.col("word"))), ["word"], name="n"
    ).select(
        "word",
        "n",
        F.regexp_replace("word", _NON_ASCII_RUN_PATTERN, "_").alias("skeleton"),
        F.posexplode(
            F.regexp_extract_all("word", F.lit(_NON_ASCII_RUN_PATTERN), 0)
        ).alias("blank", "run"),
    )
    runs = materialize(runs, "runs")
    mojibake_runs = runs.filter(
        F.col("run").rlike(_MOJIBAKE_PATTERN)
    ).withColumnRenamed("run", "pattern")
    # Keep only the most frequent clean letter per placeholder to avoid a many-to-many join between words.
    replacements = (
        runs.filter(
            F.col("run").rlike(_LETTER_PATTERN)
            & F.col("skeleton").rlike("[A-Za-z].*[A-Za-z]")
        )
        .groupBy("skeleton", "blank")
        .agg(most_frequent("run", "n").alias("replacement"))
    )
    candidate_rules = (
        salted_join(mojibake_runs, replacements, ["skeleton", "blank"], "left")
        .groupBy("pattern", "replacement")
        .agg(
            F.count_distinct(
                F.when(F.col("replacement").isNotNull(), F.col("skeleton"))
            ).alias("n_words"),
            F.sum("n").alias("n_hits"),
            F.min("word").alias("example"),
        )
    )
    best_rule = F.min(
        F.struct((-F.col("n_words")).alias("doubt"), "replacement", "example")
    )
    current = F.col("current_result")
    return (
        candidate_rules.groupBy("pattern")
        .agg(
            best_rule["replacement"].alias("replacement"),
            F.max("n_words").alias("n_words"),
            F.try_divide(F.max("n_words"), F.sum("n_words")).alias("confidence"),
            F.sum("n_hits").alias("n_hits"),
            best_rule["example"].alias("example"),
        )
        .filter(
            (F.col("n_words") >= min_words) & (F.col("confidence") >= min_confidence)
        )
        .withColumn("current_result", fix_mojibake(F.col("pattern"), known_rules))
        .withColumn(
            "status",
            F.when(current == F.col("replacement"), "known")
            .when(current.rlike(_LETTER_PATTERN), "corrects")
            .otherwise("new"),
        )
    )


def extract_catalogue_texts(*catalogues: DataFrame) -> DataFrame:
    """Return all titles, authors and publishers from raw catalogue tables as a single ``text`` column."""
    text_col = F.explode(F.array("book_title", "book_author", "publisher")).alias(
        "text"
    )
    return union_by_name(catalogue.select(text_col) for catalogue in catalogues)
