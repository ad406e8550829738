"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# The operators' internal and output column names. Extra input columns with these names must not cause conflicts.
CONFLICTING_COLUMNS = (
    "id tag row key size hash data start end node label bucket cell line number score predicted lang_pred kept "
    "keep_id class_id copies position weight token_ids added spans removed rank part a.b"
).split()

SYLLABLES = {
    "en": "th the ing er an wh ou ly st ea".split(),
    "de": "sch ung ei ich keit ver ge ü zu ß".split(),
    "fr": "eau é ment que oi elle ç aux è tion".split(),
}


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-words that loosely resemble the given language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, with all conflicting columns added."""
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def sorted_distinct_docs(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct (doc_id, text) rows sorted by doc_id, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
