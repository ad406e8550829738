"""Corpus preprocessing pipeline: language identification, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return rows of ``docs`` unchanged, including any extra columns, regardless of their names.
Every stage handles texts of any length without truncation and returns no rows for empty input. ``run``
checkpoints each result to Parquet, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from rowmend.llm import exact_dedup, language, mixing, near_dedup, tokenizing
from rowmend.llm.queries import SOURCE_WEIGHTS, load
from rowmend.llm.staging import stage_at
from rowmend.llm.vocabulary import load_vocabulary
from rowmend.sources.files import read_parquet
from rowmend.sources.scratch import released_scratch, new_scratch_uri
from rowmend.sources.storage import delete_folder, exists, join_uri


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the rows labeled with ``lang``, and drop low-confidence texts.

    Drops gibberish, unseen scripts, null texts and texts without letters. If no row has a ``lang``, all
    texts are dropped. A tie between two languages scores at most the 0.5 threshold. Duplicate rows are kept.
    """
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs, load_vocabulary(spark))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest doc_id.

    Null text is treated as empty, null ids rank last, and duplicate rows are kept at most once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id from each cluster of near-duplicates.

    Null text is treated as empty, null ids rank last, and duplicate rows are kept at most once.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that each source, including null, gets its weighted share of words.

    Null or empty text has zero words. Duplicate rows are counted individually but sampled together.
    """
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token_ids, n_tokens and round_trip, overwriting them if they exist.

    Null text yields null token ids and empty text yields an empty array. Duplicate rows are kept.
    """
    return tokenizing.encode(docs, load_vocabulary(spark)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_uri: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    A stage's intermediate tables are deleted once its output is written. By default, outputs go to the shared
    ``spark.checkpoint.dir`` directory and each is deleted when the next stage completes. With ``work_uri``, all
    outputs are retained in that directory, and an interrupted run resumes from its first incomplete stage.
    """
    docs = load(spark, sf_dir, "documents")
    root_uri = work_uri or new_scratch_uri(spark, "pipeline")
    previous_uri = None
    for stage_name, stage_fn in STAGES:
        stage_uri = join_uri(root_uri, stage_name)
        if previous_uri is None and exists(spark, join_uri(stage_uri, "_SUCCESS")):
            docs = read_parquet(spark, stage_uri)
            continue
        with released_scratch(spark):
            docs = stage_at(stage_fn(spark, docs, sf_dir), stage_uri)
        if previous_uri and not work_uri:
            delete_folder(spark, previous_uri)
        previous_uri = stage_uri
    return docs
