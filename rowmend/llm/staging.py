"""Staging of intermediate results, and join and sampling helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.ranking import top_per_group
from rowmend.session import fallback_settings
from rowmend.sources.files import store_parquet
from rowmend.sources.scratch import new_scratch_uri

MAX_DOC_ID = 2**63 - 1
DOC_KEY = ["id", "tag"]

_SAMPLE_MARGIN = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a result is staged, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    The JVM and the worker each hold several off-heap copies of a batch. The setting is not restored,
    because an operator's result is evaluated lazily, when the caller runs an action.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        # Stay just under a power of two, since buffer sizes are rounded up to one.
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "3900k")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, so that losing an executor recomputes at most this step.

    Joins on potentially skewed keys run between staged tables. Both sides then come directly from
    a shuffle, which lets AQE split a hot key across tasks, and Spark broadcasts a side only if its
    actual size allows.
    """
    return stage_at(df, new_scratch_uri(df.sparkSession, label))


def stage_at(df: DataFrame, uri: str) -> DataFrame:
    """Materialize ``df`` like ``stage``, but at the given URI."""
    limit_arrow_batch_size(df.sparkSession)
    with fallback_settings(df.sparkSession, _STAGE_CONF):
        return store_parquet(df, uri)


def doc_key_columns() -> list[Column]:
    """Return the key columns that identify and order documents: ``id`` (nulls last) and ``tag``.

    The tag is a text hash that distinguishes texts sharing an id. Rows with the same id and text are one document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.hash(F.coalesce("text", F.lit(""))).alias("tag"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's key with its original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def join_texts(
    texts: DataFrame, metadata: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow table with at most one row per document.

    That table grows with the corpus, so it is never broadcast. A shuffle hash join uses it as the
    build side, which streams the long texts without sorting them.
    """
    return texts.join(metadata.hint("shuffle_hash"), list(keys), how)


def filter_docs_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document whose key is in ``keys``, preserving the schema."""
    return (
        join_texts(to_keyed_rows(docs), keys, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )


def shared_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return a staged table of the ``key`` values that occur in multiple rows, with ``n_rows`` and the aggregates."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"), *aggregates)
    return stage(key_counts.filter(F.col("n_rows") > 1), "shared-keys")


def sample_by_hash(hashed: DataFrame, label_col: str, n_rows: int) -> DataFrame:
    """Return, per label, one row for each of the ``n_rows`` smallest values of the 64-bit ``hash`` column.

    Each label's approximate distinct count sets a threshold that about twice as many hashes pass, so only
    those rows are shuffled and ranked.
    """
    fraction = (2 * n_rows + _SAMPLE_MARGIN) / F.approx_count_distinct("hash")
    fractions = stage(
        hashed.groupBy(label_col).agg(fraction.alias("share")), "sample-shares"
    )
    candidates = hashed.join(fractions, label_col).filter(
        F.col("hash") / 2.0**64 + 0.5 <= F.col("share")
    )
    return top_per_group(
        candidates.drop("share").dropDuplicates([label_col, "hash"]),
        [label_col],
        ["hash"],
        n_rows,
    ).drop("rank")


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields to ``df`` as columns, evaluating the struct only once."""
    limit_arrow_batch_size(df.sparkSession)
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    return nested.select(
        *passthrough_cols, *[F.col("added")[name].alias(name) for name in field_names]
    )
