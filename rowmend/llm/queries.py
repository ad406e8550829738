"""Queries that run each operator with its production parameters, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``conversations`` and ``embeddings`` as ``<table>.parquet``. Queries
that can be expressed in SQL are followed by a constant with the DuckDB equivalent, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.llm import (
    chat,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    negatives,
    neighbours,
    periodic,
    quality,
    repeats,
    simhash,
    tokenizing,
)
from rowmend.llm.vocabulary import load_vocabulary
from rowmend.sources.files import read_parquet
from rowmend.sources.tables import table_uri

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    return read_parquet(spark, table_uri(data_dir, table))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether doc_id hashes to ``fold`` out of ``n_folds`` deterministic folds. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_in_fold(2, 4))
    model = language.fit_language_model(
        docs.filter(~F.col("held_out")), load_vocabulary(spark)
    )
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the documents from training."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", is_in_fold(0, 5).alias("held_out"), "text"
    )
    model = quality.fit_quality_model(
        docs, load(spark, data_dir, "labels").filter(~is_in_fold(0, 5))
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted", "margin"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text and return digests of its parsed turns and loss-mask text."""
    return chat.digest_formatted_chats(
        chat.format_chats(
            chat.turns_to_event_log(load(spark, data_dir, "conversations"))
        )
    )


FORMATTED_CONVERSATIONS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
           string_agg(CASE role WHEN 'assistant' THEN text ELSE '' END, '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
       length(said) + 18 * n_turns + len(regexp_extract_all(said, '<\\*(turn>|says>|/turn>)')) AS formatted_chars
FROM joined
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise the result per document."""
    return repeats.remove_duplicate_substrings(
        load(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose edit distance from an earlier line is at most one character and at most 5%."""
    deduplicated_df = line_dedup.remove_near_duplicate_lines(
        load(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed", "text"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(load(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized weighted mix, capped at three copies."""
    docs = load(spark, data_dir, "documents")
    return mixing.compute_mix_counts(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector, excluding self-matches."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_dedup.find_near_duplicates(load(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return tokenizing.encode(docs, load_vocabulary(spark)).drop("text")


def simhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    components = simhash.find_simhash_components(load(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def collapsed_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs (at least 24 words and three repeats) and its collapsed text."""
    return periodic.find_periodic_runs(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def contrastive_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, mine five positives, each with ten hard negatives at 30-90% of its score."""
    return negatives.mine_hard_negatives(
        load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


CONTRASTIVE_TRIPLES_SQL = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike, list_inner_product(a.v, c.v)::BIGINT AS score
    FROM usable a JOIN usable c ON len(a.v) = len(c.v) AND a.vec_id <> c.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10
"""
