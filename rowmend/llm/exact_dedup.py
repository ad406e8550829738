"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Texts are split into chunks at content-defined boundaries. Each task shuffles each distinct chunk once,
so that chunks with equal fingerprints can be compared byte by byte. Each text is then represented by its
signature (the ``recipe`` column), the ordered list of its chunk IDs. Texts are equal if their signatures match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.staging import DOC_KEY, doc_key_columns, filter_docs_by_keys, stage

# Bit i of a window's hash is the parity of the last byte of its i-th character ANDed with mask i. The masks are
# arbitrary, but all include the two lowest bits so that even a small alphabet has letters of both parities.
_HASH_MASKS = [(37 * i % 64) << 2 | 3 for i in range(8)]


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    # Much faster than translate, which looks up every character in a map.
    runs = F.regexp_extract_all(text, F.lit("[^A-Z]+|[A-Z]+"), 0)
    lowered_runs = F.transform(
        runs,
        lambda run: F.when((run >= "A") & (run < "["), F.lower(run)).otherwise(run),
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.array_join(lowered_runs, "")
    )


def content_chunks(text: Column, min_bytes: int = 256, max_bytes: int = 8192) -> Column:
    """Split the text's UTF-8 bytes into an array of content-defined chunks.

    After ``min_bytes``, a chunk ends where the 8-bit hash of its last eight characters is all ones. This occurs
    about every 256 characters regardless of script or punctuation, and lets boundaries resynchronize after an
    insertion. Text with no such match, such as a single repeated letter, is split at about ``max_bytes``.
    The hash is tested bit by bit with a regular expression over the bytes decoded as Latin-1.
    """
    skip_to_last_byte = r"(?:[\x80-\xff](?=[\x80-\xbf]))*+"
    boundary = skip_to_last_byte.join(map(_odd_parity_char_class, _HASH_MASKS))
    search_window = f".{{0,{max_bytes - min_bytes}}}"
    pattern = F.lit(
        f"(?s).{{1,{min_bytes}}}+(?:{search_window}?{boundary}|{search_window}+)"
    )
    chunks = F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), pattern, 0
    )
    return F.transform(chunks, lambda chunk: F.encode(chunk, "ISO-8859-1"))


def _odd_parity_char_class(mask: int) -> str:
    return (
        "["
        + "".join(
            rf"\x{byte:02x}" for byte in range(256) if (byte & mask).bit_count() % 2
        )
        + "]"
    )


def find_exact_duplicates(docs_df: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the lowercased text) for every row.

    Texts are duplicates if they are identical after ``ascii_lower``; null and empty texts form one group.
    The largest doc_id in each group is kept; a null ID is kept only if the group has no other ID.
    Repeated rows are all counted and returned with the same result. Texts are compared without truncation,
    extra columns are ignored, and empty input returns no rows. ``fingerprint_bits`` only affects how many
    hash collisions need to be resolved, never the result.
    """
    return _assign_duplicate_groups(docs_df, fingerprint_bits).drop(*DOC_KEY)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the row with the largest doc_id in each group unchanged."""
    kept_keys_df = (
        _assign_duplicate_groups(docs_df, 64)
        .filter("kept")
        .groupBy("text_sha256")
        .agg(F.max(F.struct(*DOC_KEY)).alias("key"))
    )
    return filter_docs_by_keys(
        docs_df, stage(kept_keys_df.select("key.*"), "exact-kept")
    )


def _assign_duplicate_groups(docs_df: DataFrame, fingerprint_bits: int) -> DataFrame:
    signatures_df = stage(_build_doc_signatures(docs_df, fingerprint_bits), "recipes")
    groups_df = signatures_df.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups_df = stage(
        groups_df.filter(F.col("group_size") > 1), "exact-groups"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return signatures_df.join(duplicate_groups_df, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        *DOC_KEY,
    )


def _build_doc_signatures(docs_df: DataFrame, fingerprint_bits: int) -> DataFrame:
    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    texts_df = docs_df.select(
        "doc_id", *doc_key_columns(), ascii_lower(F.col("text")).alias("text")
    )
    chunks = content_chunks(F.col("text"))
    chunks_df = texts_df.select(*DOC_KEY, F.posexplode(chunks).alias("place", "chunk"))
    chunks_df = chunks_df.withColumn("fingerprint", hash_chunk(F.col("chunk")))
    variants_df = stage(_number_hash_collisions(chunks_df), "chunk-variants")

    fingerprints = F.transform(chunks, hash_chunk).alias("fingerprints")
    signatures_df = texts_df.select(
        "doc_id", *DOC_KEY, F.sha2("text", 256).alias("text_sha256"), fingerprints
    )
    if variants_df.isEmpty():
        return signatures_df.withColumnRenamed("fingerprints", "recipe")
    collisions_df = stage(
        chunks_df.join(variants_df, ["fingerprint", "chunk"]).drop("chunk"),
        "colliding-chunks",
    )
    doc_variants_df = collisions_df.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("place", "variant"))).alias("notes")
    )
    return signatures_df.join(doc_variants_df, DOC_KEY, "left").withColumn(
        "recipe", F.struct("fingerprints", "notes")
    )


def _number_hash_collisions(chunks_df: DataFrame) -> DataFrame:
    """Assign variant numbers from 1 to distinct chunks that share a fingerprint, omitting the first in sort order."""
    grouped_df = chunks_df.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("chunks")
    )
    numbered_chunks = F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    return (
        grouped_df.filter(F.size("chunks") > 1)
        .select("fingerprint", numbered_chunks)
        .filter(F.col("variant") > 0)
    )
