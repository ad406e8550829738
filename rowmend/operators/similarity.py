"""Finding nearly equal strings without comparing every two of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.text import trigrams
from rowmend.operators.joins import salted_join
from rowmend.operators.pairs import generate_candidate_pairs
from rowmend.operators.profiling import value_counts
from rowmend.sources.scratch import materialize

# Keeps a similarity that equals the threshold on the right side of rounding.
_EPSILON = 1e-9


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """For a stored table of distinct rows (group, text), all pairs of a group whose trigram sets are alike.

    Gives group, text_a, text_b and their Jaccard similarity, at least ``threshold``. Texts must be at
    least three characters long. No pair is missed, whatever the size of its group.
    """
    texts = materialize(
        texts.withColumn("id", F.monotonically_increasing_id()), "numbered-texts"
    )
    first, second = (
        texts.select(
            "group", F.col("id").alias(f"id_{side}"), F.col("text").alias(side)
        )
        for side in "ab"
    )
    compared = (
        _find_candidate_id_pairs(texts, threshold)
        .join(first, "id_a")
        .join(second, ["id_b", "group"])
    )
    grams = F.struct(
        trigrams(F.col("a")).alias("grams_a"), trigrams(F.col("b")).alias("grams_b")
    )
    n_shared = F.array_size(F.array_intersect("grams_a", "grams_b"))
    similarity = n_shared / (
        F.array_size("grams_a") + F.array_size("grams_b") - n_shared
    )
    # Behind generators, the comparison is not copied into the join and runs once per pair.
    return (
        compared.select("group", "a", "b", F.inline(F.array(grams)))
        .withColumn("similarity", F.explode(F.array(similarity)))
        .filter(F.col("similarity") >= threshold)
        .select(
            "group",
            F.least("a", "b").alias("text_a"),
            F.greatest("a", "b").alias("text_b"),
            "similarity",
        )
    )


def _find_candidate_id_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Each pair (id_a, id_b) that a prefix filter cannot rule out, once.

    A text's trigrams are ordered by their rarity in its group. Two texts overlap at most in what
    remains of either from their first common trigram on, so only a text's rarest trigrams can be the
    first of a similar pair, and the pair is made at that trigram alone.
    """
    grams = texts.select("id", "group", trigrams(F.col("text")).alias("grams")).select(
        "id",
        "group",
        F.array_size("grams").alias("n_grams"),
        F.explode("grams").alias("gram"),
    )
    grams = grams.select("id", "n_grams", F.xxhash64("group", "gram").alias("bucket"))
    shared = materialize(
        value_counts(grams, ["bucket"], name="n_texts").filter(F.col("n_texts") > 1),
        "trigrams",
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("n_texts", "bucket")))[
        "bucket"
    ].alias("buckets")
    ordered = grams.join(shared, "bucket").groupBy("id", "n_grams").agg(by_rarity)

    n_shared = F.array_size("buckets")
    place = F.col("place")
    n_prefix = (
        n_shared - F.ceil(F.col("n_grams") * threshold - _EPSILON).cast("int") + 1
    )
    before = F.slice("buckets", 1, place).alias("before")
    item = F.struct("id", "n_grams", (n_shared - place).alias("remaining"), before)
    prefixes = ordered.filter(n_prefix > 0).select(
        "*", F.posexplode(F.slice("buckets", 1, n_prefix)).alias("place", "bucket")
    )
    members = materialize(prefixes.select("bucket", item.alias("item")), "prefixes")
    pairs = generate_candidate_pairs(
        salted_join(members, value_counts(members, ["bucket"], name="size"), ["bucket"])
    )
    can_reach = F.least("a.remaining", "b.remaining") >= _min_overlap(
        F.col("a.n_grams") + F.col("b.n_grams"), threshold
    )
    is_first = ~F.arrays_overlap("a.before", "b.before")
    return pairs.filter(can_reach & is_first).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")
    )


def _min_overlap(both_sizes: Column, threshold: float) -> Column:
    return both_sizes * (threshold / (1 + threshold)) - _EPSILON


def suggest_spelling_corrections(counts: DataFrame, min_ratio: int) -> DataFrame:
    """For rows (group, text, n), the best text of the group that is one edit away and commoner.

    Gives group, text and suggestion for each text that has a neighbour with at least ``min_ratio``
    times its count; the highest count wins, then the least text. Two texts are one edit apart
    exactly if they fit one pattern "prefix, any character or none, suffix". Only the best text of
    each pattern can win, so texts are joined to that one and never paired with each other.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or every text would be its own neighbour"
        )
    common = counts.filter(F.col("n") >= min_ratio)
    best = (
        _explode_edit_patterns(common)
        .groupBy("pattern")
        .agg(
            F.min(
                F.struct(
                    (-F.col("n")).alias("rarity"), F.col("text").alias("suggestion")
                )
            ).alias("best")
        )
    )
    # Patterns cost the square of a text's length, so texts that no common one is near in length,
    # such as pasted paragraphs, are set aside first.
    length = F.length("text")
    lengths = common.select(
        "group", F.explode(F.sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    in_reach = salted_join(
        counts.withColumn("length", length), lengths, ["group", "length"], "left_semi"
    )
    return (
        _explode_edit_patterns(in_reach)
        .join(best, "pattern")
        .filter(-F.col("best.rarity") >= min_ratio * F.col("n"))
        .groupBy("group", "text")
        .agg(F.min("best")["suggestion"].alias("suggestion"))
    )


def _explode_edit_patterns(counts: DataFrame) -> DataFrame:
    # Even slots put the wildcard between two characters and odd slots put it in place of one.
    prefix = F.expr("left(text, slot div 2)")
    suffix = F.expr("substring(text, (slot + 1) div 2 + 1)")
    return counts.select(
        "group",
        "text",
        "n",
        F.explode(F.sequence(F.lit(0), 2 * F.length("text"))).alias("slot"),
    ).select(
        "group", "text", "n", _hash128(F.col("group"), prefix, suffix).alias("pattern")
    )


def _hash128(*values: Column) -> Column:
    """128 bits that stand for the values, so that the shuffle need not carry long texts twice."""
    return F.struct(
        *[F.xxhash64(F.lit(seed), *values).alias(f"half_{seed}") for seed in (0, 1)]
    )
