"""Entity resolution for authors, publishers and works in the book catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.text import is_four_digits, normalize_alphanumeric, name_key
from rowmend.operators.graphs import connected_components
from rowmend.operators.joins import salted_join
from rowmend.operators.profiling import value_counts
from rowmend.operators.ranking import most_frequent
from rowmend.operators.similarity import find_similar_texts
from rowmend.plans.books import repair_books
from rowmend.sources.scratch import materialize


def find_name_variants(raw: DataFrame, col_name: str) -> DataFrame:
    """Map each ``author`` or ``publisher`` spelling to the most frequent spelling with the same ``name_key``."""
    name_counts = value_counts(repair_books(raw), [col_name], name="n_rows").withColumn(
        "name_key", name_key(F.col(col_name))
    )
    variants = materialize(name_counts, "spellings").filter(F.col("name_key") != "")
    canonical_names = variants.groupBy("name_key").agg(
        most_frequent(col_name, "n_rows").alias("canonical"),
        F.sum("n_rows").alias("n_rows_merged"),
    )
    return salted_join(variants, canonical_names, ["name_key"]).select(
        col_name, "name_key", "canonical", "n_rows", "n_rows_merged"
    )


def cluster_editions(raw: DataFrame) -> DataFrame:
    """Cluster editions of the same work, returning each ISBN with its cluster's smallest ISBN and size.

    ISBNs are linked by rows with the same title and author, ignoring non-alphanumeric characters.
    Most ISBNs map to a single work, which determines their cluster. Only ISBNs that map to several
    works create edges between works, so connected components runs on just this small edge set.
    """
    title = normalize_alphanumeric(F.col("title"))
    author = normalize_alphanumeric(F.col("author"))
    normalized = repair_books(raw).select(
        "isbn", title.alias("title"), author.alias("author")
    )
    work_key = F.when(
        (F.col("title") != "") & (F.col("author") != ""),
        F.concat_ws("|", "author", "title"),
    )
    isbn_works = materialize(
        normalized.select("isbn", work_key.alias("work")).filter(
            F.col("isbn").isNotNull()
        ),
        "works",
    )

    # An ISBN with no work key becomes its own node; the leading space prevents collisions with work keys.
    node_id = F.coalesce(F.min("work"), F.concat(F.lit(" "), F.col("isbn")))
    isbn_nodes = materialize(
        isbn_works.groupBy("isbn").agg(
            node_id.alias("node"), (F.min("work") < F.max("work")).alias("bridges")
        ),
        "homes",
    )
    edges = salted_join(isbn_works, isbn_nodes.filter("bridges"), ["isbn"])
    components = connected_components(
        edges.select(F.col("work").alias("a"), F.col("node").alias("b"))
    )

    works = isbn_nodes.groupBy("node").agg(
        F.min("isbn").alias("least_isbn"), F.count("*").alias("n_isbns")
    )
    works = works.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    works = materialize(works, "components")
    clusters = works.groupBy("component").agg(
        F.min("least_isbn").alias("cluster_isbn"),
        F.sum("n_isbns").alias("cluster_size"),
    )
    node_clusters = salted_join(
        works.select("node", "component"), clusters, ["component"]
    )
    return salted_join(
        isbn_nodes.select("isbn", "node"), node_clusters, ["node"]
    ).select("isbn", "cluster_isbn", "cluster_size")


def find_similar_titles(raw: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of near-duplicate titles by the same author, after normalizing both to alphanumerics."""
    normalized = raw.filter(~is_four_digits(F.col("book_author"))).select(
        normalize_alphanumeric(F.col("book_author")).alias("group"),
        normalize_alphanumeric(F.col("book_title")).alias("text"),
    )
    titles = materialize(normalized.distinct(), "titles").filter(
        (F.col("group") != "") & (F.length("text") >= 3)
    )
    return find_similar_texts(titles, threshold).toDF(
        "author_key", "title_a", "title_b", "similarity"
    )
