"""Tests for the queries on the sample tables, checked against reference SQL or held-out rows."""

import duckdb
import pytest

from rowmend.llm import queries
from rowmend.sources.tables import table_uri
from tests.llm import test_periodic, test_simhash
from tests.support import assert_same_rows


@pytest.fixture
def sql(sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "conversations", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_uri(sample_dir, table)}')"
            )
        yield connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.embedding_neighbours, queries.EMBEDDING_NEIGHBOURS_SQL),
        (queries.contrastive_triples, queries.CONTRASTIVE_TRIPLES_SQL),
        (queries.formatted_conversations, queries.FORMATTED_CONVERSATIONS_SQL),
    ],
    ids=["exact duplicates", "neighbours", "triples", "conversations"],
)
def test_query_matches_reference_sql(spark, sample_dir, sql, query, statement):
    actual = query(spark, sample_dir).toArrow()
    expected = sql.sql(statement).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, sql):
    sql.register("found", queries.document_languages(spark, sample_dir).toArrow())
    statement = "SELECT avg((lang = lang_pred)::INT) FROM found JOIN documents USING (doc_id) WHERE held_out"
    [(accuracy,)] = sql.sql(statement).fetchall()
    assert accuracy > 0.97


def test_quality_pass_rates_on_held_out_documents(spark, sample_dir, sql):
    sql.register("found", queries.document_quality(spark, sample_dir).toArrow())
    statement = "SELECT quality, avg(predicted) FROM found JOIN labels USING (doc_id) WHERE held_out GROUP BY quality"
    pass_rates = dict(sql.sql(statement).fetchall())
    assert pass_rates[0] < 0.3 and pass_rates[1] > 0.97


def test_simhash_clusters_match_brute_force(spark, sample_dir, sql):
    rows = test_simhash.reference_simhash_dedup(
        sql.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", *rest)
        for doc_id, fingerprint, *rest in rows
    ]
    assert_same_rows(queries.simhash_clusters(spark, sample_dir), expected)


def test_collapsed_periodic_runs_match_brute_force(spark, sample_dir, sql):
    rows = sql.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (doc_id, *test_periodic.reference_periodic_runs(text)) for doc_id, text in rows
    ]
    assert_same_rows(queries.collapsed_periodic_runs(spark, sample_dir), expected)
