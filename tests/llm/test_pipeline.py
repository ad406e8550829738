"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import pytest

import corpus_pipeline
from rowmend.llm.staging import stage
from tests.llm.corpus import documents, generate_text
from tests.support import to_tuples, shared_folder_at, write_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_corpus_and_handles_edge_cases(spark):
    clean_rows = [
        (i, generate_text(i, 100, lang), lang, "ab"[i % 2], None)
        for i, lang in enumerate(["en", "de"] * 10)
    ]
    edge_case_rows = [
        (100, None, "en", "a", 0),
        (101, "", None, None, None),
        (102, "404 - 500", "en", "a", 9),
        (103, clean_rows[0][1].upper(), None, None, None),
        (104, clean_rows[1][1] + " zu", "de", "b", None),
        (105, generate_text("long", 30_000), "en", "a", None),
        (None, generate_text("no id", 100), None, None, None),
        clean_rows[2],
    ]
    docs_df = input_df = documents(spark, clean_rows + edge_case_rows, SCHEMA)
    ids_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, "unused"), name)
        assert docs_df.dtypes == input_df.dtypes
        assert set(to_tuples(docs_df.select(input_df.columns[:5]))) <= set(
            clean_rows + edge_case_rows
        )
        ids_by_stage[name] = sorted(
            (doc_id for (doc_id,) in to_tuples(docs_df.select("doc_id"))),
            key=lambda x: (x is None, x),
        )

    assert ids_by_stage["language_id"] == [0, 1, 2, *range(2, 20), 103, 104, 105, None]
    assert ids_by_stage["exact_dedup"] == [*range(1, 20), 103, 104, 105, None]
    assert ids_by_stage["near_dedup"] == [*range(1, 20), 103, 105, None]
    # The two small sources hit the upsampling cap of three copies.
    assert {
        ids_by_stage["source_mix"].count(doc_id) for doc_id in (1, 3, 103, None)
    } == {3}

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, "unused")
    results = to_tuples(tokens_df.select("n_tokens", "round_trip"))
    assert len(results) == len(ids_by_stage["source_mix"]) and all(
        n_tokens > 0 and round_trip for n_tokens, round_trip in results
    )


def write_small_corpus(directory):
    """Write eight clean texts, an exact duplicate, a near duplicate and three synthetic texts in unknown languages."""
    clean_rows = [
        (i, generate_text(i, 100, lang), lang, "web", None)
        for i, lang in enumerate(["en", "de"] * 4)
    ]
    texts = [
        clean_rows[0][1],
        clean_rows[1][1] + " zu",
        "xkqjv zzpfm bkwdx",
        "今日は良い天気ですね",
        "Сегодня хорошая погода",
    ]
    noisy_rows = [(10 + i, text, None, "web", None) for i, text in enumerate(texts)]
    write_rows(directory / "documents.parquet", clean_rows + noisy_rows, SCHEMA)
    return str(directory)


def test_run_keeps_clean_documents_and_deletes_intermediate_tables(spark, tmp_path):
    with shared_folder_at(spark, str(tmp_path / "shared")):
        tokens_df = corpus_pipeline.run(spark, write_small_corpus(tmp_path))
    assert sorted(to_tuples(tokens_df.select("doc_id", "round_trip"))) == [
        (doc_id, True) for doc_id in (*range(1, 8), 10)
    ]
    assert {path.parent.name for path in (tmp_path / "shared").rglob("*.parquet")} == {
        "tokenize"
    }


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    data_dir, work_dir, (first_stage, *_, last_stage) = (
        write_small_corpus(tmp_path),
        str(tmp_path / "work"),
        corpus_pipeline.STAGES,
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], interrupt), last_stage]
    )
    assert sorted(
        to_tuples(corpus_pipeline.run(spark, data_dir, work_dir).select("doc_id"))
    ) == list(zip([*range(8), 10, 11]))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", [], SCHEMA)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_tuples(tokens_df) == [] and "token_ids" in tokens_df.columns
