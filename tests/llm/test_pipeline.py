"""Tests that each pipeline stage applies its filter and that clean documents pass through unchanged."""

import pytest

import corpus_pipeline
from curbflow.llm.bpe import Encoder
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs_df, benchmark_items):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        documents(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return result_df, [
            spark.read.parquet(str(tmp_path / "out" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]

    return run_pipeline


def test_each_stage_removes_expected_documents(spark, run, vocabulary):
    first_text = prose(1, 300)
    second_text = prose(2, 80)
    boilerplate = prose(3, 12)
    benchmark_item = prose(4, 20)
    long_text = prose(5, 300) + " la" * 50_000
    texts = {
        1: f"{first_text}\n{boilerplate}",
        2: f"{boilerplate}!\n{second_text}",
        3: f"{first_text}\n{boilerplate}",
        4: replace_random_words(first_text, 1, 1).replace(" ", "\n"),
        5: f"{prose(6, 40)} {benchmark_item}",
        6: "12345 !!!",
        7: None,
        8: "",
        9: "没有人标注过这种文字",
        None: long_text,
    }
    rows = [
        (doc_id, text, None if doc_id == 9 else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(documents(spark, rows + [rows[1]], DOCUMENT_SCHEMA))
    result_df, stage_dfs = run(docs_df, [(1, benchmark_item)])

    expected_ids_by_stage = [
        [1, 2, 2, 3, 4, 5, None],
        [1, 2, 2, 4, 5, None],
        [1, 2, 5, None],
        [1, 2, None],
    ]
    assert [
        [doc_id for (doc_id,) in to_sorted_tuples(stage_df.select("doc_id"))]
        for stage_df in stage_dfs
    ] == expected_ids_by_stage
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    clean_texts = {1: texts[1], 2: second_text, None: long_text}
    assert to_sorted_tuples(stage_dfs[-1].select("doc_id", "text", "n_chars")) == [
        (*row, len(row[1])) for row in clean_texts.items()
    ]
    expected_tokens = [
        (doc_id, Encoder(vocabulary).feed(text, last=True).tolist())
        for doc_id, text in clean_texts.items()
    ]
    assert to_sorted_tuples(result_df.select("doc_id", "token_ids")) == expected_tokens


def test_detects_benchmark_contamination_after_line_deduplication(spark, run):
    # The first line of this synthetic benchmark item also appears in an earlier, uncontaminated document.
    instruction = prose(1, 12)
    question = prose(2, 20)
    unique_text = prose(3, 80)
    texts = {
        1: f"{prose(4, 300)}\n{instruction}",
        2: f"{unique_text}\n{instruction}\n{question}",
    }
    docs_df = documents(
        spark,
        [(doc_id, text, "xx", None, None) for doc_id, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    result_df, stage_dfs = run(docs_df, [(1, f"{instruction}\n{question}")])
    assert to_sorted_tuples(stage_dfs[2].select("doc_id", "text")) == [
        (1, texts[1]),
        (2, f"{unique_text}\n{question}"),
    ]
    assert to_sorted_tuples(result_df.select("doc_id")) == [(1,)]


def test_pipeline_handles_empty_tables(spark, run):
    result_df, _ = run(documents(spark, [], DOCUMENT_SCHEMA), [])
    assert result_df.collect() == [] and "token_ids" in result_df.columns
