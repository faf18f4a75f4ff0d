"""Tests for attention model causality, normalization and training, and for exact unigram baseline counts."""

import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbflow.llm import attention, jobs, jobs_sql, scoring
from curbflow.llm.arrays import RaggedArray
from curbflow.llm.attention import ModelConfig, AttentionModel
from curbflow.llm.scoring import fit_language_model, score_texts
from tests.llm.corpus import documents, read_table_rows, with_clashing_columns

TINY_ARCHITECTURE = ModelConfig(
    width=4, hidden=6, window=5, stride=3, shortlist=9, classes=3
)


@pytest.fixture
def network() -> AttentionModel:
    rng = np.random.default_rng(1)
    model = AttentionModel(np.arange(12) ** 2, TINY_ARCHITECTURE)
    model.weights = {
        name: rng.normal(0, 0.5, value.shape).astype(np.float32)
        for name, value in model.weights.items()
    }
    return model


def to_ragged(*rows) -> RaggedArray:
    return RaggedArray.of_rows([np.array(row, np.int64) for row in rows], np.int64)


@pytest.mark.parametrize("length", range(8))
def test_next_token_probabilities_are_normalized_and_causal(network, length):
    prefix = [5, 11, 0, 7, 7, 3, 10][:length]
    scores = np.array(
        network.log_probabilities(
            to_ragged(*([*prefix, token] for token in range(12)))
        ).rows()
    )
    assert np.exp(scores[:, -1]).sum() == pytest.approx(1, abs=1e-4)
    assert np.allclose(scores[:, :-1], scores[0, :-1], atol=1e-4)


def test_context_extends_only_to_overlap_with_previous_window(network):
    text = [5, 11, 4, 7, 7, 3, 10]
    edited_texts = [text[:index] + [9] + text[index + 1 :] for index in range(6)]
    original_score, *edited_scores = (
        row[-1]
        for row in network.log_probabilities(to_ragged(text, *edited_texts)).rows()
    )
    assert [abs(score - original_score) > 1e-4 for score in edited_scores] == [
        False
    ] * 3 + [True] * 3


def test_batching_matches_per_text_scores_and_counts_each_token_once(
    network, monkeypatch
):
    texts = [
        np.random.default_rng(length).integers(12, size=length)
        for length in (1, 40, 3, 7, 22)
    ]
    unbatched_scores = np.concatenate(
        [network.log_probabilities(to_ragged(text)).values for text in texts]
    )
    monkeypatch.setattr(attention, "_WINDOWS_PER_BATCH", 4)
    assert np.allclose(
        network.log_probabilities(to_ragged(*texts)).values, unbatched_scores, atol=1e-4
    )
    assert network.trained([to_ragged(*texts)])[1] == len(unbatched_scores) == 73


def test_gradients_match_finite_differences(network, monkeypatch):
    logits = np.linspace(-20, 20, 999, dtype=np.float32)
    assert np.allclose(
        attention._exponentiate(logits * attention._BITS_PER_NAT),
        np.exp(logits),
        rtol=0.07,
        atol=0,
    )
    monkeypatch.setattr(
        attention,
        "_exponentiate",
        lambda scaled: np.exp(scaled / attention._BITS_PER_NAT),
    )
    network.weights = {
        name: value.astype(np.float64) for name, value in network.weights.items()
    }
    texts = to_ragged([5, 11, 0, 7, 7, 3, 10], [2, 9])
    (windows,) = network.batches([texts])
    for name, gradient in network.gradients(network.weights, windows).items():
        for index in np.ndindex(gradient.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                network.weights[name][index] += step
                losses.append(-network.log_probabilities(texts).values.sum())
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-4
            ), name


def test_gradients_are_independent_of_tile_size(network, monkeypatch):
    (windows,) = network.batches(
        [to_ragged(*np.random.default_rng(2).integers(12, size=(9, 14)))]
    )
    expected = network.gradients(network.weights, windows)
    monkeypatch.setattr(attention, "_WINDOWS_PER_TILE", 4)
    for name, gradient in network.gradients(network.weights, windows).items():
        assert np.allclose(gradient, expected[name], rtol=1e-3, atol=1e-3), name


def test_exponentiated_extreme_logits_are_finite_and_positive():
    logits = np.array([-1e30, -500, 0, 500, 1e30], np.float32)
    assert np.allclose(
        attention._exponentiate(logits),
        np.exp([-40, -40, 0, 40, 40]),
        rtol=0.07,
        atol=0,
    )


def test_attention_learns_dependencies_beyond_previous_token():
    pairs = np.random.default_rng(0).integers(8, size=(20_000, 2))
    texts = to_ragged(*np.tile(pairs, 12))
    model = AttentionModel(
        np.bincount(texts.values, minlength=9), ModelConfig(classes=2)
    )
    model.weights, _ = model.trained([texts] * 3)
    assert model.log_probabilities(to_ragged([3, 6] * 12)).values[2:].mean() > math.log(
        0.8
    )


def test_distinguishes_rare_subwords_as_context_and_target():
    counts = np.concatenate([np.full(3000, 4000), np.full(4, 2000), np.zeros(10, int)])
    model = AttentionModel(counts)
    model.weights, _ = model.trained([to_ragged(*[[3000, 3001], [3002, 3003]] * 2000)])
    pairs = to_ragged([3000, 3001], [3002, 3003], [3000, 3003], [3002, 3001])
    probabilities = np.exp(model.log_probabilities(pairs).values[1::2])
    assert probabilities[:2].min() > 0.8 and probabilities[2:].max() < 0.1


def test_job_matches_reference_sql_with_held_out_fold(spark, small_dir):
    doc_ids = [row["doc_id"] for row in read_table_rows(small_dir, "documents")]
    connection = duckdb.connect()
    connection.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [zlib.crc32(b"%d" % i) % 7 == 2 for i in doc_ids],
            }
        ),
    )
    connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    expected = sorted(connection.sql(jobs_sql.UNIGRAM_SCORES_SQL).fetchall())
    actual = sorted(jobs.document_likelihoods(spark, small_dir).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-12
    )


def test_averaged_replicas_outperform_unigram_and_rare_word_join_matches_broadcast(
    spark, small_dir, vocabulary, monkeypatch
):
    docs_df = jobs.read_table(spark, small_dir, "documents")
    train_df = docs_df.where(~jobs.held_out(7))
    held_out_df = docs_df.where(jobs.held_out(7))
    aggregations = F.sum("score"), F.sum("base_score"), F.sum("n_known")
    baseline_model = fit_language_model(train_df, vocabulary.merges)
    baseline_model.network.weights = {
        name: 0 * value for name, value in baseline_model.network.weights.items()
    }
    unigram_score, *broadcast_counts = (
        score_texts(held_out_df, baseline_model).agg(*aggregations).first()
    )

    monkeypatch.setattr(scoring, "TOKENS_PER_REPLICA", 50_000)
    monkeypatch.setattr(scoring, "COMMON_WORDS", 100)
    model = fit_language_model(train_df, vocabulary.merges)
    score, *joined_counts = score_texts(held_out_df, model).agg(*aggregations).first()
    assert 0 < model.counts.table.where(model.counts.is_common).count() <= 100
    assert joined_counts == pytest.approx(broadcast_counts, rel=1e-12)
    assert 0.92 * unigram_score < score < 0


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, " "),
        (None, "A b"),
        (None, "a\tB"),
        (3, "É " * 100_000),
        (4, "x" * 5000),
        (4, "x" * 5000),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = sorted(
        score_texts(docs_df, fit_language_model(docs_df, vocabulary.merges)).collect(),
        key=lambda row: row.doc_id or 0,
    )
    assert [(row.n_tokens, row.n_known) for row in actual] == [
        (count, count) for count in (3, 3, 1, 1, 100_001, 2, 2)
    ]
    assert actual[2].base_score == pytest.approx(math.log10(8 / (100_013 + 6)))
    assert all(
        actual[index].score == pytest.approx(actual[index + 1].score, rel=1e-5)
        for index in (0, 2, 5)
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in actual
    )


def test_empty_training_set_gives_uniform_subword_distribution(spark, vocabulary):
    model = fit_language_model(documents(spark, []), vocabulary.merges)
    row = score_texts(documents(spark, [(1, "the end")]), model).first()
    assert (row.n_known, row.base_score, row.perplexity) == (
        0,
        0,
        pytest.approx(len(vocabulary) + 1, rel=1e-4),
    )
    assert score_texts(documents(spark, []), model).collect() == []
