"""Tests for quality score accuracy on held-out labels and shrinkage of site priors by label count."""

import random

import numpy as np
import pytest

from curbflow.llm import jobs
from curbflow.llm.quality import estimate_prior_strength, score_quality
from curbflow.llm.urls import extract_host, extract_section
from tests.llm.corpus import (
    documents,
    prose,
    read_table_rows,
    to_sorted_tuples,
    with_clashing_columns,
)

PAGE_SCHEMA = "doc_id BIGINT, text STRING, url STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def score_quality_by_url(docs_df, labels_df, **options):
    return score_quality(
        docs_df, labels_df, extract_host("url"), extract_section("url"), **options
    )


def test_predicts_held_out_labels(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    jobs.read_table(spark, sample_dir, "labels").where("doc_id % 3 > 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores = {
        row.doc_id: row for row in jobs.document_quality(spark, str(tmp_path)).collect()
    }
    held_out = [
        (row, scores[row["doc_id"]])
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] % 3 == 0
    ]
    assert len(scores) == len(read_table_rows(sample_dir, "documents"))
    for target in ("quality", "toxic"):
        assert (
            np.mean(
                [
                    (prediction[f"{target}_score"] > 0.5) == label[target]
                    for label, prediction in held_out
                ]
            )
            > 0.94
        )
    assert (
        np.mean(
            [
                prediction.kept
                for label, prediction in held_out
                if label["quality"] and not label["toxic"]
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("strength", [3, 30])
def test_estimate_recovers_prior_strength(strength):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 5000)
    label_sums = rng.binomial(sizes, rng.beta(0.7 * strength, 0.3 * strength, 5000))
    mean = label_sums.sum() / sizes.sum()
    total = sizes.sum()
    between_sum_squares = (label_sums**2 / sizes).sum() - total * mean**2
    assert estimate_prior_strength(
        between_sum_squares, 4999, total - (sizes**2).sum() / total, mean
    ) == pytest.approx(strength, rel=0.15)


def test_site_priors_rank_identical_texts_with_shrinkage_for_sparse_sites(spark):
    sites = {
        "good.test/a": (150, 0.95),
        "good.test/spam": (60, 0.1),
        "good.test/b": (150, 0.95),
        "bad.test/a": (150, 0.05),
    }
    sites |= {
        "bad.test/b": (150, 0.05),
        "sparse.test/a": (1, 0),
        "new.test/a": (0, 0),
        "good.test/new": (0, 0),
    }
    rng, rows, labels = random.Random(0), [], []
    for site_index, (site, (count, positive_rate)) in enumerate(sites.items()):
        rows.append((-1 - site_index, "the same words", f"https://{site}/probe"))
        for _ in range(count):
            labels.append((len(rows), int(rng.random() < positive_rate)))
            rows.append((len(rows), "the same words", f"https://{site}/page"))
    result_df = score_quality_by_url(
        documents(spark, rows, PAGE_SCHEMA),
        documents(spark, labels, LABEL_SCHEMA),
        max_examples=100,
    ).where("doc_id < 0")
    scores = dict(
        zip(
            sites,
            (row.quality_score for row in sorted(result_df.collect(), reverse=True)),
        )
    )
    assert scores["good.test/a"] > 0.85 and scores["good.test/spam"] < 0.25
    assert (
        scores["bad.test/a"]
        < scores["sparse.test/a"]
        < scores["new.test/a"]
        < scores["good.test/new"]
        < scores["good.test/a"]
    )
    assert scores["new.test/a"] == pytest.approx(
        np.mean([label for _, label in labels]), abs=0.03
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (
            seed,
            prose(seed, 40) if seed % 2 else f"BUY!!! $$$ {seed} " * 9,
            "http://a.test/x/1",
        )
        for seed in range(40)
    ]
    labels = [(seed, seed % 2) for seed in range(40)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 1),
        (999, 0),
    ]
    edge_cases = [
        (50, None, None),
        (51, "", ""),
        (None, prose(50, 100_000), "?"),
        *[(52, "WIN!!! $$$ " * 9, "b.test")] * 2,
    ]
    input_dfs = (
        with_clashing_columns(documents(spark, *table))
        for table in ((rows + edge_cases, PAGE_SCHEMA), (labels, LABEL_SCHEMA))
    )
    actual = to_sorted_tuples(score_quality_by_url(*input_dfs))
    scores = {doc_id: values for doc_id, *values in actual}
    assert (
        len(actual) == 45
        and len(set(actual)) == 44
        and all(0 < value < 1 for row in actual for value in row[1:])
    )
    assert scores[50] == scores[51] and scores[52][0] < 0.5 < scores[None][0]


@pytest.mark.parametrize("rows", [[], [(1, "text", "a.test")]])
def test_returns_neutral_scores_without_labels(spark, rows):
    assert to_sorted_tuples(
        score_quality_by_url(
            documents(spark, rows, PAGE_SCHEMA), documents(spark, [], LABEL_SCHEMA)
        )
    ) == [(1, 0.5, 0.5, 0.5)] * len(rows)


def test_extracts_host_and_section_from_url(spark):
    expected = [
        (
            "HTTPS://user@WWW.Site.test:8080/news/2025/x?a=/b/#c",
            "www.site.test",
            "news",
        ),
        ("site.test/page", "site.test", None),
        ("http://[::1]/a/", "[::1]", "a"),
        ("/only/path", None, "only"),
        (None, None, None),
    ]
    urls_df = documents(spark, [row[:1] for row in expected], "url STRING")
    assert to_sorted_tuples(
        urls_df.select("url", extract_host("url"), extract_section("url"))
    ) == to_sorted_tuples(expected)
