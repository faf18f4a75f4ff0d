"""Tests that line deduplication matches a brute-force pairwise comparison."""

import pyarrow as pa
import pytest

from curbflow.llm import jobs, linking
from curbflow.llm.lines import LineDedupRule, dedup_lines, drop_repeated_lines
from curbflow.operators import joins
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    get_ngrams,
    cluster_similar_sets,
    read_table_rows,
    to_sorted_tuples,
    with_clashing_columns,
)

LINE = prose(1, 25)


def deduplicate_lines_brute_force(rows):
    def get_shingles(line):
        return get_ngrams(" ".join(line.lower().split()), 8)

    find_cluster = cluster_similar_sets(
        get_shingles(line) for _, text in rows for line in (text or "").split("\n")
    )
    seen_clusters, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            if (
                not line.strip()
                or find_cluster(get_shingles(line)) not in seen_clusters
            ):
                retained_lines.append(line)
            seen_clusters.add(find_cluster(get_shingles(line)))
        counts = sum(bool(line.strip()) for line in lines), len(lines) - len(
            retained_lines
        )
        results[doc_id, text] = doc_id, text and "\n".join(retained_lines), *counts
    return [results[row] for row in rows]


def test_signature_match_rate_approximates_jaccard_similarity():
    rule = LineDedupRule()
    lines = [prose(seed, 40) for seed in range(200)]
    edited_lines = [
        replace_random_words(line, seed, 2) for seed, line in enumerate(lines)
    ]
    similarities = [
        len(get_ngrams(a, 8) & get_ngrams(b, 8))
        / len(get_ngrams(a, 8) | get_ngrams(b, 8))
        for a, b in zip(lines, edited_lines)
    ]
    signatures = rule.signatures(pa.array(lines))
    edited_signatures = rule.signatures(pa.array(edited_lines))
    assert (signatures == edited_signatures).mean() == pytest.approx(
        sum(similarities) / 200, abs=0.01
    )
    same_bucket = rule.banding.buckets(signatures) == rule.banding.buckets(
        edited_signatures
    )
    assert same_bucket.mean() == pytest.approx(
        sum(similarity**5 for similarity in similarities) / 200, abs=0.03
    )


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_dir, "documents")
        if len(row["text"]) < 1500
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = deduplicate_lines_brute_force(rows)
    assert to_sorted_tuples(
        jobs.document_unique_lines(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)
    assert sum(n_removed for *_, n_removed in expected) > 20


def test_handles_edge_case_rows(spark):
    long_line = prose(2, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\t\n"),
        (4, f"{LINE}\n\nshort\n{LINE}\n\nSHORT \n"),
        (4, f"{LINE}\n\nshort\n{LINE}\n\nSHORT \n"),
        (
            5,
            f"  {LINE.upper().replace(' ', '  ')}\r\nshorter\n{replace_random_words(LINE, 1, 1)}\n{replace_random_words(LINE, 2, 8)}",
        ),
        (None, "short\nwithout an id\nété 😀"),
        (6, f"{long_line}\nÉTÉ 😀"),
        (7, f"{long_line[:70_000]} {prose(3, 10_000)}\nx {long_line}"),
        (8, "again\n" * 20_000),
    ]
    result_df = dedup_lines(with_clashing_columns(documents(spark, rows)))
    expected = [(*row, "extra") for row in deduplicate_lines_brute_force(rows)]
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "number")
    ) == to_sorted_tuples(expected)


def test_removes_near_duplicate_lines_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    rows = [
        (
            seed,
            f"{replace_random_words(LINE, seed, seed % 4)}\n{prose(100 + seed % 150, 8)}",
        )
        for seed in range(200)
    ]
    expected = [
        (doc_id, text)
        for doc_id, text, n_lines, n_removed in deduplicate_lines_brute_force(rows)
        if n_removed < n_lines
    ]
    assert to_sorted_tuples(
        drop_repeated_lines(documents(spark, rows))
    ) == to_sorted_tuples(expected)
    assert 150 < len(expected) < 200


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
