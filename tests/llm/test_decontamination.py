"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import re

import pyarrow as pa
import pytest

from curbflow.llm import decontamination, jobs
from curbflow.llm.decontamination import (
    BenchmarkIndex,
    ContaminationRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    get_ngrams,
    read_table_rows,
    to_sorted_tuples,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def find_contamination_brute_force(docs, items, threshold_pct=80, run_words=13):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in set(items) if tokenize(text)
    ]
    item_ngrams = [
        (
            item_id,
            min(len(tokens), 5),
            get_ngrams(tokens, 5),
            get_ngrams(tokens, run_words),
        )
        for item_id, tokens in tokenized_items
    ]
    for doc_id, text in set(docs):
        doc_ngrams = {
            n: get_ngrams(tokenize(text), n)
            for n in {run_words, *(n for _, n, *_ in item_ngrams)}
        }
        for item_id, n, shingles, passages in item_ngrams:
            if (
                100 * (overlap := len(shingles & doc_ngrams[n]))
                >= threshold_pct * len(shingles)
                or passages & doc_ngrams[run_words]
            ):
                yield doc_id, item_id, overlap / len(shingles)


def test_job_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = list(
        find_contamination_brute_force(
            docs,
            [tuple(row.values()) for row in read_table_rows(sample_dir, "benchmark")],
        )
    )
    actual = jobs.document_contamination(spark, sample_dir).collect()
    assert len(actual) == len(docs) and expected
    assert {row.doc_id for row in actual if row.contaminated} == {
        doc_id for doc_id, *_ in expected
    }
    assert all(
        (row.doc_id, row.item_id, row.containment) in expected
        for row in actual
        if row.contaminated
    )


@pytest.mark.parametrize("run_words", [13, 2001], ids=["share or run", "share alone"])
@pytest.mark.parametrize(("block_bytes", "percent"), [(10**7, 80), (8000, 50)])
def test_matches_brute_force_for_verbatim_edited_and_split_items(
    spark, monkeypatch, block_bytes, percent, run_words
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (size, prose(size, size)) for size in (1, 3, 5, 6, 8, 14, 21, 37, 70, 300, 2000)
    ] + [(0, "la " * 200)]
    filler, texts = prose(0, 3000), []
    for size, text in items:
        tokens = text.split()
        halves = " ".join(tokens[: size // 2 + 4]), " ".join(tokens[size // 2 :])
        texts += [
            f"{filler} {text} {filler}",
            f"{halves[1]} {filler} {halves[0]}",
            replace_random_words(text, size, size // 20),
            halves[0],
        ]
    texts += [" ".join(words(14, count)) for count in (11, 12)]
    docs = list(enumerate(texts))
    rule = ContaminationRule(percent=percent, run_words=run_words)
    leaks_df = find_leaks(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA), rule
    )
    assert to_sorted_tuples(leaks_df) == to_sorted_tuples(
        find_contamination_brute_force(docs, items, percent, run_words)
    )


@pytest.mark.parametrize("size", [20, 48, 2000])
def test_flags_13_gram_but_not_12_gram_overlap_at_any_offset(size):
    item_words = words(size, size)
    starts = range(size - 12)
    index = BenchmarkIndex(
        pa.table({"item_id": [1, 2], "text": ["a short item", " ".join(item_words)]}),
        ContaminationRule(),
    )
    texts = [
        " ".join(item_words[start : start + length])
        for length in (13, 12)
        for start in starts
    ]
    assert sorted(index.search(pa.array(texts))) == [
        (start, 1, 9 / (size - 4)) for start in starts
    ]


def test_handles_edge_case_rows(spark):
    question = "Wie groß ist die Summe der Winkel in einem Dreieck?"
    items = [
        (7, question),
        (7, question),
        (3, question),
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(1, 150_000)} «{question.upper()}»"),
        (3, "same id, clean text"),
    ]
    rows += [(None, "A nameless\nitem.")] * 2
    docs_df = with_clashing_columns(documents(spark, rows))
    items = with_clashing_columns(documents(spark, items, ITEM_SCHEMA))
    flagged_df = flag_contaminated(docs_df, items).select(
        "doc_id", "contaminated", "n_items", "item_id", "containment"
    )
    expected = [(doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3)] + [
        (3, True, 2, 3, 1.0)
    ]
    assert to_sorted_tuples(flagged_df) == to_sorted_tuples(
        expected + [(None, True, 1, None, 1.0)] * 2
    )

    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df.select("doc_id", "text")
    ) == [*rows[:2], rows[3]]


def test_finds_no_leaks_for_empty_input(spark):
    assert (
        find_leaks(
            documents(spark, []), documents(spark, [(1, "item")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert to_sorted_tuples(
        drop_contaminated(
            documents(spark, [(1, "text")]), documents(spark, [], ITEM_SCHEMA)
        )
    ) == [(1, "text")]
    assert (
        find_leaks(
            documents(spark, [(1, None)]), documents(spark, [(1, "item")], ITEM_SCHEMA)
        ).collect()
        == []
    )
