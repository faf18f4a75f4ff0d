"""Tests for exact longest-match counting in cross-parsing and language identification on held-out documents."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import jobs
from curbflow.llm.language import (
    LanguageProfile,
    fit_languages,
    identify_languages,
    filter_known_languages,
    suffix_automaton,
)
from tests.llm.corpus import (
    documents,
    read_table_rows,
    to_sorted_tuples,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
ENGLISH = "the quick brown fox jumps over the lazy dog and then it runs through the woods with the other foxes "
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft dann mit den anderen durch den wald "
EXAMPLES = [
    (1, ENGLISH, "en"),
    (None, GERMAN, "de"),
    (3, None, "fr"),
    (4, "123", "es"),
    (5, "sin etiqueta", None),
]


def count_longest_matches(text: bytes, reference: bytes) -> tuple[int, int]:
    phrases = unseen = 0
    while text:
        length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        phrases, unseen, text = (
            phrases + (length > 0),
            unseen + (length == 0),
            text[max(length, 1) :],
        )
    return phrases, unseen


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60)
)
def test_parse_finds_longest_matches(reference, text):
    profile = LanguageProfile(
        "any", len(reference), suffix_automaton(reference.encode())
    )
    phrases, unseen = profile.parse(
        np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    )
    assert (phrases[0], unseen[0]) == count_longest_matches(
        text.encode(), reference.encode()
    )
    assert len(profile.transitions) <= 3 * len(reference)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, small_dir):
    docs_df = jobs.read_table(spark, small_dir, "documents")
    profiles, repartitioned_profiles = (
        fit_languages(df, total_bytes=4000) for df in (docs_df, docs_df.repartition(5))
    )
    assert [(profile.name, profile.size) for profile in profiles] == [
        (name, 1000) for name in ("de", "en", "es", "fr")
    ]
    assert all(
        np.array_equal(a.transitions, b.transitions)
        for a, b in zip(profiles, repartitioned_profiles)
    )


def test_handles_edge_case_rows(spark):
    profiles = fit_languages(
        with_clashing_columns(
            documents(spark, EXAMPLES + [(6, "a", "tiny")], LABELLED_SCHEMA)
        )
    )
    assert [profile.name for profile in profiles] == ["de", "en", "tiny"]
    texts = [
        None,
        "",
        "12 ?!",
        "THE LAZY FOX!!!",
        "THE LAZY FOX!!!",
        ENGLISH * 100 + GERMAN * 20_000,
        "未知的文字",
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    rows = (
        identify_languages(docs_df, profiles)
        .select("lang_pred", "score", "bits_per_byte")
        .collect()
    )
    assert [tuple(row) for row in rows[:3]] == [("und", 0, None)] * 3
    assert [row.lang_pred for row in rows[3:6]] == ["en", "en", "de"] and rows[
        3
    ] == rows[4]
    assert rows[6].lang_pred != "und" and rows[6].score == 0

    filtered_df = filter_known_languages(docs_df, profiles)
    assert (
        filtered_df.columns == docs_df.columns
        and [row.text for row in filtered_df.collect()] == texts[3:6]
    )


def test_ties_are_broken_by_language_name(spark):
    tied_df = documents(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")], LABELLED_SCHEMA)
    assert (
        to_sorted_tuples(
            identify_languages(tied_df, fit_languages(tied_df)).select(
                "lang_pred", "score"
            )
        )
        == [("a", 0)] * 2
    )


def test_no_labels_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    docs_df = documents(spark, [(1, ENGLISH), (2, "42")])
    assert (
        fit_languages(empty_df) == []
        and identify_languages(empty_df, []).collect() == []
    )
    assert (
        to_sorted_tuples(identify_languages(docs_df, []).select("lang_pred", "score"))
        == [("und", 0)] * 2
    )
    assert to_sorted_tuples(filter_known_languages(docs_df, [])) == [(1, ENGLISH)]
