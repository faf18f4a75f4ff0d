"""Test that the streaming BPE encoder and decoder match the tokenizers library for any chunk boundaries."""

import hashlib
import json
import os
import random
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbflow.llm import jobs
from curbflow.llm.arrays import RaggedArray
from curbflow.llm.bpe import Decoder, Encoder, decode, encode
from curbflow.llm.merges import MergeRules, byte_alphabet
from curbflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    read_table_rows,
    to_sorted_tuples,
    with_clashing_columns,
)

WORD_LEVEL, BYTE_LEVEL = FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")

# Contractions, special tokens, combining marks that compose or reorder, special casing, unusual whitespace,
# and recently added Unicode letters.
EDGE_CASE_FRAGMENTS = [
    *"a the ing aaaa ' 's 're 'll ! ?!' 1 ½ <| |> <|endoftext|> <|startoftext|> <|ENDOFTEXT|> ΟΔΟΣ İ ẞ 語 😀".split(),
    *[
        "e\u0301",
        "\u0323",
        "\u0338",
        "\u1100",
        "\u1161",
        "\u11a8",
        "\u088f",
        "\U00010d50",
    ],
    *[" ", "  ", "\n", "\r\n", "\xa0", "\x1c", "\x85", "\x00", "\u200b", "\u3000"],
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=40
).map("".join)


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Vocabulary.load(path), Tokenizer.from_file(path)


def encode_in_chunks(encoder: Encoder, text: str, chunk_size: int) -> list[int]:
    encoded_chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return np.concatenate([*encoded_chunks, encoder.feed("", last=True)]).tolist()


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=300)
@given(text=texts, size=st.sampled_from([1, 3, 17, 1000]))
def test_token_ids_match_reference_for_any_chunk_size(name, text, size):
    vocabulary, reference = both(name)
    assert (
        encode_in_chunks(Encoder(vocabulary), text, size)
        == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize(
    "alphabet",
    [
        ["a"],
        ["the", "ing", "s", "er", "é", "語"],
        list("-=.*'"),
        list(" \n"),
        ["😂", "❤"],
    ],
)
def test_encodes_long_word_in_constant_memory(name, alphabet):
    vocabulary, reference = both(name)
    text = "".join(random.Random(0).choices(alphabet, k=8000))
    encoder = Encoder(vocabulary)
    ids = []
    for start in range(0, len(text), 101):
        ids += encoder.feed(text[start : start + 101]).tolist()
        assert (
            encoder.held
            <= vocabulary.merges.lookahead + vocabulary.merges.lengths.max() + 32
        )
    assert ids + encoder.feed("", last=True).tolist() == reference.encode(text).ids


@pytest.mark.parametrize("seed", range(15))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    pairs = []
    while len(pairs) < 4:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            pairs.append((left, right))
    merges = MergeRules(
        {token: index for index, token in enumerate(byte_alphabet() + tokens[2:])},
        pairs,
    )
    words = ["".join(letters) for letters in product("ab", repeat=9)]
    for word, full_ids in zip(
        words, merges.merge_words(RaggedArray.of_bytes(pa.array(words))).rows()
    ):
        assert merges.merge_word(word.encode()).tolist() == full_ids.tolist()
        for prefix_len in range(merges.lookahead + 1, len(word)):
            prefix_ids = merges.merge_word(word[:prefix_len].encode(), complete=False)
            stable_ids = prefix_ids[
                np.cumsum(merges.lengths[prefix_ids]) <= prefix_len - merges.lookahead
            ].tolist()
            assert full_ids[: len(stable_ids)].tolist() == stable_ids


def test_lookahead_equals_merge_chain_length():
    pairs = [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    token_to_id = {
        token: index
        for index, token in enumerate(byte_alphabet() + list(map("".join, pairs)))
    }
    assert MergeRules(token_to_id, pairs).lookahead == 5
    assert MergeRules(token_to_id, pairs[::-1]).lookahead == 1


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=200)
@given(
    ids=st.lists(
        st.integers(90, 260)
        | st.integers(0, 51_000)
        | st.sampled_from([49_407, 50_256]),
        max_size=20,
    )
)
def test_incremental_decoding_matches_reference(name, ids):
    vocabulary, reference = both(name)
    decoder = Decoder(vocabulary)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], last=True
    )
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_rejects_non_streamable_tokenizer(tmp_path):
    config = json.loads(both(BYTE_LEVEL)[1].to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.load(str(tmp_path / "random.json"))


def test_job_matches_reference_tokenizer(spark, small_dir):
    reference, expected = both(WORD_LEVEL)[1], []
    for row in read_table_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert to_sorted_tuples(
        jobs.document_token_digests(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_round_trips_edge_case_rows(spark):
    vocabulary, reference = both(BYTE_LEVEL)
    originals = [
        None,
        "",
        " ",
        "aaaaa",
        "aaaaa",
        "".join(EDGE_CASE_FRAGMENTS),
        "語" * 30_000,
        "Some words, again. " * 30_000,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in originals])
    )
    rows = decode(encode(docs_df, vocabulary), vocabulary).collect()
    assert [row.decoded for row in rows] == [text or "" for text in originals]
    assert all(
        row.token_ids == reference.encode(row.decoded).ids
        and row.n_tokens == len(row.token_ids)
        for row in rows
    )

    invalid_df = documents(
        spark, [(None,), ([None, 64, -1, 10**6],)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in decode(invalid_df, vocabulary).collect()] == [
        "",
        "a",
    ]
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
