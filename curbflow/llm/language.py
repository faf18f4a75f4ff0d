"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton that accepts exactly the substrings of its training text. A document is split
greedily into the longest phrases that the automaton accepts. Each phrase costs the bits needed for an offset into the
training text, which corrects for differences in training size. The language with the lowest cost is predicted.

Texts are lowercased and parsed as UTF-8 bytes, with each run of non-letter characters collapsed to a single space.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray
from curbflow.llm.frames import draw, sanitize_text
from curbflow.llm.tasks import annotate, map_groups, map_texts, share
from curbflow.workspace import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Parsing is vectorized over thousands of chunks of this size. Phrases never cross a chunk boundary.
CHUNK_BYTES = 512

_EXCERPT_CHARS = 512
_EXCERPTS_PER_LANGUAGE = 2048
# Cost of a byte with no language model, and of a byte missing from a language's training text.
_RAW_BITS_PER_BYTE = 8
_UNSEEN_BYTE_BITS = 24
# Sentinel bytes that never occur in valid UTF-8.
_SEPARATOR, _PADDING = 0xFE, 0xFF


def _extract_letters(texts: pa.Array) -> RaggedArray:
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    return RaggedArray.of_bytes(
        pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
    )


def suffix_automaton(text: bytes) -> np.ndarray:
    """Build a suffix automaton and return its transitions as (state, byte, next state) rows. The start state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ],
        np.int32,
    )


@dataclass
class LanguageProfile:
    """A language's suffix automaton, built from ``size`` bytes of training text."""

    name: str
    size: int
    transitions: np.ndarray

    @cached_property
    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The byte-to-column mapping, the flattened transition table, and the idle state between phrases.

        States are encoded as row offsets. A missing transition starts a new phrase, and its entry is the negated
        state reached after that phrase's first byte. Column 0 is for unseen bytes and column 1 for padding.
        """
        states, symbols, targets = self.transitions.T
        alphabet = np.flatnonzero(np.bincount(symbols))
        byte_to_column = np.zeros(256, np.uint8)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 1, 2 + np.arange(
            len(alphabet)
        )
        width = len(alphabet) + 2
        idle_state = int(targets.max()) + 1
        start_transitions = np.full(width, idle_state, np.int32)
        start_transitions[byte_to_column[symbols[states == 0]]] = targets[states == 0]
        table = np.tile(-width * start_transitions, (idle_state + 1, 1))
        table[:, 1] = width * idle_state
        table[states, byte_to_column[symbols]] = width * targets
        return byte_to_column, table.ravel(), width * idle_state

    def parse(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the longest-match phrases and the unseen bytes in each column of ``chunks``."""
        byte_to_column, table, idle_state = self._parser
        states = np.full(chunks.shape[1], idle_state, np.int32)
        phrase_counts = np.zeros_like(states)
        unseen_counts = np.zeros_like(states)
        for row in chunks:
            symbols = byte_to_column.take(row)
            states = table.take(np.abs(states) + symbols)
            phrase_counts += states < 0
            unseen_counts += symbols == 0
        return phrase_counts - unseen_counts, unseen_counts

    def bits(self, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's cost in bits. A phrase costs at least one raw byte, so tiny profiles don't always win."""
        phrase_counts, unseen_counts = self.parse(chunks)
        return (
            phrase_counts * math.log2(self.size + 2**_RAW_BITS_PER_BYTE)
            + unseen_counts * _UNSEEN_BYTE_BITS
        )


def fit_languages(
    labelled_docs: DataFrame,
    bytes_per_language: int = 1 << 16,
    total_bytes: int = 1 << 20,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with a ``text`` containing a letter. Rows with a null in either are ignored.

    Each language trains on a sample of excerpts from distinct texts, capped at ``bytes_per_language`` and at an equal
    share of ``total_bytes``. An automaton has at most three transitions per byte, which bounds the model size at 36
    times ``total_bytes``. Sampling uses hashes of ``doc_id`` and text, so it does not depend on partitioning.
    """
    valid_docs = labelled_docs.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"), "text", draw("doc_id", "text").alias("draw")
    )
    cutoff = F.greatest(F.min("draw"), 2 * _EXCERPTS_PER_LANGUAGE / F.count("*"))
    cutoffs = valid_docs.groupBy("lang").agg(cutoff).limit(MAX_LANGUAGES + 1).collect()
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    sampled = valid_docs.join(
        F.broadcast(
            create_local_dataframe(
                labelled_docs.sparkSession, cutoffs, "lang STRING, cutoff DOUBLE"
            )
        ),
        "lang",
    )
    sampled = sampled.where("draw <= cutoff").withColumn(
        "text", F.regexp_replace(sanitize_text("text"), r"[^\p{L}\p{M}]{2,}", " ")
    )
    start = 1 + draw("text") * F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_CHARS)
    excerpts = sampled.groupBy("lang", excerpt.alias("text")).agg(
        F.min("draw").alias("draw")
    )
    ranked = excerpts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    build_profile = partial(
        _build_language_profile,
        min(bytes_per_language, total_bytes // max(len(cutoffs), 1)),
    )
    training_excerpts = ranked.where(F.col("rank") <= _EXCERPTS_PER_LANGUAGE)
    profile_rows = map_groups(
        training_excerpts,
        "lang",
        build_profile,
        "lang STRING, size BIGINT, transitions BINARY",
    ).collect()
    return [
        LanguageProfile(name, size, np.frombuffer(transitions, np.int32).reshape(-1, 3))
        for name, size, transitions in sorted(profile_rows)
    ]


def _build_language_profile(size: int, excerpts: pa.Table) -> pa.Table:
    rows = _extract_letters(excerpts.sort_by("rank")["text"].combine_chunks()).rows()
    text = bytes([_SEPARATOR]).join(row.tobytes() for row in rows)[:size]
    transitions = suffix_automaton(text).tobytes()
    return pa.table(
        {
            "lang": excerpts["lang"][:1],
            "size": [len(text)],
            "transitions": [transitions],
        }
    )


def _predict_languages(
    profiles: list[LanguageProfile], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    letters = _extract_letters(texts)
    padding = -letters.sizes % CHUNK_BYTES
    padded = np.insert(
        letters.values, np.repeat(letters.offsets[1:], padding), _PADDING
    )
    chunks, (text_indices, _) = np.ascontiguousarray(
        padded.reshape(-1, CHUNK_BYTES).T
    ), letters.pieces(CHUNK_BYTES)
    bits_per_byte = [
        np.bincount(text_indices, profile.bits(chunks), len(texts)) / letters.sizes
        for profile in profiles
    ]
    bits_per_byte = np.vstack([*bits_per_byte, np.full((2, len(texts)), np.inf)])

    best, second_best = np.sort(bits_per_byte, axis=0)[:2]
    has_prediction = _has_letter(texts) & np.isfinite(best)
    names = np.array([*(profile.name for profile in profiles), UNDETERMINED], object)
    margin = np.maximum(1 - best / np.minimum(second_best, _RAW_BITS_PER_BYTE), 0)
    return (
        names[np.where(has_prediction, bits_per_byte.argmin(axis=0), -1)],
        margin * has_prediction,
        pa.array(best, mask=~has_prediction),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def identify_languages(docs: DataFrame, profiles: list[LanguageProfile]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, based only on its full ``text``.

    ``bits_per_byte`` is the cross-parsing entropy under the predicted language. ``score`` is the fraction of bits saved
    relative to the second-best language or to raw bytes, whichever costs less. Ties score 0 and resolve to the first
    name. If the text is null or has no letters, or ``profiles`` is empty, the result is ``und`` with score 0 and null
    entropy. Duplicate rows get the same result, existing output columns are replaced, and empty input yields empty
    output.
    """
    model = share(docs.sparkSession, profiles)
    schema = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    return annotate(
        docs, lambda texts: _predict_languages(model.value, texts), schema, "text"
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    max_bits_per_byte: float = _RAW_BITS_PER_BYTE,
) -> DataFrame:
    """Return, unchanged, the rows whose text costs at most ``max_bits_per_byte`` in some language.

    The default threshold is the cost of raw bytes. Null texts and texts with no letters are always dropped. If
    ``profiles`` is empty, all other rows are kept.
    """
    model = share(docs.sparkSession, profiles)

    def is_known_language(texts: pa.Array) -> list[np.ndarray]:
        *_, bits_per_byte = _predict_languages(model.value, texts)
        return [
            _has_letter(texts)
            & (bits_per_byte.fill_null(0).to_numpy() <= max_bits_per_byte)
        ]

    return docs.where(
        map_texts(is_known_language, "accepted BOOLEAN", "text")["accepted"]
    )
