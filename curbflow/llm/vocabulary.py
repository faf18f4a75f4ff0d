"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from curbflow.llm.merges import MergeRules, byte_alphabet

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# The ByteLevel pre-tokenizer's built-in regex, which is not stored in the tokenizer file.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data needed for encoding and decoding. ``spellings`` maps each token ID to its decoded bytes.

    ``unicode_rules`` is the tokenizer JSON without its tokens and merges. These rules are delegated to the
    ``tokenizers`` library because token IDs depend on its Unicode version.
    """

    merges: MergeRules
    special_ids: dict[str, int]
    unicode_rules: str
    word_pattern: str
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load the tokenizer file at ``path``, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        model = config["model"]
        pattern = _word_pattern(config["pre_tokenizer"] or {})
        _check_supported(config, pattern)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_ids
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules_json = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )

        # Without a decoder, tokens are decoded verbatim and joined with spaces.
        separator = b"" if config["decoder"] else b" "
        byte_map = {ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())}
        id_to_bytes = [b""] * (max(token_to_id.values()) + 1)
        for token, idx in token_to_id.items():
            verbatim = separator or token in special_ids
            id_to_bytes[idx] = separator + (
                token.encode()
                if verbatim
                else token.translate(byte_map).encode("latin-1")
            )

        merges = MergeRules(
            token_to_id, merge_pairs, model.get("end_of_word_suffix") or ""
        )
        return cls(
            merges,
            special_ids,
            rules_json,
            pattern,
            pa.array(id_to_bytes, pa.large_binary()),
            separator,
        )

    def __len__(self) -> int:
        return len(self.spellings)

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self.unicode_rules)

    def normalize(self, text: str) -> str:
        normalizer = self._rules.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def find_words(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, falling back to ``tokenizers`` if it contains non-printable characters.

        Unicode versions disagree on which recently added characters are letters; Python reports those as non-printable.
        """
        if text.replace("\n", " ").isprintable():
            return regex.findall(self.word_pattern, text, concurrent=False)
        return [
            text[start:end]
            for _, (start, end) in self._rules.pre_tokenizer.pre_tokenize_str(text)
        ]


def _word_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "The tokenizer must find words by a pattern and then read them as bytes."
    )


def _check_supported(config: dict, word_pattern: str) -> None:
    model = config["model"]
    tokens = config["added_tokens"]
    flags = {
        name: model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    }
    flags |= {
        name: any(token[name] for token in tokens)
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    }
    flags["a model other than BPE"] = model["type"] != "BPE"
    flags["a decoder other than ByteLevel"] = (
        config["decoder"] and config["decoder"]["type"] != "ByteLevel"
    )
    flags["a normalizer while white space is kept"] = config[
        "normalizer"
    ] and regex.search(word_pattern, " ")
    if unsupported := [name for name, enabled in flags.items() if enabled]:
        raise ValueError(
            f"The tokenizer uses what cannot be streamed here: {', '.join(unsupported)}."
        )
