"""Detection of passwords, tokens and keys in text.

Three regex patterns match known secret formats. In addition, every long run of a character class is a candidate and
is scanned with a sliding window. The run is reported if the Shannon entropy of any window reaches the threshold for
its class, unless it is allow-listed. The allow-list never suppresses matches of the secret patterns.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbflow.llm.tasks import annotate


class Span(NamedTuple):
    """A finding, with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex rule: a match of ``pattern`` is a secret if its capture ``group`` has ``least`` or more characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    least: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule for runs of ``characters``.

    A run is a secret if any ``window`` consecutive characters have at least ``threshold`` bits per character.
    """

    kind: str
    characters: str
    window: int
    threshold: float


# Matches values assigned to credential-like names, AWS access key ids, and long lowercase hex strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        group=2,
        least=6,
    ),
    SecretPattern("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretPattern("hex", re.compile(r"[0-9a-f]{24,}")),
)

# Ordered from narrowest to widest. Each threshold detects 99% of random strings of the window length.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 2.85),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.55),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.6),
)

# High-entropy false positives: numbers, UUIDs, placeholders, the alphabet, and words joined into identifiers or paths.
ALLOWED_VALUES = (
    r"[0-9+/_-]+",
    r"(?i:(?:.*[/_-])?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?:[/_-].*)?)",
    r"(?i:.*(?:example|placeholder|changeme|redacted|xxxxxx|abcdefgh|01234567).*)",
    r"[+/_-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[A-Za-z](?![A-Za-z]))(?:[0-9]*+(?:[+/_-]++[0-9+/_-]*+|$))?+)++",
)

# Prefixes that mark the following string as a checksum, a revision or embedded media.
ALLOWED_CONTEXTS = (
    r"(?i:\b(?:sha-?(?:1|256|384|512)|md5|checksum|digest|etag|integrity|commit|revision)\W{1,4})",
    r";base64,",
)

_CONTEXT_CHARS = 32
_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the entropy, in bits per character, of each sliding window of an ASCII string. Each step is O(1)."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    symbols = candidate.encode("ascii")
    counts = [0] * 128
    total = 0.0
    for position, incoming in enumerate(symbols):
        if position >= window:
            outgoing = symbols[position - window]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position + 1 >= window:
            yield (terms[window] - total) / window


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets using regex and entropy rules.

    An allowed value must match the entire run; an allowed context must match the text immediately before it.
    """

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_values: tuple[str, ...] = ALLOWED_VALUES
    allowed_contexts: tuple[str, ...] = ALLOWED_CONTEXTS

    def scan(self, text: str) -> list[Span]:
        """Return all findings sorted by start offset. Ties follow the order of ``forms``, then ``classes``."""
        spans = [
            Span(rule.kind, *match.span())
            for rule in self.forms
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.least
        ]
        spans += self._random_runs(text, 0, len(text), self.classes)
        return sorted(spans, key=lambda span: span.start)

    def _random_runs(
        self, text: str, start: int, end: int, classes: tuple[CharacterClass, ...]
    ) -> Iterator[Span]:
        """Yield high-entropy runs, testing each against the narrowest character class that matches it.

        A run of the widest class that is below its threshold is rescanned for runs of the narrower classes.
        """
        if not classes:
            return
        *narrower, widest = classes
        min_window = min(char_class.window for char_class in classes)
        for run in re.compile(f"[{widest.characters}]{{{min_window},}}").finditer(
            text, start, end
        ):
            if self._is_allowed(run):
                continue
            run_class = next(
                (
                    c
                    for c in narrower
                    if len(run[0]) >= c.window
                    and re.fullmatch(f"[{c.characters}]+", run[0])
                ),
                widest,
            )
            if any(
                entropy >= run_class.threshold
                for entropy in window_entropies(run[0], run_class.window)
            ):
                yield Span(run_class.kind, *run.span())
            elif run_class is widest:
                for narrow_class in narrower:
                    yield from self._random_runs(text, *run.span(), (narrow_class,))

    def _is_allowed(self, run: re.Match) -> bool:
        prefix = run.string[max(run.start() - _CONTEXT_CHARS, 0) : run.start()]
        return any(
            re.fullmatch(pattern, run[0]) for pattern in self.allowed_values
        ) or any(
            re.search(rf"(?:{context})\Z", prefix) for context in self.allowed_contexts
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in the full ``text``.

    Findings of different kinds may overlap. Null or empty text has no findings. Duplicate rows get the same result,
    an existing ``secrets`` column is replaced, and empty input produces empty output.
    """
    return annotate(
        docs,
        lambda texts: [list(map(scanner.scan, texts.to_pylist()))],
        f"secrets {_SPANS_SCHEMA}",
        "text",
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Scan like ``find_secrets``, but add a ``redacted`` column: the text with each finding replaced by ``mask``.

    Overlapping findings are merged and replaced by a single mask.
    """

    def redact(text: str) -> str:
        parts, last_end = [], 0
        for span in scanner.scan(text):
            if span.start >= last_end:
                parts += [text[last_end : span.start], mask]
            last_end = max(last_end, span.end)
        return "".join(parts) + text[last_end:]

    return annotate(
        docs,
        lambda texts: [list(map(redact, texts.to_pylist()))],
        "redacted STRING",
        "text",
    )
