"""Detection and redaction of credentials in text.

Regular expressions match well-known secret formats. Other secrets are detected by token efficiency: a
vocabulary trained on natural text encodes words in few tokens, but needs a token for every one or two
characters of a random string. No shuffle is required.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.llm.tasks import Columns, sanitize_text, with_arrow_columns
from fundtide.llm.tokenizing import vocabulary_path


class SecretPattern(NamedTuple):
    """A known secret format. The last capture group is the secret, if it has at least ``min_length`` characters."""

    pattern: str
    min_length: int


class SecretSpan(NamedTuple):
    """The location of a secret as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]+)", 18),
    "hex": SecretPattern(r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"

_SPANS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"
# Splits text before BPE merges are applied, as the rank files expect.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Random-looking but not secret: hex digests of common lengths, integrity hashes, UUIDs, ULIDs and content ids.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?:0x)?(?:[0-9A-Fa-f]{128}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32})
        | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]{22,}
        | [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}
        | 0[0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"""(?:md5|sha-?\d+|checksum|digest|etag)["']? *[:=] *["']?\Z""", re.IGNORECASE
)
_LABEL_LOOKBACK_CHARS = 20
# Matches the words and numbers in a snake, kebab or camel case identifier. In random text they average two characters.
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_NAME_PART_LENGTH = 3.5
_ALPHANUMERIC_RUN = re.compile(r"[A-Za-z0-9]+")
# A run of letters is gibberish if it meets this minimum length and distinct letter count and has a consonant cluster.
_GIBBERISH_LENGTH, _GIBBERISH_VARIETY = 16, 9
_CONSONANT_RUN = re.compile(r"[b-df-hj-np-tv-xz]{5}", re.IGNORECASE)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets that match ``SECRET_PATTERNS``, plus random-looking strings, reported as kind ``random``.

    A random-looking string is a run of at least ``min_length`` base64 or URL-safe characters averaging fewer than
    ``max_chars_per_token`` characters per token. Digests, public ids and identifiers made of words are excluded
    first; a single-case run of letters counts as a word unless it is long and unpronounceable.

    An assignment's span covers only the value or, with ``whole_matches``, everything from the name through the value.

    Each row is scanned independently and in full. A null text has no secrets and stays null. Other columns
    pass through unchanged, except that any with the same name as an output column is replaced.
    """

    ranks: bytes = field(repr=False)
    min_length: int = 20
    max_chars_per_token: float = 1.9
    whole_matches: bool = False

    @classmethod
    def load(cls, rank_file: str, **settings) -> Self:
        """Create a scanner using the vocabulary in a ``.tiktoken`` file."""
        return cls(vocabulary_path(rank_file).read_bytes(), **settings)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``secrets``, an array of (kind, start, end) sorted by start, then kind. Different kinds may overlap."""
        return with_arrow_columns(
            documents,
            lambda texts: [self.find(texts)],
            [sanitize_text()],
            _SPANS_SCHEMA,
        )

    def redact(self, documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Like :meth:`scan`, but also replace each group of overlapping secrets in ``text`` with one placeholder."""

        def redact_batch(texts: pa.Array) -> Columns:
            secrets = self.find(texts)
            redacted = (
                _redact_spans(text, spans, placeholder)
                for text, spans in zip(texts.to_pylist(), secrets, strict=True)
            )
            return list(redacted), secrets

        return with_arrow_columns(
            documents,
            redact_batch,
            [F.make_valid_utf8("text")],
            f"text string, {_SPANS_SCHEMA}",
        )

    def find(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """Return the secret spans found in each text."""
        secrets = [[] for _ in range(len(texts))]
        matched_spans = set()
        for kind, rule in SECRET_PATTERNS.items():
            for row, match in _find_matches(texts, rule.pattern):
                if len(match[1]) >= rule.min_length:
                    secrets[row].append(
                        SecretSpan(kind, *match.span(0 if self.whole_matches else 1))
                    )
                    matched_spans.add((row, *match.span(1)))
        for row, match in _find_matches(
            texts, f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        ):
            if (
                (row, *match.span()) not in matched_spans
                and not _is_false_positive(match)
                and self._is_random(match[0])
            ):
                secrets[row].append(SecretSpan(RANDOM_KIND, *match.span()))
        return [sorted(spans, key=lambda span: span.start) for spans in secrets]

    def _is_random(self, candidate: str) -> bool:
        return len(candidate) < self.max_chars_per_token * len(
            _get_encoding(self.ranks).encode_ordinary(candidate)
        )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for every match. Arrow prefilters to the few matching texts at a tenth of the cost."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _is_false_positive(match: re.Match) -> bool:
    if _DIGEST_LABEL.search(
        match.string, max(0, match.start() - _LABEL_LOOKBACK_CHARS), match.start()
    ):
        return True
    identifier = _ALLOWLIST_PATTERN.sub("public", match[0])
    parts = _NAME_PART.findall(identifier)
    if any(map(_is_gibberish, parts)):
        return False
    return len(identifier) >= _NAME_PART_LENGTH * len(
        parts
    ) or parts == _ALPHANUMERIC_RUN.findall(identifier)


def _is_gibberish(part: str) -> bool:
    return (
        len(part) >= _GIBBERISH_LENGTH
        and len(set(part)) >= _GIBBERISH_VARIETY
        and bool(_CONSONANT_RUN.search(part))
    )


def _redact_spans(
    text: str | None, spans: list[SecretSpan], placeholder: str
) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


@lru_cache(maxsize=1)
def _get_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=merges,
        special_tokens={},
    )
