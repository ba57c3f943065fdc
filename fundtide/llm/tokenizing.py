"""Tokenise batches of text with a pretrained vocabulary, encoding each distinct word only once."""

import json
import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundtide.llm.arrays import RaggedArray

_SPACE = ord(" ")
# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Normalisers that never use context across a space, and a split pattern whose matches never contain one.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_CACHE_BYTES = 64 << 20
# Delimiter for encoding many pieces in one call. No piece can contain it, since text is split before its space.
_SEPARATOR, _PIECES_PER_CALL = "~ ~", 128


def vocabulary_path(file: str) -> Path:
    """Return ``file`` if it exists, otherwise resolve it relative to ``TOKENIZER_DIR``."""
    return (
        Path(file)
        if Path(file).is_file()
        else Path(os.environ.get("TOKENIZER_DIR", "")) / file
    )


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """A ``tokenizers`` JSON definition, serialised with each task and parsed once per worker."""

    definition: str

    @classmethod
    def load(cls, file: str) -> Self:
        return cls(vocabulary_path(file).read_text(encoding="utf-8"))

    @property
    def size(self) -> int:
        """The largest token id plus one."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1

    def id_of(self, token: str) -> int:
        if (token_id := Tokenizer.from_str(self.definition).token_to_id(token)) is None:
            raise ValueError(f"The vocabulary has no token {token!r}")
        return token_id

    def special_tokens(self) -> list[str]:
        return [
            token["content"] for token in json.loads(self.definition)["added_tokens"]
        ]

    def with_special_tokens(self, tokens: Iterable[str]) -> Self:
        """Return a copy with the given special tokens, assigning new ids to those not already present."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.add_special_tokens(list(tokens))
        return Vocabulary(tokenizer.to_str())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text exactly as ``tokenizers`` would, without adding special tokens, truncating or padding."""
        return _get_encoder(self)(texts)

    def token_bytes(self) -> RaggedArray:
        """Return the bytes for each token id. Raises unless the vocabulary is byte-level and lossless."""
        return _token_bytes(self)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        byte_table = self.token_bytes()
        if not (in_vocab := (ids.values >= 0) & (ids.values < len(byte_table))).all():
            ids = ids.where(in_vocab)
        content = (
            byte_table.take(ids.values.astype(np.int32, copy=False))
            .join_rows(ids.bounds)
            .to_binary_array()
        )
        try:
            return content.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [row.decode(errors="replace") for row in content.to_pylist()],
                pa.large_string(),
            )


class WordwiseEncoder:
    """Caching encoder that splits texts at word boundaries and passes only cache misses to ``encode_pieces``.

    Texts are split before whitespace that follows non-whitespace, and before a comma or full stop that follows
    a letter. The result is exact for tokenizers that never merge across these boundaries.
    """

    def __init__(self, encode_pieces: Callable[[Sequence[str]], RaggedArray]) -> None:
        self._encode_pieces = encode_pieces
        self._seen: deque[pa.RecordBatch] = deque()
        self._schema = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

    def __call__(self, texts: pa.Array) -> RaggedArray:
        content = RaggedArray.from_binary_array(texts)
        boundaries = _find_word_boundaries(content)
        pieces = (
            RaggedArray(content.values, boundaries)
            .to_binary_array()
            .dictionary_encode()
        )
        ids = RaggedArray.from_binary_array(
            self._look_up(pieces.dictionary).take(pieces.indices), np.int32
        )
        return ids.join_rows(np.searchsorted(boundaries, content.bounds))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._seen, self._schema)
        positions = pc.index_in(cache["piece"], pieces)
        cached_ids = cache["ids"].filter(positions.is_valid())
        take_indices = np.full(len(pieces), -1)
        take_indices[positions.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = pieces.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(misses))

        ids = self._encode_pieces(
            misses.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ).to_binary_array()
        if len(misses):
            self._seen.append(pa.record_batch([misses, ids], self._schema))
        while sum(batch.nbytes for batch in self._seen) > _CACHE_BYTES:
            self._seen.popleft()
        return pa.concat_arrays([*cached_ids.chunks, ids]).take(take_indices)


def append_end_token(ids: RaggedArray, end_id: int) -> RaggedArray:
    """Append ``end_id`` to each row."""
    return RaggedArray(
        np.insert(ids.values, ids.bounds[1:], end_id),
        ids.bounds + np.arange(len(ids) + 1),
    )


def byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _find_word_boundaries(content: RaggedArray) -> np.ndarray:
    data = content.values
    candidates = np.flatnonzero(data[1:] <= ord(".")) + 1
    current = data[candidates]
    previous = data[candidates - 1]
    after_word = previous > _SPACE
    multibyte = np.flatnonzero(previous >= 0x80)
    after_word[multibyte] = ~np.isin(
        data[candidates[multibyte] - 2], _MULTIBYTE_SPACE_BYTES
    )
    after_letter = (previous | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = after_word & np.isin(
        current, list(b" \n")
    ) | after_letter & np.isin(current, list(b",."))
    is_boundary[content.bounds] = True
    return np.flatnonzero(is_boundary)


def _get_pipeline_steps(definition: dict, component: str, steps_key: str) -> list[dict]:
    step = definition.get(component)
    return step.get(steps_key, [step]) if step else []


def _is_byte_level_step(step: dict, use_regex: bool) -> bool:
    return (
        step["type"] == "ByteLevel"
        and not step["add_prefix_space"]
        and step.get("use_regex", True) == use_regex
    )


def _has_plain_special_tokens(definition: dict) -> bool:
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    tokens = definition["added_tokens"]
    return not any(
        re.search(r"[\s,.~]", token["content"]) or any(map(token.get, flags))
        for token in tokens
    )


def _is_byte_level(definition: dict) -> bool:
    pre_tokenizers = _get_pipeline_steps(definition, "pre_tokenizer", "pretokenizers")
    preserves_text = not definition.get("normalizer") and _has_plain_special_tokens(
        definition
    )
    return (
        preserves_text
        and len(pre_tokenizers) == 1
        and _is_byte_level_step(pre_tokenizers[0], use_regex=True)
    )


def _drops_spaces(definition: dict) -> bool:
    pre_tokenizers = _get_pipeline_steps(definition, "pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_pipeline_steps(definition, "normalizer", "normalizers")
        )
        and pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(
            _is_byte_level_step(step, use_regex=False) for step in pre_tokenizers[1:]
        )
        and _has_plain_special_tokens(definition)
    )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], RaggedArray]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    definition = json.loads(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: Iterable[str]) -> RaggedArray:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return RaggedArray.of_lists([encoding.ids for encoding in encodings], np.int32)

    if not (_is_byte_level(definition) or _drops_spaces(definition)):
        return lambda texts: encode_texts(texts.to_pylist())
    tokenizer.add_special_tokens([_SEPARATOR])

    def encode_pieces(pieces: Sequence[str]) -> RaggedArray:
        chunks = (
            pieces[start : start + _PIECES_PER_CALL]
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        ids = encode_texts(
            _SEPARATOR.join(chunk) + _SEPARATOR for chunk in chunks
        ).values
        is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    return WordwiseEncoder(encode_pieces)


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: Vocabulary) -> RaggedArray:
    definition = json.loads(vocabulary.definition)
    model = definition["model"]
    if (
        not _is_byte_level(definition)
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    ):
        raise ValueError(
            "This needs a byte-level vocabulary that leaves the text unchanged"
        )
    char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in model["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return RaggedArray.of_bytes(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )
