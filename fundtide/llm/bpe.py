"""Vectorized byte-pair encoding (BPE) and decoding of text columns.

The symbols of all words in a batch are stored in one flat array. Each round looks up the rank of every adjacent
pair by binary search in the sorted pair keys and merges all occurrences of each word's lowest-ranked pair.
Words with no mergeable pair are dropped from the active set. No shuffle is required.

A word needs one round per distinct merge, which could mean thousands for a long unbroken string. To limit this,
words are first split between any two symbols that no merge can join.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fundtide.llm.arrays import RaggedArray, run_bounds
from fundtide.llm.tasks import sanitize_text, with_arrow_columns
from fundtide.llm.tokenizing import Vocabulary, WordwiseEncoder, byte_alphabet

_NO_RANK = np.iinfo(np.int32).max


def encode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", output: str = "ids"
) -> DataFrame:
    """Tokenize each full text with a byte-level BPE vocabulary and add the ids as an ``array<int>`` column.

    Null or empty text yields an empty array. Special token strings are encoded as those tokens. Every row
    is encoded, including duplicates, and an existing ``output`` column is replaced.
    """
    _get_encoder(vocabulary)
    return with_arrow_columns(
        df,
        lambda texts: [_get_encoder(vocabulary)(texts).to_list_array()],
        [sanitize_text(text_col)],
        f"`{output}` array<int>",
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An existing ``output`` column is replaced.
    """
    vocabulary.token_bytes()
    return with_arrow_columns(
        df,
        lambda ids: [vocabulary.decode(RaggedArray.from_list_array(ids))],
        [F.col(ids_col)],
        f"`{output}` string",
    )


class MergeTable:
    """BPE merge rules stored as sorted arrays. Rules are given as (left id, right id, merged id) in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        rank_by_token = {token: rank for rank, (_, _, token) in enumerate(merges)}
        # An out-of-order merge could create a pair that outranks that merge's later occurrences in the word.
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError("Each merge must come after those that make its two parts")
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)
        self._seams = np.append(_merge_boundary_keys(merges), np.iinfo(np.int64).max)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Apply merges to each row of base symbols until no mergeable pair remains."""
        symbols = words.values.copy()
        keep_mask = np.ones(len(words.values), bool)
        # One entry per symbol of an active word; each rank refers to the pair starting at that symbol.
        positions, word_ids = np.arange(
            len(symbols)
        ), words.owners() + self._cuts_before(symbols)
        ranks, stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(positions):
            bounds = run_bounds(word_ids)
            ranks[bounds[1:] - 1], stale[bounds[1:] - 1] = _NO_RANK, False
            stale_idx = np.flatnonzero(stale)
            ranks[stale_idx] = self._rank(
                symbols[positions[stale_idx]], symbols[positions[stale_idx + 1]]
            )

            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            active = min_ranks != _NO_RANK
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[positions[pair_starts]] = self._merged[ranks[pair_starts]]
            keep_mask[positions[pair_starts + 1]] = active[pair_starts + 1] = False
            stale[stale_idx] = False
            stale[pair_starts] = stale[pair_starts - 1] = True
            positions, word_ids, ranks, stale = (
                array[active] for array in (positions, word_ids, ranks, stale)
            )
        return RaggedArray(symbols, words.bounds).where(keep_mask)

    def _cuts_before(self, symbols: np.ndarray) -> np.ndarray:
        """Return the cumulative count of split points, where no merge can join a symbol to its predecessor."""
        keys = _pair_keys(np.roll(symbols, 1), symbols)
        return np.cumsum(self._seams[np.searchsorted(self._seams, keys)] != keys)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _merge_boundary_keys(merges: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Return the sorted keys of the base symbol pairs that span the boundary between a merge's two inputs."""
    first_symbol = {}
    last_symbol = {}
    boundary_pairs = []
    for left, right, token in merges:
        first_symbol[token], last_symbol[token] = first_symbol.get(
            left, left
        ), last_symbol.get(right, right)
        boundary_pairs.append(
            (last_symbol.get(left, left), first_symbol.get(right, right))
        )
    return np.unique(_pair_keys(*np.array(boundary_pairs, np.int32).reshape(-1, 2).T))


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) == 1, 0, starts)
    )
    return starts[(starts - run_start) % 2 == 0]


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> WordwiseEncoder:
    vocabulary.token_bytes()
    definition = json.loads(vocabulary.definition)
    model = definition["model"]
    token_to_id = definition["model"]["vocab"]
    if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        raise ValueError("This needs a BPE vocabulary that always applies its merges")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merge_table = MergeTable(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
    )
    byte_ids = {char: token_to_id[char] for char in byte_alphabet()}
    special_ids = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
    special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
    # Letter classification depends on the Unicode version, so split words with the format's own pre-tokenizer.
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def encode_pieces(pieces: Sequence[str]) -> RaggedArray:
        words, bounds = [], [0]
        for piece in pieces:
            for part in special_pattern.split(piece):
                if part in special_ids:
                    words.append([special_ids[part]])
                else:
                    words.extend(
                        list(map(byte_ids.get, word))
                        for word, _ in pre_tokenizer.pre_tokenize_str(part)
                    )
            bounds.append(len(words))
        return merge_table.apply(RaggedArray.of_lists(words, np.int32)).join_rows(
            np.array(bounds)
        )

    return WordwiseEncoder(encode_pieces)
