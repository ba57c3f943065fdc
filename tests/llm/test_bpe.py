"""Tests that byte-pair encoding and per-word tokenization exactly match the tokenizers library."""

import json
import random
import string
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundtide.llm import bpe
from fundtide.llm.arrays import RaggedArray
from fundtide.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from fundtide.llm.tokenizing import Vocabulary
from fundtide.sources.tables import create_small_dataframe
from tests.comparing import get_physical_plan, values
from tests.llm import making

# Synthetic fragments that exercise word boundary handling.
TEXT_FRAGMENTS = [*" \n\t,.'~aZ9é\u00a0\u2009\u3000\x85\u1680\u0301à—Σ", "  "]
TEXT_FRAGMENTS += ["'ll", "the", " of", "<|endoftext|>", "<|"]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    unicode_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0x20000), 3000)
        if not 0xD800 <= code_point < 0xE000
    ]
    pools = TEXT_FRAGMENTS, TEXT_FRAGMENTS * 100 + unicode_chars
    return [
        "".join(rng.choices(pools[i % 2], k=rng.randrange(30))) for i in range(count)
    ]


@pytest.mark.parametrize("file", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_reference(file):
    texts = making.EDGE_CASE_TEXTS + generate_random_texts(6000)
    vocabulary = Vocabulary.load(file)
    expected = making.get_reference_token_ids(file, texts)
    for offset in (0, 2000, 1):
        assert [
            row.tolist()
            for row in vocabulary.encode(making.to_string_array(texts)[offset:])
        ] == expected[offset:]


def test_encodes_full_text_when_normalizer_spans_words(vocabulary):
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    definition = json.dumps(
        json.loads(vocabulary.definition) | {"normalizer": normalizer}
    )
    (ids,) = Vocabulary(definition).encode(making.to_string_array(["a b a"]))
    assert ids.tolist() == Tokenizer.from_str(definition).encode("c a").ids


def test_column_encoding_matches_reference_and_round_trips(spark, vocabulary):
    texts = [
        *making.EDGE_CASE_TEXTS,
        *making.EDGE_CASE_TEXTS,
        making.generate_text(),
        *generate_random_texts(3000),
    ]
    encoded_df = bpe.encode(
        making.create_documents_df(spark, enumerate(texts)), vocabulary, output="row"
    )
    rows = bpe.decode(encoded_df, vocabulary, "row").orderBy("doc_id").collect()
    assert [row["row"] for row in rows] == making.get_reference_token_ids(
        BYTE_VOCABULARY, texts
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert {row.kept for row in rows} == {"extra"}


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary):
    rng = random.Random(1)
    id_lists = [
        rng.choices(range(rng.choice([256, 50_300])), k=rng.randrange(12))
        for _ in range(500)
    ]
    ids_df = create_small_dataframe(
        spark, enumerate([*id_lists, None, [None, 64, -1]]), "n int, ids array<int>"
    )
    expected = making.load_reference_tokenizer(BYTE_VOCABULARY).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert values(bpe.decode(ids_df, vocabulary), "decoded", "n") == [
        *expected,
        "",
        "a",
    ]


def test_empty_input_round_trips_without_shuffle(spark, vocabulary):
    decoded_df = bpe.decode(
        bpe.encode(create_small_dataframe(spark, [], "text string"), vocabulary),
        vocabulary,
    )
    assert decoded_df.collect() == [] and "Exchange" not in get_physical_plan(
        decoded_df
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=8))
def test_batched_merges_match_sequential_merges(words):
    merges = [
        (0, 0, 3),
        (0, 1, 4),
        (3, 3, 5),
        (1, 4, 6),
        (2, 2, 7),
        (3, 0, 8),
        (4, 7, 9),
        (5, 6, 10),
    ]
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}

    def merge_sequentially(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], pos)
            for pos in range(len(word))
            if (pair := tuple(word[pos : pos + 2])) in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
        return word

    actual = bpe.MergeTable(merges).apply(RaggedArray.of_lists(words, np.int32))
    assert [row.tolist() for row in actual] == list(map(merge_sequentially, words))


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, "漢字の文を書く", "acgt"]
)
def test_long_word_encodes_correctly_in_few_merge_rounds(vocabulary, letters):
    # A synthetic word of 50,000 letters.
    long_word = "".join(random.Random(2).choices(letters, k=50_000))
    with mock.patch.object(
        bpe.MergeTable, "_rank", autospec=True, side_effect=bpe.MergeTable._rank
    ) as rank_spy:
        (ids,) = bpe._get_encoder(vocabulary)(making.to_string_array([long_word]))
    assert [ids.tolist()] == making.get_reference_token_ids(
        BYTE_VOCABULARY, [long_word]
    )
    assert 0 < rank_spy.call_count < 100


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            making.create_documents_df(spark, []), Vocabulary.load(WORD_VOCABULARY)
        )
    with pytest.raises(ValueError, match="must come after"):
        bpe.MergeTable([(2, 0, 3), (0, 1, 2)])
