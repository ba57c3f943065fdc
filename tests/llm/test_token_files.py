"""Tests for Huffman coding and token file round trips."""

import heapq
import random
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fundtide.llm.huffman import HuffmanCode
from fundtide.llm.queries import WORD_VOCABULARY
from fundtide.llm.token_files import (
    CODE_FILE,
    TokenFile,
    read_token_files,
    write_token_files,
)
from fundtide.llm.tokenizing import Vocabulary
from tests.building import configured
from tests.comparing import collect_sorted_rows
from tests.llm import making

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def get_code_lengths(counts: list[int], max_bits: int) -> np.ndarray:
    return np.array(list(HuffmanCode.for_counts(np.array(counts), max_bits).lengths))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    lengths = get_code_lengths(counts, 3)
    valid_lengths = (
        choice
        for choice in product((1, 2, 3), repeat=len(counts))
        if sum(0.5**bits for bits in choice) <= 1
    )
    assert lengths.max() <= 3 and (0.5**lengths).sum() == 1
    assert lengths @ counts == min(np.dot(choice, counts) for choice in valid_lengths)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=60))
def test_large_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, total_bits = sorted(counts), 0
    while len(heap) > 1:
        total_bits += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert get_code_lengths(counts, 24) @ counts == total_bits


def test_codes_are_canonical_and_checkpoints_are_bit_offsets():
    code = HuffmanCode.for_counts(np.array([1, 8, 0, 1, 3]), 8)
    stream, checkpoints = code.encode(np.array([1, 4, 0, 3, 1]), block_ids=2)
    assert list(code.lengths) == [3, 1, 0, 3, 2]
    assert (stream, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0_000000]),
        [0, 3, 9],
    )
    with pytest.raises(ValueError, match="Id 2 has no code"):
        code.encode(np.array([2]), block_ids=2)
    with pytest.raises(ValueError, match="at most 2 bits"):
        HuffmanCode.for_counts(np.ones(5, np.int64), 2)


@pytest.mark.parametrize(("kinds", "max_bits"), [(1, 20), (2, 1), (40, 6), (40, 24)])
def test_blocks_decode_independently(kinds, max_bits):
    code = HuffmanCode.for_counts(2 ** np.arange(kinds), max_bits)
    token_ids = np.random.default_rng(0).integers(kinds, size=150_001)
    stream, checkpoints = code.encode(token_ids, block_ids=100)
    assert (code.decode(stream, checkpoints, 100)[: len(token_ids)] == token_ids).all()
    assert (
        code.decode(stream, checkpoints[777:778], 100) == token_ids[77_700:77_800]
    ).all()


def test_round_trip_preserves_token_ids_in_document_order(
    spark, tmp_path, tiny_batches
):
    rng = random.Random(2)
    texts = [
        *making.EDGE_CASE_TEXTS,
        making.generate_text(),
        *(" ".join(making.generate_words(rng, 80)) for _ in range(200)),
    ]
    rows = list(
        zip(rng.sample(range(-500, 10**12, 997), len(texts)), texts, strict=True)
    )
    rows = sorted([*rows, rows[-1], (-3, "first")], key=lambda row: row[0])
    output_dir = tmp_path / "token files"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        documents_df = making.create_documents_df(spark, [(None, "no place"), *rows])
        manifest_df = write_token_files(
            documents_df,
            str(output_dir),
            Vocabulary.load(WORD_VOCABULARY),
            1,
            file_ids=3000,
        )

    token_ids = [
        [*row, 1]
        for row in making.get_reference_token_ids(
            WORD_VOCABULARY, [text for _, text in rows]
        )
    ]
    offsets = list(accumulate(map(len, token_ids), initial=0))
    expected = [
        (doc_id, offsets[i], token_ids[i]) for i, (doc_id, _) in enumerate(rows)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected

    entries = manifest_df.orderBy("file").collect()
    stream = np.concatenate(token_ids)
    assert len(entries) > 10 and sum(entry.n_bytes for entry in entries) < 1.5 * len(
        stream
    )
    assert [entry.start for entry in entries] == [
        0,
        *accumulate(entry.n_tokens for entry in entries[:-1]),
    ]
    code = HuffmanCode((output_dir / CODE_FILE).read_bytes())
    entry = max(entries, key=lambda entry: entry.n_tokens)
    decoded_slice = TokenFile.parse((output_dir / entry.file).read_bytes()).ids(
        code, 1000, 1700
    )
    assert (
        decoded_slice.tolist()
        == stream[entry.start + 1000 : entry.start + 1700].tolist()
    )


def test_rejects_corrupt_file_and_existing_output(spark, tmp_path, vocabulary):
    documents_df = making.create_documents_df(spark, [(1, None), (2, "")])
    (entry,) = write_token_files(documents_df, str(tmp_path), vocabulary, 7).collect()
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, [7]),
        (2, 1, [7]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), vocabulary, 7)

    # Truncate the file to simulate corruption.
    (tmp_path / entry.file).write_bytes((tmp_path / entry.file).read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path, vocabulary):
    assert (
        write_token_files(
            making.create_documents_df(spark, []), str(tmp_path), vocabulary, 1
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
