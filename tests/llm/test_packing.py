"""Tests for variable-capacity best-fit bin packing and token sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtide.llm.packing import pack_best_fit, pack_documents
from fundtide.llm.queries import BYTE_VOCABULARY
from tests.comparing import collect_sorted_rows
from tests.llm import making

EOS_TOKEN_ID = 50_256


def reference_best_fit(sizes: list[int], costs: dict[int, float]) -> list[int]:
    """Return each bin's free space before downsizing, using a brute-force search over bins and capacities."""
    free_space = []
    for i, size in enumerate(sizes):
        if candidates := [space for space in free_space if space >= size]:
            free_space[free_space.index(min(candidates))] -= size
            continue
        new_bin_options = []
        for capacity, cost in costs.items():
            load = 0
            for item_size in sizes[i:]:
                load += item_size if load + item_size <= capacity else 0
            new_bin_options += (
                [(cost / load, cost, capacity)] if capacity >= size else []
            )
        free_space.append(min(new_bin_options)[2] - size)
    return free_space


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.sampled_from([{20: 20}, {5: 5, 12: 12, 20: 20}, {7: 9, 20: 21}]),
)
def test_bin_count_matches_reference_and_bins_use_cheapest_capacity(sizes, costs):
    sizes.sort(reverse=True)
    bin_ids, capacities = pack_best_fit(sizes, costs)
    loads = [
        sum(size for size, bin_id in zip(sizes, bin_ids, strict=True) if bin_id == i)
        for i in range(len(capacities))
    ]
    assert len(capacities) == len(reference_best_fit(sizes, costs))
    assert capacities == [
        min(capacity for capacity in costs if capacity >= load) for load in loads
    ]


def test_best_fit_matches_hand_computed_cases():
    # The item of size 1 fits both bins and goes to the second, which has less free space.
    assert pack_best_fit([7, 5, 4, 1], {10: 10}) == ([0, 1, 1, 1], [10, 10])
    # Two long sequences would need 8 padding tokens and three short ones 6, but one of each needs only 2.
    assert pack_best_fit([6, 6, 6], {8: 8, 12: 12}) == ([0, 0, 1], [12, 8])
    # When long sequences are expensive, short ones are used even though they need more padding.
    assert pack_best_fit([6, 6, 6], {8: 8, 12: 17}) == ([0, 1, 2], [8, 8, 8])
    # The second bin opens at capacity 12 to fit the item of size 3, but is downsized as that item goes to the first.
    assert pack_best_fit([9, 8, 3], {9: 10, 12: 12}) == ([0, 1, 0], [12, 9])


def test_every_token_is_packed_exactly_once_regardless_of_partitioning(
    spark, vocabulary, tiny_batches
):
    rng = random.Random(3)
    texts = [*making.EDGE_CASE_TEXTS, making.generate_text(30_000)]
    texts += [
        " ".join(making.generate_words(rng, rng.randrange(150))) for _ in range(400)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    documents_df = making.create_documents_df(spark, rows)
    packed_df = pack_documents(
        documents_df, vocabulary, EOS_TOKEN_ID, (64, 256, 512), shard_bytes=100_000
    )
    sequences = packed_df.collect()

    pieces = defaultdict(list)
    for row in sequences:
        assert row.capacity == min(
            length for length in (64, 256, 512) if length >= row.n_tokens
        )
        assert row.n_tokens == len(row.input_ids) == sum(row.piece_lengths)
        ends = accumulate(row.piece_lengths)
        for doc_id, start, length, end in zip(
            row.doc_ids, row.piece_starts, row.piece_lengths, ends, strict=True
        ):
            pieces[doc_id, start].append(row.input_ids[end - length : end])
    expected = defaultdict(list)
    for (doc_id, _), token_ids in zip(
        rows,
        making.get_reference_token_ids(BYTE_VOCABULARY, [text for _, text in rows]),
        strict=True,
    ):
        for start in range(0, len(token_ids) + 1, 512):
            expected[doc_id, start].append(
                [*token_ids[start : start + 512], EOS_TOKEN_ID][:512]
            )
    assert pieces == expected

    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) > 3
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )
    repacked_df = pack_documents(
        documents_df.repartition(5, "text"),
        vocabulary,
        EOS_TOKEN_ID,
        (64, 256, 512),
        shard_bytes=100_000,
    )
    assert collect_sorted_rows(repacked_df) == sorted(map(tuple, sequences))


def test_empty_input_returns_no_sequences_and_empty_lengths_raises(spark, vocabulary):
    assert (
        pack_documents(
            making.create_documents_df(spark, []), vocabulary, EOS_TOKEN_ID
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(
            making.create_documents_df(spark, []), vocabulary, EOS_TOKEN_ID, lengths=()
        )
