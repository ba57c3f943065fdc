"""Word splitting, hashing and shingling for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundtide.llm.arrays import RaggedArray, mix64, segment_positions


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into dictionary-encoded words, returning each text's word indices and the dictionary.

    A word is a run of characters other than ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(word_lists).to_numpy()
    )
    empty_id = encoded.dictionary.index("").as_py()
    return (
        word_ids.where(word_ids.values != empty_id) if empty_id >= 0 else word_ids
    ), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` words in each row. A shorter, non-empty row yields a single shingle."""
    sizes = word_hashes.sizes
    positions = segment_positions(sizes)
    remaining = np.repeat(sizes, sizes) - positions
    hashes = word_hashes.values.copy()
    for offset in range(1, width):
        hashes = mix64(hashes)
        hashes[:-offset] += word_hashes.values[offset:] * (remaining[:-offset] > offset)
    return RaggedArray(mix64(hashes), word_hashes.bounds).where(
        (remaining >= width) | (positions == 0)
    )


def sort_unique_per_row(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values in each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.bounds] = True
    return sorted_rows.where(is_first[:-1])


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing."""
    words, dictionary = split_words(pc.ascii_lower(texts))
    return sort_unique_per_row(
        hash_shingles(
            RaggedArray(hash_strings(dictionary)[words.values], words.bounds), width
        )
    )
