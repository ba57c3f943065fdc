"""Document quality scoring using ordinal regression on hashed text features.

All grades share one linear score, which ordered thresholds convert into the probability of at least each
grade. This gives an expected grade for ranking and a tail probability for filtering. The model is trained
on a bounded sample; scoring reads the full text of every document and requires no shuffle.
"""

import io
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.llm.arrays import RaggedArray, mix64, run_bounds
from fundtide.llm.ordinal import fit_cumulative_link, sigmoid
from fundtide.llm.tasks import Columns, map_batches, sanitize_text, with_arrow_columns
from fundtide.llm.words import (
    sort_unique_per_row,
    hash_shingles,
    hash_strings,
    split_words,
)
from fundtide.sources import files

# Feature ids are assigned in this order: hashed words and stems, hashed word shapes, and n-gram repetition rates.
# The word hash space is large enough that even a very long text is unlikely to collide with an informative word.
_WORD_SLOTS = 1 << 30
_SHAPE_SLOTS = 1 << 12
_RUN_WIDTHS = (2, 5)
_STEM_LENGTHS = (4, 6)
NUM_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS + len(_RUN_WIDTHS)

# A text has hundreds of words but few shapes. This scale balances their contributions under regularisation.
_STYLE_SCALE = 4.0
# For word-grade associations: the significance threshold in standard deviations, and the smoothing prior in documents.
_CHANCE_DEVIATIONS, _PRIOR_DOCUMENTS = 4, 10
# Maps each byte to its character class for word shapes. Punctuation maps to itself.
_BYTE_KINDS = np.arange(256, dtype=np.uint8)
_BYTE_KINDS[0x80:] = ord("a")
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_KINDS[list(_members.encode())] = ord(_members[0])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the observed ``grades`` (ascending), the ``thresholds`` between them, and sparse feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        max_examples: int = 10_000,
        penalty: float = 0.1,
    ) -> Self:
        """Train on (doc_id, grade) ratings, where a higher grade is better.

        At most ``max_examples`` rated documents are sampled by a hash of their id. Ratings with a null or
        no matching document are ignored, and a document with several distinct grades counts once per grade.

        A defect whose evidence accumulates without bound, such as insults, should be the lowest grade. A middle
        grade covers a bounded score range, so its features get weights too small for one or two to be decisive.
        """
        valid_ratings = (
            ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
        )
        sort_keys = [F.xxhash64("doc_id"), "doc_id", "grade"]
        sample = (
            valid_ratings.join(documents.select("doc_id"), "doc_id", "left_semi")
            .orderBy(*sort_keys)
            .limit(max_examples)
        )
        texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        texts = texts.groupBy("doc_id", "grade").agg(
            F.max(sanitize_text()).alias("text")
        )

        def featurize(
            id_hashes: pa.Array, grades: pa.Array, contents: pa.Array
        ) -> Columns:
            features, values = text_features(contents)
            return (
                id_hashes,
                grades,
                features.to_binary_array(),
                RaggedArray(values, features.bounds).to_binary_array(),
            )

        schema = "draw long, grade double, features binary, values binary"
        examples = map_batches(
            texts.select(sort_keys[0].alias("draw"), "grade", "text"), featurize, schema
        ).toArrow()
        examples = examples.sort_by([("draw", "ascending"), ("grade", "ascending")])
        features = RaggedArray.from_binary_array(
            examples["features"].combine_chunks(), np.int32
        )
        values = RaggedArray.from_binary_array(
            examples["values"].combine_chunks(), np.float32
        ).values
        return cls.of_examples(features, values, examples["grade"].to_numpy(), penalty)

    @classmethod
    def of_examples(
        cls,
        features: RaggedArray,
        values: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> Self:
        """Fit a model to the :func:`text_features` of labelled texts.

        Each word is scaled by the strength of its association with the grades (following Wang and Manning, 2012),
        so a few informative words outweigh the noise from the rest of a long document.
        """
        grades, levels = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))
        encoded = pa.array(features.values).dictionary_encode()
        feature_ids, indices = encoded.dictionary.to_numpy(), RaggedArray(
            encoded.indices.to_numpy(), features.bounds
        )
        scales = np.maximum.reduce(
            [
                _association_scores(indices, levels >= level)
                for level in range(1, len(grades))
            ]
        )
        scales[feature_ids >= _WORD_SLOTS] = _STYLE_SCALE

        is_informative = (scales > 0)[indices.values]
        indices = indices.where(is_informative)
        selected, compact_indices = np.unique(indices.values, return_inverse=True)
        scaled = values[is_informative] * scales[indices.values]
        weights, thresholds = fit_cumulative_link(
            RaggedArray(compact_indices, indices.bounds), scaled, levels, penalty
        )
        return cls(
            grades, thresholds, feature_ids[selected], weights * scales[selected]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**np.load(io.BytesIO(files.read_bytes(spark, path))))

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        files.write_bytes(spark, path, buffer.getvalue())

    def score(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add or replace ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``kept``.

        Rows are scored independently. A text that is null or has no words has no features and a score of zero.
        A model trained on no ratings returns nulls and keeps every row.
        """

        def score_batch(texts: pa.Array) -> Columns:
            if not len(self.grades):
                return (
                    pa.nulls(len(texts)),
                    pa.nulls(len(texts)),
                    np.ones(len(texts), bool),
                )
            cumulative_probs = self.reach_probabilities(texts)
            tail_prob = cumulative_probs[:, np.searchsorted(self.grades, min_grade)]
            return (
                (-np.diff(cumulative_probs) * self.grades).sum(axis=1),
                tail_prob,
                tail_prob >= min_probability,
            )

        schema = "expected_grade double, tail_probability double, kept boolean"
        return with_arrow_columns(documents, score_batch, [sanitize_text()], schema)

    def select(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that :meth:`score` marks as ``kept``, preserving the input columns."""
        wrapped = documents.select("text", F.struct("*").alias("row"))
        return (
            self.score(wrapped, min_grade, min_probability)
            .where("kept")
            .select("row.*")
        )

    def reach_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with P(grade >= g) for each grade g, followed by a zero."""
        features, values = text_features(texts)
        indices = (
            pc.index_in(features.values, pa.array(self.features))
            .fill_null(len(self.features))
            .to_numpy()
        )
        scores = RaggedArray(
            np.append(self.weights, 0)[indices] * values, features.bounds
        ).sums()
        return sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def text_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the feature ids and values for each text.

    Each word, lowercased and stripped of surrounding punctuation, has the value 1. So do its prefix stems,
    which let rare inflections share features with common ones. A word shape, such as "capitals followed by two
    exclamation marks", has the square root of its relative frequency as its value. Repetition is the fraction
    of word n-grams that occurred earlier in the text.
    """
    words, vocabulary = split_words(texts)
    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    hashes = hash_strings(normalized)
    row_offsets = words.owners() * NUM_FEATURES
    word_keys = [row_offsets + (hashes % _WORD_SLOTS).astype(np.int64)[words.values]]
    for length in _STEM_LENGTHS:
        stems = _stem_slots(normalized, length)[words.values]
        word_keys.append((row_offsets + stems)[stems >= 0])
    shape_keys = (
        row_offsets
        + (_WORD_SLOTS + _hash_word_shapes(vocabulary) % _SHAPE_SLOTS).astype(np.int64)[
            words.values
        ]
    )
    ngram_keys = np.arange(len(words))[:, None] * NUM_FEATURES + np.arange(
        NUM_FEATURES - len(_RUN_WIDTHS), NUM_FEATURES
    )

    keys = np.sort(np.concatenate([*word_keys, shape_keys, ngram_keys.ravel()]))
    bounds = run_bounds(keys)
    row_ids, feature_ids = np.divmod(keys[bounds[:-1]], NUM_FEATURES)
    values = np.where(
        feature_ids < _WORD_SLOTS,
        1,
        np.sqrt(np.diff(bounds) / np.maximum(words.sizes, 1)[row_ids]),
    )
    features = RaggedArray.of_sizes(
        feature_ids.astype(np.int32), np.bincount(row_ids, minlength=len(words))
    )
    for offset, width in enumerate(_RUN_WIDTHS, start=-len(_RUN_WIDTHS)):
        ngrams = hash_shingles(RaggedArray(hashes[words.values], words.bounds), width)
        values[features.bounds[1:] + offset] = (
            ngrams.sizes - sort_unique_per_row(ngrams).sizes
        ) / np.maximum(ngrams.sizes, 1)
    return features, values.astype(np.float32)


def _association_scores(features: RaggedArray, is_positive: np.ndarray) -> np.ndarray:
    """Score each feature by how far the positive rate of the documents containing it deviates from chance."""
    doc_counts = np.bincount(features.values)
    positive_counts = np.bincount(
        features.values[np.repeat(is_positive, features.sizes)],
        minlength=len(doc_counts),
    )
    deviation = (positive_counts - doc_counts * is_positive.mean()) / is_positive.std()
    return np.maximum(
        np.abs(deviation) - _CHANCE_DEVIATIONS * np.sqrt(doc_counts), 0
    ) / (doc_counts + _PRIOR_DOCUMENTS)


def _stem_slots(words: pa.Array, length: int) -> np.ndarray:
    """Return the feature id of each word's first ``length`` code points, or -1 if the word is no longer than that."""
    slots = mix64(hash_strings(pc.utf8_slice_codeunits(words, 0, length))) % _WORD_SLOTS
    return np.where(
        pc.utf8_length(words).to_numpy() > length, slots.astype(np.int64), -1
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first two and last two bytes."""
    word_bytes = RaggedArray.from_binary_array(words)
    char_classes = np.append(_BYTE_KINDS[word_bytes.values], 0).astype(np.int64)
    first = word_bytes.bounds[:-1]
    last = np.maximum(word_bytes.bounds[1:] - 1, first)
    positions = first, np.minimum(first + 1, last), np.maximum(last - 1, first), last
    return mix64(sum(char_classes[pos] << 8 * i for i, pos in enumerate(positions)))
