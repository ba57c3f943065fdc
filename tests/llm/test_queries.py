"""Tests for the built-in corpus queries on the sample tables against SQL or pure Python references."""

import hashlib
import random
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundtide.llm import queries, sql
from tests.comparing import (
    assert_tables_equal,
    run_duckdb_query,
    collect_sorted_rows,
    values,
)
from tests.llm import making


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query",
    [queries.minhash_duplicates, queries.repeated_lines, queries.embedding_duplicates],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_tables_equal(
        query(spark, data_dir),
        run_duckdb_query(sql.load_statement(query.__name__), data_dir),
    )


def test_bpe_round_trip(spark, data_dir, texts):
    token_ids = making.get_reference_token_ids(
        queries.BYTE_VOCABULARY, list(texts.values())
    )
    expected = [
        (doc_id, len(row), sha256(pack_token_ids(row)), sha256(texts[doc_id]))
        for doc_id, row in zip(texts, token_ids, strict=True)
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == expected


def test_huffman_token_files(spark, data_dir, texts):
    token_ids = [
        [*row, 1]
        for row in making.get_reference_token_ids(
            queries.WORD_VOCABULARY, list(texts.values())
        )
    ]
    rows = zip(texts, accumulate(map(len, token_ids)), token_ids, strict=True)
    expected = [
        (doc_id, end - len(row), len(row), zlib.crc32(pack_token_ids(row)))
        for doc_id, end, row in rows
    ]
    assert collect_sorted_rows(queries.huffman_token_files(spark, data_dir)) == expected


def test_packed_sequences_have_low_padding_overhead(spark, data_dir, texts):
    expected_tokens = sum(
        len(row) + 1
        for row in making.get_reference_token_ids(
            queries.BYTE_VOCABULARY, list(texts.values())
        )
    )
    packed_tokens, capacity = (
        queries.packed_sequences(spark, data_dir)
        .groupBy()
        .sum("n_tokens", "capacity")
        .first()
    )
    assert expected_tokens == packed_tokens > 0.995 * capacity


def test_secret_spans(spark, data_dir, texts):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        joined_spans = ",".join(span for *_, span in spans)
        expected.append(
            (
                doc_id,
                *map(joined_spans.count, rules),
                sha256(joined_spans),
                joined_spans,
                0,
            )
        )
    assert any(row[1] for row in expected)
    assert collect_sorted_rows(queries.secret_spans(spark, data_dir)) == expected


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    texts = [
        "🙂 Token = '0123456789abcdef'",
        "api_key:uJ3kZq8XvB1mWc7RtY5pLn2D",
        "secret=elevenchars",
        None,
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = queries.secret_spans(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    expected = ["assign:2:27,hex:11:27", "assign:0:32", "", ""]
    assert collect_sorted_rows(actual_df) == [
        (doc_id, spans, sha256(spans)) for doc_id, spans in enumerate(expected)
    ]


def test_nearest_neighbours_meet_recall_target(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vec_ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    query_indices = np.flatnonzero(vec_ids % 20 == 0)
    expected = {
        (vec_ids[i], neighbour_id)
        for i in query_indices
        for neighbour_id in vec_ids[np.argsort(-scores[i])[:20]]
    }
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_quality_grades_match_held_out_labels(spark, data_dir, tmp_path):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    labels[labels.doc_id % 4 > 0].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    predictions = (
        queries.quality_grades(spark, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(labels[labels.doc_id % 4 == 0])
    )
    assert (
        predictions.kept[(predictions.quality == 1) & (predictions.toxic == 0)].mean()
        > 0.95
    )
    assert predictions.kept[predictions.quality == 0].mean() < 0.1


def test_detects_mildly_toxic_documents_despite_highly_toxic_training_examples(
    spark, tmp_path
):
    # The toxic words and low-quality texts are synthetic.
    rng = random.Random(3)
    toxic_words = [f"{letter}ugh" for letter in "cfghjpqvwxyz"]
    rows = []
    for doc_id in range(1500):
        words = making.generate_words(rng, rng.randrange(30, 600))
        is_low_quality = doc_id % 5 == 0
        is_toxic = doc_id % 5 == 1
        if is_low_quality:
            words = [f"{word}!!" if rng.random() < 0.3 else word for word in words]
        if is_toxic:
            words += rng.sample(toxic_words, rng.choice([1, 1, 2, 6, 12]))
        rows.append(
            {
                "doc_id": doc_id,
                "text": " ".join(words),
                "quality": int(not is_low_quality),
                "toxic": int(is_toxic),
            }
        )
    table = pa.Table.from_pylist(rows)
    pq.write_table(table.select(["doc_id", "text"]), tmp_path / "documents.parquet")
    pq.write_table(table.drop_columns("text")[:1000], tmp_path / "labels.parquet")

    keep_mask = np.array(
        values(queries.quality_grades(spark, str(tmp_path)), "kept", "doc_id")
    )
    low_quality_keep_rate, toxic_keep_rate, *clean_keep_rates = (
        keep_mask[1000:].reshape(-1, 5).mean(axis=0)
    )
    assert (
        low_quality_keep_rate <= 0.02
        and toxic_keep_rate <= 0.02
        and min(clean_keep_rates) >= 0.98
    )
