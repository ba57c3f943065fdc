"""Tests for perfect hashing, and for line deduplication against a dictionary-based reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from fundtide.llm.line_dedup import LineIndex, drop_repeated_lines
from fundtide.llm.perfect_hash import PerfectHash
from fundtide.settings import BROADCAST_BYTES
from fundtide.sources.scratch import materialize
from tests.building import configured
from tests.comparing import get_physical_plan
from tests.llm import making


def reference_line_dedup(
    rows: list[tuple[int | None, str | None]], min_documents: int
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[key].append(-np.inf if doc_id is None else doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= min_documents
    }

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def build_corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(6)
    line_pool = [" ".join(making.generate_words(rng, 12)) for _ in range(150)]
    line_pool += ["é" * 39, "é" * 40, "É" * 40, "x" * 40, "X" * 40 + "\r"] * 3
    line_pool += ["\x0b " + "x" * 40, "\u00a0" + "x" * 40, ""] * 3
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(8)) + line_pool[:1] * (i % 3))
        for i in range(200)
    ]
    texts += [
        *making.EDGE_CASE_TEXTS * 5,
        making.generate_text().replace("ta ", "\n") + "\n" + line_pool[0],
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts, strict=True))
    return [
        *rows,
        *rows[:5],
        (None, line_pool[0]),
        (999, line_pool[1]),
        (999, f"{line_pool[1]}\n{line_pool[1]}"),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 3.5 * size + 512
    assert (perfect_hash.slots(keys + 1) < size).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 2), np.uint64))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_dedup_matches_reference_with_and_without_broadcast(
    spark, broadcast_bytes, tiny_batches
):
    rows = build_corpus()
    documents_df = making.create_documents_df(spark, rows)
    index = LineIndex.build(documents_df, shard_lines=20)
    assert index.shards.count() > 5
    for min_documents in (2, 5):
        with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
            deduplicated_df = index.drop_lines(documents_df, min_documents)
        assert deduplicated_df.columns == [
            *documents_df.columns,
            "n_lines",
            "n_dropped",
        ]
        actual = map(
            tuple,
            deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped").collect(),
        )
        assert sorted(actual, key=repr) == sorted(
            reference_line_dedup(rows, min_documents), key=repr
        )


def test_small_index_lookup_avoids_join_and_shuffle(spark):
    plan = get_physical_plan(
        drop_repeated_lines(
            materialize(making.create_documents_df(spark, build_corpus()), "documents")
        )
    )
    assert (
        "Join" not in plan
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, "y" * 50), (2, None)]])
def test_documents_without_duplicate_lines_are_unchanged(spark, rows, as_if_huge):
    result_df = drop_repeated_lines(making.create_documents_df(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert sorted(map(tuple, result_df.collect())) == [(*row, 1, 0) for row in rows]
