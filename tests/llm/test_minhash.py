"""Tests for MinHash near-duplicate detection against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fundtide.llm.components import connected_components
from fundtide.llm.groups import with_key_totals
from fundtide.llm.minhash import MinHash
from fundtide.llm.spanning import build_spanning_edges
from fundtide.sources.tables import create_small_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import making


def reference_near_dedup(rows: list[tuple[int, str | None]], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}
    pairs = (
        (a, b) for a, b in combinations(shingles, 2) if shingles[a] and shingles[b]
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    roots = making.find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def build_corpus() -> list[tuple[int, str | None]]:
    """Build duplicates, a cluster with outliers, a chain, boilerplate, and pairs on both sides of the threshold."""
    rng = random.Random(4)

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"{word}{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    cluster_base, chain, boilerplate, long_doc = (
        making.generate_words(rng, size) for size in (120, 400, 60, 60_000)
    )
    texts = [
        long_doc,
        mutate_words(long_doc, 500),
        *[making.generate_words(rng, 30)] * 40,
    ]
    texts += [
        mutate_words(cluster_base, rng.choice([1, 1, 2, 3, 4, 6])) for _ in range(150)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        boilerplate + making.generate_words(rng, rng.randrange(3, 25))
        for _ in range(90)
    ]
    for words in (making.generate_words(rng, 53) for _ in range(10)):
        texts += [words, words[:43], words[11:]]
    texts = [
        *map(" ".join, texts),
        *making.EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b",
        "A\tB\n",
        "b a",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-100, 10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("width", [4, 5])
def test_components_match_brute_force(spark, width):
    rows = build_corpus()
    assert collect_sorted_rows(
        MinHash(width).components(making.create_documents_df(spark, rows))
    ) == reference_near_dedup(rows, width)


def test_splitting_buckets_and_clusters_preserves_components(spark, as_if_huge):
    rows = build_corpus()
    assert collect_sorted_rows(
        MinHash(4, block_documents=12).components(
            making.create_documents_df(spark, rows)
        )
    ) == reference_near_dedup(rows, 4)


def test_shared_boilerplate_triggers_rare_shingle_fallback_and_preserves_components(
    spark, monkeypatch
):
    rng = random.Random(14)
    fallback_calls = []
    original_fallback = MinHash._rare_shingle_links
    boilerplate = making.generate_words(rng, 60)
    texts = [
        boilerplate + making.generate_words(rng, rng.randrange(16, 30))
        for _ in range(250)
    ]
    texts += [words[: rng.randrange(62, len(words))] for words in texts[:25]]
    rows = list(enumerate(map(" ".join, texts)))
    monkeypatch.setattr(
        MinHash,
        "_rare_shingle_links",
        lambda *args: fallback_calls.append(1) or original_fallback(*args),
    )
    assert collect_sorted_rows(
        MinHash(4, block_documents=6).components(
            making.create_documents_df(spark, rows)
        )
    ) == reference_near_dedup(rows, 4)
    assert fallback_calls == [1]


def test_deduplicate_keeps_one_doc_id_per_component_and_preserves_columns(
    spark, tiny_batches
):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (5, None),
        (6, None),
        (7, "c"),
    ]
    documents_df = making.create_documents_df(spark, rows).select(
        "kept", "`a.b`", "text", "doc_id", "node"
    )
    deduplicated_df = MinHash().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (2,),
        (5,),
        (6,),
        (7,),
    ]


def test_empty_input_returns_no_components(spark):
    assert MinHash().components(making.create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_paths_hubs_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, node) for node in range(500, 900)),
        (7, 7),
    ]
    edges += [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]
    roots = making.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, [*edges, *edges[:9], (None, 3)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_large_duplicate_group_needs_about_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(payload, groups):
        return lambda left, right: comparisons.add(len(left)) or left >= 0

    members_df = spark.range(30_000).selectExpr(
        "0L AS group", "id AS node", "'' AS payload", "1 AS weight"
    )
    edges_df = build_spanning_edges(
        members_df.withColumn("total", F.lit(30_000)),
        make_match_all_predicate,
        block_weight=500,
    )
    assert edges_df.select("root").distinct().count() == 1
    assert 30_000 <= comparisons.value < 36_000


def test_hot_key_totals_use_salted_join(spark, as_if_huge):
    skewed_df = spark.range(1000).withColumn("key", F.greatest("id", F.lit(990)))
    totals_df = with_key_totals(skewed_df, ["key"], "id", {"size": F.count("*")})
    assert collect_sorted_rows(totals_df.groupBy("size").count()) == [
        (1, 9),
        (991, 991),
    ]
    assert "Window" not in get_physical_plan(
        totals_df
    ) and ", _salt#" in get_physical_plan(totals_df)
