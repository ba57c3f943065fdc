"""Builders for small corpus operator test inputs. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundtide.llm.tokenizing import vocabulary_path
from fundtide.sources.tables import create_small_dataframe

# Synthetic edge cases for splitting, lowercasing and counting text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "It's  two   spaces , don't\ttab\r\nthis.  ",
    "a \n b\u00a0 c\u2003 d\u3000\ne\x85 f\x1c g\x0b\x0c h",
    "ÉCOLE école e\u0301 \u0301x İß ΟΔΟΣ 漢字 🙂\u200d↕ \0 1,234.5",
    "<|endoftext|> x  <|endoftext|><|startoftext|>~ ~ ~~ ~",
    "a" * 3001 + " " + "=" * 777 + "." * 64,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "node",
    "group",
    "root",
    "payload",
    "shard",
    "row",
    "key",
    "part",
    "count",
    "kept",
    "start",
    "lost",
    "a.b",
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words: int = 150_000) -> str:
    return " ".join(generate_words(random.Random(num_words), num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame with the same layout as :func:`create_documents_df`."""
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_string_array(texts: Sequence[str | None]) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def load_reference_tokenizer(vocabulary_file: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(vocabulary_file)))


def get_reference_token_ids(
    vocabulary_file: str, texts: Sequence[str | None]
) -> list[list[int]]:
    encodings = load_reference_tokenizer(vocabulary_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}
