"""Queries that run each operator on a full table in a data directory, using production settings.

When an operator's output is large, the query returns counts and digests instead, which are easy to compare
across runs. Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

import hashlib
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.llm import bpe
from fundtide.llm.arrays import RaggedArray
from fundtide.llm.chat import ChatFormat
from fundtide.llm.line_dedup import drop_repeated_lines
from fundtide.llm.minhash import MinHash
from fundtide.llm.neighbours import NeighbourIndex
from fundtide.llm.packing import pack_documents
from fundtide.llm.projections import SortedProjections
from fundtide.llm.quality import QualityModel
from fundtide.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, SecretScanner
from fundtide.llm.tasks import Columns, with_arrow_columns
from fundtide.llm.token_files import read_token_files, write_token_files
from fundtide.llm.tokenizing import Vocabulary
from fundtide.sources.scratch import scratch_path
from fundtide.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
RANK_FILE = "byte_bpe_50k.tiktoken"

TOXIC, JUNK, CLEAN = range(3)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of the content of their token ids and loss masks."""
    chat_format = ChatFormat(Vocabulary.load(BYTE_VOCABULARY))
    return chat_format.digests(chat_format.apply(turns))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 512 to 8,192 tokens."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        vocabulary.id_of(END_OF_TEXT),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, graded as toxic, non-toxic junk, or clean.

    One failing label is enough to grade a document as toxic or junk, but both labels must pass for it to be clean.
    """
    is_toxic = F.col("toxic") == 1
    is_well_formed = F.col("quality") == 1
    grade = (
        F.when(is_toxic, TOXIC)
        .when(~is_well_formed, JUNK)
        .when(is_well_formed & ~is_toxic, CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return QualityModel.fit(read_table(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the filter."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_model(spark, data_dir).score(documents, CLEAN).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load(WORD_VOCABULARY),
        WORD_END_ID,
    )
    stored = _with_id_digest(
        read_token_files(spark, output_dir), zlib.crc32, "ids_crc32 long"
    )
    return stored.select("doc_id", "start", "n_tokens", "ids_crc32")


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return MinHash(shingle_words=4).components(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and all of its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = {
        kind: F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in (*SECRET_PATTERNS, RANDOM_KIND)
    }
    scanned = SecretScanner.load(RANK_FILE, whole_matches=True).scan(
        read_table(spark, data_dir, "documents")
    )
    return scanned.select(
        "doc_id",
        *(counts[kind] for kind in SECRET_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        counts[RANDOM_KIND],
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least five documents, and return line counts and a digest of each remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group within its label, at a cosine threshold of 0.98."""
    return SortedProjections().components(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    hashed = _with_id_digest(
        decoded,
        lambda content: hashlib.sha256(content).hexdigest(),
        "ids_sha256 string",
    )
    return hashed.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _with_id_digest(
    df: DataFrame, digest_fn: Callable[[memoryview], object], digest_schema: str
) -> DataFrame:
    """Add ``n_tokens`` and a digest of ``ids`` encoded as little-endian unsigned 32-bit integers."""

    def digest_batch(id_lists: pa.Array) -> Columns:
        ids = RaggedArray.from_list_array(id_lists)
        return ids.sizes, [digest_fn(row.astype("<u4").data) for row in ids]

    return with_arrow_columns(
        df, digest_batch, [F.col("ids")], f"n_tokens long, {digest_schema}"
    )
