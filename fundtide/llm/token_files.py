"""Read and write a tokenised corpus as Huffman-coded binary files, sorted by ascending ``doc_id``.

Directory layout:

- ``code_lengths.bin``: one byte per token id, giving the length of its canonical code.
- ``part-*.huff``: a header (magic, then document count, token count and tokens per block as uint64), the
  document ids, document lengths and block bit offsets (all int64), the encoded tokens, and a CRC-32 of all
  preceding bytes. Integers are little-endian. Each block can be decoded independently.
- ``manifest``: Parquet with each file's name, document range and global token offset. It is written last
  and is the source of truth for which files belong to the dataset.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtide.llm.arrays import RaggedArray, sizes_to_offsets, run_bounds
from fundtide.llm.huffman import HuffmanCode
from fundtide.llm.tasks import Columns, map_batches, map_partitions, sanitize_text
from fundtide.llm.tokenizing import Vocabulary, append_end_token
from fundtide.sources import files
from fundtide.sources.scratch import materialize, scratch_path, scratch_scope

CODE_FILE = "code_lengths.bin"
MANIFEST = "manifest"

_MAGIC = b"TOKHUFF1"
_HEADER = struct.Struct("<8sQQQ")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_READ = 1 << 20
_TOKENIZED_SCHEMA = "doc_id long, ids binary"
_WRITTEN_FILES_SCHEMA = "part int, file string, first_doc_id long, last_doc_id long, start long, n_tokens long, n_bytes long"


@dataclass(frozen=True)
class TokenFile:
    """The contents of one ``.huff`` file. A training data loader can use it without a Spark session."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    block_ids: int
    stream: bytes
    checkpoints: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> Self:
        body = memoryview(content)[: -_CHECKSUM.size]
        checksum = content[-_CHECKSUM.size :]
        if not content.startswith(_MAGIC) or checksum != _CHECKSUM.pack(
            zlib.crc32(body)
        ):
            raise ValueError("The token file is damaged")
        _, num_docs, num_tokens, block_size = _HEADER.unpack_from(body)
        metadata = np.frombuffer(
            body, "<i8", 2 * num_docs + -(-num_tokens // block_size), _HEADER.size
        )
        doc_ids, sizes, block_offsets = np.split(metadata, [num_docs, 2 * num_docs])
        return cls(
            doc_ids,
            sizes,
            block_size,
            body[_HEADER.size + metadata.nbytes :],
            block_offsets,
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            _MAGIC, len(self.doc_ids), self.sizes.sum(), self.block_ids
        )
        metadata = np.concatenate([self.doc_ids, self.sizes, self.checkpoints]).astype(
            "<i8"
        )
        body = b"".join([header, metadata, self.stream])
        return body + _CHECKSUM.pack(zlib.crc32(body))

    def ids(self, code: HuffmanCode, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the non-empty range ``[start, stop)``, decoding only the overlapping blocks."""
        first_block, offset = divmod(start, self.block_ids)
        block_offsets = self.checkpoints[first_block : -(-stop // self.block_ids)]
        return code.decode(self.stream, block_offsets, self.block_ids)[
            offset : offset + stop - start
        ]


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bits: int = 20,
    block_size: int = 256,
    file_ids: int = 1 << 23,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new directory and return the manifest.

    Texts are tokenised once and staged in scratch storage, and the Huffman code is built from the global token
    counts. Documents are then range-partitioned by ``doc_id``, and each task rolls over to a new file after
    about ``file_ids`` tokens. File writes are atomic and task retries are idempotent. ``folder`` must be
    accessible to PyArrow.

    A null or empty text is stored as just the end token. Rows with a duplicate ``doc_id`` are all stored in a
    deterministic order, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    spark = documents.sparkSession
    vocab_size = vocabulary.size
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"The vocabulary has no id {end_id}")
    location = files.qualify_path(spark, folder)
    id_type = np.min_scalar_type(vocab_size - 1)

    def tokenize(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids = append_end_token(vocabulary.encode(texts), end_id)
        return (
            doc_ids,
            RaggedArray(ids.values.astype(id_type), ids.bounds).to_binary_array(),
        )

    def write_partition(
        batches: Iterator[pa.RecordBatch], code: HuffmanCode
    ) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_index, chunks in groupby(
            _iter_file_chunks(batches, id_type, file_ids), itemgetter(0)
        ):
            doc_ids, sizes, ids = map(
                np.concatenate, list(zip(*chunks, strict=True))[1:]
            )
            content = TokenFile(
                doc_ids, sizes, block_size, *code.encode(ids, block_size)
            ).to_bytes()
            name = f"part-{partition_id:07d}-{file_index:05d}.huff"
            _write_and_rename(location, name, content)
            yield [partition_id], [name], doc_ids[:1], doc_ids[-1:], [token_offset], [
                len(ids)
            ], [len(content)]
            token_offset += len(ids)

    with scratch_scope(spark):
        texts = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        ).dropna(subset="doc_id")
        staging_path = scratch_path(spark, "ids")
        map_batches(texts, tokenize, _TOKENIZED_SCHEMA).write.parquet(
            staging_path, compression="zstd"
        )
        tokenized = spark.read.schema(_TOKENIZED_SCHEMA).parquet(staging_path)
        code = HuffmanCode.for_counts(
            _count_token_ids(tokenized, id_type, vocab_size), max_bits
        )
        files.write_bytes(spark, files.child(folder, CODE_FILE), code.lengths)

        sort_keys = "doc_id", F.xxhash64("ids")
        ordered = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        written = materialize(
            map_partitions(
                ordered, partial(write_partition, code=code), _WRITTEN_FILES_SCHEMA
            ),
            "token-files",
        )
        # One row per task, so this unpartitioned window does not grow with the data.
        totals = written.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
        offsets = totals.select(
            "part",
            (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"),
        )
        manifest = written.join(offsets, "part").withColumn(
            "start", F.col("before") + F.col("start")
        )
        manifest.drop("part", "before").write.parquet(files.child(folder, MANIFEST))
    return spark.read.parquet(files.child(folder, MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset) and ``ids``. Corrupt files raise an error."""
    code = HuffmanCode(files.read_bytes(spark, files.child(folder, CODE_FILE)))
    manifest = spark.read.parquet(files.child(folder, MANIFEST)).select("file", "start")
    location = files.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, path = _resolve_filesystem(location)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(
                files.child(path, entry["file"])
            ) as stream:
                file = TokenFile.parse(stream.read())
            bounds = sizes_to_offsets(file.sizes)
            for start, stop in pairwise(run_bounds(bounds[:-1] // _IDS_PER_READ)):
                ids = RaggedArray.of_sizes(
                    file.ids(code, bounds[start], bounds[stop]), file.sizes[start:stop]
                )
                yield file.doc_ids[start:stop], entry["start"] + bounds[
                    start:stop
                ], ids.to_list_array()

    # Set the partition count explicitly, or Spark would process the small manifest in a single task.
    num_partitions = min(
        max(manifest.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_partitions(
        manifest.repartitionByRange(num_partitions, "file"),
        read_files,
        "doc_id long, start long, ids array<int>",
    )


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, so their output is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                RaggedArray.from_binary_array(batch["ids"], id_type).values,
                minlength=vocab_size,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_partitions(tokenized.select("ids"), count_partition, "id int, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, file_ids: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (file index, doc ids, sizes, token ids) chunks. The file index is independent of batch boundaries."""
    token_offset = 0
    for batch in batches:
        ids = RaggedArray.from_binary_array(batch["ids"], id_type)
        doc_ids = batch["doc_id"].to_numpy().copy()
        file_indices = (token_offset + ids.bounds[:-1]) // file_ids
        for start, stop in pairwise(run_bounds(file_indices)):
            chunk = ids.slice(start, stop)
            yield file_indices[start], doc_ids[start:stop], chunk.sizes, chunk.values
        token_offset += len(ids.values)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_and_rename(location: str, name: str, content: bytes) -> None:
    file_system, path = _resolve_filesystem(location)
    temp_path = files.child(path, f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, files.child(path, name))
