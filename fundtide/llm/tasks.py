"""Helpers for running Python functions on Arrow batches: row-wise, per group, or against an index shard.

A ``step`` function returns a sequence of columns, which are cast to the types declared in ``ddl``.
"""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtide.sources import files
from fundtide.sources.scratch import application_folder

Columns = Sequence[pa.Array | np.ndarray | list]

# A step needs tens of times its batch size in working memory, so Spark's default of 64 MiB is too large.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_arrow_columns(
    rows: DataFrame, step: Callable[..., Columns], inputs: Sequence[Column], ddl: str
) -> DataFrame:
    """Add or replace the columns that ``step`` computes from ``inputs``. Other columns stay in the JVM."""
    schema, arrow_schema = _prepare_arrow_task(rows.sparkSession, ddl)

    def run(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(step(*arrays), arrow_schema).to_struct_array()

    result = F.arrow_udf(run, schema)(*inputs)
    return rows.withColumns({name: result[name] for name in schema.names})


def map_partitions(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition's batches through ``step``."""
    schema, arrow_schema = _prepare_arrow_task(rows.sparkSession, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in step(filter(len, batches))
        )

    return rows.mapInArrow(process_partition, schema)


def map_batches(rows: DataFrame, step: Callable[..., Columns], ddl: str) -> DataFrame:
    """Transform each batch by calling ``step`` on its columns."""
    return map_partitions(
        rows, lambda batches: (step(*batch.columns) for batch in batches), ddl
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    step: Callable[[pa.RecordBatch, np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    """Call ``step(batch, bounds)`` on sorted batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes many small groups in a single call.
    """
    shuffled = rows.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_partitions(
        shuffled,
        lambda batches: (step(*chunk) for chunk in _rebatch_by_group(batches, keys)),
        ddl,
    )


def map_shards(
    rows: DataFrame,
    num_shards: int,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    step: Callable[[pa.RecordBatch], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Call ``step`` on each sorted group. The first key is the shard id, and each shard runs in its own task."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, bounds in _rebatch_by_group(batches, keys):
            for start, stop in pairwise(bounds):
                yield from step(batch[start:stop])

    shuffled = rows.repartitionById(num_shards, F.col(keys[0]).cast("int"))
    return map_partitions(
        shuffled.sortWithinPartitions(*keys, *order_by), process_partition, ddl
    )


def probe_shards(
    index: DataFrame,
    probes: DataFrame,
    num_shards: int,
    keys: Sequence[str],
    open_shard: Callable[[pa.StructScalar], Callable[..., Columns]],
    ddl: str,
    merge: Callable[[list[Columns]], Columns] = itemgetter(0),
) -> DataFrame:
    """Look up ``probes`` in the ``index`` rows with matching keys. The first key is the partition id.

    ``open_shard`` turns an index row into a lookup function over the probes' non-key columns. If a key can have
    several index rows, ``merge`` must combine their results. A task holds the index rows for one key and one
    batch of probes at a time. Unmatched probes produce no output.
    """

    def pack_values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(*rows.drop(*keys).columns).alias(name))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_key, lookups = None, []
        for batch in batches:
            for start, stop in pairwise(group_bounds(batch, keys)):
                if (
                    key := [batch[name][start].as_py() for name in keys]
                ) != current_key:
                    current_key, lookups = key, []
                first_probe = start + batch["probe"][start:stop].null_count
                lookups.extend(map(open_shard, batch["entry"][start:first_probe]))
                if lookups and first_probe < stop:
                    probe_columns = batch["probe"][first_probe:stop].flatten()
                    yield merge([lookup(*probe_columns) for lookup in lookups])

    combined = pack_values(index, "entry").unionByName(
        pack_values(probes, "probe"), allowMissingColumns=True
    )
    shuffled = combined.repartitionById(num_shards, F.col(keys[0]).cast("int"))
    return map_partitions(
        shuffled.sortWithinPartitions(*keys, F.isnull("entry")), process_partition, ddl
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, plus the final end offset. Comparison is null-safe."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for name in keys:
        previous = batch[name][:-1]
        current = batch[name][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        key_changed |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    buffered, buffered_key = [], None
    for batch in batches:
        last_start = group_bounds(batch, keys)[-2]
        last_key = [batch[name][-1].as_py() for name in keys]
        if last_start or (buffered and last_key != buffered_key):
            complete = pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
            yield complete, group_bounds(complete, keys)
        buffered.append(batch[last_start:])
        buffered_key = last_key
    if buffered:
        complete = pa.concat_batches(buffered)
        buffered = []
        yield complete, group_bounds(complete, keys)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_task(spark: SparkSession, ddl: str) -> tuple[StructType, pa.Schema]:
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    _ship_package(spark)
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package's source to the executors once per application. A zipped package is already deployed."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = files.qualify_path(
            spark,
            files.child(application_folder(spark), f"{_PACKAGE_DIR.name}-source.zip"),
        )
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)
