"""Shared support for running, resuming and backfilling streaming jobs.

A report can be refiled at any time, and late data must never be dropped. A watermark could therefore never
evict state, so the streaming queries are stateless. Each micro-batch is upserted into persisted tables, which
record the last applied batch so that redelivery is idempotent.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundtide.sources import files
from fundtide.sources.scratch import scratch_path, scratch_scope
from fundtide.sources.tables import create_small_dataframe
from fundtide.sources.upsert_table import DEFAULT_BUCKETS, UpsertTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    Each batch rewrites the buckets containing its keys, so set ``buckets`` high for a large job. The bucket
    count is stored with each table and cannot be changed later.
    """

    spark: SparkSession
    path: str
    buckets: int = field(default=DEFAULT_BUCKETS, kw_only=True)

    @abstractmethod
    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        """Merge one micro-batch. Retrying with the same ``change_id`` applies only the remaining updates."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query or resume after the last committed batch. ``trigger_options`` are passed to Spark."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, f"batch{batch_id}")

        writer = stream_df.writeStream.foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", files.child(self.path, "checkpoint"))
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if not files.list_names(self.spark, files.child(self.path, "tables")):
            self.apply(
                create_small_dataframe(self.spark, [], stream_df.schema.toDDL()),
                "empty",
            )
        return self.read()

    def table(self, name: str, partition_expr: Column) -> UpsertTable:
        """Return the job's named table, partitioned by ``partition_expr``."""
        return UpsertTable(
            self.spark, files.child(self.path, "tables", name), partition_expr
        )

    def keyed_table(self, name: str, key: str) -> UpsertTable:
        """Return the job's named table, hash-bucketed by ``key``."""
        return UpsertTable.by_hash(
            self.spark, files.child(self.path, "tables", name), key, self.buckets
        )


def replay_as_stream(df: DataFrame, key: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches for a backfill.

    Rows are range-partitioned by ``key``, which must be a non-null integer column. If the key follows arrival
    order, each batch covers only a few months, so the next batch rewrites little data.
    """
    spark = df.sparkSession
    replay_dir = scratch_path(df.sparkSession, "replay")
    boundaries = df.approxQuantile(
        key, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    # The file stream source reads files in the order they were written.
    for lower, upper in pairwise([None, *map(int, boundaries), None]):
        range_df = df if lower is None else df.where(F.col(key) > lower)
        range_df = range_df if upper is None else range_df.where(F.col(key) <= upper)
        range_df.write.parquet(replay_dir, mode="append", compression="zstd")
    file_count = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(file_count / num_batches)
    )
    return reader.parquet(replay_dir)
