"""Incrementally ingest archives into the raw report table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.sources import files
from fundtide.sources.archives import REPORT_LAYOUT, Archives
from fundtide.sources.scratch import materialize
from fundtide.sources.tables import write_table
from fundtide.sources.upsert_table import UpsertTable, upsert_by_key
from fundtide.streaming.runner import StreamJob


class ArchiveIngest(StreamJob):
    """Maintains the records from the latest readable version of each report file, regardless of arrival order.

    Records are partitioned by ingestion batch, and an index maps each file to its batch. A batch of new
    files is therefore append-only, while replacing a file rewrites one earlier batch partition.
    """

    def apply(self, batch_df: DataFrame, change: str) -> None:
        file_index = self.keyed_table("files", "member_name")
        if file_index.last_change() == change:
            return
        archives = Archives.check(batch_df)
        write_table(
            archives.unreadable(),
            files.child(self.path, "unreadable", f"batch={change}"),
        )

        incoming_df = archives.report_members().withColumn("batch", F.lit(change))
        version = F.struct("landed_at", "archive_id")
        existing_df = file_index.read(
            file_index.partitions_of(incoming_df), like=incoming_df
        )
        existing_df = existing_df.select(
            "member_name", version.alias("held"), F.col("batch").alias("held_in")
        )
        newer_df = incoming_df.join(existing_df, "member_name", "left").where(
            F.isnull("held") | (version > F.col("held"))
        )
        accepted_df = materialize(newer_df, "accepted")

        # Update the index last so that a retried batch selects the same files.
        if self._records.last_change() != change:
            affected_batches = {
                row.held_in
                for row in accepted_df.select("held_in").dropna().distinct().collect()
            }
            new_records_df = archives.records(accepted_df, REPORT_LAYOUT).withColumn(
                "batch", F.lit(change)
            )
            retained_df = self._records.read(
                affected_batches, like=new_records_df
            ).join(accepted_df, "member_name", "left_anti")
            self._records.replace(
                {change, *affected_batches},
                new_records_df.unionByName(retained_df),
                change,
            )
        file_index.upsert(
            accepted_df.select(*incoming_df.columns),
            upsert_by_key("member_name"),
            change,
        )

    def read(self) -> DataFrame:
        return self._records.read().drop("batch")

    def unreadable(self) -> DataFrame:
        """Return the archives skipped so far, each with its error and batch."""
        return self.spark.read.parquet(files.child(self.path, "unreadable"))

    @property
    def _records(self) -> UpsertTable:
        return self.table("records", F.col("batch"))
