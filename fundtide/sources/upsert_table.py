"""A partitioned Parquet table with atomic, idempotent updates.

Plain Parquet has no ``MERGE``, and overwriting the partitions that a job is reading loses data if it
fails partway. Instead, an update writes the affected partitions to a new folder and then commits a small
manifest that maps every partition to its location. Readers see the previous version until the commit.
Concurrent writers are not supported.

A running job deletes data it wrote once neither the current nor the previous version references it. Data
from earlier runs is never deleted; :meth:`UpsertTable.superseded_folders` lists the unreferenced folders.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtide.sources import files
from fundtide.sources.tables import parquet_writer, create_small_dataframe

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

DEFAULT_BUCKETS = 64

# Updates that this process has committed and not yet cleaned up, keyed by table path, oldest first.
_local_updates: dict[str, list["_Update"]] = {}


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that inserts incoming rows, replacing existing rows with the same key."""
    return lambda existing_df, incoming_df: existing_df.join(
        incoming_df, list(keys), "left_anti"
    ).unionByName(incoming_df)


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    change: str | None = None
    schema: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    # Tables whose manifest omits this field have eight buckets.
    buckets: int | None = 8


@dataclass
class _Update:
    """A committed update tracked for cleanup: its manifest and the partitions remaining in its data folder."""

    manifest: str
    folder: str
    partitions: set[str]


@dataclass(frozen=True)
class UpsertTable:
    """A versioned Parquet table partitioned by the ``partition`` expression.

    Partition values must be simple strings, numbers or dates, with a cardinality in the thousands at most.
    """

    spark: SparkSession
    path: str
    partition: Column
    buckets: int | None = None

    @classmethod
    def by_hash(
        cls, spark: SparkSession, path: str, key: str, buckets: int = DEFAULT_BUCKETS
    ) -> "UpsertTable":
        """Return a table hash-partitioned by ``key``. An existing table keeps its original bucket count."""
        manifest = cls(spark, path, F.col(key))._manifest()
        buckets = manifest.buckets if manifest.version else buckets
        return cls(spark, path, F.pmod(F.xxhash64(key), F.lit(buckets)), buckets)

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._manifest().version > 0

    def last_change(self) -> str | None:
        """Return the change ID of the latest commit."""
        return self._manifest().change

    def read(
        self, partitions: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) from the current version.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        manifest = self._manifest()
        if manifest.schema is None and like is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = manifest.schema or _nullable_ddl(like.schema)
        paths = [
            self._data(folder, partition)
            for partition, folder in manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0]
            for row in rows.select(self.partition.cast("string")).distinct().collect()
        }

    def replace(
        self,
        partitions: Collection[str] | None,
        rows: DataFrame,
        change: str,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions (all if None) with ``rows`` and commit under the ID ``change``.

        Set ``arranged`` to skip the shuffle when each task is already moderately sized and covers few partitions.
        """
        old_manifest = self._manifest()
        folder = uuid.uuid4().hex
        target_path = self._data(folder)
        output_df = rows.withColumn("part", self.partition.cast("string"))
        if not arranged:
            # Unlike a repartition, a rebalance splits a large partition across multiple tasks.
            output_df = output_df.hint("rebalance", "part")
        parquet_writer(output_df).parquet(
            target_path, partitionBy="part", compression="zstd"
        )

        written = {
            name.removeprefix("part="): folder
            for name in files.list_names(self.spark, target_path)
        }
        replaced = old_manifest.folders if partitions is None else partitions
        retained = {
            partition: location
            for partition, location in old_manifest.folders.items()
            if partition not in replaced
        }
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"Rows fall into partitions that are not being replaced: {sorted(conflicts)}"
            )
        new_manifest = _Manifest(
            old_manifest.version + 1,
            change,
            _nullable_ddl(rows.schema),
            retained | written,
            self.buckets,
        )
        manifest_path = files.child(
            self.path, "manifests", f"{new_manifest.version:012d}.json"
        )
        files.write_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(new_manifest))
        )
        self._retire(
            _Update(manifest_path, folder, set(written)),
            {*old_manifest.folders.items(), *new_manifest.folders.items()},
        )

    def upsert(
        self,
        incoming_df: DataFrame,
        merge_fn: MergeFunction,
        change: str,
        arranged: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``incoming_df`` with ``merge_fn(existing_df, incoming_df)``.

        ``incoming_df`` is read twice, so it should be materialized. Replaying the latest change is a no-op,
        which makes it safe to retry after a failure.
        """
        if self.last_change() != change:
            partitions = self.partitions_of(incoming_df)
            self.replace(
                partitions,
                merge_fn(self.read(partitions, like=incoming_df), incoming_df),
                change,
                arranged,
            )

    def superseded_folders(self) -> list[str]:
        """List partition folders not referenced by the current version. They can be deleted while no job is running."""
        active_folders = self._manifest().folders
        return [
            self._data(folder, partition)
            for folder in files.list_names(self.spark, files.child(self.path, "data"))
            for partition in (
                name.removeprefix("part=")
                for name in files.list_names(self.spark, self._data(folder))
            )
            if active_folders.get(partition) != folder
        ]

    def _retire(self, latest_update: _Update, referenced: set[tuple[str, str]]) -> None:
        updates = _local_updates.setdefault(self.path, [])
        for update in updates[:-1]:
            unreferenced = {
                partition
                for partition in update.partitions
                if (partition, update.folder) not in referenced
            }
            update.partitions -= unreferenced
            paths = [self._data(update.folder, partition) for partition in unreferenced]
            if not update.partitions:
                paths = [update.manifest, self._data(update.folder)]
                updates.remove(update)
            for path in paths:
                files.remove(self.spark, path)
        updates.append(latest_update)

    def _data(self, folder: str, partition: str | None = None) -> str:
        return files.child(
            self.path,
            "data",
            folder,
            *([] if partition is None else [f"part={partition}"]),
        )

    def _manifest(self) -> _Manifest:
        folder = files.child(self.path, "manifests")
        names = files.list_names(self.spark, folder)
        if not names:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_text(self.spark, files.child(folder, names[-1])))
        )


def _nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
