"""Versioned Parquet tables with atomic, idempotent writes.

Spark's built-in overwrite deletes the old data before writing the new, and its append duplicates
rows when a micro-batch is replayed. Here, every write goes to a new folder, and a small commit
file, written last, lists the folders that make up the table. Nothing is ever deleted, so a failed
write leaves the table unchanged and concurrent readers are unaffected. Each table supports only
one writer at a time.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickhouse.functions.columns import quoted, null_safe_join_condition
from tickhouse.session import apply_default_settings
from tickhouse.sizing import estimate_size_bytes
from tickhouse.sources.files import (
    VersionedJsonStore,
    make_folder,
    move_folder,
    list_names,
    qualify_path,
)
from tickhouse.sources.landing import apply_small_file_settings

# An upsert that would exceed this many folders compacts the updates to keep reads cheap. The base
# folder is included in the compaction only once the updates are at least as large as it is.
MAX_UPSERT_FOLDERS = 16


class BatchId(int):
    """A micro-batch ID tagged with the ID of its ``stream``."""

    stream: str

    def __new__(cls, number: int, stream: str):
        batch_id = super().__new__(cls, number)
        batch_id.stream = stream
        return batch_id


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    If ``keys`` is set, rows in later folders supersede earlier rows with the same key. For a
    partitioned table, ``folders`` lists one ``column=value`` folder per partition per write.
    """

    schema: StructType
    folders: tuple[str, ...]
    keys: tuple[str, ...]
    stream: str | None


class StoredTable:
    """A versioned Parquet table stored in ``location``.

    Versions start at 0. A stream passes its batch ID as the write ``version``, so the write is a
    no-op if the batch is replayed and fails if another stream wrote the table.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self._commits = VersionedJsonStore(spark, f"{self.location}/_commits")

    def next_version(self) -> int:
        """Return the version of the next write, which is 0 if the table has no commits."""
        return self._commits.count()

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata for ``version`` (default: latest)."""
        version = max(self.next_version() - 1, 0) if version is None else version
        if not self._commits.exists(version):
            raise FileNotFoundError(f"{self.location} has no version {version}")
        metadata = self._commits.read(version)
        folders = tuple(f"{self.location}/{name}" for name in metadata["folders"])
        schema = StructType.fromJson(metadata["schema"])
        return Commit(schema, folders, tuple(metadata["keys"]), metadata.get("stream"))

    def read(
        self,
        version: int | None = None,
        where: Column | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest).

        ``where`` is a predicate on the key columns, applied before updates are merged. If
        ``partitions`` is given, all other partitions are pruned before file listing.
        """
        commit = self.commit(version)
        folders = [
            f
            for f in commit.folders
            if partitions is None or _basename(f) in partitions
        ]
        folder_groups = [[folder] for folder in folders] if commit.keys else [folders]
        layers = [self._scan(commit.schema, *group) for group in folder_groups]
        return _merge_layers_by_key(
            [df if where is None else df.filter(where) for df in layers], commit.keys
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table has no commits."""
        return self.read() if self.next_version() else self._scan(schema)

    def folders_of(self, version: int) -> list[str]:
        """Return the folders added by ``version``."""
        prefix = f"{self.location}/v{version}-"
        return [
            folder
            for folder in self.commit(version).folders
            if folder.startswith(prefix)
        ]

    def partitions_of(self, version: int) -> set[str]:
        """Return the names of the partitions written by ``version``."""
        return set(map(_basename, self.folders_of(version)))

    def appended_by(self, version: int) -> DataFrame:
        """Return the rows added by ``version``."""
        return self._scan(self.commit(version).schema, *self.folders_of(version))

    def is_replay(self, version: int) -> bool:
        """Return whether writing ``version`` would replay the latest commit."""
        return self._pending(version) is None

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, written to a single folder."""
        if (version := self._pending(version)) is not None:
            self._commit(version, df.schema, [self._write(df, version, *partition_by)])

    def append(
        self, df: DataFrame, version: int | None = None, partition_by: str | None = None
    ) -> None:
        """Append ``df``. New columns are allowed and read as null for existing rows."""
        if (version := self._pending(version)) is None:
            return
        if partition_by:
            new_folders = self._write_partitions(df, version, partition_by)
        else:
            new_folders = [self._write(df, version)]
        self._commit(version, df.schema, [*self._folders_before(version), *new_folders])

    def replace_partitions(
        self, df: DataFrame, partition_col: str, version: int | None = None
    ) -> None:
        """Overwrite only the partitions whose ``partition_col`` values appear in ``df``."""
        if (version := self._pending(version)) is not None:
            new_folders = self._write_partitions(
                df.hint("rebalance", partition_col), version, partition_col
            )
            latest_folders = {
                _basename(folder): folder
                for folder in (*self._folders_before(version), *new_folders)
            }
            self._commit(version, df.schema, list(latest_folders.values()))

    @staticmethod
    def append_routed(
        df: DataFrame,
        route: Column,
        targets: Mapping["StoredTable", StructType],
        version: int,
    ) -> None:
        """Append each row to one of several tables, computing and writing it only once.

        ``route`` is the index of the row's table in ``targets``, which maps each table to its
        schema. After a partial failure, a replay commits only to the remaining tables.
        """
        first_table = next(iter(targets))
        spark = df.sparkSession
        staging_path = f"{first_table.location}/_staging/{uuid.uuid4().hex}"
        # With one spare writer, each task can keep a file open per table and avoid sorting.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(targets) + 1)
        }
        with apply_default_settings(spark, writer_settings):
            df.withColumn("_route", route).write.parquet(
                staging_path, partitionBy="_route"
            )
        for index, (table, schema) in enumerate(targets.items()):
            if table._pending(version) is not None:
                staged_folder = f"{staging_path}/_route={index}"
                target_folder = table._new_folder(version)
                make_folder(spark, staged_folder)
                move_folder(spark, staged_folder, target_folder)
                table._commit(
                    version, schema, [*table._folders_before(version), target_folder]
                )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``df`` by ``keys`` using merge-on-read. Keys must be unique within ``df``."""
        if (version := self._pending(version)) is None:
            return
        retained_folders = self._folders_before(version)
        if len(retained_folders) >= MAX_UPSERT_FOLDERS:
            base, *updates = layers = [
                self._scan(df.schema, folder) for folder in retained_folders
            ]
            should_compact_base = sum(
                map(estimate_size_bytes, updates)
            ) >= estimate_size_bytes(base)
            retained_folders = () if should_compact_base else retained_folders[:1]
            df = _merge_layers_by_key([*layers[len(retained_folders) :], df], keys)
        self._commit(
            version, df.schema, [*retained_folders, self._write(df, version)], keys
        )

    def _pending(self, version: int | None) -> int | None:
        """Validate and return the version to write, or None if it replays the latest commit."""
        expected = self.next_version()
        if version is None:
            return expected
        hint = "a table and the checkpoint of its stream must be kept or reset together"
        if version not in (expected, expected - 1):
            raise ValueError(
                f"{self.location} expects version {expected}, not {version}; {hint}"
            )
        if expected and self.commit(expected - 1).stream != getattr(
            version, "stream", None
        ):
            raise ValueError(f"{self.location} was written by another stream; {hint}")
        return version if version == expected else None

    def _folders_before(self, version: int) -> tuple[str, ...]:
        return self.commit(version - 1).folders if version else ()

    def _write(self, df: DataFrame, version: int, *partition_by: str) -> str:
        folder = self._new_folder(version)
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        return folder

    def _write_partitions(
        self, df: DataFrame, version: int, partition_col: str
    ) -> list[str]:
        folder = self._write(df, version, partition_col)
        return [f"{folder}/{name}" for name in list_names(self.spark, folder, "*=*")]

    def _new_folder(self, version: int) -> str:
        return f"{self.location}/v{version}-{uuid.uuid4().hex[:12]}"

    def _commit(
        self,
        version: int,
        schema: StructType,
        folders: Sequence[str],
        keys: Sequence[str] = (),
    ) -> None:
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "folders": [folder.removeprefix(f"{self.location}/") for folder in folders],
            "keys": list(keys),
            "stream": getattr(version, "stream", None),
        }
        self._commits.write(version, metadata)

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        if not folders:
            null = F.lit(None)
            null_columns = [
                null.cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        reader = self.spark.read.schema(schema)
        if "=" not in _basename(folders[0]):
            return reader.parquet(*folders)
        # Partitions span the folders of multiple writes, and Spark puts the partition column last.
        reader = reader.options(
            basePath=self.location, ignoreInvalidPartitionPaths=True
        )
        with apply_small_file_settings(self.spark):
            return reader.parquet(*folders).select(*map(quoted, schema.names))


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _merge_layers_by_key(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key across layers. The large base layer is only anti-joined."""
    base, *updates = layers
    if not updates:
        return base
    changes = updates[0]
    if len(updates) > 1:
        indexed_updates = [
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(updates)
        ]
        latest_values = [
            F.max_by(name, "_layer").alias(name)
            for name in base.columns
            if name not in keys
        ]
        changes = (
            reduce(DataFrame.unionByName, indexed_updates)
            .groupBy(*keys)
            .agg(*latest_values)
        )
    base, changes = base.alias("base"), changes.alias("changed")
    return base.join(
        changes, null_safe_join_condition("base", "changed", keys), "left_anti"
    ).unionByName(changes)
