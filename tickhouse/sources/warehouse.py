"""Manage tables that share a root directory and a catalog schema."""

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tickhouse.functions.columns import quoted
from tickhouse.session import new_scratch_path
from tickhouse.sources.files import make_folder, qualify_path
from tickhouse.sources.saved_schema import SchemaHistory
from tickhouse.sources.stored_table import StoredTable

# Partition column of an append-only table, identifying the commit that wrote each row.
COMMIT_VERSION = "_commit_version"
# Table property that tracks how many commit versions are registered in the catalog.
_PUBLISHED_VERSIONS = "published_versions"


def published_name(
    name: str, alias: str | None = None, prefix: str | None = None
) -> str:
    """Return the trimmed alias, falling back to ``name``, with ``prefix_`` prepended if set."""
    return "_".join(filter(None, [prefix, (alias or "").strip() or name]))


class Warehouse:
    """Storage for a job's tables and streaming checkpoints.

    ``prefix`` is prepended to every name so that multiple users can share a location and schema.
    If ``schema`` is omitted, its name is derived from the location. All state is stored in files,
    so a job rerun in a new session finds its tables and re-registers them in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        schema: str | None = None,
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.prefix = prefix
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.schema = schema or f"tickhouse_{digest[:12]}"

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str = "") -> "Warehouse":
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix)

    def path(self, name: str) -> str:
        """Return the directory of a table."""
        return f"{self.location}/{published_name(name, prefix=self.prefix)}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.location}/checkpoints/{published_name(stream_name, prefix=self.prefix)}"

    def identifier(self, name: str) -> str:
        """Return the quoted, schema-qualified SQL identifier of a table."""
        return (
            f"{self._quoted_schema}.{quoted(published_name(name, prefix=self.prefix))}"
        )

    def stored(self, name: str) -> StoredTable:
        """Return the versioned table stored under ``name``."""
        return StoredTable(self.spark, self.path(name))

    def saved_schema(self, name: str) -> SchemaHistory:
        """Return the schema history used to ingest files into the table ``name``."""
        return SchemaHistory(self.spark, f"{self.path(name)}/_schemas")

    def table_scan(self, name: str) -> DataFrame:
        """Refresh a table and read it through the catalog."""
        self.spark.catalog.refreshTable(self.identifier(name))
        return self.spark.table(self.identifier(name))

    def create_typed_table(
        self, name: str, schema: StructType, comment: str, location: str | None = None
    ) -> str:
        """Create a table and its catalog schema if they do not exist, and return its identifier.

        If ``location`` is given, the table is registered over the existing Parquet data there.
        """
        if location is None:
            make_folder(self.spark, self.path(name))
        self._create(
            name, schema, comment, qualify_path(self.spark, location or self.path(name))
        )
        return self.identifier(name)

    def materialize_view(
        self, df: DataFrame, name: str, comment: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df``, set its comment and read it back through the catalog.

        The catalog entry is updated only after the write completes, so a failed refresh leaves the
        previous version readable.
        """
        catalog = self.spark.catalog
        identifier = self.identifier(name)
        is_registered = self._is_registered(identifier)
        table = self.stored(name)
        table.replace(df, partition_by=partition_by)
        (data_path,) = table.commit().folders
        if is_registered and not partition_by and self._can_move(identifier, df):
            self.spark.sql(
                f"ALTER TABLE {identifier} SET LOCATION {_to_sql_literal(data_path)}"
            )
            self.spark.sql(
                f"COMMENT ON TABLE {identifier} IS {_to_sql_literal(comment)}"
            )
        else:
            if is_registered:
                # Dropping an external table removes its catalog entry but keeps its data files.
                self.spark.sql(f"DROP TABLE {identifier}")
            self._create(name, df.schema, comment, data_path, partition_by)
            if partition_by:
                catalog.recoverPartitions(identifier)
        return self.table_scan(name)

    def publish_appended(
        self,
        name: str,
        schema: StructType,
        comment: str,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Register all appends to the stored table ``name`` in the catalog, and return the table.

        The catalog table is created if missing, or recreated if its column names differ. Each append
        becomes one partition, or one per value of ``partition_by``, so filters on
        ``_commit_version`` benefit from partition pruning.
        """
        table = self.stored(name)
        identifier = self.identifier(name)
        versioned_schema = StructType(
            [*schema, StructField(COMMIT_VERSION, LongType())]
        )
        if self._is_registered(identifier):
            if set(self.spark.table(identifier).columns) != set(versioned_schema.names):
                self.spark.sql(f"DROP TABLE {identifier}")
        make_folder(self.spark, table.location)
        partition_columns = [COMMIT_VERSION, *filter(None, [partition_by])]
        self._create(name, versioned_schema, comment, table.location, partition_columns)

        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
        new_versions = range(
            int(properties.get(_PUBLISHED_VERSIONS, 0)), table.next_version()
        )
        partition_clauses = " ".join(
            f"PARTITION ({_format_partition_spec(version, path)}) LOCATION {_to_sql_literal(path)}"
            for version in new_versions
            for path in table.folders_of(version)
        )
        if partition_clauses:
            alter_sql = f"ALTER TABLE {identifier}"
            self.spark.sql(f"{alter_sql} ADD IF NOT EXISTS {partition_clauses}")
            self.spark.sql(
                f"{alter_sql} SET TBLPROPERTIES ({_PUBLISHED_VERSIONS} = {new_versions.stop})"
            )
        return self.table_scan(name).select(*map(quoted, schema.names))

    def publish_model(
        self,
        df: DataFrame,
        name: str,
        comment: str,
        alias: str | None = None,
        as_view: bool = False,
    ) -> str:
        """Publish a model under its prefixed alias or name, and return its SQL identifier.

        With ``as_view``, create a session-scoped temporary view instead of writing a table.
        """
        if as_view:
            view_name = quoted(published_name(name, alias, self.prefix))
            df.createOrReplaceTempView(view_name)
            return view_name
        self.materialize_view(df, published_name(name, alias), comment)
        return self.identifier(published_name(name, alias))

    @property
    def _quoted_schema(self) -> str:
        return ".".join(map(quoted, self.schema.split(".")))

    def _is_registered(self, identifier: str) -> bool:
        """Return whether the table exists. Raise if it is not external, as all warehouse tables are."""
        exists = self.spark.catalog.tableExists(identifier)
        if exists and self.spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(
                f"{identifier} is taken by a table that belongs to something else"
            )
        return exists

    def _can_move(self, identifier: str, df: DataFrame) -> bool:
        """Return whether the catalog table is unpartitioned and matches the schema of ``df``."""
        columns = self.spark.catalog.listColumns(identifier)
        return [(c.name, c.dataType, c.isPartition) for c in columns] == [
            (name, data_type, False) for name, data_type in df.dtypes
        ]

    def _create(
        self,
        name: str,
        schema: StructType,
        comment: str,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        schema_location = _to_sql_literal(self.location)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._quoted_schema} LOCATION {schema_location}"
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_to_sql_literal(location)} COMMENT {_to_sql_literal(comment)}"
        )


def _format_partition_spec(version: int, path: str) -> str:
    version_spec = f"{COMMIT_VERSION} = {version}"
    column, _, value = map(unquote, path.rpartition("/")[2].partition("="))
    if not value:
        return version_spec
    is_null = value == "__HIVE_DEFAULT_PARTITION__"
    return f"{version_spec}, {quoted(column)} = {'NULL' if is_null else _to_sql_literal(value)}"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
