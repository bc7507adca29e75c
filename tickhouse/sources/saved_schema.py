"""Persist a schema across runs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickhouse.sources.files import VersionedJsonStore


class SchemaHistory:
    """The version history of a schema, stored in ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._versions = VersionedJsonStore(spark, location)

    def load(self) -> StructType | None:
        """Return the latest schema, or None if none has been saved."""
        version_count = self._versions.count()
        return (
            StructType.fromJson(self._versions.read(version_count - 1))
            if version_count
            else None
        )

    def save(self, schema: StructType) -> None:
        """Save ``schema`` as a new version if it differs from the latest one."""
        if schema != self.load():
            self._versions.write(self._versions.count(), schema.jsonValue())
