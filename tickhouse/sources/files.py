"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def list_names(spark: SparkSession, location: str, pattern: str = "*") -> list[str]:
    """List names matching a glob ``pattern`` in a small folder, or ``[]`` if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    hadoop = spark._jvm.org.apache.hadoop.fs
    entries = hadoop.FileUtil.stat2Paths(
        file_system.listStatus(path, hadoop.GlobFilter(pattern))
    )
    return sorted(entry.getName() for entry in entries)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    return _read_json(*_resolve_hadoop_path(spark, location))


def _read_json(file_system, path) -> Any:
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class VersionedJsonStore:
    """A folder of immutable JSON documents, versioned sequentially from 0."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system, self._folder = _resolve_hadoop_path(spark, location)

    def count(self) -> int:
        """Count the documents, using binary search to avoid listing the folder."""
        low, high = -1, 0
        while self.exists(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.exists(mid) else (low, mid)
        return high

    def exists(self, version: int) -> bool:
        return self._file_system.exists(self._path(version))

    def read(self, version: int) -> Any:
        return _read_json(self._file_system, self._path(version))

    def write(self, version: int, document: Any) -> None:
        """Write a document atomically, without overwriting an existing version."""
        temp_path = self._path_class(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        target_path = self._path(version)
        if self.exists(version) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has added {target_path.toString()}")

    def _path(self, version: int):
        return self._path_class(self._folder, f"{version:010d}.json")
