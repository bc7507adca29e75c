"""Write and list files in landing folders.

Writing and listing run on executors. Files are written atomically and existing files are skipped,
so task retries are idempotent. Characters that are invalid in Hadoop paths are percent-encoded on
write and decoded by every landing folder reader.
"""

import itertools
import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import partial, reduce
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.session import apply_default_settings, materialize
from tickhouse.sizing import repartition_small_input
from tickhouse.sources.files import make_folder, qualify_path

LANDING_CSV_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}

_TEMP_FILE_PREFIX = ".landing-"
_PATHS_PER_BATCH = 10_000


def apply_small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune Spark for reading many small files, keeping explicit session settings.

    By default, Spark packs at most 32 files into a task however small they are, launches one
    listing task per file in a micro-batch, fetches block locations for every file, and coalesces
    all partitions of a small batch into a single write task.
    """
    num_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }
    return apply_default_settings(spark, settings)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, returning it unchanged if the encoding is invalid."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def extract_file_name(path: Column) -> Column:
    """Return the original file name by percent-decoding the basename of ``path``."""
    return percent_decode(F.substring_index(path, "/", -1))


def land_files(
    files: DataFrame, folder: str, content_col: str = "file_text", num_shards: int = 64
) -> None:
    """Write each row's text or binary content to a file named by ``file_name``.

    Files are hashed by name into ``num_shards`` subfolders. Spark only parallelizes file listing
    across executors when there are more than 32 subfolders.
    """
    shard = F.pmod(F.xxhash64("file_name"), F.lit(num_shards)).cast("string")
    write_file_chunks(
        repartition_small_input(files, "file_name"),
        folder,
        shard,
        F.col("file_name"),
        F.col(content_col),
    )


def write_file_chunks(
    df: DataFrame,
    folder: str,
    shard: Column,
    name: Column,
    piece: Column,
    header: str = "",
) -> None:
    """Write each file ``folder/shard/name`` as ``header`` followed by its rows' ``piece`` values.

    All rows for a file must be contiguous within a single partition.
    """
    spark = df.sparkSession
    make_folder(spark, folder)
    path = F.concat_ws("/", shard, name)
    content = F.coalesce(piece.cast("binary"), F.lit(b""))
    chunks = df.select(path.alias("path"), content.alias("piece"))
    write_partition = partial(
        _write_files, qualify_path(spark, folder), header.encode()
    )
    chunks.mapInArrow(write_partition, "files long").write.save(
        format="noop", mode="append"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the name and size of every file under ``folder``.

    Spark's file sources skip empty files, so folders are listed directly, once each in
    breadth-first order. Listing tasks stream out names only. These are repartitioned before the
    size lookup, so even a single flat folder is processed by all executors.
    """
    location = qualify_path(spark, folder)
    schema = "path string, size_bytes long"
    is_folder = F.col("size_bytes").isNull()
    file_name = extract_file_name(F.col("path"))
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
    levels = []
    while not levels or not folders.isEmpty():
        paths = folders.mapInArrow(
            partial(_list_folder_entries, location), "path string"
        )
        repartitioned_paths = paths.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        paths_with_sizes = repartitioned_paths.mapInArrow(
            partial(_add_file_sizes, location), schema
        )
        levels.append(materialize(paths_with_sizes, "files"))
        folders = levels[-1].filter(is_folder)
    return (
        reduce(DataFrame.union, levels)
        .filter(~is_folder)
        .select(
            file_name.alias("file_name"),
            "size_bytes",
            file_name.endswith(".csv").alias("is_csv"),
        )
    )


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _encode_file_name(name: str) -> str:
    """Percent-encode a name, including a leading dot or underscore that Spark treats as hidden."""
    if not name:
        raise ValueError("a file needs a name")
    encoded = quote(name, safe="")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded


def _write_files(
    location: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(location)
    file_chunks = itertools.chain.from_iterable(map(_concat_file_chunks, batches))
    files_written = 0
    for path, chunks in itertools.groupby(file_chunks, itemgetter(0)):
        shard, _, name = path.partition("/")
        target_path = f"{root}/{shard}/{_encode_file_name(name)}"
        if file_system.get_file_info(target_path).is_file:
            continue
        file_system.create_dir(f"{root}/{shard}")
        temp_path = f"{root}/{shard}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.write(header)
            for _, chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, target_path)
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def _concat_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate each file's consecutive chunks into ``(path, content)`` pairs (vectorized)."""
    path_runs = pc.run_end_encode(batch["path"])
    chunks = batch["piece"]
    chunk_lists = pa.ListArray.from_arrays([0, *path_runs.run_ends.to_pylist()], chunks)
    contents = pc.binary_join(chunk_lists, pa.scalar(b"", chunks.type))
    return zip(path_runs.values.to_pylist(), contents.to_pylist())


def _list_folder_entries(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each input folder. All paths are relative to ``location``."""
    file_system, root = _resolve_file_system(location)
    paths = (
        f"{folder}/{name}"
        for batch in batches
        for folder in batch["path"].to_pylist()
        for name in _iter_entry_names(file_system, root + folder)
        if not name.startswith(_TEMP_FILE_PREFIX)
    )
    while path_batch := list(itertools.islice(paths, _PATHS_PER_BATCH)):
        yield pa.record_batch({"path": path_batch})


def _iter_entry_names(file_system: fs.FileSystem, folder: str) -> Iterator[str]:
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (entry.name for entry in entries)
    else:
        # Arrow cannot stream a remote listing; it returns all entries at once.
        yield from (
            entry.base_name
            for entry in file_system.get_file_info(fs.FileSelector(folder))
        )


def _add_file_sizes(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``size_bytes`` (null for folders) and drop paths that no longer exist."""
    file_system, root = _resolve_file_system(location)
    for batch in batches:
        file_infos = file_system.get_file_info(
            [root + path for path in batch["path"].to_pylist()]
        )
        batch_with_sizes = batch.append_column(
            "size_bytes", pa.array([info.size for info in file_infos], pa.int64())
        )
        yield batch_with_sizes.filter(
            [info.type != fs.FileType.NotFound for info in file_infos]
        )
