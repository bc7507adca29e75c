"""Read CSV files with varying headers, attaching the file's header to each record.

Small files are read whole and parsed in the same task, without a shuffle. Large files are read
line by line in parallel, and multiline records are then reassembled. Both code paths produce the
same records for any input, including malformed CSV.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.functions.csv_text import first_record, split_fields, split_records
from tickhouse.operators.skew import salted_join
from tickhouse.session import materialize
from tickhouse.sources.landing import (
    LANDING_CSV_OPTIONS,
    extract_file_name,
    percent_decode,
)
from tickhouse.sources.tables import build_file_stream_reader

MAX_WHOLE_FILE_BYTES = 32 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def scan_csv_files(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively scan ``folder`` for ``*.csv`` files.

    Returns ``path``, ``is_large`` and ``text``, which is null for large files.
    """
    reader = build_file_stream_reader(spark) if streaming else spark.read
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **LANDING_CSV_OPTIONS
    )
    files = files.withColumn("is_large", F.col("length") > whole_file_bytes)
    # The size filter is pushed down to the scan, so large files are never loaded whole.
    small_files = files.filter("NOT is_large").select(
        "path", "is_large", evaluate_once(text=_decode_file_text())
    )
    large_files = files.filter("is_large").select("path", "is_large")
    return small_files.unionByName(large_files, allowMissingColumns=True)


def read_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV ``file_name`` with its earliest modification time as ``landed_at``."""
    files = spark.read.load(folder, "binaryFile", **LANDING_CSV_OPTIONS)
    files_by_name = files.groupBy(extract_file_name(F.col("path")).alias("file_name"))
    return files_by_name.agg(F.min("modificationTime").alias("landed_at"))


class CsvContent(NamedTuple):
    """Headers and records parsed from CSV files.

    ``headers`` contains the ``file_name`` and ``header`` of every non-empty file. ``records``
    contains those columns plus each record's ``fields``, which is null for the header record.
    """

    headers: DataFrame
    records: DataFrame


def parse_csv_files(files: DataFrame, quoted_empty_value: str = "") -> CsvContent:
    """Parse :func:`scan_csv_files` output, or one micro-batch of it, into headers and records."""
    small_files = files.filter("NOT is_large").select(
        extract_file_name(F.col("path")).alias("file_name"),
        evaluate_once(header=split_fields(first_record("text"))),
        "text",
    )
    headers = small_files.filter(F.col("header").isNotNull()).drop("text")
    raw_records = small_files.select(
        "file_name", "header", F.posexplode(split_records("text"))
    )
    fields = F.when(F.col("pos") > 0, split_fields("col", quoted_empty_value))
    records = raw_records.select("file_name", "header", evaluate_once(fields=fields))

    large_file_records = _read_large_file_records(files, quoted_empty_value)
    if large_file_records is None:
        return CsvContent(headers, records)
    large_file_headers = large_file_records.filter(F.col("fields").isNull()).drop(
        "fields"
    )
    return CsvContent(
        headers.unionByName(large_file_headers), records.unionByName(large_file_records)
    )


def _decode_file_text() -> Column:
    """Decode file content, stripping the BOM and final line ending to match Spark's line reader."""
    text = F.col("content").cast("string")
    bom_length = F.when(text.startswith("\N{BYTE ORDER MARK}"), 3).otherwise(0)
    ends_with_eol = text.endswith("\n") | text.endswith("\r")
    eol_length = F.when(text.endswith("\r\n"), 2).when(ends_with_eol, 1).otherwise(0)
    return F.substring(
        "content", bom_length + 1, F.length("content") - bom_length - eol_length
    ).cast("string")


def _read_large_file_records(
    files: DataFrame, quoted_empty_value: str
) -> DataFrame | None:
    """Read the records of the large files, or return None if there are no large files.

    Only paths are collected to the driver, where Spark's file index already holds them.
    """
    paths = [row.path for row in files.filter("is_large").select("path").collect()]
    if not paths:
        return None
    records = materialize(
        _assemble_multiline_records(_read_numbered_lines(files.sparkSession, paths)),
        "csv-records",
    )
    headers = records.groupBy("path").agg(
        F.min("place").alias("header_place"),
        split_fields(F.min_by("record", "place")).alias("header"),
    )
    fields = split_fields("record", quoted_empty_value)
    return salted_join(records, materialize(headers, "csv-headers"), ["path"]).select(
        extract_file_name(percent_decode(F.col("path"))).alias("file_name"),
        "header",
        F.when(F.col("place") != F.col("header_place"), fields).alias("fields"),
    )


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their file position (``place``), materialized to keep line IDs stable."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("toggles"),
        "value",
    )
    return materialize(lines, "csv-lines").withColumn(
        "place", F.struct("block", "line")
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into non-empty CSV records.

    A line with an odd number of quotes opens or closes a quoted field. A running count of these
    lines per file, computed across blocks and then within each block, identifies record boundaries.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("path").orderBy("block").rowsBetween(*preceding_frame)
    )
    line_window = (
        Window.partitionBy("path", "block")
        .orderBy("line")
        .rowsBetween(*preceding_frame)
    )
    # One row per file split.
    blocks = (
        lines.groupBy("path", "block")
        .agg(F.sum("toggles").alias("toggles"))
        .select(
            "path", "block", F.sum("toggles").over(block_window).alias("before_block")
        )
    )
    preceding_toggles = F.zeroifnull("before_block") + F.zeroifnull(
        F.sum("toggles").over(line_window)
    )
    lines_with_counts = lines.join(blocks, ["path", "block"]).withColumn(
        "before", preceding_toggles
    )

    is_single_line = (F.col("before") % 2 == 0) & (F.col("toggles") == 0)
    single_line_records = lines_with_counts.filter(is_single_line).select(
        "path", "place", "value"
    )
    # Each collected list holds the lines of a single record.
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    multiline_records = (
        lines_with_counts.filter(~is_single_line)
        .groupBy("path", F.floor(F.col("before") / 2).alias("span"))
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_lines, "\n").alias("value"),
        )
        .drop("span")
    )
    record = F.regexp_replace("value", r"\r\z", "").alias("record")
    return (
        single_line_records.unionByName(multiline_records)
        .select("path", "place", record)
        .filter("record != ''")
    )
