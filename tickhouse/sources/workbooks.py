"""Read Excel workbooks as one array of string cells per worksheet row.

Workbooks are parsed in parallel on the executors, without a shuffle. Office Open XML files need
only the standard library. Legacy binary files need the optional ``xlrd`` package on the executors.
"""

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickhouse.sources.landing import extract_file_name

SheetRow = tuple[str, int, list[str | None]]

_ROWS_PER_BATCH = 10_000
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read every sheet of the ``.xls`` and ``.xlsx`` files under ``path``.

    ``row_no`` is 1-based within each sheet, and blank cells are null. ``report_date`` is parsed from
    the first ``YYYYMMDD`` or ``YYYY-MM-DD`` in the file name. Extensions are case-insensitive, and
    the format is detected from the file content.
    """
    file_glob = "*.[xX][lL][sS]{,[xX]}"
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    workbooks_df = files_df.select(
        extract_file_name(F.col("path")).alias("workbook"), "content"
    )
    date_str = F.regexp_substr("workbook", F.lit(r"(?<!\d)\d{4}(-?)\d\d\1\d\d(?!\d)"))
    return workbooks_df.mapInArrow(
        _parse_workbook_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
    ).select(
        "workbook",
        "sheet_name",
        "row_no",
        F.try_to_date(F.replace(date_str, F.lit("-")), "yyyyMMdd").alias("report_date"),
        "cells",
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (file_name, *row)
        for batch in batches
        for file_name, content in zip(batch["workbook"].to_pylist(), batch["content"])
        for row in iter_sheet_rows(file_name, content.as_py())
    )
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_SHEET_ROW_SCHEMA)


def iter_sheet_rows(file_name: str, content: bytes) -> Iterator[SheetRow]:
    """Yield the sheet name, row number and cells for each row in a workbook."""
    try:
        yield from (
            _iter_xlsx_rows(content)
            if content.startswith(b"PK")
            else _iter_xls_rows(content)
        )
    except Exception as error:
        raise ValueError(f"cannot read the workbook {file_name}: {error}") from error


def _iter_xlsx_rows(content: bytes) -> Iterator[SheetRow]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        part_paths = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target"))[1:] for rel in rels
        }
        shared_strings = [
            _parse_rich_text(item)
            for rel in rels
            if rel.get("Type").endswith("/sharedStrings")
            for item in _iter_xml_elements(archive, part_paths[rel.get("Id")], "si")
        ]
        for sheet in _iter_xml_elements(archive, "xl/workbook.xml", "sheet"):
            rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
            row_no = 0
            for row in _iter_xml_elements(archive, part_paths[rel_id], "row"):
                row_no = int(row.get("r", row_no + 1))
                yield sheet.get("name"), row_no, _cells(row, shared_strings)


def _iter_xml_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an XML part, clearing each after use to limit memory usage."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> list[str | None]:
    cells: list[str | None] = []
    for cell in row.iterfind("{*}c"):
        column_no = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            column_no = 26 * column_no + ord(letter) - ord("A") + 1
        cells.extend([None] * (column_no - 1 - len(cells)))
        value = cell.findtext("{*}v")
        inline_string = cell.find("{*}is")
        if inline_string is not None:
            value = _parse_rich_text(inline_string)
        elif value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        cells.append(value)
    return cells


def _parse_rich_text(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    # Characters that are invalid in XML are escaped as _xHHHH_.
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _iter_xls_rows(content: bytes) -> Iterator[SheetRow]:
    try:
        import xlrd
    except ImportError as error:
        raise ImportError("legacy binary workbooks need the xlrd package") from error
    for sheet in xlrd.open_workbook(file_contents=content).sheets():
        for row_index in range(sheet.nrows):
            cells = [
                (
                    repr(value).removesuffix(".0")
                    if isinstance(value, float)
                    else str(value) or None
                )
                for value in sheet.row_values(row_index)
            ]
            yield sheet.name, row_index + 1, cells
