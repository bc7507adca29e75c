"""Tests for reading Excel report workbooks."""

import io
import sys
import zipfile
from types import SimpleNamespace

import pytest

from tests.helpers import day, rows, sql_rows
from tickhouse.plans.report_refresh import refresh_reports
from tickhouse.sources import workbooks

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# A handwritten workbook that covers the different ways a cell can be stored.
WORKBOOK_PARTS = {
    "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>
        <sheet name="Rates &amp; Bonds" sheetId="1" r:id="rId2"/>
        <sheet name="Notes" sheetId="2" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships>
        <Relationship Id="rId1" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/b.xml"/>
        <Relationship Id="rId2" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/a.xml"/>
        <Relationship Id="rId3" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>
        </Relationships>""",
    "xl/strings.xml": f"""<sst {MAIN_XMLNS}><si><t>Futures</t></si>
        <si><r><t>QX</t></r><r><t>TN</t></r><rPh><t>reading aid</t></rPh></si></sst>""",
    "xl/worksheets/a.xml": f"""<worksheet {MAIN_XMLNS}><sheetData><row r="3">
        <c r="A3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c><c r="D3"/>
        <c r="E3"><f>6*2</f><v>12</v></c></row></sheetData></worksheet>""",
    "xl/worksheets/b.xml": f"""<worksheet {MAIN_XMLNS}><sheetData><row/>
        <row><c t="inlineStr"><is><t xml:space="preserve"> é_x0001_ </t></is></c></row>
        </sheetData></worksheet>""",
}


@pytest.mark.parametrize(
    "name", ["report_20260203.xlsx", "R_20260203.XLS", "r_2026-02-03_7.Xlsx"]
)
def test_preserves_cell_positions_and_refreshes_reports(
    spark, warehouse, tmp_path, name
):
    (tmp_path / "in").mkdir()
    with zipfile.ZipFile(tmp_path / "in" / name, "w") as archive:
        for part, xml in WORKBOOK_PARTS.items():
            archive.writestr(part, xml)

    sheet_rows = workbooks.read_workbooks(spark, str(tmp_path / "in"))
    assert rows(sheet_rows, "sheet_name", "row_no", "cells") == [
        ("Notes", 1, []),
        ("Notes", 2, [" é\x01 "]),
        ("Rates & Bonds", 3, ["Futures", None, "QXTN", None, "12"]),
    ]
    summary = refresh_reports(warehouse, sheet_rows)
    assert rows(summary, "report_date", "total_contracts") == [
        (day("2026-02-03"), 12.0)
    ]


def test_reads_open_xml_files_from_other_software(sample_dir):
    files = sql_rows(
        f"SELECT workbook, content FROM '{sample_dir}/report_workbooks.parquet'", ""
    )
    xlsx_files = [file for file in files if zipfile.is_zipfile(io.BytesIO(file[1]))]
    assert xlsx_files
    for name, content in xlsx_files:
        first_cells = {
            cells[0]
            for _, _, cells in workbooks.iter_sheet_rows(name, content)
            if cells
        }
        assert "Sum" in first_cells, name


def test_unreadable_workbook_error_includes_file_name(spark, tmp_path):
    # Deliberately corrupt synthetic content.
    (tmp_path / "broken.xlsx").write_bytes(b"PK but no archive")
    with pytest.raises(Exception, match="cannot read the workbook broken.xlsx"):
        workbooks.read_workbooks(spark, str(tmp_path)).collect()


def test_converts_legacy_xls_cells_to_strings(monkeypatch):
    # Stub the optional xlrd dependency, which returns floats for numbers and "" for blank cells.
    sheet = SimpleNamespace(
        name="S", nrows=1, row_values=lambda _: ["a", "", 1200.0, 0.5]
    )
    book = SimpleNamespace(sheets=lambda: [sheet])
    monkeypatch.setitem(
        sys.modules, "xlrd", SimpleNamespace(open_workbook=lambda **_: book)
    )
    assert list(workbooks.iter_sheet_rows("old.xls", b"")) == [
        ("S", 1, ["a", None, "1200", "0.5"])
    ]
