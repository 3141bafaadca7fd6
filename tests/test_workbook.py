"""Workbook decoding into cells, on a workbook built by the test."""

import datetime as dt
import io
import zipfile

from wagelens.schemas import LANDED_FILES
from wagelens.sources.workbook import excel_scan, workbook_body_cells, workbook_cells, workbook_rejections

WORKBOOK = """<?xml version="1.0"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>"""
RELS = """<?xml version="1.0"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>"""
SHARED = """<?xml version="1.0"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Kraj</t></si><si><t>2026</t></si><si><r><t>Pra</t></r><r><t>ha</t></r></si></sst>"""
SHEET = """<?xml version="1.0"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
<row r="2"><c r="B2" t="s"><v>2</v></c><c r="C2"><v>45785</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>Brno</t></is></c><c r="C4" t="str"><v>-</v></c></row>
</sheetData></worksheet>"""


def _xlsx(sheet: str = SHEET) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", SHEET.replace("Brno", "Other"))
    return buf.getvalue()


def test_first_sheet_below_header():
    assert workbook_cells(_xlsx()) == [
        (0, 1, "Kraj", "Praha"), (0, 2, "2026", "45785.0"),
        (2, 1, "Kraj", "Brno"), (2, 2, "2026", "-"),
    ]


def test_header_row_parameter():
    cells = workbook_cells(_xlsx(), header_row=1)
    assert cells[0] == (1, 1, "Praha", "Brno")


def test_decoder_in_tasks(spark):
    bodies = spark.createDataFrame(
        [("a.xlsx", bytearray(_xlsx())), ("b.xls", bytearray(b"\xd0\xcf\x11\xe0 legacy")), ("c.xlsx", None)],
        "file string, content binary",
    )
    rows = workbook_body_cells(bodies, ["file"]).collect()
    assert {r["file"] for r in rows} == {"a.xlsx"} and len(rows) == 4


def test_number_as_header_keeps_its_text():
    sheet = SHEET.replace('<c r="C1" t="s"><v>1</v></c>', '<c r="C1"><v>2026</v></c>')
    assert workbook_cells(_xlsx(sheet)) == workbook_cells(_xlsx())


def test_unreadable_workbooks_are_named(spark):
    # Damaged on purpose: one body cut short, one with a text number that does not exist.
    cut, lost = _xlsx()[:300], _xlsx(SHEET.replace('t="s"><v>2</v>', 't="s"><v>99</v>'))
    bodies = {"good.xlsx": _xlsx(), "cut.xlsx": cut, "lost.xlsx": lost, "none.xlsx": None, "page.xlsx": b"<html>", "a.csv": b"x"}
    rows = [(url, dt.datetime(2026, 1, 1), 200, body and bytearray(body)) for url, body in bodies.items()]
    landed = spark.createDataFrame([*rows, ("gone.xlsx", dt.datetime(2026, 1, 1), 404, None)], LANDED_FILES)
    cells = excel_scan(landed)
    assert {r.file for r in cells.collect()} == {"good.xlsx"}
    reasons = {r.file: r.reason for r in workbook_rejections(landed, cells).collect()}
    assert reasons.keys() == {"cut.xlsx", "lost.xlsx", "none.xlsx", "page.xlsx"} and reasons["none.xlsx"] == "no body"
