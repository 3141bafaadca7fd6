"""Reading the first sheet of landed ``.xlsx`` workbooks into cells.

A workbook is a zip of XML parts; the decoder reads the first sheet named in
the workbook, resolves shared and inline strings and emits one cell row per
present cell below the header row, in the same layout as CSV bodies:
``(file, row_no, col_no, header, cell)``.  Legacy binary ``.xls`` files are
not decoded.  Decoding runs inside tasks where the bodies sit.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wagelens.sources.csv_files import CELL_FIELDS, latest_landings
from wagelens.sources.html_nodes import decoded_rows, spread

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ZIP_MAGIC = b"PK\x03\x04"

# What a truncated or damaged workbook raises while it is decoded.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, LookupError, ET.ParseError, StopIteration, ValueError)

_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{MAIN_NS}t"))


def _number_text(v: str) -> str:
    try:
        return str(float(v))
    except ValueError:
        return v


def sheet_grid(content: bytes, header_row: int = 0) -> dict[tuple[int, int], str | None]:
    """``{(row, col): text}`` of the first sheet's present cells (0-based).

    Numbers read as decimals (``45785.0``), but as stored in the header row, where they are names (``2026``).
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = next(wb.iter(f"{MAIN_NS}sheet"))
    rid = first.get(f"{REL_NS}id")
    target = "worksheets/sheet1.xml"
    if "xl/_rels/workbook.xml.rels" in names:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    sheet = ET.fromstring(zf.read(path))
    grid: dict[tuple[int, int], str | None] = {}
    for r_i, row in enumerate(sheet.iter(f"{MAIN_NS}row")):
        row_no = int(row.get("r", r_i + 1)) - 1
        for c_i, c in enumerate(row.iter(f"{MAIN_NS}c")):
            m = _REF.match(c.get("r", ""))
            col_no = _col_index(m.group(1)) if m else c_i
            kind = c.get("t", "n")
            v = c.find(f"{MAIN_NS}v")
            if kind == "inlineStr":
                is_ = c.find(f"{MAIN_NS}is")
                text = _text_of(is_) if is_ is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "n":
                text = v.text if row_no == header_row else _number_text(v.text)
            elif kind == "b":
                text = "True" if v.text == "1" else "False"
            else:
                text = v.text
            grid[(row_no, col_no)] = text if text != "" else None
    return grid


def workbook_cells(content: bytes, header_row: int = 0) -> list[tuple]:
    """``(row_no, col_no, header, cell)`` below ``header_row`` of the first sheet."""
    grid = sheet_grid(content, header_row)
    if not grid:
        return []
    width = max(c for _, c in grid) + 1
    headers = [grid.get((header_row, c)) or f"Unnamed: {c}" for c in range(width)]
    out = []
    for (r, c), text in sorted(grid.items()):
        if r > header_row:
            out.append((r - header_row - 1, c, headers[c], text))
    return out


def _readable_cells(content: bytes, header_row: int) -> list[tuple]:
    """The cells of a body, none if it is no readable workbook."""
    try:
        return workbook_cells(content, header_row) if content.startswith(ZIP_MAGIC) else []
    except UNREADABLE:
        return []


def workbook_body_cells(bodies: DataFrame, keys: list[str], header_row: int = 0) -> DataFrame:
    """Cells of every workbook body in ``bodies`` (``keys`` + ``content``)."""
    schema = T.StructType([bodies.schema[k] for k in keys] + CELL_FIELDS)
    fn = decoded_rows(list(keys), "content", to_arrow_schema(schema), lambda content: _readable_cells(content, header_row))
    return spread(bodies.select(*keys, "content")).mapInArrow(fn, schema)


def excel_scan(landed_files: DataFrame, header_row: int = 0) -> DataFrame:
    """Cells of each url's latest successful workbook landing (``file`` = url)."""
    bodies = latest_landings(landed_files, successful_only=True)
    return workbook_body_cells(bodies.withColumnRenamed("url", "file"), ["file"], header_row)


def workbook_rejections(landed_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Successfully fetched ``.xlsx`` files without any cell, and why: no body, or one that cannot be read."""
    fetched = landed_files.where((F.col("http_status") == 200) & F.lower("url").endswith(".xlsx"))
    files = fetched.groupBy(F.col("url").alias("file")).agg(F.max(F.col("content").isNotNull()).alias("_body"))
    reason = F.when(F.col("_body"), "not a readable workbook, or no row below its header").otherwise("no body")
    return files.join(cells.select("file").distinct(), "file", "left_anti").select("file", reason.alias("reason"))
