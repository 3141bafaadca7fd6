"""Source choice checked against a plain-Python re-implementation."""

import csv
import io
import re

import pyarrow.parquet as pq

from wagelens.operators.cleaning import NUMBER_PATTERN
from wagelens.operators.sourcing import SourceChoice
from wagelens.sources.tables import Tables

NUM = re.compile(NUMBER_PATTERN[1:-1])
NULLS = {"", "NA", "NaN", "null"}


def _csv_cells(content: bytes):
    text = content.decode("utf-8", errors="replace")
    text = text[1:] if text.startswith("\ufeff") else text
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return {}, 0
    header, records = rows[0], rows[1:]
    if any(len(r) > len(header) for r in records):
        return {}, 0
    cells = {}
    for i, r in enumerate(records):
        for j in range(len(header)):
            v = r[j] if j < len(r) else None
            cells[(i, j)] = None if v is None or v in NULLS else v
    return cells, len(records)


def _clean(cells):
    rows = {r for (r, c), v in cells.items() if v is not None}
    cells = {k: v for k, v in cells.items() if k[0] in rows}
    cols = {c for (r, c), v in cells.items() if v is not None}
    cells = {k: v for k, v in cells.items() if k[1] in cols}
    if not cells:
        return []
    first = min(r for r, _ in cells)
    filled = len({c for (r, c), v in cells.items() if r == first and v is not None})
    if (len(cols) - filled) * 2 > len(cols):
        cells = {k: v for k, v in cells.items() if k[0] != first}
    cs = sorted({c for _, c in cells})
    if len(cs) < 2:
        return []
    out = []
    for r in sorted({r for r, _ in cells}):
        lab, val = cells.get((r, cs[0])), cells.get((r, cs[1]))
        if lab is not None and val is not None and NUM.fullmatch(val):
            out.append((r, lab, float(val)))
    return out


def test_first_usable_source_matches_plain_python(spark, sf001):
    choice = SourceChoice.from_tables(Tables(spark, sf001))
    candidates = [r.asDict() for r in choice.candidates.collect()]
    landed = pq.read_table(f"{sf001}/landed_files.parquet").to_pylist()
    latest = {}
    for r in landed:
        if r["url"] not in latest or r["fetched_at"] > latest[r["url"]]["fetched_at"]:
            latest[r["url"]] = r
    sheets = {}
    for r in pq.read_table(f"{sf001}/sheet_cells.parquet").to_pylist():
        sheets.setdefault(r["file"], {})[(r["row_no"], r["col_no"])] = r["cell"]

    expected = {}
    by_release = {}
    for c in candidates:
        by_release.setdefault(c["release_id"], []).append(c)
    for rid, cands in by_release.items():
        tier2_tried = False
        for c in sorted(cands, key=lambda c: (c["tier"], c["seq"])):
            land = latest.get(c["url"])
            ok = land is not None and land["http_status"] == 200
            if c["reader"] == "csv":
                cells, n_records = _csv_cells(land["content"]) if ok and land["content"] is not None else ({}, 0)
            else:
                cells, n_records = (sheets.get(c["url"], {}) if ok else {}), 0
            if c["tier"] == 2:
                if tier2_tried:
                    continue
                text = land["content"].decode("utf-8", errors="replace") if ok and land["content"] else ""
                text = text[1:] if text.startswith("\ufeff") else text
                if not (ok and len(text) > 100 and n_records >= 1):
                    continue
                tier2_tried = True
            if ok and _clean(cells):
                expected[rid] = (c["tier"], c["seq"], c["url"])
                break

    got = {r["release_id"]: (r["tier"], r["seq"], r["url"]) for r in choice.first_usable_source().collect()}
    assert got == expected
    assert len(got) > 0


def test_candidates_order(spark, sf001):
    t = Tables(spark, sf001)
    choice = SourceChoice.from_tables(t)
    rows = choice.candidates.collect()
    tiers = {}
    for r in rows:
        tiers.setdefault(r["release_id"], []).append((r["tier"], r["seq"]))
    for pairs in tiers.values():
        assert len(pairs) == len(set(pairs))
    assert all(r["reader"] == "csv" for r in rows if r["tier"] in (1, 2))


def test_data_file_links_rules(spark):
    import datetime as dt

    from wagelens.operators.sourcing import data_file_links, dataset_candidates

    html = (
        '<p><a href="/docs/a.xlsx">A</a><a href="https://x.test/b.XLSX">B</a><a>no href</a>'
        '<a href="/docs/c.csv?version=2">C</a><a href="/docs/d.pdf">D</a><a href="/docs/e.csv">E</a>'
        '<a href="Http://x.test/f.xls">F</a></p>'
    )
    releases = spark.createDataFrame(
        [(7, "wages_by_region", "t", "u", "123", None, dt.datetime(2026, 1, 1), html)],
        "release_id long, dataset string, title string, page_url string, code string, csv_url string, "
        "published_at timestamp_ntz, page_html string",
    )
    templates = spark.createDataFrame(
        [("link_base", 1, "https://base.test"), ("code", 2, "https://d.test/{code}b.csv"),
         ("code", 1, "https://d.test/{code}a.csv")],
        "kind string, seq int, template string",
    )
    links = [(r["link_no"], r["file_url"], r["reader"]) for r in data_file_links(releases, templates).orderBy("link_no").collect()]
    assert links == [
        (1, "https://base.test/docs/a.xlsx", "excel"),
        (2, "https://x.test/b.XLSX", "excel"),
        (3, "https://base.test/docs/c.csv?version=2", "excel"),
        (4, "https://base.test/docs/e.csv", "csv"),
        (5, "https://base.testHttp://x.test/f.xls", "excel"),
    ]
    cands = [(r["tier"], r["seq"], r["url"]) for r in
             dataset_candidates(releases, templates).orderBy("tier", "seq").collect()]
    assert cands[:2] == [(2, 1, "https://d.test/123a.csv"), (2, 2, "https://d.test/123b.csv")]
    assert [c[0] for c in cands] == [2, 2, 3, 3, 3, 3, 3]
