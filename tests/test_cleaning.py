"""Sheet cleaning on cell tables and CSV body decoding."""


from wagelens.operators.cleaning import (
    cleaning_losses,
    cleaning_losses_job,
    coerce_key_value,
    drop_empty,
    drop_sparse_lead_row,
    named_wage_columns,
    normalize_rejections,
    normalize_table,
    normalize_table_job,
)
from wagelens.sources.csv_files import body_cells, csv_body_cells
from wagelens.sources.tables import Tables

RAW = """blank,name,wage,note
,,,
,Wages by region,,
,Praha,45000,a
,Brno,45 000,b
,,39000,c
,Zlín,35000.5,
"""


def _cells(spark, text, file="f.csv"):
    bodies = spark.createDataFrame([(file, bytearray(text.encode()))], "file string, content binary")
    return csv_body_cells(bodies, ["file"])


def test_raw_sheet_cleans_to_two_rows(spark):
    got = sorted((r["region"], r["value"]) for r in normalize_table(_cells(spark, RAW)).collect())
    assert got == [("Praha", 45000.0), ("Zlín", 35000.5)]


def test_steps_in_order(spark):
    cells = _cells(spark, RAW)
    e = drop_empty(cells)
    assert sorted({r["col_no"] for r in e.collect()}) == [1, 2, 3]
    assert 0 not in {r["row_no"] for r in e.collect()}
    s = drop_sparse_lead_row(e)
    assert 1 not in {r["row_no"] for r in s.collect()}
    assert e.columns == cells.columns and s.columns == cells.columns


def test_lead_row_kept_at_exactly_half(spark):
    text = "a,b\nx,\ny,1\n"
    s = drop_sparse_lead_row(drop_empty(_cells(spark, text)))
    assert 0 in {r["row_no"] for r in s.collect()}


def test_numbers_are_plain_decimals(spark):
    text = "k,v\n" + "\n".join(f"r{i},{v}" for i, v in enumerate(
        ["1", " 2.5 ", "-3", "+4e2", ".5", "6.", "45 000", "\"45,5\"", "-", "NaN", "inf", "1d", "x"]))
    got = sorted(r["value"] for r in coerce_key_value(_cells(spark, text)).collect())
    assert got == sorted([1.0, 2.5, -3.0, 400.0, 0.5, 6.0])


def test_one_column_file_gives_nothing_and_is_rejected(spark):
    cells = _cells(spark, "a\n1\n2\n", "one.csv").unionByName(_cells(spark, ",\n,\n", "empty.csv"))
    assert normalize_table(cells).count() == 0
    reasons = {r["file"]: r["reason"] for r in normalize_rejections(cells).collect()}
    assert set(reasons) == {"one.csv", "empty.csv"}


def test_csv_body_rules():
    # Made-up body: byte-order mark, blank line, quoted comma, NA tokens, short record.
    body = '\ufeffname,value,note\n\n"Praha, hl. m.",NA,""\nBrno,null\n'.encode()
    assert body_cells(body) == [
        (0, 0, "name", "Praha, hl. m."), (0, 1, "value", None), (0, 2, "note", None),
        (1, 0, "name", "Brno"), (1, 1, "value", None), (1, 2, "note", None),
    ]
    assert body_cells(b"a,b\n1,2,3\n4,5\n") == []
    assert body_cells(b"a,b\n") == []


def test_named_columns(spark):
    rows = [
        ("w.xlsx", 0, 0, "Kraj", "Praha"), ("w.xlsx", 0, 1, "2026", "45000"),
        ("w.xlsx", 1, 0, "Kraj", "Brno"), ("w.xlsx", 1, 1, "2026", None),
        ("w.xlsx", 0, 2, "2026", "1"),
        ("v.xlsx", 0, 0, "Kraj", "Zlín"),
    ]
    cells = spark.createDataFrame(rows, "file string, row_no long, col_no int, header string, cell string")
    got = [(r["file"], r["region"], r["avg_wage"]) for r in named_wage_columns(cells).collect()]
    assert got == [("w.xlsx", "Praha", "45000")]


def test_every_dropped_row_has_a_reason(spark):
    """Values are spelled in ways made up for the test."""
    values = ["45000", " 4.5e4 ", "45 000", "45\u00a0000", "45,5", "1,000,5", "-", "NaN", None, ""]
    rows = [("a", k, c, "h", v) for k, value in enumerate(values) for c, v in ((1, f"r{k}"), (2, value), (3, "x"))]
    rows += [("a", 90, 1, "h", None), ("a", 90, 2, "h", "1"), ("a", 91, 2, "h", None), ("a", 91, 3, "h", "x")]
    rows += [("b", 0, 0, "h", "one column"), ("c", 0, 0, "h", "x"), ("c", 0, 1, "h", "45 000")]
    cells = spark.createDataFrame(rows, "file string, row_no long, col_no int, header string, cell string")
    assert {r.file: tuple(r)[1:] for r in cleaning_losses(cells).collect()} == {"a": (12, 2, 2, 1, 7, 3), "c": (1, 0, 0, 0, 1, 1)}


def test_losses_add_up_for_every_file(spark, sf001):
    kept = {r["file"]: r["count"] for r in normalize_table_job(spark, sf001).groupBy("file").count().collect()}
    losses = cleaning_losses_job(spark, sf001).collect()
    assert all(r.total_rows == r.kept + r.no_label + r.no_value + r.not_numeric and r.respelled <= r.not_numeric for r in losses)
    assert {r.file: r.kept for r in losses if r.kept} == kept


def test_no_task_holds_a_whole_column(spark, sf001):
    plan = drop_empty(Tables(spark, sf001).sheet_cells)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "row_no" in plan.split("Window [")[1].split("\n")[0]
