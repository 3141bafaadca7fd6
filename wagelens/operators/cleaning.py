"""Cleaning raw official sheets held as cell tables.

A cell table has one row per cell: ``(file, row_no, col_no, header, cell)``.
Keeping sheets in this long layout lets one job clean many files of
different shapes.  Each step is a per-file aggregation followed by a semi-
or anti-join on the surviving positions; aggregations combine map-side, so a
very large file is spread over many tasks instead of landing in one.

``keys`` names the columns that identify a file (``file`` by default; the
ingest adds the reader so one URL read two ways stays two files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.functions.text import WS
from wagelens.sources.csv_files import landed_csv_cells
from wagelens.sources.tables import Tables

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent, optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

FILE = ("file",)


def _filled() -> F.Column:
    return F.col("cell").isNotNull()


def drop_empty(cells: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Drop all-empty rows, then all-empty columns of the remaining rows.

    A row is tested by a window over its own cells.  A column of any length is
    tested by its file's set of filled columns, which every task adds to and
    which is as small as the sheet is wide.  A filled cell keeps its row, so the
    set does not depend on the rows dropped before.
    """
    k = list(keys)
    row_filled = F.max(_filled()).over(Window.partitionBy(*k, "row_no"))
    filled = cells.where(_filled()).select(*k, "col_no").distinct()
    kept = cells.withColumn("_r", row_filled).where("_r")
    return kept.join(filled, [*k, "col_no"], "left_semi").select(*cells.columns)


def drop_sparse_lead_row(cells: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Drop each file's first row when more than half its cells are empty.

    Filled columns are counted per row with a row window; a per-file
    aggregation then picks the first row's count, and only the (small)
    per-file result is joined back.
    """
    k = list(keys)
    per_row = F.size(F.collect_set(F.when(_filled(), F.col("col_no"))).over(Window.partitionBy(*k, "row_no")))
    rows = cells.withColumn("_rf", per_row)
    per_file = rows.groupBy(*k).agg(
        F.min("row_no").alias("row_no"),
        F.count_distinct("col_no").alias("_ncols"),
        F.min_by("_rf", "row_no").alias("_filled"),
    )
    sparse = per_file.where((F.col("_ncols") - F.col("_filled")) * 2 > F.col("_ncols")).select(*k, "row_no")
    return rows.join(sparse, [*k, "row_no"], "left_anti").select(*cells.columns)


def label_value_columns(cells: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Per file with two or more columns: its first two column numbers.

    The set collected per file holds column numbers only, bounded by the
    sheet's width.
    """
    k = list(keys)
    cols = cells.groupBy(*k).agg(F.array_sort(F.collect_set("col_no")).alias("_cols"))
    return cols.where(F.size("_cols") >= 2).select(
        *k, F.col("_cols")[0].alias("_c1"), F.col("_cols")[1].alias("_c2")
    )


def label_value_texts(cells: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Every row's cells of the label and the value column as text, ``region`` and ``_v``."""
    k = list(keys)
    return (
        cells.join(label_value_columns(cells, k), k)
        .groupBy(*k, "row_no")
        .agg(
            F.max(F.when(F.col("col_no") == F.col("_c1"), F.col("cell"))).alias("region"),
            F.max(F.when(F.col("col_no") == F.col("_c2"), F.col("cell"))).alias("_v"),
        )
    )


def coerce_key_value(cells: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Label-value rows: first column as label, second as a plain number."""
    k = list(keys)
    wide = label_value_texts(cells, k)
    number = F.regexp_replace(F.col("_v"), r"^\s+|\s+$", "").cast("double")
    return wide.where(F.col("region").isNotNull() & F.col("_v").rlike(NUMBER_PATTERN)).select(
        *k, "row_no", "region", number.alias("value")
    )


def normalize_table(cells: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Empty rows and columns, a sparse lead row, then label-value rows."""
    return coerce_key_value(drop_sparse_lead_row(drop_empty(cells, keys), keys), keys)


def normalize_rejections(cells: DataFrame, keys: Sequence[str] = FILE,
                         trimmed: DataFrame | None = None, rows: DataFrame | None = None,
                         files: DataFrame | None = None) -> DataFrame:
    """Files that clean to nothing, with the step that emptied them.

    ``trimmed`` (cells after the empty and sparse-row steps) and ``rows``
    (the label-value rows) may be passed in when the caller already has them.
    ``files`` lists all files by key, so that those without any cell are reported too.
    """
    k = list(keys)
    if trimmed is None:
        trimmed = drop_sparse_lead_row(drop_empty(cells, k), k)
    if rows is None:
        rows = coerce_key_value(trimmed, k)
    per_file = cells.groupBy(*k).agg(F.max(_filled()).alias("_cells"))
    if files is not None:
        per_file = files.select(*k).distinct().join(per_file, k, "left")
    has_two = label_value_columns(trimmed, k).select(*k).withColumn("_two", F.lit(True))
    has_rows = rows.select(*k).distinct().withColumn("_rows", F.lit(True))
    reason = (
        F.when(F.col("_cells").isNull(), F.lit("no row below the header, or a record longer than it"))
        .when(~F.col("_cells"), F.lit("every cell is empty"))
        .when(F.col("_two").isNull(), F.lit("fewer than two non-empty columns"))
        .otherwise(F.lit("no row with a label and a plain number"))
    )
    return (
        per_file.join(has_two, k, "left").join(has_rows, k, "left")
        .where(F.col("_rows").isNull())
        .select(*k, reason.alias("reason"))
    )


def cleaning_losses(trimmed: DataFrame, keys: Sequence[str] = FILE) -> DataFrame:
    """Per file, the rows that coercion to label and value drops, each under one reason.

    ``trimmed`` are cells after the empty and sparse-row steps.  ``total_rows`` is always the sum of ``kept``,
    ``no_label``, ``no_value`` and ``not_numeric``.  ``respelled`` counts those of the last that only a number's
    spelling costs: without white space and with a single comma as the decimal point they are plain numbers.
    """
    k = list(keys)
    text = F.col("_v")
    spelled = F.regexp_replace(text, rf"(?U){WS}", "")
    point = F.when(F.length(spelled) - F.length(F.replace(spelled, F.lit(","))) == 1, F.replace(spelled, F.lit(","), F.lit("."))).otherwise(spelled)
    labelled = F.col("region").isNotNull()
    fate = (
        F.when(~labelled, "no_label").when(text.isNull(), "no_value").when(text.rlike(NUMBER_PATTERN), "kept").otherwise("not_numeric")
    )
    rows = label_value_texts(trimmed, k).select(*k, fate.alias("fate"), point.rlike(NUMBER_PATTERN).alias("plain"))
    counts = [F.count_if(F.col("fate") == name).alias(name) for name in ("kept", "no_label", "no_value", "not_numeric")]
    respelled = F.count_if((F.col("fate") == "not_numeric") & F.col("plain")).alias("respelled")
    return rows.groupBy(*k).agg(F.count("*").alias("total_rows"), *counts, respelled)


def named_wage_columns(cells: DataFrame, year_header: str = "2026",
                       label_header: str = "Kraj", keys: Sequence[str] = FILE) -> DataFrame:
    """Region and one year's wage read by header name, as text."""
    k = list(keys)
    lab = cells.where(F.col("header") == label_header).groupBy(*k).agg(F.min("col_no").alias("_lc"))
    yr = cells.where(F.col("header") == year_header).groupBy(*k).agg(F.min("col_no").alias("_yc"))
    wide = (
        cells.join(lab.join(yr, k), k)
        .groupBy(*k, "row_no")
        .agg(
            F.max(F.when(F.col("col_no") == F.col("_lc"), F.col("cell"))).alias("region"),
            F.max(F.when(F.col("col_no") == F.col("_yc"), F.col("cell"))).alias("avg_wage"),
        )
    )
    return wide.where(F.col("region").isNotNull() & F.col("avg_wage").isNotNull())


def all_official_cells(tables: Tables) -> DataFrame:
    """Spreadsheet cells together with the cells of landed CSV bodies."""
    sheet = tables.sheet_cells
    return sheet.unionByName(landed_csv_cells(tables.landed_files))


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def drop_empty_job(spark: SparkSession, base: str) -> DataFrame:
    return drop_empty(Tables(spark, base).sheet_cells)


def drop_sparse_lead_row_job(spark: SparkSession, base: str) -> DataFrame:
    return drop_sparse_lead_row(drop_empty(Tables(spark, base).sheet_cells))


def coerce_key_value_job(spark: SparkSession, base: str) -> DataFrame:
    return coerce_key_value(drop_sparse_lead_row(drop_empty(Tables(spark, base).sheet_cells)))


def normalize_table_job(spark: SparkSession, base: str) -> DataFrame:
    # The cells feed every cleaning step; decode the CSV bodies once.
    cells = all_official_cells(Tables(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    return normalize_table(cells)


def cleaning_losses_job(spark: SparkSession, base: str) -> DataFrame:
    cells = all_official_cells(Tables(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    return cleaning_losses(drop_sparse_lead_row(drop_empty(cells)))


def named_wage_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return named_wage_columns(Tables(spark, base).sheet_cells)


def landed_csv_cells_job(spark: SparkSession, base: str) -> DataFrame:
    return landed_csv_cells(Tables(spark, base).landed_files)


DROP_EMPTY_SQL = """
WITH r AS (SELECT file, row_no FROM sheet_cells GROUP BY file, row_no HAVING COUNT(cell) > 0),
k AS (SELECT c.* FROM sheet_cells c
      WHERE EXISTS (SELECT 1 FROM r WHERE r.file = c.file AND r.row_no = c.row_no)),
cl AS (SELECT file, col_no FROM k GROUP BY file, col_no HAVING COUNT(cell) > 0)
SELECT k.* FROM k WHERE EXISTS (SELECT 1 FROM cl WHERE cl.file = k.file AND cl.col_no = k.col_no)
"""

DROP_SPARSE_LEAD_ROW_SQL = f"""
WITH e AS ({DROP_EMPTY_SQL}),
f AS (SELECT file, MIN(row_no) AS row_no, COUNT(DISTINCT col_no) AS ncols FROM e GROUP BY file),
l AS (SELECT e.file, e.row_no FROM e JOIN f ON e.file = f.file AND e.row_no = f.row_no
      GROUP BY e.file, e.row_no, f.ncols
      HAVING (f.ncols - COUNT(DISTINCT CASE WHEN e.cell IS NOT NULL THEN e.col_no END)) * 2 > f.ncols)
SELECT e.* FROM e WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.file = e.file AND l.row_no = e.row_no)
"""

COERCE_KEY_VALUE_SQL = f"""
WITH s AS ({DROP_SPARSE_LEAD_ROW_SQL}),
c1 AS (SELECT file, MIN(col_no) AS c1 FROM s GROUP BY file),
c2 AS (SELECT s.file, MIN(s.col_no) AS c2 FROM s JOIN c1 ON s.file = c1.file
       WHERE s.col_no > c1.c1 GROUP BY s.file),
w AS (SELECT s.file, s.row_no, MAX(CASE WHEN s.col_no = c1.c1 THEN s.cell END) AS region,
             MAX(CASE WHEN s.col_no = c2.c2 THEN s.cell END) AS v
      FROM s JOIN c1 ON s.file = c1.file JOIN c2 ON s.file = c2.file GROUP BY s.file, s.row_no)
SELECT file, row_no, region, CAST(REGEXP_REPLACE(v, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS value FROM w
WHERE region IS NOT NULL
  AND REGEXP_FULL_MATCH(v, '\\s*[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\s*')
"""

NAMED_WAGE_COLUMNS_SQL = """
WITH l AS (SELECT file, MIN(col_no) AS lc FROM sheet_cells WHERE header = 'Kraj' GROUP BY file),
y AS (SELECT file, MIN(col_no) AS yc FROM sheet_cells WHERE header = '2026' GROUP BY file),
w AS (SELECT c.file, c.row_no, MAX(CASE WHEN c.col_no = l.lc THEN c.cell END) AS region,
             MAX(CASE WHEN c.col_no = y.yc THEN c.cell END) AS avg_wage
      FROM sheet_cells c JOIN l ON c.file = l.file JOIN y ON c.file = y.file GROUP BY c.file, c.row_no)
SELECT * FROM w WHERE region IS NOT NULL AND avg_wage IS NOT NULL
"""
