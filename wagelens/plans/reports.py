"""Report jobs that also publish their results as tables and CSV files.

Each run writes a new version of its tables (readers take the newest) and a
headed CSV export that replaces the previous one, then returns the result
read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.cleaning import (
    all_official_cells,
    coerce_key_value,
    drop_empty,
    drop_sparse_lead_row,
    normalize_rejections,
)
from wagelens.operators.offers import region_source_stats
from wagelens.operators.paygap import national_wage_from, pay_gap_national, pay_gap_regional, pay_gap_summary
from wagelens.operators.releases import current_release_rows
from wagelens.operators.wages import region_wage_rank
from wagelens.plans.store import TableStore, store_for, version_key
from wagelens.sources.csv_files import write_single_csv
from wagelens.sources.tables import Tables
from wagelens.sources.workbook import excel_scan, workbook_rejections

log = logging.getLogger("wagelens")


def _run_version() -> str:
    return version_key(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def national_comparison(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Compute, write and export the national comparison.

    Writes ``wages_comparison`` and ``wages_by_source`` (per region and
    portal) as tables, exports the comparison as headed CSV and logs its
    summary figures.  Fails when the national wage series is empty.
    """
    version = _run_version()
    comparison = pay_gap_national(tables.job_listings, national_wage_from(tables))
    written = store.write(comparison, "wages_comparison", version)
    store.write(region_source_stats(tables.job_listings), "wages_by_source", version)
    ordered = written.orderBy(F.desc("pay_gap"), F.asc("region"))
    write_single_csv(ordered, f"{store.root}/exports/wages_comparison.csv")
    summary = pay_gap_summary(written).first()
    if summary is not None:
        log.info("comparison: %s", summary.asDict())
    return ordered


def regional_comparison(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Compute, write and export the regional comparison, apart from the national one."""
    wages = current_release_rows(tables.official_wages, tables.stat_releases, "wages_by_region")
    written = store.write(pay_gap_regional(tables.job_listings, wages), "wages_comparison_regional", _run_version())
    write_single_csv(written, f"{store.root}/exports/wages_comparison_regional.csv")
    return written


def regional_wage_ranking(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Rank the regional wages and export the ranking as headed CSV."""
    wages = current_release_rows(tables.official_wages, tables.stat_releases, "wages_by_region")
    ranking = region_wage_rank(wages).persist(StorageLevel.MEMORY_AND_DISK)
    write_single_csv(ranking.orderBy("rank", "region"), f"{store.root}/exports/regional_wage_rank.csv")
    return ranking


def normalized_official_files(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Clean every official sheet and CSV body; record the files that clean to nothing."""
    cells = all_official_cells(tables).persist(StorageLevel.MEMORY_AND_DISK)
    trimmed = drop_sparse_lead_row(drop_empty(cells)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = coerce_key_value(trimmed)
    bodies = tables.landed_files.where("http_status = 200 and content is not null")
    files = tables.sheet_cells.select("file").union(bodies.select("url"))
    rejected = store.write(normalize_rejections(cells, trimmed=trimmed, rows=rows, files=files), "normalize_rejections", _run_version())
    for r in rejected.groupBy("reason").count().collect():
        log.info("rejected %d files: %s", r["count"], r["reason"])
    return rows


def landed_workbook_cells(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Decode every landed workbook once, keep its cells as a table and record the files without any."""
    landed = tables.landed_files.where(F.lower("url").endswith(".xlsx")).union(tables.landed_workbooks)
    cells = store.write(excel_scan(landed), "workbook_cells", _run_version())
    decoded_elsewhere = tables.sheet_cells.select(F.col("file").alias("url"))
    missing = workbook_rejections(landed.join(decoded_elsewhere, "url", "left_anti"), cells)
    store.write(missing, "workbook_rejections", _run_version())
    return cells


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def national_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return national_comparison(spark, Tables(spark, base), store_for(spark, base))


def regional_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return regional_comparison(spark, Tables(spark, base), store_for(spark, base))


def regional_wage_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    return regional_wage_ranking(spark, Tables(spark, base), store_for(spark, base))


def normalized_official_files_job(spark: SparkSession, base: str) -> DataFrame:
    return normalized_official_files(spark, Tables(spark, base), store_for(spark, base))


def landed_workbook_cells_job(spark: SparkSession, base: str) -> DataFrame:
    return landed_workbook_cells(spark, Tables(spark, base), store_for(spark, base))
