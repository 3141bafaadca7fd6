"""Fixed schemas of the stored input tables.

Reading with a declared schema keeps scans from inferring types and lets the
Parquet reader prune columns that a query never touches.
"""

from pyspark.sql import types as T

PORTALS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("regional", T.BooleanType()),
    T.StructField("first_url", T.StringType()),
    T.StructField("page_url", T.StringType()),
])

REGION_SLUGS = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("region", T.StringType()),
])

URL_TEMPLATES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("template", T.StringType()),
])

PUBLISHED_COMPARISON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("avg_wage", T.DecimalType(10, 2)),
    T.StructField("avg_offer", T.DecimalType(10, 2)),
    T.StructField("median_offer", T.DecimalType(10, 2)),
    T.StructField("min_offer", T.IntegerType()),
    T.StructField("max_offer", T.IntegerType()),
    T.StructField("offers", T.IntegerType()),
    T.StructField("pay_gap", T.DecimalType(10, 2)),
    T.StructField("pay_gap_pct", T.DecimalType(5, 2)),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

JOB_LISTINGS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("salary_offer", T.IntegerType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

CRAWL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

STAT_RELEASES = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("csv_url", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("page_html", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

SHEET_CELLS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("cell", T.StringType()),
])

OFFICIAL_WAGES = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "portals": PORTALS,
    "region_slugs": REGION_SLUGS,
    "url_templates": URL_TEMPLATES,
    "published_comparison": PUBLISHED_COMPARISON,
    "job_listings": JOB_LISTINGS,
    "crawl_pages": CRAWL_PAGES,
    "stat_releases": STAT_RELEASES,
    "landed_files": LANDED_FILES,
    "landed_workbooks": LANDED_FILES,
    "sheet_cells": SHEET_CELLS,
    "official_wages": OFFICIAL_WAGES,
}

# Output layouts shared by several operators.
CELLS = SHEET_CELLS

OFFERS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("salary_offer", T.IntegerType()),
    T.StructField("job_title", T.StringType()),
])

WAGE_DATASETS = ("wages_by_region", "wages_by_sector", "wages_timeseries", "wage_structure")
