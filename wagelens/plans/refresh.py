"""The full refresh: official wages, offers, comparison, publishing.

Steps run in order.  The two ingest steps may fail without stopping the run;
the previous version of their tables stays in use.  Computing and writing
the comparison, and publishing, stop the run on failure.  Every write is a
version keyed by the run's parameters, so a stopped run started again with
the same parameters skips committed steps and writes no row twice.  It publishes
the offers that it extracts itself, so its tables lie apart from those of the
single publishing jobs, which publish the stored offers.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.paygap import national_wage, pay_gap_national
from wagelens.operators.releases import current_release_rows
from wagelens.plans.loads import crawl_to_listings, default_load_time, official_wages_ingest
from wagelens.plans.publish import default_run_time, publish_comparison_upsert, publish_listings_append
from wagelens.plans.store import TableStore, store_for, version_key
from wagelens.sources.csv_files import write_single_csv
from wagelens.sources.tables import Tables

log = logging.getLogger("wagelens")


def full_refresh(spark: SparkSession, tables: Tables, load_time: dt.datetime, run_time: dt.datetime,
                 store: TableStore | None = None) -> DataFrame:
    store = store or store_for(spark, tables.base, "refresh")
    run_version = version_key(run_time)

    try:
        official_wages_ingest(spark, tables, version=run_version, store=store)
    except Exception:
        log.exception("official wage ingest failed; the previous wage tables stay in use")
    try:
        crawl_to_listings(spark, tables, load_time=load_time, store=store)
    except Exception:
        log.exception("crawl load failed; the previous offer table stays in use")

    listings = store.read("job_listings")
    if listings is None:
        listings = tables.job_listings
    series = store.read("wages_timeseries")
    if series is None:
        series = current_release_rows(tables.official_wages, tables.stat_releases, "wages_timeseries")

    comparison = store.write(pay_gap_national(listings, national_wage(series)), "wages_comparison", run_version)
    comparison = comparison.orderBy(F.desc("pay_gap"), F.asc("region"))
    write_single_csv(comparison, f"{store.root}/exports/wages_comparison.csv")

    publish_listings_append(listings, run_time, store)
    publish_comparison_upsert(tables.published_comparison, comparison, run_time, store)
    return comparison


def full_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    load_time = default_load_time(t.crawl_pages)
    run_time = max(load_time, default_run_time(t.job_listings))
    return full_refresh(spark, t, load_time, run_time)
