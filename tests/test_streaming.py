"""Streams give the batch result whatever the batches, and resume after a stop."""

import datetime as dt
import os

from wagelens.operators.offers import region_offer_stats
from wagelens.schemas import JOB_LISTINGS
from wagelens.streaming.streams import daily_offers, daily_offers_stream, listings_stream_region_stats


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _write_part(spark, rows, folder, name):
    spark.createDataFrame(rows, JOB_LISTINGS).coalesce(1).write.parquet(os.path.join(folder, name))


def _files_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "listings")
    os.makedirs(folder)
    return folder


def test_region_stats_stream_matches_batch_and_resumes(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1)
    first = [("Praha", 40000, None, "a", 1, t), ("Praha", 40000, None, "a", 1, t), ("Zlín", None, None, "b", 1, t)]
    second = [("Praha", 50001, None, "a", 2, t), (None, 30000, None, "b", 2, t), ("Zlín", 20000, None, "b", 2, t)]
    src = os.path.join(scratch_dir, "src")
    _write_part(spark, first, src, "part=1")
    out1 = listings_stream_region_stats(spark, src + "/part=1")
    assert _rows(out1) == _rows(region_offer_stats(spark.createDataFrame(first, JOB_LISTINGS)))

    folder = os.path.join(scratch_dir, "stream")
    spark.createDataFrame(first, JOB_LISTINGS).coalesce(1).write.parquet(folder)
    listings_stream_region_stats(spark, folder)
    # New files arrive after a stop; the restarted job counts only them on top of its state.
    spark.createDataFrame(second, JOB_LISTINGS).coalesce(1).write.mode("append").parquet(folder)
    resumed = listings_stream_region_stats(spark, folder)
    expected = region_offer_stats(spark.createDataFrame(first + second, JOB_LISTINGS))
    assert _rows(resumed) == _rows(expected)
    # Running again without new data changes nothing.
    assert _rows(listings_stream_region_stats(spark, folder)) == _rows(expected)


def test_daily_counts_keep_late_rows(spark, scratch_dir):
    d1, d2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 5, 10)
    early = [("Praha", 40000, None, "a", 1, d2)]
    late = [("Praha", 30000, None, "a", 1, d1), ("Praha", None, None, None, 1, d1)]
    folder = os.path.join(scratch_dir, "daily")
    spark.createDataFrame(early, JOB_LISTINGS).coalesce(1).write.parquet(folder)
    daily_offers_stream(spark, folder)
    spark.createDataFrame(late, JOB_LISTINGS).coalesce(1).write.mode("append").parquet(folder)
    got = daily_offers_stream(spark, folder)
    expected = daily_offers(spark.createDataFrame(early + late, JOB_LISTINGS))
    assert _rows(got) == _rows(expected)


def test_page_stream_matches_batch_cutoff(spark, sf001, scratch_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    from wagelens.operators.crawl import CrawlRun, kept_offers
    from wagelens.sources.tables import Tables
    from wagelens.streaming.streams import pages_stream_offers

    t = Tables(spark, sf001)
    pages = t.crawl_pages
    folder = os.path.join(scratch_dir, "pages")
    # Pages fetched before the middle fetch time arrive first; the rest,
    # retries included, arrive after a stop.
    middle = pages.select(F.percentile_approx(F.unix_micros(F.col("fetched_at").cast("timestamp")), 0.5)).first()[0]
    fetched = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    first = pages.where(fetched <= middle)
    later = pages.where(fetched > middle)
    first.coalesce(1).write.parquet(folder)
    pages_stream_offers(spark, folder, t.portals, t.region_slugs)
    later.coalesce(1).write.mode("append").parquet(folder)
    got = pages_stream_offers(spark, folder, t.portals, t.region_slugs).collect()

    run = CrawlRun.from_tables(t)
    want = kept_offers(run.labelled, run.offers, run.status).collect()
    cols = ["page_id", "region", "salary_offer", "job_title", "source", "page"]
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(tuple(r[c] for c in cols) for r in want)
