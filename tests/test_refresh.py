"""The full refresh: rerunnable with the same parameters, ingest failures tolerated."""

import datetime as dt
import os

from wagelens.plans.refresh import full_refresh
from wagelens.plans.store import TableStore
from wagelens.sources.tables import Tables

LOAD = dt.datetime(2026, 12, 31, 6, 0, 0)
RUN = dt.datetime(2026, 12, 31, 7, 0, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_writes_nothing_twice(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, sf001)
    first = _rows(full_refresh(spark, t, LOAD, RUN, store))
    listings = store.read("published_listings").count()
    published = _rows(store.read("published_comparison"))
    again = _rows(full_refresh(spark, t, LOAD, RUN, store))
    assert again == first
    assert store.read("published_listings").count() == listings
    assert _rows(store.read("published_comparison")) == published
    assert store.read("job_listings").count() > 0
    assert len(first) > 0


class _BrokenCrawl(Tables):
    """Tables whose landed pages cannot be read, as when a crawl load fails."""

    @property
    def crawl_pages(self):
        raise OSError("landed pages are unavailable")


def test_failed_crawl_keeps_previous_offers(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    full_refresh(spark, Tables(spark, sf001), LOAD, RUN, store)
    before = store.read("job_listings").count()
    later_load, later_run = LOAD + dt.timedelta(days=1), RUN + dt.timedelta(days=1)
    out = full_refresh(spark, _BrokenCrawl(spark, sf001), later_load, later_run, store)
    assert store.read("job_listings").count() == before
    assert out.count() > 0
