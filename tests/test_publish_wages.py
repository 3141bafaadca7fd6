"""Publishing official wages, on releases worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from wagelens.plans.publish_wages import publish_official_wages, publish_official_wages_job
from wagelens.plans.store import TableStore
from wagelens.schemas import OFFICIAL_WAGES, STAT_RELEASES

NAN = float("nan")
UTC = dt.timezone.utc
FIRST, SECOND, THIRD = (dt.datetime(2026, m, 1, 12) for m in (1, 2, 3))


def tables(spark, releases, wages):
    register = [(i, d, "t", "u", None, None, at, "<p>") for i, d, at in releases]
    datasets = {i: d for i, d, _ in releases}
    return spark.createDataFrame([(i, datasets.get(i), r, v) for i, r, v in wages], OFFICIAL_WAGES), spark.createDataFrame(register, STAT_RELEASES)


RELEASES = [(3, "wages_by_region", SECOND), (1, "wages_by_region", FIRST), (2, "wages_timeseries", FIRST), (4, "wage_structure", FIRST)]
WAGES = [(1, "Brno", 100.005), (1, "Zlín", 5.0), (3, "Brno", NAN), (3, "Brno", 7.125), (3, "Brno", 6.0), (3, 'Ústí, "NA"', NAN),
         (1, "Praha", 1e8), (2, "Q1 2026", 9.0), (2, "Q1 2026", 9.0), (2, "two\nlines", NAN), (4, "x", 1.0), (77, "lost", 1.0)]


def rows(df):
    return sorted(((r.table_name, r.region, r.value, r.created_at) for r in df.collect()), key=str)


def test_releases_are_folded_into_the_published_tables(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first = publish_official_wages(*tables(spark, RELEASES, WAGES), "1", store)
    assert rows(first) == sorted([
        ("wages_by_region", "Brno", Decimal("7.13"), FIRST), ("wages_by_region", "Zlín", Decimal("5.00"), FIRST),
        ("wages_by_region", 'Ústí, "NA"', None, SECOND), ("wages_timeseries", "Q1 2026", Decimal("9.00"), FIRST),
        ("wages_timeseries", "Q1 2026", Decimal("9.00"), FIRST), ("wages_timeseries", "two\nlines", None, FIRST)], key=str)
    ids = {(r.table_name, r.id) for r in first.collect()}
    assert len(ids) == 6 and min(i for _, i in ids) > 0
    assert {(r.region, r.reason) for r in store.read("wages_quarantine").collect()} == {("Praha", "value out of range"), ("lost", "no such release")}
    with open(f"{store.root}/exports/wages_timeseries_releases.csv", encoding="utf-8") as handed:
        assert handed.readline() == "release_id,published_at,region,value\n"

    before = sorted(map(tuple, first.collect()), key=str)
    again = publish_official_wages(*tables(spark, RELEASES, WAGES), "2", store)
    assert sorted(map(tuple, again.collect()), key=str) == before

    more = publish_official_wages(*tables(spark, [*RELEASES, (5, "wages_by_region", THIRD), (6, "wages_timeseries", THIRD)],
                                          [*WAGES, (5, "Brno", 8.0), (5, "Plzeň", 1.0), (6, "Q1 2026", 9.5)]), "3", store)
    old = {(t, region): (i, at) for t, i, region, _, at in before if t == "wages_by_region"}
    new = {(r.table_name, r.region): (r.id, r.created_at) for r in more.where("table_name = 'wages_by_region'").collect()}
    assert {k: new[k] for k in old} == old and new["wages_by_region", "Plzeň"][1] == THIRD
    assert more.where("region = 'Brno'").first().value == 8 and more.where("table_name = 'wages_timeseries'").count() == 4
    assert more.select("table_name", "id").distinct().count() == more.count()


def test_empty_tables_are_skipped_and_failed_writes_stop_the_job(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    assert publish_official_wages(*tables(spark, [], []), "1", store).count() == 0
    with open(os.path.join(scratch_dir, "file"), "w", encoding="utf-8"):
        pass
    blocked = TableStore(spark, os.path.join(scratch_dir, "file", "store"))
    with pytest.raises(Exception, match="(?i)not a directory|mkdirs|parent"):
        publish_official_wages(*tables(spark, RELEASES, WAGES), "1", blocked)


def test_all_stored_releases(spark, sf001):
    once, twice = (sorted(map(tuple, publish_official_wages_job(spark, sf001).collect()), key=str) for _ in range(2))
    assert once == twice and {r[0] for r in once} == {"wages_by_region", "wages_by_sector", "wages_timeseries"}
