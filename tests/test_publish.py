"""Publishing: validated upsert of the comparison, keyless offer append."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from wagelens.plans.publish import ConstraintError, publish_comparison_upsert, publish_listings_append
from wagelens.plans.store import TableStore
from wagelens.schemas import JOB_LISTINGS, PUBLISHED_COMPARISON

RUN = dt.datetime(2026, 12, 31, 12, 0, 0)
OLD = dt.datetime(2025, 1, 1)

CMP = "region string, avg_offer double, median_offer double, min_offer int, max_offer int, offers long, " \
      "avg_wage double, pay_gap double, pay_gap_pct double"


def _published(spark):
    d = Decimal
    rows = [
        (5, "Praha", d("1.00"), d("1.00"), d("1.00"), 1, 1, 1, d("0.00"), d("0.00"), OLD, OLD),
        (9, "Gone", d("2.00"), d("2.00"), None, 2, 2, 2, d("0.00"), d("0.00"), OLD, OLD),
    ]
    return spark.createDataFrame(rows, PUBLISHED_COMPARISON)


def test_upsert(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "pub"))
    batch = spark.createDataFrame([
        ("Praha", 70000.005, 60000.0, 50000, 100000, 3, 40000.0, 30000.005, 75.0),
        ("Zlín", 32500.5, 32500.5, 30000, 35001, 2, 40000.0, -7499.5, -18.75),
        ("Brno", 41000.0, 41000.0, 41000, 41000, 1, 40000.0, 1000.0, 2.5),
    ], CMP)
    out = {r["region"]: r for r in publish_comparison_upsert(_published(spark), batch, RUN, store).collect()}
    assert out["Praha"]["id"] == 5 and out["Praha"]["created_at"] == OLD and out["Praha"]["updated_at"] == RUN
    assert out["Praha"]["avg_offer"] == Decimal("70000.01")
    assert out["Gone"]["updated_at"] == OLD and out["Gone"]["median_offer"] is None
    assert (out["Brno"]["id"], out["Zlín"]["id"]) == (10, 11)
    assert out["Zlín"]["created_at"] == RUN
    again = publish_comparison_upsert(_published(spark), batch, RUN, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


@pytest.mark.parametrize("bad", [
    [("Praha", 1.0, 1.0, 1, 1, 1, 1.0, 0.0, 0.0), ("Praha", 2.0, 2.0, 2, 2, 2, 1.0, 1.0, 1.0)],
    [(None, 1.0, 1.0, 1, 1, 1, 1.0, 0.0, 0.0)],
    [("Praha", 1.0, 1.0, 1, 1, 1, 1.0, 0.0, 1000.0)],
])
def test_upsert_rejects_bad_batches(spark, scratch_dir, bad):
    store = TableStore(spark, os.path.join(scratch_dir, "pub"))
    with pytest.raises(ConstraintError):
        publish_comparison_upsert(_published(spark), spark.createDataFrame(bad, CMP), RUN, store)
    assert store.read("published_comparison") is None


def test_append_with_quarantine(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "pub"))
    t = dt.datetime(2026, 1, 1)
    rows = [("Praha", 1, "t", "a", 1, t), ("Praha", 1, "t", "a", 1, t), (None, 2, None, "b", 1, t),
            ("Brno", None, None, "b", 1, t), (None, None, None, None, 1, t)]
    listings = spark.createDataFrame(rows, JOB_LISTINGS).repartition(3)
    out = publish_listings_append(listings, RUN, store).collect()
    assert len(out) == 2 and len({r["id"] for r in out}) == 2 and all(r["id"] > 0 for r in out)
    assert all(r["created_at"] == RUN for r in out)
    q = store.read("listings_quarantine").collect()
    assert sorted(r["rule"] for r in q) == [
        "not_null(region)", "not_null(region), not_null(salary_offer)", "not_null(salary_offer)"]


def test_assign_ids_dense_across_partitions(spark):
    from wagelens.plans.publish import assign_ids

    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    ids = sorted(r["id"] for r in assign_ids(df, start=41).collect())
    assert ids == list(range(42, 1042))


def test_generic_upsert_and_append(spark):
    from wagelens.plans.publish import DuplicateKeyError, table_upsert

    target = spark.createDataFrame([(1, "a", 10, OLD), (2, "b", 20, OLD)], "id long, k string, v int, created_at timestamp")
    batch = spark.createDataFrame([(None, "b", 21, RUN), (None, "c", 30, RUN)], "id long, k string, v int, created_at timestamp")
    out = {r["k"]: r for r in table_upsert(target, batch, ["k"]).collect()}
    assert (out["a"]["v"], out["b"]["v"], out["b"]["id"], out["b"]["created_at"]) == (10, 21, 2, OLD)
    assert out["c"]["v"] == 30
    assert table_upsert(target, batch, []).count() == 4
    twice = batch.unionByName(batch)
    with pytest.raises(DuplicateKeyError):
        table_upsert(target, twice, ["k"])


def test_prepare_for_publish(spark):
    from wagelens.plans.publish import prepare_for_publish

    df = spark.createDataFrame([("a", float("nan"), 1.5)], "k string, x double, y double")
    out = prepare_for_publish(df, ["k", "x", "missing"])
    assert out.columns == ["k", "x"] and out.first()["x"] is None
