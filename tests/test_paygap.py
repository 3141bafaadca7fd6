"""Pay gap, rounding and tie rules on hand-built offers and series."""

import datetime as dt

import pytest

from wagelens.operators.offers import top_regions_by_salary
from wagelens.operators.paygap import (
    EmptyBenchmarkError,
    constraint_violations,
    national_wage,
    pay_gap_national,
    pay_gap_regional,
    wage_extremes,
)
from wagelens.operators.wages import latest_benchmark, region_wage_rank, wage_percentiles
from wagelens.schemas import JOB_LISTINGS

T0 = dt.datetime(2026, 1, 1)
OFFERS = [("Praha", 50000), ("Praha", 60000), ("Praha", 100000), ("Zlín", 30000), ("Zlín", 35001),
          ("Neznamy", 40000), (None, 99000), ("Zlín", None)]


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame([(r, s, None, "p.cz", 1, T0) for r, s in OFFERS], JOB_LISTINGS)


def _series(spark, rows):
    return spark.createDataFrame(rows, "region string, value double")


def test_national_comparison(spark, listings):
    series = _series(spark, [("2023-Q4", 38000.0), ("2024-Q1", 40000.0)])
    rows = {r["region"]: r for r in pay_gap_national(listings, national_wage(series)).collect()}
    assert set(rows) == {"Praha", "Zlín", "Neznamy"}
    assert (rows["Praha"]["avg_offer"], rows["Praha"]["median_offer"], rows["Praha"]["offers"]) == (70000.0, 60000.0, 3)
    assert (rows["Praha"]["pay_gap"], rows["Praha"]["pay_gap_pct"]) == (30000.0, 75.0)
    assert (rows["Zlín"]["pay_gap"], rows["Zlín"]["pay_gap_pct"]) == (-7499.5, -18.75)
    assert rows["Neznamy"]["pay_gap_pct"] == 0.0


def test_latest_label_is_text_order(spark):
    series = _series(spark, [("Q4 2023", 38000.0), ("Q1 2024", 40000.0)])
    assert national_wage(series) == 38000.0
    ties = _series(spark, [("2024", 1.0), ("2024", 2.0)])
    assert latest_benchmark(ties).collect()[0]["value"] == 2.0


def test_empty_series_fails(spark):
    with pytest.raises(EmptyBenchmarkError):
        national_wage(_series(spark, []))


def test_zero_wage_gives_null_percent(spark, listings):
    rows = pay_gap_national(listings, 0.0).collect()
    assert all(r["pay_gap_pct"] is None for r in rows)


def test_rounded_ranking_ties_to_even(spark, listings):
    got = [(r["region"], r["avg_salary"]) for r in top_regions_by_salary(listings).collect()]
    assert got == [("Praha", 70000), ("Zlín", 32500)]


def test_regional_gap_and_rank(spark, listings):
    wages = _series(spark, [("Praha", 45000.0), ("Brno", 38000.0)])
    got = [(r["region"], r["pay_gap"]) for r in pay_gap_regional(listings, wages).collect()]
    assert got == [("Praha", 25000.0)]
    ranks = _series(spark, [("a", 45000.0), ("b", 38000.0), ("c", 38000.0), ("d", 35000.0)])
    assert sorted(r["rank"] for r in region_wage_rank(ranks).collect()) == [1, 2, 2, 4]


def test_interpolated_percentiles(spark):
    p = wage_percentiles(_series(spark, [("a", 10.0), ("b", 20.0), ("c", 30.0), ("d", 41.0)])).collect()[0]
    assert p["median"] == 25.0
    empty = wage_percentiles(_series(spark, [])).collect()[0]
    assert empty["median"] is None


def test_extremes_follow_comparison_order(spark, listings):
    cmp = pay_gap_national(listings, 40000.0)
    r = wage_extremes(cmp).collect()[0]
    assert (r["min_wage"], r["max_wage"], r["min_region"], r["max_region"]) == (40000, 40000, "Praha", "Praha")


def test_violations_of_each_rule(spark, listings):
    good = pay_gap_national(listings, 40000.0)
    comparison = good.union(good.where("region = 'Praha'")).union(
        good.where("region = 'Zlín'").selectExpr("null", "avg_offer", "median_offer", "min_offer", "max_offer", "offers",
                                                 "100000000.0", "pay_gap", "-1000.0"))
    for table, rows in ((comparison, [1, 2, 1, 1]), (good, [0] * 4), (good.limit(0), [0] * 4)):
        found = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in constraint_violations(listings, table).collect()}
        assert len(found) == 9
        assert found["job_listings", "not_null", "region"] == found["job_listings", "not_null", "salary_offer"] == 1
        broken = [("not_null", "region"), ("unique", "region"), ("decimal_range", "avg_wage"), ("decimal_range", "pay_gap_pct")]
        assert [found["wages_comparison", *rule] for rule in broken] == rows
        assert sum(found.values()) == 2 + sum(rows)
