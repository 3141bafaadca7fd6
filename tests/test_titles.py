"""Title reports on hand-built offers with answers worked out by hand."""

import datetime as dt

import pytest

from wagelens.operators.titles import like_for_like_pay, salary_outliers, title_salary_quantiles
from wagelens.schemas import JOB_LISTINGS

ROWS = [("A", 10, "Cook"), ("A", 20, " cook "), ("B", 30, "COOK"), ("B", 40, "cook"), ("B", 500, "Cook"), ("B", 500, "Cook"),
        ("A", 7, "Night  guard"), (None, 50, "cook"), ("A", None, "cook"), ("A", 9, " "), ("A", 9, None)]


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame([(r, s, t, "p.cz", 1, dt.datetime(2026, 1, 1)) for r, s, t in ROWS], JOB_LISTINGS)


def test_quartiles_per_title(listings):
    found = {tuple(r) for r in title_salary_quantiles(listings).collect()}
    assert found == {("cook", 7, 25.0, 40.0, 275.0), ("night guard", 1, 7.0, 7.0, 7.0)}


def test_outliers_keep_repeated_rows(listings):
    assert salary_outliers(listings).isEmpty()  # the bounds are -350 and 650
    found = salary_outliers(listings, fence=0.5).collect()
    assert [(r.region, r.salary_offer, r.job_title, r.low, r.high) for r in found] == [("B", 500, "Cook", -100.0, 400.0)] * 2


def test_regions_against_the_same_titles(listings):
    found = {r.region: r for r in like_for_like_pay(listings).collect()}
    usual = 1100 / 6  # of the six cooks with a region
    assert found["A"].offers == 3 and found["A"].avg_offer == pytest.approx(37 / 3)
    assert found["A"].expected_offer == pytest.approx((2 * usual + 7) / 3)
    assert found["B"].pay_index == pytest.approx(100 * 267.5 / usual)
    assert sum(r.offers * r.avg_offer for r in found.values()) == pytest.approx(sum(r.offers * r.expected_offer for r in found.values()))
