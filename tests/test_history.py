"""Official wages over time, on releases and offers worked out by hand."""

import datetime as dt

import pytest

from wagelens.operators import history
from wagelens.operators.history import national_wage_series, pay_gap_as_of
from wagelens.schemas import JOB_LISTINGS, OFFICIAL_WAGES, STAT_RELEASES

NAN = float("nan")


def day(month, number, hour=0):
    return dt.datetime(2026, month, number, hour)


def releases(spark, rows, dataset):
    return spark.createDataFrame([(i, dataset, "t", "u", None, None, at, "<p>") for i, at in rows], STAT_RELEASES)


def wages(spark, rows, dataset):
    return spark.createDataFrame([(i, dataset, region, value) for i, region, value in rows], OFFICIAL_WAGES)


@pytest.fixture(scope="module")
def offers(spark):
    rows = [("Brno", 30000, day(1, 5)), ("Brno", 40000, day(2, 10, 8)), ("Brno", 40000, day(2, 10, 8)), ("Brno", 50000, day(2, 10, 9)),
            ("Brno", 60000, day(4, 1)), ("Brno", None, day(4, 1)), (None, 60000, day(4, 1)), ("Zlín", 35000, day(4, 1)), ("Neznamy", 1, day(4, 30))]
    return spark.createDataFrame([(r, s, None, "p.cz", 1, t) for r, s, t in rows], JOB_LISTINGS)


FIRST = [(1, "Brno", 30000.0), (1, "Brno", 32000.0), (1, "Zlín", NAN)]
LATER = [(2, "Brno", 36000.0), (3, "Brno", 1.0), (3, "Brno ", 7.0)]


def found(df):
    return {(r.region, r.month.month): tuple(r)[2:] for r in df.collect()}


def test_each_offer_meets_the_wage_known_when_it_was_loaded(spark, offers):
    known = releases(spark, [(1, day(1, 6)), (3, day(2, 10, 9)), (2, day(2, 10, 9)), (9, day(3, 1))], "wages_by_region")
    out = found(pay_gap_as_of(offers, wages(spark, FIRST + LATER, "wages_by_region"), known))
    assert out == {
        ("Brno", 1): (1, 0, None, None, None),  # loaded before anything was published
        ("Brno", 2): (3, 3, 130000 / 3, 64001 / 3, 130000 / 3 - 64001 / 3),  # the third falls to the greater release id
        ("Brno", 4): (1, 1, 60000.0, 1.0, 59999.0),
        ("Zlín", 4): (1, 0, None, None, None),
        ("Neznamy", 4): (1, 0, None, None, None),
    }


def test_an_offer_meets_few_releases_of_a_busy_month(spark, monkeypatch):
    met = []
    monkeypatch.setattr(history, "bounded_broadcast", lambda df: met.append(df) or df)
    times = [day(1, 1) + dt.timedelta(hours=k) for k in range(700)]
    known = releases(spark, enumerate(times), "wages_by_region")
    paid = wages(spark, [(k, "Brno", float(k)) for k in range(700)], "wages_by_region")
    loaded = spark.createDataFrame([("Brno", 1000, None, "p.cz", 1, t + dt.timedelta(minutes=59)) for t in times], JOB_LISTINGS)
    assert found(pay_gap_as_of(loaded, paid, known)) == {("Brno", 1): (700, 700, 1000.0, 349.5, 650.5)}
    assert met[0].groupBy("region", met[0].columns[1]).count().agg({"count": "max"}).first()[0] <= 3


def test_a_later_release_leaves_earlier_months_alone(spark, offers):
    one = releases(spark, [(1, day(1, 6))], "wages_by_region")
    two = releases(spark, [(1, day(1, 6)), (2, day(3, 1))], "wages_by_region")
    before, after = (found(pay_gap_as_of(offers, wages(spark, FIRST + LATER[:1], "wages_by_region"), r)) for r in (one, two))
    assert {k for k in before if before[k] != after[k]} == {("Brno", 4)}
    assert pay_gap_as_of(offers.limit(0), wages(spark, FIRST, "wages_by_region"), one).count() == 0
    assert pay_gap_as_of(offers, wages(spark, [], "wages_by_region"), one).count() == 5


def test_quarters_are_joined_whatever_their_spelling(spark):
    known = releases(spark, [(5, day(6, 1)), (4, day(3, 1)), (6, day(6, 1))], "wages_timeseries")
    rows = [(4, "2024-Q1", 100.0), (4, "Q2 2024", 0.0), (4, "2025-Q1", 110.0), (5, " 1. čtvrtletí 2025 ", 121.0), (5, "Q1 2025", 120.0),
            (6, "2025-Q1", 125.0), (6, "2025-Q2", 5.0), (6, "2027-Q1", 9.0), (6, "2025-Q5", 1.0), (6, "q1 2025", 1.0), (6, "2024-Q3", NAN)]
    respelled = {"2025-Q1": "Q1 2025", "2024-Q1": "1. čtvrtletí 2024", "Q2 2024": "2024-Q2", "2025-Q2": " 2. čtvrtletí 2025"}
    for some in (rows, [(i, respelled.get(label, label), v) for i, label, v in rows]):
        out = {r.quarter: tuple(r)[1:] for r in national_wage_series(wages(spark, some, "wages_timeseries"), known).collect()}
        assert out == {
            "2024-Q1": (1, 100.0, 100.0, 0.0, None),
            "2024-Q2": (1, 0.0, 0.0, 0.0, None),
            "2025-Q1": (3, 110.0, 125.0, 15.0, 25.0),
            "2025-Q2": (1, 5.0, 5.0, 0.0, None),
            "2027-Q1": (1, 9.0, 9.0, 0.0, None),
        }
