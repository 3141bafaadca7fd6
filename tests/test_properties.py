"""Properties of the offer reports on generated offers, and of their plans."""

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wagelens.operators import offers
from wagelens.schemas import JOB_LISTINGS

T0 = dt.datetime(2026, 5, 1)
regions = st.sampled_from(["Praha", "Zlín", "Neznamy", " Praha", None])
salaries = st.one_of(st.none(), st.integers(min_value=15000, max_value=200000))
rows = st.lists(st.tuples(regions, salaries, st.sampled_from(["a.cz", "b.cz", None])), min_size=0, max_size=40)


def _frame(spark, data, parts):
    df = spark.createDataFrame([(r, s, None, src, 1, T0) for r, s, src in data], JOB_LISTINGS)
    return df.repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(min_value=1, max_value=5))
def test_region_stats_match_python_whatever_the_partitioning(spark, data, parts):
    got = {r["region"]: r for r in offers.region_offer_stats(_frame(spark, data, parts)).collect()}
    groups = {}
    for region, salary, _ in data:
        if region is not None:
            groups.setdefault(region, []).append(salary)
    assert set(got) == set(groups)
    for region, vals in groups.items():
        present = [v for v in vals if v is not None]
        row = got[region]
        assert row["offers"] == len(present)
        if present:
            assert abs(row["avg_offer"] - sum(present) / len(present)) < 1e-6
            assert row["median_offer"] == statistics.median(present)
            assert (row["min_offer"], row["max_offer"]) == (min(present), max(present))
        else:
            assert row["avg_offer"] is None and row["median_offer"] is None
    assert sum(r["offers"] for r in got.values()) == sum(1 for r, s, _ in data if r is not None and s is not None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_source_counts_sum_to_total(spark, data):
    df = _frame(spark, data, 3)
    share = offers.source_share(df).collect()
    assert sum(r["count"] for r in share) == len(data)
    dup = offers.duplicate_offer_report(df).collect()
    assert sum(r["rows"] for r in dup) == len(data)
    assert all(r["rows"] - r["distinct_rows"] == r["repeated_rows"] >= 0 for r in dup)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _funnels_rows(plan: str) -> bool:
    """True when rows, not partial aggregates, move into a single partition."""
    lines = [l for l in plan.split("\n") if l.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in below:
                return True
    return False


def test_offer_reports_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("Praha", 40000, "t", "a.cz", 1, T0)], JOB_LISTINGS)
    reports = [
        offers.region_offer_stats, offers.region_source_stats, offers.source_stats, offers.source_share,
        offers.listing_totals, offers.salary_summary, offers.title_coverage, offers.top_regions_by_offers,
        offers.top_regions_by_salary, offers.bottom_regions_by_salary, offers.top_titles,
        offers.normalized_title_stats, offers.duplicate_offer_report, offers.monthly_offer_trend,
        offers.salary_band_histogram, offers.region_salary_quantiles, offers.approx_salary_quantiles,
        offers.approx_distinct_titles, offers.source_region_coverage,
    ]
    for report in reports:
        plan = _plan(report(df))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__
        # Only partial aggregates (one row per partition) may meet in a single
        # partition; no window or sort funnels the offers themselves.
        assert not _funnels_rows(plan), report.__name__


def test_funnel_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.rank().over(Window.orderBy("id")))
    assert _funnels_rows(_plan(df))


keyed_rows = st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 9)), min_size=0, max_size=8,
                      unique_by=lambda r: r[0])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=keyed_rows, batch=keyed_rows)
def test_keyed_upsert_is_idempotent(spark, target, batch):
    from wagelens.plans.publish import table_upsert

    schema = "k string, v int"
    t = spark.createDataFrame(target, schema)
    b = spark.createDataFrame(batch, schema)
    once = table_upsert(t, b, ["k"])
    twice = table_upsert(once, b, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    expected = dict(target)
    expected.update(dict(batch))
    assert dict(map(tuple, once.collect())) == expected


def test_page_rules_run_no_python_besides_the_decoder(spark):
    from wagelens.operators.extract import offers_by_anchor, offers_by_card, page_nodes

    pages = spark.createDataFrame([(1, "card", "<div class='job'><p>40 000 Kč</p></div>")],
                                  "page_id long, layout string, html string")
    nodes = page_nodes(pages, ["page_id", "layout"])
    for extractor in (offers_by_anchor, offers_by_card):
        plan = _plan(extractor(nodes))
        assert "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_repeats_are_looked_for_in_small_parts(spark, monkeypatch, capsys):
    monkeypatch.setattr(offers, "ROWS_PER_TASK", 100, raising=False)
    listings = spark.range(1000).selectExpr("if(id < 500, null, id) region", "'a.cz' source")
    report = offers.duplicate_offer_report(listings)
    assert [tuple(r) for r in report.collect()] == [("a.cz", 1000, 501, 499)]
    report.explain()
    assert "12), REPARTITION_BY_NUM" in capsys.readouterr().out
