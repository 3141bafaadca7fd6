"""Each query with SQL of its own matches that SQL run in DuckDB."""

import glob
import math
import os

import duckdb
import pytest

from wagelens.operators import cleaning, crawl, history, offers, paygap, titles, wages

CASES = [
    (history.pay_gap_as_of_job, history.PAY_GAP_AS_OF_SQL),
    (history.national_wage_series_job, history.NATIONAL_WAGE_SERIES_SQL),
    (offers.region_offer_stats_job, offers.REGION_OFFER_STATS_SQL),
    (offers.region_source_stats_job, offers.REGION_SOURCE_STATS_SQL),
    (offers.source_region_coverage_job, offers.SOURCE_REGION_COVERAGE_SQL),
    (offers.source_stats_job, offers.SOURCE_STATS_SQL),
    (offers.source_share_job, offers.SOURCE_SHARE_SQL),
    (offers.listing_totals_job, offers.LISTING_TOTALS_SQL),
    (offers.salary_summary_job, offers.SALARY_SUMMARY_SQL),
    (offers.title_coverage_job, offers.TITLE_COVERAGE_SQL),
    (offers.top_regions_by_offers_job, offers.TOP_REGIONS_BY_OFFERS_SQL),
    (offers.top_regions_by_salary_job, offers.TOP_REGIONS_BY_SALARY_SQL),
    (offers.bottom_regions_by_salary_job, offers.BOTTOM_REGIONS_BY_SALARY_SQL),
    (offers.top_titles_job, offers.TOP_TITLES_SQL),
    (offers.normalized_title_stats_job, offers.NORMALIZED_TITLE_STATS_SQL),
    (offers.duplicate_offer_report_job, offers.DUPLICATE_OFFER_REPORT_SQL),
    (offers.monthly_offer_trend_job, offers.MONTHLY_OFFER_TREND_SQL),
    (offers.salary_band_histogram_job, offers.SALARY_BAND_HISTOGRAM_SQL),
    (offers.region_salary_quantiles_job, offers.REGION_SALARY_QUANTILES_SQL),
    (wages.latest_benchmark_job, wages.LATEST_BENCHMARK_SQL),
    (wages.region_wages_view_job, wages.REGION_WAGES_VIEW_SQL),
    (wages.region_wage_rank_job, wages.REGION_WAGE_RANK_SQL),
    (wages.wage_percentiles_job, wages.WAGE_PERCENTILES_SQL),
    (wages.top_regions_vs_mean_job, wages.TOP_REGIONS_VS_MEAN_SQL),
    (wages.timeseries_summary_job, wages.TIMESERIES_SUMMARY_SQL),
    (wages.structure_summary_job, wages.STRUCTURE_SUMMARY_SQL),
    (wages.regional_wage_history_job, wages.REGIONAL_WAGE_HISTORY_SQL),
    (wages.table_inventory_job, wages.TABLE_INVENTORY_SQL),
    (paygap.pay_gap_national_job, paygap.PAY_GAP_NATIONAL_SQL),
    (paygap.pay_gap_regional_job, paygap.PAY_GAP_REGIONAL_SQL),
    (paygap.pay_gap_by_source_job, paygap.PAY_GAP_BY_SOURCE_SQL),
    (paygap.pay_gap_by_quarter_job, paygap.PAY_GAP_BY_QUARTER_SQL),
    (paygap.pay_gap_summary_job, paygap.PAY_GAP_SUMMARY_SQL),
    (paygap.dashboard_kpis_job, paygap.DASHBOARD_KPIS_SQL),
    (paygap.wage_extremes_job, paygap.WAGE_EXTREMES_SQL),
    (paygap.chart_series_job, paygap.CHART_SERIES_SQL),
    (paygap.constraint_violations_job, paygap.CONSTRAINT_VIOLATIONS_SQL),
    (paygap.title_pay_gap_job, paygap.TITLE_PAY_GAP_SQL),
    (titles.title_salary_quantiles_job, titles.TITLE_SALARY_QUANTILES_SQL),
    (titles.salary_outliers_job, titles.SALARY_OUTLIERS_SQL),
    (titles.like_for_like_pay_job, titles.LIKE_FOR_LIKE_PAY_SQL),
    (cleaning.drop_empty_job, cleaning.DROP_EMPTY_SQL),
    (cleaning.drop_sparse_lead_row_job, cleaning.DROP_SPARSE_LEAD_ROW_SQL),
    (cleaning.coerce_key_value_job, cleaning.COERCE_KEY_VALUE_SQL),
    (cleaning.named_wage_columns_job, cleaning.NAMED_WAGE_COLUMNS_SQL),
    (crawl.crawl_plan_job, crawl.CRAWL_PLAN_SQL),
    (crawl.landed_page_labels_job, crawl.LANDED_PAGE_LABELS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert df.columns == cols
    assert got == want
