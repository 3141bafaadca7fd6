"""Approximate reports within their stated error."""

from pyspark.sql import functions as F

from wagelens.operators.offers import approx_distinct_titles, approx_salary_quantiles
from wagelens.sources.tables import Tables


def test_quantile_rank_error(spark, sf001):
    listings = Tables(spark, sf001).job_listings
    approx = {r["region"]: r for r in approx_salary_quantiles(listings).collect()}
    values = {}
    for r in listings.where("region IS NOT NULL AND salary_offer IS NOT NULL").select("region", "salary_offer").collect():
        values.setdefault(r[0], []).append(r[1])
    for region, vs in values.items():
        n = len(vs)
        row = approx[region]
        assert row["offers"] == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = row[col]
            assert v in vs
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_distinct_titles(spark, sf001):
    listings = Tables(spark, sf001).job_listings
    exact = {
        r["source"]: (r["offers"], r["titles"])
        for r in listings.where("source IS NOT NULL").groupBy("source").agg(
            F.count(F.lit(1)).alias("offers"), F.count_distinct("job_title").alias("titles")
        ).collect()
    }
    for r in approx_distinct_titles(listings).collect():
        offers, titles = exact[r["source"]]
        assert r["offers"] == offers
        if titles < 100:
            assert r["titles"] == titles
        else:
            assert abs(r["titles"] - titles) <= 0.05 * titles


def test_distinct_titles_exact_for_small_counts(spark):
    rows = [("p", f"Title {i} x") for n in range(1, 151) for i in range(n) if n == 150] + \
           [(f"s{n}", f"Title {i}") for n in range(1, 120) for i in range(n)]
    df = spark.createDataFrame(
        [(src, None, title, src, 1, None) for src, title in rows],
        "region string, salary_offer int, job_title string, source string, page int, scraped_at timestamp_ntz",
    )
    got = {r["source"]: r["titles"] for r in approx_distinct_titles(df).collect()}
    assert got["p"] == 150
    assert all(got[f"s{n}"] == n for n in range(1, 120))
