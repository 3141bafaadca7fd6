"""Pay gap: offered salaries set against official wages.

The national comparison sets every region's offers against one national
wage, the latest value of the official wage time series.  The regional
comparison sets each region's offers against that region's own official
wage.  The dashboard figures are small aggregations over the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.rounding import round_half_away, round_half_even, trunc_to_long
from wagelens.functions.text import strip_ws
from wagelens.operators.offers import (
    REGION_OFFER_STATS_SQL,
    REGION_SOURCE_STATS_SQL,
    _RE2_WS,
    region_offer_stats,
    region_source_stats,
)
from wagelens.operators.releases import current_release_rows, current_release_sql
from wagelens.operators.wages import LATEST_BENCHMARK_SQL, latest_benchmark
from wagelens.sources.tables import Tables


class EmptyBenchmarkError(RuntimeError):
    """The national wage series has no row to compare against."""


def national_wage(series: DataFrame, order_by: Column | None = None) -> float:
    """The national wage: the value of the series' latest period.

    Fetches one row to the driver; an empty series is an error rather than
    an empty comparison.
    """
    row = latest_benchmark(series, order_by).first()
    if row is None:
        raise EmptyBenchmarkError("the national wage series has no rows")
    return float(row["value"])


def _gap_columns(avg_offer: Column, wage: Column) -> list[Column]:
    pct = F.when(wage != 0, round_half_even((avg_offer - wage) / wage * 100.0, 2))
    return [wage.alias("avg_wage"), (avg_offer - wage).alias("pay_gap"), pct.alias("pay_gap_pct")]


def pay_gap_national(listings: DataFrame, wage: float) -> DataFrame:
    """Per-region offer statistics against the national wage ``wage``."""
    w = F.lit(float(wage))
    return (
        region_offer_stats(listings)
        .select("region", "avg_offer", "median_offer", "min_offer", "max_offer", "offers",
                *_gap_columns(F.col("avg_offer"), w))
        .orderBy(F.desc("pay_gap"), F.asc("region"))
    )


PAY_GAP_NATIONAL_SQL = f"""
WITH w AS ({LATEST_BENCHMARK_SQL}),
s AS ({REGION_OFFER_STATS_SQL})
SELECT s.region, s.avg_offer, s.median_offer, s.min_offer, s.max_offer, s.offers,
       w.value AS avg_wage, s.avg_offer - w.value AS pay_gap,
       CASE WHEN w.value <> 0 THEN ROUND_EVEN((s.avg_offer - w.value) / w.value * 100.0, 2) END AS pay_gap_pct
FROM s CROSS JOIN w ORDER BY pay_gap DESC, region ASC
"""


def pay_gap_regional(listings: DataFrame, region_wages: DataFrame) -> DataFrame:
    """Mean offer per region against that region's own official wage.

    Offers are aggregated before the join, so the join sees one row per
    region on the offer side; labels missing on either side drop out.
    """
    offers = (
        listings.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.avg("salary_offer").alias("avg_offer"), F.count("salary_offer").alias("offers"))
    )
    wages = region_wages.select("region", F.col("value").alias("avg_wage"))
    return wages.join(offers, "region").select(
        "region", "avg_wage", "avg_offer", "offers",
        (F.col("avg_offer") - F.col("avg_wage")).alias("pay_gap"),
    )


PAY_GAP_REGIONAL_SQL = f"""
WITH o AS (SELECT region, AVG(salary_offer) AS avg_offer, COUNT(salary_offer)::BIGINT AS offers
           FROM job_listings WHERE region IS NOT NULL GROUP BY region)
SELECT w.region, w.value AS avg_wage, o.avg_offer, o.offers, o.avg_offer - w.value AS pay_gap
FROM official_wages w JOIN o ON w.region = o.region
WHERE w.release_id = {current_release_sql('wages_by_region')}
"""


def pay_gap_by_source(listings: DataFrame, wage: float) -> DataFrame:
    """Per region and portal: mean offer against the national wage."""
    w = F.lit(float(wage))
    return region_source_stats(listings).select(
        "region", "source", "avg_offer", "offers", *_gap_columns(F.col("avg_offer"), w)
    )


PAY_GAP_BY_SOURCE_SQL = f"""
WITH w AS ({LATEST_BENCHMARK_SQL}),
s AS ({REGION_SOURCE_STATS_SQL})
SELECT s.region, s.source, s.avg_offer, s.offers, w.value AS avg_wage, s.avg_offer - w.value AS pay_gap,
       CASE WHEN w.value <> 0 THEN ROUND_EVEN((s.avg_offer - w.value) / w.value * 100.0, 2) END AS pay_gap_pct
FROM s CROSS JOIN w
"""


def quarter_label(ts) -> Column:
    """``YYYY-Qn`` of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def pay_gap_by_quarter(listings: DataFrame, series: DataFrame) -> DataFrame:
    """Mean offer per calendar quarter against that quarter's official wage."""
    offers = (
        listings.withColumn("quarter", quarter_label("scraped_at"))
        .groupBy("quarter")
        .agg(F.avg("salary_offer").alias("avg_offer"), F.count("salary_offer").alias("offers"))
    )
    wages = (
        series.withColumn("quarter", strip_ws("region"))
        .groupBy("quarter")
        .agg(F.max("value").alias("official_wage"))
    )
    return offers.join(wages, "quarter", "left").select(
        "quarter", "avg_offer", "offers", "official_wage",
        (F.col("avg_offer") - F.col("official_wage")).alias("pay_gap"),
    )


PAY_GAP_BY_QUARTER_SQL = f"""
WITH o AS (SELECT CAST(YEAR(scraped_at) AS VARCHAR) || '-Q' || CAST(QUARTER(scraped_at) AS VARCHAR) AS quarter,
                  AVG(salary_offer) AS avg_offer, COUNT(salary_offer)::BIGINT AS offers
           FROM job_listings GROUP BY 1),
w AS (SELECT REGEXP_REPLACE(region, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS quarter, MAX(value) AS official_wage
      FROM official_wages WHERE release_id = {current_release_sql('wages_timeseries')} GROUP BY 1)
SELECT o.quarter, o.avg_offer, o.offers, w.official_wage, o.avg_offer - w.official_wage AS pay_gap
FROM o LEFT JOIN w ON o.quarter = w.quarter
"""


def pay_gap_summary(comparison: DataFrame) -> DataFrame:
    """Headline figures of a national comparison."""
    has_gap = F.col("pay_gap").isNotNull()
    order = F.when(has_gap, F.struct((-F.col("pay_gap")).alias("g"), F.col("region")))
    return comparison.agg(
        F.count(F.lit(1)).alias("regions"),
        F.avg("pay_gap").alias("avg_gap"),
        F.avg("pay_gap_pct").alias("avg_gap_pct"),
        F.max("pay_gap").alias("max_gap"),
        F.min_by("region", order).alias("max_region"),
        F.min("pay_gap").alias("min_gap"),
        F.max_by("region", order).alias("min_region"),
    )


PAY_GAP_SUMMARY_SQL = f"""
WITH c AS ({PAY_GAP_NATIONAL_SQL})
SELECT COUNT(*)::BIGINT AS regions, AVG(pay_gap) AS avg_gap, AVG(pay_gap_pct) AS avg_gap_pct,
       MAX(pay_gap) AS max_gap,
       (SELECT region FROM c WHERE pay_gap IS NOT NULL ORDER BY pay_gap DESC, region ASC LIMIT 1) AS max_region,
       MIN(pay_gap) AS min_gap,
       (SELECT region FROM c WHERE pay_gap IS NOT NULL ORDER BY pay_gap ASC, region DESC LIMIT 1) AS min_region
FROM c
"""


def dashboard_kpis(comparison: DataFrame) -> DataFrame:
    """Regions compared, mean wage and mean gap (truncated), total offers."""
    return comparison.agg(
        F.count(F.lit(1)).alias("regions"),
        trunc_to_long(F.avg("avg_wage")).alias("avg_wage"),
        trunc_to_long(F.avg("pay_gap")).alias("avg_pay_gap"),
        F.sum("offers").cast("long").alias("total_offers"),
    )


DASHBOARD_KPIS_SQL = f"""
WITH c AS ({PAY_GAP_NATIONAL_SQL})
SELECT COUNT(*)::BIGINT AS regions, TRUNC(AVG(avg_wage))::BIGINT AS avg_wage,
       TRUNC(AVG(pay_gap))::BIGINT AS avg_pay_gap, SUM(offers)::BIGINT AS total_offers
FROM c
"""


def wage_extremes(comparison: DataFrame) -> DataFrame:
    """Lowest, mean and highest wage, naming the first region of each extreme.

    "First" follows the comparison's order: gap descending with NULL gaps
    last, then region.  A struct minimum picks the row in one aggregation.
    """
    order = [F.col("pay_gap").isNull().alias("n"), (-F.col("pay_gap")).alias("g"), F.col("region").alias("r")]
    low = F.min(F.struct(F.col("avg_wage").alias("w"), *order))
    high = F.min(F.struct((-F.col("avg_wage")).alias("w"), *order))
    return comparison.where(F.col("avg_wage").isNotNull()).agg(
        trunc_to_long(F.min("avg_wage")).alias("min_wage"),
        low["r"].alias("min_region"),
        trunc_to_long(F.avg("avg_wage")).alias("mean_wage"),
        trunc_to_long(F.max("avg_wage")).alias("max_wage"),
        high["r"].alias("max_region"),
    )


WAGE_EXTREMES_SQL = f"""
WITH c AS ({PAY_GAP_NATIONAL_SQL})
SELECT TRUNC(MIN(avg_wage))::BIGINT AS min_wage,
       (SELECT region FROM c WHERE avg_wage = (SELECT MIN(avg_wage) FROM c)
        ORDER BY pay_gap DESC NULLS LAST, region ASC LIMIT 1) AS min_region,
       TRUNC(AVG(avg_wage))::BIGINT AS mean_wage, TRUNC(MAX(avg_wage))::BIGINT AS max_wage,
       (SELECT region FROM c WHERE avg_wage = (SELECT MAX(avg_wage) FROM c)
        ORDER BY pay_gap DESC NULLS LAST, region ASC LIMIT 1) AS max_region
FROM c
"""


def chart_series(comparison: DataFrame) -> DataFrame:
    """Official and offered wage per region in long form for charts."""
    return comparison.select("region", "pay_gap", "offers", "avg_wage", "avg_offer").unpivot(
        ["region", "pay_gap", "offers"], ["avg_wage", "avg_offer"], "series", "amount"
    )


CHART_SERIES_SQL = f"""
WITH c AS ({PAY_GAP_NATIONAL_SQL})
SELECT region, pay_gap, offers, 'avg_wage' AS series, avg_wage AS amount FROM c
UNION ALL SELECT region, pay_gap, offers, 'avg_offer', avg_offer FROM c
"""

# Published decimal columns of the comparison and the largest magnitude each holds.
DECIMAL_LIMITS = {
    "avg_wage": 99999999.99,
    "avg_offer": 99999999.99,
    "median_offer": 99999999.99,
    "pay_gap": 99999999.99,
    "pay_gap_pct": 999.99,
}


def decimal_out_of_range(c: str) -> Column:
    """True when a value rounded to 2 places overflows its published decimal."""
    return F.abs(round_half_away(F.col(c), 2)) > F.lit(DECIMAL_LIMITS[c])


def constraint_violations(listings: DataFrame, comparison: DataFrame) -> DataFrame:
    """Rows that would break the published tables' constraints, per rule."""
    jl = listings.agg(
        F.count_if(F.col("region").isNull()).alias("region"),
        F.count_if(F.col("salary_offer").isNull()).alias("salary_offer"),
    ).unpivot([], ["region", "salary_offer"], "column_name", "violations").select(
        F.lit("job_listings").alias("table_name"), F.lit("not_null").alias("rule"), "column_name", "violations"
    )
    # Counted per region first, so that the comparison is computed once for all its rules.
    rules = {
        "not_null|region": F.when(F.col("region").isNull(), F.count(F.lit(1))),
        "unique|region": F.when(F.col("region").isNotNull() & (F.count(F.lit(1)) > 1), F.count(F.lit(1))),
        **{f"decimal_range|{c}": F.count_if(decimal_out_of_range(c)) for c in DECIMAL_LIMITS},
    }
    per_region = comparison.groupBy("region").agg(*[n.alias(k) for k, n in rules.items()])
    found = per_region.agg(*[F.coalesce(F.sum(f"`{k}`"), F.lit(0)).alias(k) for k in rules])
    wc = found.unpivot([], found.columns, "k", "violations").select(
        F.lit("wages_comparison").alias("table_name"),
        F.split_part("k", F.lit("|"), F.lit(1)).alias("rule"),
        F.split_part("k", F.lit("|"), F.lit(2)).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )
    return jl.withColumn("violations", F.col("violations").cast("long")).unionByName(wc)


def _range_sql(c: str) -> str:
    lim = DECIMAL_LIMITS[c]
    return (f"SELECT 'wages_comparison', 'decimal_range', '{c}', "
            f"COUNT(*) FILTER (WHERE ABS(ROUND({c}, 2)) > {lim})::BIGINT FROM c")


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH c AS ({PAY_GAP_NATIONAL_SQL})
SELECT 'job_listings' AS table_name, 'not_null' AS rule, 'region' AS column_name,
       COUNT(*) FILTER (WHERE region IS NULL)::BIGINT AS violations FROM job_listings
UNION ALL SELECT 'job_listings', 'not_null', 'salary_offer',
       COUNT(*) FILTER (WHERE salary_offer IS NULL)::BIGINT FROM job_listings
UNION ALL SELECT 'wages_comparison', 'not_null', 'region', COUNT(*) FILTER (WHERE region IS NULL)::BIGINT FROM c
UNION ALL SELECT 'wages_comparison', 'unique', 'region',
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM c WHERE region IS NOT NULL
                 GROUP BY region HAVING COUNT(*) > 1)), 0)::BIGINT
UNION ALL {' UNION ALL '.join(_range_sql(c) for c in DECIMAL_LIMITS)}
"""


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def national_wage_from(tables: Tables) -> float:
    series = current_release_rows(tables.official_wages, tables.stat_releases, "wages_timeseries")
    return national_wage(series)


def pay_gap_national_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pay_gap_national(t.job_listings, national_wage_from(t))


def pay_gap_regional_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wages = current_release_rows(t.official_wages, t.stat_releases, "wages_by_region")
    return pay_gap_regional(t.job_listings, wages)


def pay_gap_by_source_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pay_gap_by_source(t.job_listings, national_wage_from(t))


def pay_gap_by_quarter_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    series = current_release_rows(t.official_wages, t.stat_releases, "wages_timeseries")
    return pay_gap_by_quarter(t.job_listings, series)


def pay_gap_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return pay_gap_summary(pay_gap_national_job(spark, base))


def dashboard_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return dashboard_kpis(pay_gap_national_job(spark, base))


def wage_extremes_job(spark: SparkSession, base: str) -> DataFrame:
    return wage_extremes(pay_gap_national_job(spark, base))


def chart_series_job(spark: SparkSession, base: str) -> DataFrame:
    return chart_series(pay_gap_national_job(spark, base))


def constraint_violations_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return constraint_violations(t.job_listings, pay_gap_national(t.job_listings, national_wage_from(t)))


def title_pay_gap(listings: DataFrame, wage: float, min_offers: int = 1) -> DataFrame:
    """Mean offer per job title (case and spacing ignored) against the national wage.

    Titles group by the same key as the normalized title report; a title
    needs at least ``min_offers`` salaries to be listed.
    """
    from wagelens.functions.text import title_key

    w = F.lit(float(wage))
    keyed = listings.where(F.col("job_title").isNotNull()).withColumn("title_key", title_key("job_title"))
    stats = (
        keyed.where(F.col("title_key") != "")
        .groupBy("title_key")
        .agg(F.count("salary_offer").alias("offers"), F.avg("salary_offer").alias("avg_offer"))
        .where(F.col("offers") >= min_offers)
    )
    return stats.select("title_key", "offers", "avg_offer", *_gap_columns(F.col("avg_offer"), w))


TITLE_PAY_GAP_SQL = f"""
WITH w AS ({LATEST_BENCHMARK_SQL}),
k AS (
  SELECT salary_offer,
         LOWER(REGEXP_REPLACE(REGEXP_REPLACE(job_title, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g'),
                              '{_RE2_WS}+', ' ', 'g')) AS title_key
  FROM job_listings WHERE job_title IS NOT NULL),
s AS (SELECT title_key, COUNT(salary_offer)::BIGINT AS offers, AVG(salary_offer) AS avg_offer
      FROM k WHERE title_key <> '' GROUP BY title_key HAVING COUNT(salary_offer) >= 1)
SELECT s.title_key, s.offers, s.avg_offer, w.value AS avg_wage, s.avg_offer - w.value AS pay_gap,
       CASE WHEN w.value <> 0 THEN ROUND_EVEN((s.avg_offer - w.value) / w.value * 100.0, 2) END AS pay_gap_pct
FROM s CROSS JOIN w
"""


def title_pay_gap_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return title_pay_gap(t.job_listings, national_wage_from(t))
