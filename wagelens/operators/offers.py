"""Reports over the loaded offer table (``job_listings``).

Every report is one or two aggregations.  Aggregates are algebraic (count,
sum, min, max, mean) or keep one counter per distinct value (exact
percentiles), so Spark combines them map-side before the shuffle and a region
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.functions.rounding import round_half_away, round_half_even, to_int_half_even
from wagelens.functions.text import title_key
from wagelens.sources.tables import Tables

# The region a generic portal's offers carry; the rankings leave it out.
UNKNOWN_REGION = "Neznamy"

QUANTILES = [0.25, 0.5, 0.75, 0.9]

# Rows that a task holds at most, about, where whole rows are compared.
ROWS_PER_TASK = 500_000


def region_offer_stats(listings: DataFrame) -> DataFrame:
    """Mean, exact median, min, max and count of salaries per region."""
    return (
        listings.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.avg("salary_offer").alias("avg_offer"),
            F.median("salary_offer").cast("double").alias("median_offer"),
            F.min("salary_offer").alias("min_offer"),
            F.max("salary_offer").alias("max_offer"),
            F.count("salary_offer").alias("offers"),
        )
    )


REGION_OFFER_STATS_SQL = """
SELECT region, AVG(salary_offer) AS avg_offer, MEDIAN(salary_offer)::DOUBLE AS median_offer,
       MIN(salary_offer) AS min_offer, MAX(salary_offer) AS max_offer,
       COUNT(salary_offer)::BIGINT AS offers
FROM job_listings WHERE region IS NOT NULL GROUP BY region
"""


def region_source_stats(listings: DataFrame) -> DataFrame:
    """Mean salary and number of salaries per region and portal."""
    return (
        listings.where(F.col("region").isNotNull() & F.col("source").isNotNull())
        .groupBy("region", "source")
        .agg(F.avg("salary_offer").alias("avg_offer"), F.count("salary_offer").alias("offers"))
    )


REGION_SOURCE_STATS_SQL = """
SELECT region, source, AVG(salary_offer) AS avg_offer, COUNT(salary_offer)::BIGINT AS offers
FROM job_listings WHERE region IS NOT NULL AND source IS NOT NULL GROUP BY region, source
"""


def source_stats(listings: DataFrame) -> DataFrame:
    """Per-portal row count and unrounded mean, min and max salary."""
    return (
        listings.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("salary_offer").alias("avg_salary"),
            F.min("salary_offer").alias("min_salary"),
            F.max("salary_offer").alias("max_salary"),
        )
        .orderBy(F.desc("count"), F.asc_nulls_last("source"))
    )


SOURCE_STATS_SQL = """
SELECT source, COUNT(*)::BIGINT AS count, AVG(salary_offer) AS avg_salary,
       MIN(salary_offer) AS min_salary, MAX(salary_offer) AS max_salary
FROM job_listings GROUP BY source ORDER BY count DESC, source ASC NULLS LAST
"""


def source_share(listings: DataFrame) -> DataFrame:
    """Each portal's rows, rounded mean salary and percentage of all rows."""
    total = listings.select(F.count(F.lit(1))).scalar()
    return (
        listings.groupBy("source")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("salary_offer").alias("_avg"))
        .select(
            "source",
            "count",
            to_int_half_even("_avg").alias("avg_salary"),
            round_half_away(F.col("count") * 100.0 / total, 1).alias("percentage"),
        )
        .orderBy(F.desc("count"), F.asc_nulls_last("source"))
    )


SOURCE_SHARE_SQL = """
SELECT source, COUNT(*)::BIGINT AS count, ROUND_EVEN(AVG(salary_offer), 0)::INTEGER AS avg_salary,
       ROUND(COUNT(*) * 100.0 / (SELECT COUNT(*) FROM job_listings), 1)::DOUBLE AS percentage
FROM job_listings GROUP BY source ORDER BY count DESC, source ASC NULLS LAST
"""


def listing_totals(listings: DataFrame) -> DataFrame:
    """Number of rows and of distinct non-NULL portals."""
    return listings.agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct("source").alias("sources")
    )


LISTING_TOTALS_SQL = """
SELECT COUNT(*)::BIGINT AS total, COUNT(DISTINCT source)::BIGINT AS sources FROM job_listings
"""


def salary_summary(listings: DataFrame) -> DataFrame:
    """Global mean, exact median, min, max and sample deviation, as integers."""
    return listings.agg(
        to_int_half_even(F.avg("salary_offer")).alias("avg"),
        to_int_half_even(F.median("salary_offer")).alias("median"),
        F.min("salary_offer").alias("min"),
        F.max("salary_offer").alias("max"),
        to_int_half_even(F.stddev_samp("salary_offer")).alias("stddev"),
    )


SALARY_SUMMARY_SQL = """
SELECT ROUND_EVEN(AVG(salary_offer), 0)::INTEGER AS avg,
       ROUND_EVEN(MEDIAN(salary_offer), 0)::INTEGER AS median,
       MIN(salary_offer) AS min, MAX(salary_offer) AS max,
       ROUND_EVEN(STDDEV_SAMP(salary_offer), 0)::INTEGER AS stddev
FROM job_listings
"""


def title_coverage(listings: DataFrame) -> DataFrame:
    """Rows with a title, all rows, and the share in percent (1 place)."""
    agg = listings.agg(
        F.count("job_title").alias("with_title"), F.count(F.lit(1)).alias("total")
    )
    pct = F.try_divide(F.col("with_title") * 100.0, F.col("total"))
    return agg.select("with_title", "total", round_half_even(pct, 1).alias("pct"))


TITLE_COVERAGE_SQL = """
SELECT COUNT(job_title)::BIGINT AS with_title, COUNT(*)::BIGINT AS total,
       CASE WHEN COUNT(*) > 0 THEN ROUND_EVEN(COUNT(job_title) * 100.0 / COUNT(*), 1)::DOUBLE END AS pct
FROM job_listings
"""


def _known_regions(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("region") != F.lit(UNKNOWN_REGION))


def top_regions_by_offers(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known regions with most rows, with rounded salary figures."""
    return (
        _known_regions(listings)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("count"),
            to_int_half_even(F.avg("salary_offer")).alias("avg_salary"),
            F.min("salary_offer").alias("min_salary"),
            F.max("salary_offer").alias("max_salary"),
        )
        .orderBy(F.desc("count"), F.asc("region"))
        .limit(k)
    )


TOP_REGIONS_BY_OFFERS_SQL = """
SELECT region, COUNT(*)::BIGINT AS count, ROUND_EVEN(AVG(salary_offer), 0)::INTEGER AS avg_salary,
       MIN(salary_offer) AS min_salary, MAX(salary_offer) AS max_salary
FROM job_listings WHERE region <> 'Neznamy'
GROUP BY region ORDER BY count DESC, region ASC LIMIT 10
"""


def _regions_by_rounded_mean(listings: DataFrame) -> DataFrame:
    return (
        _known_regions(listings)
        .groupBy("region")
        .agg(
            to_int_half_even(F.avg("salary_offer")).alias("avg_salary"),
            F.count(F.lit(1)).alias("offers"),
        )
    )


def top_regions_by_salary(listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known regions with the highest rounded mean salary."""
    return (
        _regions_by_rounded_mean(listings)
        .orderBy(F.desc_nulls_last("avg_salary"), F.asc("region"))
        .limit(k)
    )


def bottom_regions_by_salary(listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known regions with the lowest rounded mean salary."""
    return (
        _regions_by_rounded_mean(listings)
        .orderBy(F.asc_nulls_last("avg_salary"), F.asc("region"))
        .limit(k)
    )


TOP_REGIONS_BY_SALARY_SQL = """
SELECT region, ROUND_EVEN(AVG(salary_offer), 0)::INTEGER AS avg_salary, COUNT(*)::BIGINT AS offers
FROM job_listings WHERE region <> 'Neznamy'
GROUP BY region ORDER BY avg_salary DESC NULLS LAST, region ASC LIMIT 5
"""

BOTTOM_REGIONS_BY_SALARY_SQL = """
SELECT region, ROUND_EVEN(AVG(salary_offer), 0)::INTEGER AS avg_salary, COUNT(*)::BIGINT AS offers
FROM job_listings WHERE region <> 'Neznamy'
GROUP BY region ORDER BY avg_salary ASC NULLS LAST, region ASC LIMIT 5
"""


def top_titles(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact titles with their rounded mean salary."""
    return (
        listings.where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(
            F.count(F.lit(1)).alias("count"),
            to_int_half_even(F.avg("salary_offer")).alias("avg_salary"),
        )
        .orderBy(F.desc("count"), F.asc("job_title"))
        .limit(k)
    )


TOP_TITLES_SQL = """
SELECT job_title, COUNT(*)::BIGINT AS count, ROUND_EVEN(AVG(salary_offer), 0)::INTEGER AS avg_salary
FROM job_listings WHERE job_title IS NOT NULL
GROUP BY job_title ORDER BY count DESC, job_title ASC LIMIT 10
"""


def normalized_title_stats(listings: DataFrame) -> DataFrame:
    """Counts and mean salary per title, ignoring case and white space."""
    keyed = listings.where(F.col("job_title").isNotNull()).withColumn(
        "title_key", title_key("job_title")
    )
    return (
        keyed.where(F.col("title_key") != "")
        .groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.count_distinct("job_title").alias("spellings"),
            F.avg("salary_offer").alias("avg_salary"),
        )
    )


# White space as Python's str.isspace() sees it, in RE2 syntax.
_RE2_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
NORMALIZED_TITLE_STATS_SQL = f"""
WITH k AS (
  SELECT job_title, salary_offer,
         LOWER(REGEXP_REPLACE(REGEXP_REPLACE(job_title, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g'),
                              '{_RE2_WS}+', ' ', 'g')) AS title_key
  FROM job_listings WHERE job_title IS NOT NULL)
SELECT title_key, COUNT(*)::BIGINT AS offers, COUNT(DISTINCT job_title)::BIGINT AS spellings,
       AVG(salary_offer) AS avg_salary
FROM k WHERE title_key <> '' GROUP BY title_key
"""


def duplicate_offer_report(listings: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows per portal (NULL portal included).

    Exact repeats are found by grouping on all six columns.  Most rows are
    distinct, so a task holds nearly all it is given: the rows are dealt out
    by their values to as many tasks as keep that small, whatever the size of
    the table.  A row repeated very often is held once.
    """
    cols = listings.columns
    tasks = 2 + listings.count() // ROWS_PER_TASK
    per_row = listings.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("source")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )


DUPLICATE_OFFER_REPORT_SQL = """
WITH g AS (
  SELECT source, COUNT(*) AS n FROM job_listings
  GROUP BY region, salary_offer, job_title, source, page, scraped_at)
SELECT source, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS distinct_rows,
       (SUM(n) - COUNT(*))::BIGINT AS repeated_rows
FROM g GROUP BY source
"""


def monthly_offer_trend(listings: DataFrame) -> DataFrame:
    """Rows and mean salary per region and calendar month of loading."""
    return (
        listings.where(F.col("region").isNotNull())
        .withColumn("month", F.trunc(F.to_date("scraped_at"), "month"))
        .groupBy("region", "month")
        .agg(F.count(F.lit(1)).alias("offers"), F.avg("salary_offer").alias("avg_offer"))
    )


MONTHLY_OFFER_TREND_SQL = """
SELECT region, DATE_TRUNC('month', scraped_at)::DATE AS month, COUNT(*)::BIGINT AS offers,
       AVG(salary_offer) AS avg_offer
FROM job_listings WHERE region IS NOT NULL GROUP BY 1, 2
"""


def salary_band_histogram(listings: DataFrame, width: int = 5000) -> DataFrame:
    """Rows per region and fixed-width salary band, and each band's share.

    The share divides by the region's total over the already-grouped band
    rows, so the window sees one row per band, never the offers themselves.
    """
    banded = (
        listings.where(F.col("region").isNotNull() & F.col("salary_offer").isNotNull())
        .withColumn("band_start", (F.floor(F.col("salary_offer") / width) * width).cast("int"))
        .groupBy("region", "band_start")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    region_total = F.sum("offers").over(Window.partitionBy("region"))
    return banded.withColumn("share", F.col("offers") / region_total)


SALARY_BAND_HISTOGRAM_SQL = """
WITH b AS (
  SELECT region, (FLOOR(salary_offer / 5000) * 5000)::INTEGER AS band_start, COUNT(*) AS offers
  FROM job_listings WHERE region IS NOT NULL AND salary_offer IS NOT NULL GROUP BY 1, 2)
SELECT region, band_start, offers::BIGINT AS offers,
       offers / SUM(offers) OVER (PARTITION BY region) AS share
FROM b
"""


def region_salary_quantiles(listings: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and 90th percentile per region."""
    q = F.percentile("salary_offer", QUANTILES)
    agg = (
        listings.where(F.col("region").isNotNull() & F.col("salary_offer").isNotNull())
        .groupBy("region")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("offers"))
    )
    return agg.select(
        "region",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        "offers",
    )


REGION_SALARY_QUANTILES_SQL = """
WITH q AS (
  SELECT region, QUANTILE_CONT(salary_offer, [0.25, 0.5, 0.75, 0.9]) AS q, COUNT(*)::BIGINT AS offers
  FROM job_listings WHERE region IS NOT NULL AND salary_offer IS NOT NULL GROUP BY region)
SELECT region, q[1]::DOUBLE AS p25, q[2]::DOUBLE AS p50, q[3]::DOUBLE AS p75, q[4]::DOUBLE AS p90, offers
FROM q
"""


def approx_salary_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile per region.

    Each value is one of the region's salaries with rank error at most
    ``n / accuracy``; the sketch has a fixed size per region however many
    rows the region holds.
    """
    q = F.percentile_approx("salary_offer", QUANTILES, accuracy)
    agg = (
        listings.where(F.col("region").isNotNull() & F.col("salary_offer").isNotNull())
        .groupBy("region")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("offers"))
    )
    return agg.select(
        "region",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
        "offers",
    )


def approx_distinct_titles(listings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and an HLL estimate of distinct exact titles per portal.

    Titles are counted behind a sign of their own, since sketches skip empty text.
    The sketch keeps small cardinalities as exact coupon lists and switches
    to a fixed-size HLL array for large ones (relative error about
    ``1.04 / sqrt(2**lg_config_k)``).
    """
    return (
        listings.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "job_title"), lg_config_k)).cast("long").alias("titles"),
        )
    )


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def region_offer_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return region_offer_stats(Tables(spark, base).job_listings)


def region_source_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return region_source_stats(Tables(spark, base).job_listings)


def source_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return source_stats(Tables(spark, base).job_listings)


def source_share_job(spark: SparkSession, base: str) -> DataFrame:
    return source_share(Tables(spark, base).job_listings)


def listing_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return listing_totals(Tables(spark, base).job_listings)


def salary_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return salary_summary(Tables(spark, base).job_listings)


def title_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return title_coverage(Tables(spark, base).job_listings)


def top_regions_by_offers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_regions_by_offers(Tables(spark, base).job_listings)


def top_regions_by_salary_job(spark: SparkSession, base: str) -> DataFrame:
    return top_regions_by_salary(Tables(spark, base).job_listings)


def bottom_regions_by_salary_job(spark: SparkSession, base: str) -> DataFrame:
    return bottom_regions_by_salary(Tables(spark, base).job_listings)


def top_titles_job(spark: SparkSession, base: str) -> DataFrame:
    return top_titles(Tables(spark, base).job_listings)


def normalized_title_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return normalized_title_stats(Tables(spark, base).job_listings)


def duplicate_offer_report_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_offer_report(Tables(spark, base).job_listings)


def monthly_offer_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_offer_trend(Tables(spark, base).job_listings)


def salary_band_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return salary_band_histogram(Tables(spark, base).job_listings)


def region_salary_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return region_salary_quantiles(Tables(spark, base).job_listings)


def approx_salary_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_salary_quantiles(Tables(spark, base).job_listings)


def approx_distinct_titles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_titles(Tables(spark, base).job_listings)


def source_region_coverage(listings: DataFrame) -> DataFrame:
    """Per portal and region: rows, and the portal's share of the region's rows.

    The share divides over the grouped (portal, region) rows, so the window
    sees one row per portal of a region.
    """
    grouped = (
        listings.where(F.col("region").isNotNull() & F.col("source").isNotNull())
        .groupBy("source", "region")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    return grouped.withColumn("share", F.col("offers") / F.sum("offers").over(Window.partitionBy("region")))


SOURCE_REGION_COVERAGE_SQL = """
WITH g AS (SELECT source, region, COUNT(*) AS offers FROM job_listings
           WHERE region IS NOT NULL AND source IS NOT NULL GROUP BY source, region)
SELECT source, region, offers::BIGINT AS offers, offers / SUM(offers) OVER (PARTITION BY region) AS share FROM g
"""


def source_region_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return source_region_coverage(Tables(spark, base).job_listings)
