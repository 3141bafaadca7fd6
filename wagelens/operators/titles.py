"""Reports that compare offers of the same job title, ignoring case and spacing of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.functions.text import title_key
from wagelens.operators.offers import _RE2_WS
from wagelens.sources.tables import Tables


def titled_offers(listings: DataFrame) -> DataFrame:
    """Offers with a salary and a title that is not blank, and the title's key."""
    titled = listings.where("salary_offer is not null and job_title is not null")
    return titled.withColumn("title_key", title_key("job_title")).where("title_key <> ''")


TITLED_OFFERS_SQL = f"""
WITH titled AS (
  SELECT * FROM (
    SELECT *, LOWER(REGEXP_REPLACE(REGEXP_REPLACE(job_title, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g'),
                                   '{_RE2_WS}+', ' ', 'g')) AS title_key
    FROM job_listings WHERE salary_offer IS NOT NULL AND job_title IS NOT NULL)
  WHERE title_key <> '')
"""


def title_salary_quantiles(listings: DataFrame) -> DataFrame:
    """Exact interpolated salary quartiles per title.

    The aggregation keeps one counter per distinct salary, so a very common title is combined before the shuffle.
    """
    quartiles = F.percentile("salary_offer", [0.25, 0.5, 0.75]).alias("q")
    per_title = titled_offers(listings).groupBy("title_key").agg(F.count("*").alias("offers"), quartiles)
    return per_title.selectExpr("title_key", "offers", "q[0] p25", "q[1] p50", "q[2] p75")


TITLE_SALARY_QUANTILES_SQL = TITLED_OFFERS_SQL + """
SELECT title_key, COUNT(*)::BIGINT AS offers, QUANTILE_CONT(salary_offer::DOUBLE, 0.25) AS p25,
       QUANTILE_CONT(salary_offer::DOUBLE, 0.5) AS p50, QUANTILE_CONT(salary_offer::DOUBLE, 0.75) AS p75
FROM titled GROUP BY title_key
"""


def salary_outliers(listings: DataFrame, fence: float = 1.5) -> DataFrame:
    """Offers whose salary is more than `fence` interquartile ranges outside their title's quartiles.

    Repeated rows stay repeated; `low` and `high` are the bounds that the salary is outside of.
    """
    reach = F.lit(float(fence)) * (F.col("p75") - F.col("p25"))
    bounds = title_salary_quantiles(listings).select("title_key", (F.col("p25") - reach).alias("low"), (F.col("p75") + reach).alias("high"))
    judged = titled_offers(listings).join(bounds, "title_key")
    return judged.where("salary_offer < low or salary_offer > high").select(*listings.columns, "low", "high")


SALARY_OUTLIERS_SQL = TITLED_OFFERS_SQL + """
, quartiles AS (
  SELECT title_key, QUANTILE_CONT(salary_offer::DOUBLE, 0.25) AS q1, QUANTILE_CONT(salary_offer::DOUBLE, 0.75) AS q3
  FROM titled GROUP BY title_key)
SELECT region, salary_offer, job_title, source, page, scraped_at,
       q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM titled JOIN quartiles USING (title_key)
WHERE salary_offer < q1 - 1.5 * (q3 - q1) OR salary_offer > q3 + 1.5 * (q3 - q1)
"""


def like_for_like_pay(listings: DataFrame) -> DataFrame:
    """Each region's mean offer against what all regions pay on average for the same titles.

    Offers are summed per title and region first; the rest works on those few rows.
    """
    offers = titled_offers(listings.where("region is not null"))
    summed = offers.groupBy("title_key", "region").agg(F.count("*").alias("n"), F.sum("salary_offer").alias("paid"))
    title = Window.partitionBy("title_key")
    usual = summed.withColumn("usual", F.sum("paid").over(title) / F.sum("n").over(title))
    per_region = usual.groupBy("region").agg(
        F.sum("n").alias("offers"),
        (F.sum("paid") / F.sum("n")).alias("avg_offer"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_offer"),
    )
    index = F.when(F.col("expected_offer") != 0, 100 * F.col("avg_offer") / F.col("expected_offer"))
    return per_region.withColumn("pay_index", index)


LIKE_FOR_LIKE_PAY_SQL = TITLED_OFFERS_SQL + """
, placed AS (SELECT region, salary_offer, AVG(salary_offer) OVER (PARTITION BY title_key) AS usual
             FROM titled WHERE region IS NOT NULL)
SELECT region, COUNT(*)::BIGINT AS offers, AVG(salary_offer) AS avg_offer, AVG(usual) AS expected_offer,
       100 * AVG(salary_offer) / NULLIF(AVG(usual), 0) AS pay_index
FROM placed GROUP BY region
"""


# -- jobs over the stored tables ------------------------------------------------

def title_salary_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return title_salary_quantiles(Tables(spark, base).job_listings)


def salary_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    return salary_outliers(Tables(spark, base).job_listings)


def like_for_like_pay_job(spark: SparkSession, base: str) -> DataFrame:
    return like_for_like_pay(Tables(spark, base).job_listings)
