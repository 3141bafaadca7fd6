"""Official wages over time: what was published when, and how figures were revised.

Releases overlap: each lists regions or quarters that earlier ones listed, with other values.  The reports here keep
every release's figure, in the order of publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.functions.text import strip_ws
from wagelens.operators.crawl import bounded_broadcast
from wagelens.operators.releases import release_rows_of
from wagelens.sources.tables import Tables

# The spellings of a quarter, each with the places of its year and its number.
QUARTER_SPELLINGS = (
    (r"^([0-9]{4})-Q([1-4])$", 1, 2),
    (r"^Q([1-4]) ([0-9]{4})$", 2, 1),
    (r"^([1-4])\. čtvrtletí ([0-9]{4})$", 2, 1),
)


def listed_values(official_wages: DataFrame, stat_releases: DataFrame, dataset: str) -> DataFrame:
    """The values of every release of a dataset, without NaN and missing ones."""
    return release_rows_of(official_wages, stat_releases, dataset).where(F.col("value").isNotNull() & ~F.isnan("value"))


def wage_validity(official_wages: DataFrame, stat_releases: DataFrame) -> DataFrame:
    """Per region, the wage in force from each release that lists it until the next one: ``region, since, until, wage``.

    ``until`` is NULL for the latest.  Of releases published at the same time, only that with the greatest id has a
    span of its own.  A window over one region holds a row per release, however many offers there are.
    """
    listed = listed_values(official_wages, stat_releases, "wages_by_region")
    per_release = listed.groupBy("region", "published_at", "release_id").agg(F.max("value").alias("wage"))
    following = F.lead("published_at").over(Window.partitionBy("region").orderBy("published_at", "release_id"))
    spans = per_release.select("region", F.col("published_at").alias("since"), following.alias("until"), "wage")
    return spans.where("until is null or since < until")


def _second(time) -> F.Column:
    """A time's second since 1970, as its calendar and clock show it."""
    return F.unix_date(F.to_date(time)) * F.lit(86400).cast("long") + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def _slot(time, first: int, width: int) -> F.Column:
    return F.floor((_second(time) - first) / width)


def spans_by_slot(spans: DataFrame, first: int, last: int, width: int) -> DataFrame:
    """The spans of ``wage_validity`` once for each ``slot`` of ``width`` seconds between two times that they touch."""
    start, end = F.greatest(_slot("since", first, width), F.lit(0)), F.least(_slot("until", first, width), F.lit((last - first) // width))
    slots = F.explode(F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<long>")))
    return spans.select("region", slots.alias("slot"), "since", "until", "wage")


def pay_gap_as_of(listings: DataFrame, official_wages: DataFrame, stat_releases: DataFrame) -> DataFrame:
    """Offers per region and month against the official wage already published when each was loaded.

    A later release therefore never changes an earlier month.  The spans in which a wage was in force are cut into
    equal slots of time, as many as a region has spans, so that an offer only meets those of its own region and slot:
    an equality join with one or a few matches, however many releases a month has, in which a region of any size can
    be spread over many tasks.
    """
    offers = listings.where(F.col("region").isNotNull() & F.col("salary_offer").isNotNull()).select(
        "region", "scraped_at", F.trunc("scraped_at", "month").alias("month"), F.col("salary_offer").cast("long").alias("salary")
    )
    spans = wage_validity(official_wages, stat_releases)
    first, last = (0 if t is None else t for t in offers.agg(F.min(_second("scraped_at")), F.max(_second("scraped_at"))).first())
    most = spans.groupBy("region").count().agg(F.max("count")).first()[0] or 1
    width = (last - first) // most + 1
    o = offers.withColumn("slot", _slot("scraped_at", first, width)).alias("o")
    w = bounded_broadcast(spans_by_slot(spans, first, last, width)).alias("w")
    in_force = F.expr("o.region = w.region and o.slot = w.slot and w.since <= o.scraped_at and (w.until is null or o.scraped_at < w.until)")
    paid = F.when(F.col("wage").isNotNull(), F.col("salary"))
    return (
        o.join(w, in_force, "left")
        .groupBy("o.region", "o.month")
        .agg(F.count("*").alias("offers"), F.count("wage").alias("with_wage"), F.avg(paid).alias("avg_offer"), F.avg("wage").alias("avg_wage"))
        .withColumn("pay_gap", F.col("avg_offer") - F.col("avg_wage"))
    )


def quarter_of(label) -> F.Column:
    """The quarter that a period label names, as ``YYYY-Qn``, or NULL."""
    text = strip_ws(label)
    found = [
        F.when(text.rlike(p), F.concat(F.regexp_extract(text, p, year), F.lit("-Q"), F.regexp_extract(text, p, number)))
        for p, year, number in QUARTER_SPELLINGS
    ]
    return F.coalesce(*found)


def national_wage_series(official_wages: DataFrame, stat_releases: DataFrame) -> DataFrame:
    """One row per quarter that any time-series release lists, however it spells it.

    Shows the first and the latest published value, the revision between them and the growth over a year.  The window
    that finds the year before runs over one row per quarter.
    """
    named = listed_values(official_wages, stat_releases, "wages_timeseries").withColumn("quarter", quarter_of("region"))
    per_release = named.where("quarter is not null").groupBy("quarter", "published_at", "release_id").agg(F.max("value").alias("value"))
    order = F.struct("published_at", "release_id")
    quarters = per_release.groupBy("quarter").agg(
        F.count("*").alias("releases"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
    )
    year = F.substring("quarter", 1, 4).cast("int")
    same_quarter = Window.partitionBy(F.substring("quarter", 6, 2)).orderBy("quarter")
    before = F.when(F.lag(year).over(same_quarter) == year - 1, F.lag("latest_value").over(same_quarter))
    growth = F.when(F.col("before") != 0, 100 * (F.col("latest_value") - F.col("before")) / F.col("before"))
    return quarters.withColumn("before", before).select(
        "quarter", "releases", "first_value", "latest_value",
        (F.col("latest_value") - F.col("first_value")).alias("revision"), growth.alias("growth_pct"),
    )


# -- jobs over the stored tables ------------------------------------------------

def pay_gap_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pay_gap_as_of(t.job_listings, t.official_wages, t.stat_releases)


def national_wage_series_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return national_wage_series(t.official_wages, t.stat_releases)


PAY_GAP_AS_OF_SQL = """
WITH listed AS (SELECT w.region, s.published_at, s.release_id, MAX(w.value) AS wage
                FROM official_wages w JOIN stat_releases s ON s.release_id = w.release_id
                WHERE s.dataset = 'wages_by_region' AND NOT isnan(w.value)
                GROUP BY w.region, s.published_at, s.release_id),
latest AS (SELECT region, published_at, ARG_MAX(wage, release_id) AS wage FROM listed GROUP BY region, published_at),
o AS (SELECT region, scraped_at, salary_offer FROM job_listings WHERE region IS NOT NULL AND salary_offer IS NOT NULL),
j AS (SELECT o.region, CAST(DATE_TRUNC('month', o.scraped_at) AS DATE) AS month, o.salary_offer, l.wage
      FROM o ASOF LEFT JOIN latest l ON o.region = l.region AND o.scraped_at >= l.published_at)
SELECT region, month, COUNT(*) AS offers, COUNT(wage) AS with_wage,
       AVG(salary_offer) FILTER (wage IS NOT NULL) AS avg_offer, AVG(wage) AS avg_wage,
       AVG(salary_offer) FILTER (wage IS NOT NULL) - AVG(wage) AS pay_gap
FROM j GROUP BY region, month
"""

NATIONAL_WAGE_SERIES_SQL = """
WITH t AS (SELECT TRIM(w.region) AS label, w.value, s.published_at, s.release_id
           FROM official_wages w JOIN stat_releases s ON s.release_id = w.release_id
           WHERE s.dataset = 'wages_timeseries' AND NOT isnan(w.value)),
q AS (SELECT CASE WHEN REGEXP_FULL_MATCH(label, '[0-9]{4}-Q[1-4]') THEN label
                  WHEN REGEXP_FULL_MATCH(label, 'Q[1-4] [0-9]{4}') THEN label[4:] || '-' || label[:2]
                  WHEN REGEXP_FULL_MATCH(label, '[1-4][.] čtvrtletí [0-9]{4}') THEN label[-4:] || '-Q' || label[1] END AS quarter,
             value, published_at, release_id FROM t),
r AS (SELECT quarter, published_at, release_id, MAX(value) AS value FROM q WHERE quarter IS NOT NULL GROUP BY ALL),
s AS (SELECT quarter, COUNT(*) AS releases, ARG_MIN(value, (published_at, release_id)) AS first_value,
             ARG_MAX(value, (published_at, release_id)) AS latest_value FROM r GROUP BY quarter)
SELECT s.quarter, s.releases, s.first_value, s.latest_value, s.latest_value - s.first_value AS revision,
       100 * (s.latest_value - p.latest_value) / NULLIF(p.latest_value, 0) AS growth_pct
FROM s LEFT JOIN s p ON CAST(p.quarter[:4] AS INT) = CAST(s.quarter[:4] AS INT) - 1 AND p.quarter[5:] = s.quarter[5:]
"""
