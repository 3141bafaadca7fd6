"""Reports over the loaded official wage tables.

The official tables are the rows of one release each, so they are small;
these reports still run as ordinary aggregations and read only the rows of
the current release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.operators.releases import current_release_rows, current_release_sql, release_rows_of
from wagelens.schemas import WAGE_DATASETS
from wagelens.sources.tables import Tables

QUANTILES = [0.25, 0.5, 0.75, 0.9]
PERCENTILE_NAMES = ["percentil_25", "median", "percentil_75", "percentil_90"]


def latest_benchmark(series: DataFrame, order_by: Column | None = None) -> DataFrame:
    """The series row with the greatest period label (or ``order_by``).

    Labels compare as binary text, so ``Q4 2025`` beats ``2026-Q1``; equal
    labels go to the greater value.  One row, or none for an empty series.
    """
    key = order_by if order_by is not None else F.col("region")
    best = series.agg(F.max_by(F.struct("region", "value"), F.struct(key, F.col("value"))).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select("_b.region", "_b.value")


LATEST_BENCHMARK_SQL = f"""
SELECT region, value FROM official_wages
WHERE release_id = {current_release_sql('wages_timeseries')}
ORDER BY region DESC, value DESC LIMIT 1
"""


def region_wages_view(region_wages: DataFrame) -> DataFrame:
    """Regional wages with a value, highest first."""
    return (
        region_wages.where(F.col("value").isNotNull())
        .select("region", F.col("value").alias("avg_wage"))
        .orderBy(F.desc("avg_wage"))
    )


REGION_WAGES_VIEW_SQL = f"""
SELECT region, value AS avg_wage FROM official_wages
WHERE release_id = {current_release_sql('wages_by_region')} AND value IS NOT NULL
ORDER BY avg_wage DESC
"""


def region_wage_rank(region_wages: DataFrame) -> DataFrame:
    """Rank of each regional wage from the highest; ties share a rank.

    The input is one release (one sheet), so a single ordered window is
    bounded by the size of a release.
    """
    w = Window.orderBy(F.desc("value"))
    return region_wages.where(F.col("value").isNotNull()).select(
        "region", F.col("value").alias("avg_wage"), F.rank().over(w).cast("long").alias("rank")
    )


REGION_WAGE_RANK_SQL = f"""
SELECT region, value AS avg_wage, (RANK() OVER (ORDER BY value DESC))::BIGINT AS rank
FROM official_wages
WHERE release_id = {current_release_sql('wages_by_region')} AND value IS NOT NULL
"""


def wage_percentiles(region_wages: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and 90th percentile of regional wages."""
    q = region_wages.where(F.col("value").isNotNull()).agg(F.percentile("value", QUANTILES).alias("_q"))
    return q.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(PERCENTILE_NAMES)])


WAGE_PERCENTILES_SQL = f"""
WITH q AS (SELECT QUANTILE_CONT(value, [0.25, 0.5, 0.75, 0.9]) AS q FROM official_wages
           WHERE release_id = {current_release_sql('wages_by_region')} AND value IS NOT NULL)
SELECT q[1]::DOUBLE AS percentil_25, q[2]::DOUBLE AS median, q[3]::DOUBLE AS percentil_75,
       q[4]::DOUBLE AS percentil_90 FROM q
"""


def approx_wage_percentiles(region_wages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles: each an input value with small rank error."""
    q = region_wages.where(F.col("value").isNotNull()).agg(
        F.percentile_approx("value", QUANTILES, accuracy).alias("_q")
    )
    return q.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(PERCENTILE_NAMES)])


def top_regions_vs_mean(region_wages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest wages and their distance from the mean of all."""
    rows = region_wages.where(F.col("value").isNotNull())
    mean = rows.select(F.avg("value")).scalar()
    return (
        rows.orderBy(F.desc("value"), F.asc("region"))
        .limit(k)
        .select("region", F.col("value").alias("avg_wage"), (F.col("value") - mean).alias("diff_from_avg"))
    )


TOP_REGIONS_VS_MEAN_SQL = f"""
WITH r AS (SELECT region, value FROM official_wages
           WHERE release_id = {current_release_sql('wages_by_region')} AND value IS NOT NULL)
SELECT region, value AS avg_wage, value - (SELECT AVG(value) FROM r) AS diff_from_avg
FROM r ORDER BY value DESC, region ASC LIMIT 10
"""


def timeseries_summary(series: DataFrame) -> DataFrame:
    """Count, min, max and mean of the non-NULL series values."""
    return series.where(F.col("value").isNotNull()).agg(
        F.count(F.lit(1)).alias("pocet_zaznamu"),
        F.min("value").alias("min_mzda"),
        F.max("value").alias("max_mzda"),
        F.avg("value").alias("prumer"),
    )


TIMESERIES_SUMMARY_SQL = f"""
SELECT COUNT(*)::BIGINT AS pocet_zaznamu, MIN(value) AS min_mzda, MAX(value) AS max_mzda,
       AVG(value) AS prumer
FROM official_wages
WHERE release_id = {current_release_sql('wages_timeseries')} AND value IS NOT NULL
"""


def structure_summary(structure: DataFrame) -> DataFrame:
    """Rows and distinct labels of the wage-structure table."""
    if not {"region", "value"} <= set(structure.columns):
        raise ValueError("wage structure table needs region and value columns")
    return structure.agg(
        F.count(F.lit(1)).alias("pocet_zaznamu"), F.count_distinct("region").alias("pocet_regionu")
    )


STRUCTURE_SUMMARY_SQL = f"""
SELECT COUNT(*)::BIGINT AS pocet_zaznamu, COUNT(DISTINCT region)::BIGINT AS pocet_regionu
FROM official_wages WHERE release_id = {current_release_sql('wage_structure')}
"""


def regional_wage_history(history: DataFrame) -> DataFrame:
    """Per label: releases listing it, first and latest value, and change.

    ``history`` holds every release's rows with ``published_at``.  A label
    repeated within a release takes its greatest value there.
    """
    per_release = history.groupBy("region", "release_id").agg(
        F.max("value").alias("value"), F.first("published_at").alias("published_at")
    )
    order = F.struct("published_at", "release_id")
    return (
        per_release.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("releases"),
            F.min_by("value", order).alias("first_value"),
            F.max_by("value", order).alias("last_value"),
        )
        .withColumn("change", F.col("last_value") - F.col("first_value"))
    )


REGIONAL_WAGE_HISTORY_SQL = """
WITH r AS (
  SELECT w.region, w.release_id, s.published_at, MAX(w.value) AS value
  FROM official_wages w JOIN stat_releases s ON w.release_id = s.release_id
  WHERE s.dataset = 'wages_by_region' GROUP BY 1, 2, 3)
SELECT region, COUNT(*)::BIGINT AS releases,
       ARG_MIN(value, (published_at, release_id)) AS first_value,
       ARG_MAX(value, (published_at, release_id)) AS last_value,
       ARG_MAX(value, (published_at, release_id)) - ARG_MIN(value, (published_at, release_id)) AS change
FROM r GROUP BY region
"""


def table_inventory(spark: SparkSession, listings: DataFrame, official_wages: DataFrame,
                    stat_releases: DataFrame) -> DataFrame:
    """Exact row counts of the loaded tables, plus their total."""
    from wagelens.operators.releases import current_releases

    cur = current_releases(stat_releases).where(F.col("dataset").isin(*WAGE_DATASETS))
    wage_counts = (
        official_wages.select("release_id")
        .join(F.broadcast(cur), "release_id")
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    names = spark.createDataFrame([(d,) for d in WAGE_DATASETS], "table_name string")
    wages = names.join(
        F.broadcast(wage_counts.withColumnRenamed("dataset", "table_name")), "table_name", "left"
    ).select("table_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    listing_count = listings.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("job_listings").alias("table_name"), "n_rows"
    )
    parts = listing_count.unionByName(wages)
    total = parts.agg(F.sum("n_rows").cast("long").alias("n_rows")).select(
        F.lit("total").alias("table_name"), "n_rows"
    )
    return parts.unionByName(total)


TABLE_INVENTORY_SQL = f"""
WITH t AS (
  SELECT 'job_listings' AS table_name, COUNT(*)::BIGINT AS n_rows FROM job_listings
  {''.join(f"UNION ALL SELECT '{d}', (SELECT COUNT(*) FROM official_wages WHERE release_id = {current_release_sql(d)})::BIGINT " for d in WAGE_DATASETS)})
SELECT * FROM t UNION ALL SELECT 'total', SUM(n_rows)::BIGINT FROM t
"""


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def _current(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    t = Tables(spark, base)
    return current_release_rows(t.official_wages, t.stat_releases, dataset)


def latest_benchmark_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_benchmark(_current(spark, base, "wages_timeseries"))


def region_wages_view_job(spark: SparkSession, base: str, view_name: str = "region_wages") -> DataFrame:
    df = region_wages_view(_current(spark, base, "wages_by_region"))
    df.createOrReplaceTempView(view_name)
    return df


def region_wage_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return region_wage_rank(_current(spark, base, "wages_by_region"))


def wage_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return wage_percentiles(_current(spark, base, "wages_by_region"))


def approx_wage_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_wage_percentiles(_current(spark, base, "wages_by_region"))


def top_regions_vs_mean_job(spark: SparkSession, base: str) -> DataFrame:
    return top_regions_vs_mean(_current(spark, base, "wages_by_region"))


def timeseries_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return timeseries_summary(_current(spark, base, "wages_timeseries"))


def structure_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return structure_summary(_current(spark, base, "wage_structure"))


def regional_wage_history_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return regional_wage_history(release_rows_of(t.official_wages, t.stat_releases, "wages_by_region"))


def table_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return table_inventory(spark, t.job_listings, t.official_wages, t.stat_releases)
