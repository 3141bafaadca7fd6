"""Publishing: the comparison upsert and the keyless offer append.

The published tables have fixed decimal columns and constraints.  A batch is
validated first (NOT NULL, UNIQUE, decimal range) and the job fails before
writing anything when it breaks one; the result is written as a new version
of the published table rather than over the table being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.functions.rounding import round_half_away
from wagelens.operators.paygap import DECIMAL_LIMITS, decimal_out_of_range, national_wage_from, pay_gap_national
from wagelens.plans.store import TableStore, store_for, version_key
from wagelens.schemas import PUBLISHED_COMPARISON
from wagelens.sources.tables import Tables

INT_MAX = 2**31 - 1
MEASURES = ["avg_wage", "avg_offer", "median_offer", "min_offer", "max_offer", "offers", "pay_gap", "pay_gap_pct"]


class ConstraintError(ValueError):
    """A batch breaks a constraint of the published table."""


def comparison_batch(comparison: DataFrame) -> DataFrame:
    """The comparison in the published types, decimals rounded half away from zero."""
    dec = {c: round_half_away(F.col(c), 2).cast(PUBLISHED_COMPARISON[c].dataType) for c in DECIMAL_LIMITS}
    return comparison.select(
        "region",
        dec["avg_wage"].alias("avg_wage"),
        dec["avg_offer"].alias("avg_offer"),
        dec["median_offer"].alias("median_offer"),
        F.col("min_offer").cast("int").alias("min_offer"),
        F.col("max_offer").cast("int").alias("max_offer"),
        F.col("offers").cast("int").alias("offers"),
        dec["pay_gap"].alias("pay_gap"),
        dec["pay_gap_pct"].alias("pay_gap_pct"),
    )


def validate_comparison(comparison: DataFrame) -> None:
    """Raise ``ConstraintError`` when the batch cannot be published."""
    per_region = comparison.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.greatest(*[decimal_out_of_range(c) for c in DECIMAL_LIMITS])).alias("out_of_range"),
        F.count_if(F.col("offers") > INT_MAX).alias("offers_too_large"),
    )
    checks = per_region.agg(
        F.sum(F.when(F.col("region").isNull(), F.col("n"))).alias("null_region"),
        F.sum("out_of_range").alias("out_of_range"),
        F.sum("offers_too_large").alias("offers_too_large"),
        F.count_if((F.col("n") > 1) & F.col("region").isNotNull()).alias("repeated_region"),
    ).first()
    problems = {k: v for k, v in checks.asDict().items() if v}
    if problems:
        raise ConstraintError(f"comparison batch breaks published constraints: {problems}")


def upsert_comparison(published: DataFrame, comparison: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Update regions already published, insert new ones, keep the rest.

    New regions get ids above the largest existing id in ascending region
    order.  The batch holds one row per region, so numbering it is a window
    over at most the number of regions.
    """
    batch = comparison_batch(comparison)
    stamp = F.lit(run_time).cast("timestamp")
    old = published.select("id", "region", "created_at")
    updated = old.join(batch, "region").select(
        "id", "region", *MEASURES, "created_at", stamp.alias("updated_at")
    )
    unchanged = published.join(batch.select("region"), "region", "left_anti")
    max_id = published.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    new_id = max_id + F.row_number().over(Window.orderBy("region"))
    inserted = batch.join(old.select("region"), "region", "left_anti").select(
        new_id.cast("long").alias("id"), "region", *MEASURES, stamp.alias("created_at"), stamp.alias("updated_at")
    )
    cols = [f.name for f in PUBLISHED_COMPARISON.fields]
    return unchanged.select(*cols).unionByName(updated.select(*cols)).unionByName(inserted.select(*cols))


def publish_comparison_upsert(published: DataFrame, comparison: DataFrame, run_time: dt.datetime,
                              store: TableStore) -> DataFrame:
    """Validate the batch, then write the upserted table as a new version."""
    validate_comparison(comparison)
    current = store.read("published_comparison")  # what was published last, if anything, keeps its ids and creation times
    published = published if current is None else current
    return store.write(upsert_comparison(published, comparison, run_time), "published_comparison", version_key(run_time))


def split_not_null(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows fit to publish, and the rest with the NOT NULL rule they break."""
    region_null = F.col("region").isNull()
    salary_null = F.col("salary_offer").isNull()
    ok = listings.where(~region_null & ~salary_null)
    rule = F.concat_ws(
        ", ",
        F.when(region_null, F.lit("not_null(region)")),
        F.when(salary_null, F.lit("not_null(salary_offer)")),
    )
    bad = listings.where(region_null | salary_null).withColumn("rule", rule)
    return ok, bad


def append_listings(listings: DataFrame, run_time: dt.datetime, start: int = 0) -> DataFrame:
    """Published offer rows with ids ``start + 1 ..`` and creation time.

    Ids come from partition index and position plus per-partition offsets
    (``assign_ids``: no shuffle of the rows, no global ordering); the rows are
    written once, so the ids are fixed from then on.
    """
    ok, _ = split_not_null(listings)
    rows = ok.select(
        "region", "salary_offer", "source", "job_title",
        F.lit(run_time).cast("timestamp").alias("created_at"),
    )
    return assign_ids(rows, start)


def publish_listings_append(listings: DataFrame, run_time: dt.datetime, store: TableStore) -> DataFrame:
    """Write the publishable offers and, apart, the quarantined rows."""
    version = version_key(run_time)
    _, bad = split_not_null(listings)
    store.write(bad, "listings_quarantine", version)
    return store.write(append_listings(listings, run_time), "published_listings", version)


def default_run_time(listings: DataFrame) -> dt.datetime:
    """The publish stamp when none is given: the last load of the offers."""
    ts = listings.agg(F.max("scraped_at")).first()[0]
    return ts or dt.datetime(1970, 1, 1)


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def publish_comparison_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    comparison = pay_gap_national(t.job_listings, national_wage_from(t))
    return publish_comparison_upsert(t.published_comparison, comparison, default_run_time(t.job_listings),
                                     store_for(spark, base))


def publish_listings_append_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return publish_listings_append(t.job_listings, default_run_time(t.job_listings), store_for(spark, base))


def prepare_for_publish(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the requested columns that exist and turn NaN into NULL.

    Missing requested columns are skipped rather than failing, and floating
    NaN, which published tables cannot hold, becomes NULL.
    """
    keep = [c for c in (columns or df.columns) if c in df.columns]
    out = []
    for c in keep:
        dtype = df.schema[c].dataType.typeName()
        col = F.col(c)
        out.append(F.when(F.isnan(col), F.lit(None)).otherwise(col).alias(c) if dtype in ("double", "float") else col)
    return df.select(*out)


def assign_ids(df: DataFrame, start: int = 0, id_col: str = "id") -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` without gaps.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id``; per-partition row counts (one small row
    per partition) give each partition its offset.  No row moves between
    tasks.  ``df`` must be deterministic (a table scan or a written table),
    since it is read twice.
    """
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    placed = df.withColumn("_pid", pid).withColumn("_pos", pos)
    counts = placed.groupBy("_pid").agg((F.max("_pos") + 1).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    numbered = placed.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        (F.lit(start) + F.col("_off") + F.col("_pos") + 1).cast("long").alias(id_col), *df.columns
    )


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once."""


def table_upsert(target: DataFrame, batch: DataFrame, keys: list[str],
                 keep: tuple[str, ...] = ("id", "created_at")) -> DataFrame:
    """Insert or update ``batch`` into ``target`` on ``keys``; append when keyless.

    Updated rows keep the target's ``keep`` columns (such as the id and the
    creation time) and take everything else from the batch.  A batch with a
    repeated key is rejected.  The result is a new table to be written as a
    new version; ``target`` is not modified.
    """
    if not keys:
        return target.unionByName(batch, allowMissingColumns=True)
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeyError(f"batch repeats a key of {keys}")
    kept_cols = [c for c in keep if c in target.columns and c not in keys]
    unchanged = target.join(batch.select(*keys), keys, "left_anti")
    matched = target.select(*keys, *kept_cols).join(batch.drop(*kept_cols), keys)
    inserted = batch.join(target.select(*keys), keys, "left_anti")
    cols = target.columns
    return (
        unchanged.select(*cols)
        .unionByName(matched, allowMissingColumns=True)
        .unionByName(inserted, allowMissingColumns=True)
        .select(*cols)
    )
