"""Publishing the official wage tables, every release in the order of publication.

Each table is handed over as a headed CSV file and published from that file.  The regional table has one row per region:
publishing the releases one by one would update its rows again and again, and one aggregation gives what is left in the
end.  The other tables have no key; each of their releases is appended once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelens.functions.rounding import round_half_away
from wagelens.plans.publish import assign_ids, prepare_for_publish, table_upsert
from wagelens.plans.store import TableStore, store_for, version_key
from wagelens.sources.csv_files import read_csv, write_single_csv
from wagelens.sources.tables import Tables

log = logging.getLogger("wagelens")

#: The published tables with the columns that identify a row.
PUBLISHED_WAGES = {"wages_by_region": ["region"], "wages_by_sector": [], "wages_timeseries": []}
VALUE_LIMIT = 10**8  # of DECIMAL(10,2)

HANDED_OVER = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("region", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
PUBLISHED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("value", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("release_id", T.LongType()),
])


def hand_over(rows: DataFrame, path: str) -> DataFrame | None:
    """Write a table as one headed CSV file and read it back; None if it has no rows."""
    rows = rows.select(*HANDED_OVER.names)
    write_single_csv(rows, path)
    broken = F.coalesce(F.col("region").rlike(r"[\r\n]"), F.lit(False))
    found = read_csv(rows.sparkSession, path, HANDED_OVER, one_line_rows=rows.where(broken).isEmpty())
    return None if found.isEmpty() else found


def split_publishable(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows in the published types, and those that cannot be published with the reason."""
    rounded = prepare_for_publish(rows).withColumn("value", round_half_away("value", 2))
    reason = F.when(F.abs("value") >= VALUE_LIMIT, F.lit("value out of range"))
    for key in keys:
        reason = reason.when(F.col(key).isNull(), F.lit(f"{key} missing"))
    told = rounded.withColumn("reason", reason)
    return told.where("reason is null").drop("reason"), told.where("reason is not null")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """What upserting the releases one after the other leaves of each key.

    The value is the greatest of the last release that lists the key, the creation time that of the first.
    """
    order = F.struct("published_at", "release_id")
    listed = rows.groupBy(*keys, "published_at", "release_id").agg(F.max("value").alias("value"))
    return listed.groupBy(*keys).agg(
        F.max_by("value", order).alias("value"), F.min("published_at").alias("published_at"), F.max_by("release_id", order).alias("release_id")
    )


def publish_table(rows: DataFrame, name: str, version: str, store: TableStore) -> DataFrame:
    """Publish one wage table's rows; the new state of the published table.

    Rows already published keep their id and creation time, and releases already appended are not appended again.
    New rows are written before they are numbered, since numbering reads them twice.
    """
    keys = PUBLISHED_WAGES[name]
    current = store.read(f"published_{name}")
    if current is None:
        current = rows.sparkSession.createDataFrame([], PUBLISHED)
    if keys:
        new = latest_per_key(rows, keys)
    else:
        new = rows.join(current.select("release_id").distinct(), "release_id", "left_anti")
    created_at = F.from_utc_timestamp(F.col("published_at").cast("timestamp"), F.current_timezone()).alias("created_at")
    batch = new.select("region", F.col("value").cast("decimal(10,2)").alias("value"), F.col("published_at").alias("at"), "release_id")
    batch = store.write(batch, f"published_{name}_batch", version)
    last = current.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = assign_ids(batch.withColumnRenamed("at", "published_at"), last).select("id", "region", "value", created_at, "release_id")
    return store.write(table_upsert(current, numbered, keys), f"published_{name}", version)


def publish_official_wages(official_wages: DataFrame, stat_releases: DataFrame, version: str, store: TableStore) -> DataFrame:
    """Publish all releases into the regional, sector and time-series tables.

    Returns the rows of all three with ``table_name``.  Rows without a release, without a needed key or with a value
    beyond DECIMAL(10,2) are written to ``wages_quarantine`` with the reason.  A failed write stops the job, and the
    tables published before stay in use.
    """
    register = stat_releases.select("release_id", "published_at", F.col("dataset").alias("table_name"))
    known = official_wages.drop("dataset").join(register, "release_id", "left")
    quarantined = known.where("table_name is null").select("table_name", *HANDED_OVER.names, F.lit("no such release").alias("reason"))
    published = []
    for name, keys in PUBLISHED_WAGES.items():
        rows = hand_over(known.where(F.col("table_name") == name), f"{store.root}/exports/{name}_releases.csv")
        if rows is None:
            log.warning("%s: nothing to publish", name)
            continue
        fit, unfit = split_publishable(rows, keys)
        quarantined = quarantined.union(unfit.select(F.lit(name), *HANDED_OVER.names, "reason"))
        published.append(publish_table(fit, name, version, store).select(F.lit(name).alias("table_name"), "id", "region", "value", "created_at"))
    store.write(quarantined, "wages_quarantine", version)
    if not published:
        return official_wages.sparkSession.createDataFrame([], "table_name string, id long, region string, value decimal(10,2), created_at timestamp")
    whole = published[0]
    for table in published[1:]:
        whole = whole.union(table)
    return whole


def publish_official_wages_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    last = t.stat_releases.agg(F.max("published_at")).first()[0]
    return publish_official_wages(t.official_wages, t.stat_releases, version_key(last) if last else "empty", store_for(spark, base))
