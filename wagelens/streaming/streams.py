"""Streaming versions of the offer statistics and the page extraction.

Each job reads its source with ``readStream`` and keeps progress and state in
a checkpoint under the cluster's ``spark.checkpoint.dir``, beside its
result tables, so a stopped job
restarts where it left off without counting a row twice.  Results go through
``foreachBatch`` into versioned tables keyed by batch id: a replayed batch
rewrites its own version and nothing else.

* Region statistics and daily counts are streaming aggregations in complete
  mode; no watermark is set, so rows arriving late still count in their own
  group.  The exact median keeps one counter per distinct salary per region
  in the state store, not the rows themselves.
* Page extraction decodes each batch of pages as it lands and stores the
  offers and a one-row summary per page; the crawl cutoff is recomputed over
  the page summaries, so offers of pages that a later-arriving page cuts off
  drop out of the result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.crawl import CrawlRun, crawl_page_status
from wagelens.operators.offers import region_offer_stats
from wagelens.plans.store import TableStore
from wagelens.schemas import CRAWL_PAGES, JOB_LISTINGS
from wagelens.session import checkpoint_dir
from wagelens.sources.tables import Tables, table_path


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file of a folder; ``max_files`` limits each batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


# Layout of the stored progress and result tables; a change of layout starts
# fresh folders instead of reading state written in another layout.
STATE_LAYOUT = 2


def _run_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder holding one stream's progress and result tables together.

    It lives in the shared checkpoint folder and is keyed by the source, so
    progress and results always belong to each other.
    """
    key = f"{name}-v{STATE_LAYOUT}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return f"{checkpoint_dir(spark)}/wagelens/{key}"


def _batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run_complete_mode(agg: DataFrame, store: TableStore, table: str, checkpoint: str) -> DataFrame:
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, table, _batch_version(batch_id))

    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read(table)


def region_stats_stream(listings: DataFrame) -> DataFrame:
    """Streaming per-region statistics (same rows as the batch report)."""
    return region_offer_stats(listings)


def daily_offers(listings: DataFrame) -> DataFrame:
    """Rows and mean salary per load day and portal (NULL portal included)."""
    return listings.groupBy(F.to_date("scraped_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("salary_offer").alias("avg_salary")
    )


def listings_stream_region_stats(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, JOB_LISTINGS, max_files)
    root = _run_root(spark, "listings_region_stats", source)
    out = _run_complete_mode(region_stats_stream(stream), TableStore(spark, root), "region_stats", f"{root}/progress")
    return out if out is not None else region_offer_stats(spark.createDataFrame([], JOB_LISTINGS))


def daily_offers_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, JOB_LISTINGS, max_files)
    root = _run_root(spark, "daily_offers", source)
    out = _run_complete_mode(daily_offers(stream), TableStore(spark, root), "daily_offers", f"{root}/progress")
    return out if out is not None else daily_offers(spark.createDataFrame([], JOB_LISTINGS))


PAGE_OFFER_COLUMNS = ["page_id", "region", "salary_offer", "job_title", "source", "page"]


def pages_stream_offers(spark: SparkSession, source: str, portals: DataFrame, region_slugs: DataFrame,
                        max_files: int | None = None) -> DataFrame:
    """Offers of kept pages, extracted from pages as they land."""
    root = _run_root(spark, "pages_stream_offers", source)
    store = TableStore(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        run = CrawlRun(batch, portals, region_slugs)
        version = _batch_version(batch_id)
        summary = run.labelled.select(
            "page_id", "crawl_id", "source", "slug", "page", "fetched_at", "http_status", "no_html"
        )
        store.write(summary, "page_summary", version)
        labels = run.labelled.select("page_id", "region", "source", "page")
        offers = run.offers.join(labels, "page_id").select(*PAGE_OFFER_COLUMNS)
        store.write(offers, "page_offers", version)
        run.nodes.unpersist()

    stream = read_stream(spark, source, CRAWL_PAGES, max_files)
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not store.exists(f"{root}/page_summary"):
        return spark.createDataFrame([], "page_id long, region string, salary_offer int, job_title string, source string, page int")
    summary = spark.read.parquet(f"{root}/page_summary").drop("v")
    offers = spark.read.parquet(f"{root}/page_offers").drop("v")
    status = crawl_page_status(summary, offers, portals)
    kept = status.where("kept").select("page_id")
    return offers.join(kept, "page_id", "left_semi").select(*PAGE_OFFER_COLUMNS)


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def listings_stream_region_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return listings_stream_region_stats(spark, table_path(base, "job_listings"))


def daily_offers_stream_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_offers_stream(spark, table_path(base, "job_listings"))


def pages_stream_offers_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pages_stream_offers(spark, table_path(base, "crawl_pages"), t.portals, t.region_slugs)
