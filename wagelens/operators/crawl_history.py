"""Crawls over time: what changed since the last one, what was advertised how long, and what to fetch again.

Each crawl covers one portal and, for regional portals, one region.  Crawls of the same portal and region follow each
other by their start; windows over them hold one row per crawl, never the pages or offers themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.operators.crawl import CrawlRun, bounded_broadcast, crawl_plan
from wagelens.sources.tables import Tables


def same_listing():
    """The crawls of one portal and region in order; a portal without regions has a NULL slug, and NULLs count as equal."""
    return Window.partitionBy("source", "slug").orderBy("started_at", "crawl_id")


def crawls(run: CrawlRun) -> DataFrame:
    """One row per crawl: its portal, slug, region and the time of its first fetch."""
    return run.labelled.groupBy("crawl_id").agg(
        F.min("source").alias("source"), F.min("slug").alias("slug"), F.min("region").alias("region"), F.min("fetched_at").alias("started_at")
    )


def kept_page_offers(run: CrawlRun) -> DataFrame:
    """The offers of the pages that count, each with its crawl."""
    return run.offers.join(run.status.where("kept").select("page_id", "crawl_id"), "page_id")


def crawl_drift(run: CrawlRun) -> DataFrame:
    """Each crawl's offers, titles and mean salary against the previous crawl of the same portal and region.

    A changed page layout shows as offers or titles lost from one crawl to the next.
    """
    found = kept_page_offers(run).groupBy("crawl_id").agg(
        F.count("*").alias("offers"), F.count("job_title").alias("titled"), F.avg("salary_offer").alias("avg_salary")
    )
    told = crawls(run).join(found, "crawl_id", "left").na.fill(0, ["offers", "titled"])
    before = F.lag(F.struct("crawl_id", "offers", "titled", "avg_salary")).over(same_listing())
    changes = [(F.col(c) - F.col(f"before.{c}")).alias(name) for c, name in
               (("offers", "offers_change"), ("titled", "titled_change"), ("avg_salary", "salary_change"))]
    return told.withColumn("before", before).select(
        "crawl_id", "source", "slug", "started_at", "offers", "titled", "avg_salary", F.col("before.crawl_id").alias("previous_crawl_id"), *changes
    )


def offer_postings(run: CrawlRun) -> DataFrame:
    """Each titled job's spells of being advertised: unbroken runs of crawls that list it.

    Crawls without a kept page tell nothing and are left out.  A posting is closed once a later crawl lacks the job,
    and stays as it is from then on.
    """
    counted = crawls(run).join(run.status.where("kept").select("crawl_id").distinct(), "crawl_id", "left_semi")
    numbered = counted.withColumns({"number": F.row_number().over(same_listing()), "next_at": F.lead("started_at").over(same_listing())})
    job = ["source", "slug", "job_title", "salary_offer"]
    titled = kept_page_offers(run).where("job_title is not null").select("crawl_id", "job_title", "salary_offer").distinct()
    listed = titled.join(numbered, "crawl_id")
    spell = F.col("number") - F.row_number().over(Window.partitionBy(*job).orderBy("number"))
    return listed.withColumn("spell", spell).groupBy(*job, "spell").agg(
        F.min_by("crawl_id", "number").alias("first_crawl_id"),
        F.min_by("region", "number").alias("region"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
        F.count("*").alias("crawls"),
        F.max_by("next_at", "number").alias("closed_at"),
    ).select("first_crawl_id", "source", "region", "job_title", "salary_offer", "first_seen", "last_seen", "crawls", "closed_at")


def refetch_plan(run: CrawlRun, plan: DataFrame) -> DataFrame:
    """The failed or missing pages that cut a crawl off from later offers, with their URL and why they gave none.

    A page that loaded without an offer is the end of its listing; nothing behind it is worth fetching.
    """
    crawl = Window.partitionBy("crawl_id")
    loaded = F.col("page_id").isNotNull() & ~F.col("no_html") & F.coalesce(F.col("http_status") == 200, F.lit(False))
    end = F.min(F.when(loaded & (F.col("offers") == 0), F.col("page"))).over(crawl)
    behind = F.sum("offers").over(crawl.orderBy(F.desc("page")).rowsBetween(Window.unboundedPreceding, -1))
    listing = run.status.withColumn("end", end).where("end is null or page < end").withColumn("offers_behind", behind)
    reason = F.when(F.col("page_id").isNull(), "missing").when(F.col("no_html"), "no_answer").otherwise("error")
    lost = listing.where("offers = 0 and offers_behind > 0").withColumn("reason", reason).alias("l")
    same = F.expr("l.source = p.source and l.slug <=> p.slug and l.page = p.page")
    return lost.join(bounded_broadcast(plan).alias("p"), same).select("crawl_id", "l.source", "l.slug", F.col("l.page").cast("int").alias("page"), "url", "reason", "offers_behind")


def portal_page_yield(run: CrawlRun) -> DataFrame:
    """Offers per kept result page by portal and page number: how deep crawls stay productive."""
    pages = run.status.groupBy("source", F.col("page").cast("int").alias("page")).agg(
        F.count("*").alias("crawls"),  # every crawl has a row for each planned page
        F.count_if("kept").alias("kept_pages"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("offers"))), F.lit(0)).alias("offers"),
    )
    return pages.withColumn("offers_per_page", F.when(F.col("kept_pages") > 0, F.col("offers") / F.col("kept_pages")))


# -- jobs over the stored tables ------------------------------------------------

def crawl_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return crawl_drift(CrawlRun.from_tables(Tables(spark, base)))


def offer_postings_job(spark: SparkSession, base: str) -> DataFrame:
    return offer_postings(CrawlRun.from_tables(Tables(spark, base)))


def refetch_plan_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return refetch_plan(CrawlRun.from_tables(t), crawl_plan(t.portals, t.region_slugs))


def portal_page_yield_job(spark: SparkSession, base: str) -> DataFrame:
    return portal_page_yield(CrawlRun.from_tables(Tables(spark, base)))
