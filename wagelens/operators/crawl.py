"""Crawls: the planned requests, landed pages, and where each crawl stops.

A crawl requests pages 1, 2, ... of one portal (and one region for regional
portals) and stops at the first page that is empty, failed or missing;
pages after it are never used, even when they landed with offers.  The plan
is a fixed-size dimension (portals x regions x pages), joined to the landed
pages by URL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.operators.extract import (
    offers_by_anchor,
    offers_by_card,
    page_nodes,
    page_offers,
    salary_mentions,
    salary_parse,
)
from wagelens.operators.offers import UNKNOWN_REGION
from wagelens.sources.html_nodes import PAGE
from wagelens.sources.tables import Tables

LABEL_COLUMNS = ["page_id", "crawl_id", "source", "layout", "region", "page", "fetched_at", "http_status"]


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def crawl_plan(portals: DataFrame, region_slugs: DataFrame) -> DataFrame:
    """Every planned request: ``source, slug, region, page, url``.

    The region dictionary is a fixed-size dimension, gathered once into an
    array that every regional portal row expands.
    """
    slugs = region_slugs.agg(F.array_sort(F.collect_list(F.struct("slug", "region")))).scalar()
    nowhere = F.array(F.struct(F.lit(None).cast("string").alias("slug"), F.lit(UNKNOWN_REGION).alias("region")))
    pages = F.when(F.col("max_pages") >= 1, F.sequence(F.lit(1), F.col("max_pages"))).otherwise(
        F.array().cast("array<int>")
    )
    plan = portals.select(
        "source", "first_url", "page_url",
        F.explode(F.when(F.col("regional"), slugs).otherwise(nowhere)).alias("_s"),
        F.explode(pages).alias("page"),
    )
    template = F.when(F.col("page") == 1, F.col("first_url")).otherwise(F.col("page_url"))
    with_slug = F.when(F.col("_s.slug").isNull(), template).otherwise(
        F.replace(template, F.lit("{slug}"), F.col("_s.slug"))
    )
    url = F.replace(with_slug, F.lit("{page}"), F.col("page").cast("string"))
    return plan.select("source", F.col("_s.slug").alias("slug"), F.col("_s.region").alias("region"),
                       F.col("page").cast("int").alias("page"), url.alias("url"))


def landed_pages(crawl_pages: DataFrame, portals: DataFrame, region_slugs: DataFrame) -> DataFrame:
    """Landed pages whose URL is planned, with plan labels, slug and html."""
    plan = crawl_plan(portals, region_slugs).join(portals.select("source", "layout"), "source")
    return crawl_pages.join(bounded_broadcast(plan), "url")


def landed_page_labels(labelled: DataFrame) -> DataFrame:
    return labelled.select(*LABEL_COLUMNS)


def with_markup_flag(labelled: DataFrame, nodes: DataFrame) -> DataFrame:
    """Labelled pages without their markup, flagged ``no_html`` from the nodes.

    Decoded pages have a page row in the node table, so the markup column is
    read once, by the decoder, and never again.
    """
    decoded = nodes.where(F.col("kind") == PAGE).select("page_id", F.lit(False).alias("no_html"))
    return (
        labelled.drop("html")
        .join(decoded, "page_id", "left")
        .withColumn("no_html", F.coalesce("no_html", F.lit(True)))
    )


def counting_landings(pages: DataFrame) -> DataFrame:
    """Per crawl and page number, the landing that counts (latest fetch).

    ``pages`` are labelled pages with a ``no_html`` flag.
    """
    best = F.max_by(
        F.struct("page_id", "http_status", "no_html"),
        F.struct("fetched_at", "page_id"),
    )
    return pages.groupBy("crawl_id", "page").agg(best.alias("_l")).select(
        "crawl_id", "page", "_l.page_id", "_l.http_status", "_l.no_html"
    )


def crawl_pages_planned(labelled: DataFrame, portals: DataFrame) -> DataFrame:
    """Per crawl: source, slug and every planned page number."""
    crawls = labelled.groupBy("crawl_id").agg(F.min("source").alias("source"), F.min("slug").alias("slug"))
    sized = crawls.join(portals.select("source", "max_pages"), "source")
    return sized.select(
        "crawl_id", "source", "slug", "max_pages",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("max_pages"), F.lit(1)))).alias("page"),
    ).where(F.col("page") <= F.col("max_pages"))


def crawl_page_status(labelled: DataFrame, offers: DataFrame, portals: DataFrame) -> DataFrame:
    """Every planned page of every crawl with its counting landing, offers and fate."""
    per_page = offers.groupBy("page_id").agg(F.count(F.lit(1)).alias("offers"))
    pages = (
        crawl_pages_planned(labelled, portals)
        .join(counting_landings(labelled), ["crawl_id", "page"], "left")
        .join(per_page, "page_id", "left")
        .withColumn("offers", F.coalesce("offers", F.lit(0)).cast("long"))
    )
    empty = F.col("page_id").isNull() | F.col("no_html") | (F.col("offers") == 0)
    first_empty = F.min(F.when(empty, F.col("page"))).over(Window.partitionBy("crawl_id"))
    return pages.withColumn("kept", F.col("page") < F.coalesce(first_empty, F.col("max_pages") + 1))


def pagination_cutoff(status: DataFrame) -> DataFrame:
    return status.where("kept").select("crawl_id", "page", "page_id", "offers")


def crawl_health(status: DataFrame) -> DataFrame:
    landed = F.col("page_id").isNotNull()
    failed = landed & (F.col("no_html") | F.coalesce(F.col("http_status") != 200, F.lit(True)))
    return status.groupBy("crawl_id").agg(
        F.first("source").alias("source"),
        F.first("slug").alias("slug"),
        F.first("max_pages").cast("int").alias("pages_planned"),
        F.count_if(landed).alias("pages_landed"),
        F.count_if(failed).alias("pages_failed"),
        F.count_if("kept").alias("pages_kept"),
        F.sum(F.when(F.col("kept"), F.col("offers")).otherwise(0)).cast("long").alias("offers_kept"),
        F.sum(F.when(~F.col("kept") & landed, F.col("offers")).otherwise(0)).cast("long").alias("offers_lost"),
    )


def crawl_retries(labelled: DataFrame, offers: DataFrame) -> DataFrame:
    """Page numbers fetched more than once in a crawl, and what the retry changed.

    Per crawl and page number with two or more landings: the number of
    landings, the first landing (earliest fetch) and the counting one (latest
    fetch, which the cutoff uses), their offer counts, and whether the two
    landings carry different offers (as multisets of salary and title).  A
    page's offers are collected per landing, bounded by one page.
    """
    per_page = offers.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("salary_offer", "job_title"))).alias("o"),
    )
    order = F.struct("fetched_at", "page_id")
    multi = (
        labelled.groupBy("crawl_id", "page")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min_by("page_id", order).alias("first_page_id"),
            F.max_by("page_id", order).alias("counting_page_id"),
        )
        .where(F.col("landings") > 1)
    )
    first = per_page.select(F.col("page_id").alias("first_page_id"), F.col("n").alias("first_offers"), F.col("o").alias("_fo"))
    last = per_page.select(F.col("page_id").alias("counting_page_id"), F.col("n").alias("counting_offers"), F.col("o").alias("_co"))
    joined = multi.join(first, "first_page_id", "left").join(last, "counting_page_id", "left")
    return joined.select(
        "crawl_id", "page", "landings", "first_page_id", "counting_page_id",
        F.coalesce("first_offers", F.lit(0)).alias("first_offers"),
        F.coalesce("counting_offers", F.lit(0)).alias("counting_offers"),
        (~F.col("_fo").eqNullSafe(F.col("_co"))).alias("changed"),
    )


def kept_offers(labelled: DataFrame, offers: DataFrame, status: DataFrame) -> DataFrame:
    """Offers of the counting landings of kept pages, with their labels."""
    kept = status.where("kept").select("page_id")
    labels = labelled.select("page_id", "region", "source", "page")
    return offers.join(kept, "page_id", "left_semi").join(labels, "page_id").select(
        "page_id", "region", "salary_offer", "job_title", "source", "page"
    )


class CrawlRun:
    """The shared intermediate tables of one crawl extraction.

    The node table is the expensive part (Python decoding), so it is
    persisted once and read by every rule; a lost executor recomputes only
    its own pages.
    """

    def __init__(self, crawl_pages: DataFrame, portals: DataFrame, region_slugs: DataFrame):
        self.portals = portals
        labelled = landed_pages(crawl_pages, portals, region_slugs)
        self.nodes = page_nodes(labelled, ["page_id", "layout"]).persist(StorageLevel.MEMORY_AND_DISK)
        self.labelled = with_markup_flag(labelled, self.nodes)
        self.offers = page_offers(self.nodes)
        self.status = crawl_page_status(self.labelled, self.offers, portals)

    @classmethod
    def from_tables(cls, t: Tables) -> "CrawlRun":
        return cls(t.crawl_pages, t.portals, t.region_slugs)

    def labelled_offers(self, extractor, layouts) -> DataFrame:
        """Offers of the pages of ``layouts`` by one extractor, with labels."""
        labels = self.labelled.select("page_id", "region", "source", "page")
        offers = extractor(self.nodes.where(F.col("layout").isin(*layouts)))
        return offers.join(labels, "page_id").select(
            "page_id", "region", "source", "page", "salary_offer", "job_title"
        )


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def crawl_plan_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return crawl_plan(t.portals, t.region_slugs)


def landed_page_labels_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return landed_page_labels(landed_pages(t.crawl_pages, t.portals, t.region_slugs))


def salary_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return salary_parse(page_nodes(Tables(spark, base).crawl_pages, tags=frozenset()))


def salary_mentions_job(spark: SparkSession, base: str) -> DataFrame:
    return salary_mentions(page_nodes(Tables(spark, base).crawl_pages, tags=frozenset()))


def offers_by_anchor_job(spark: SparkSession, base: str) -> DataFrame:
    return CrawlRun.from_tables(Tables(spark, base)).labelled_offers(offers_by_anchor, ["anchor"])


def offers_by_card_job(spark: SparkSession, base: str) -> DataFrame:
    return CrawlRun.from_tables(Tables(spark, base)).labelled_offers(offers_by_card, ["card", "generic"])


def pagination_cutoff_job(spark: SparkSession, base: str) -> DataFrame:
    return pagination_cutoff(CrawlRun.from_tables(Tables(spark, base)).status)


def crawl_retries_job(spark: SparkSession, base: str) -> DataFrame:
    run = CrawlRun.from_tables(Tables(spark, base))
    return crawl_retries(run.labelled, run.offers)


def crawl_health_job(spark: SparkSession, base: str) -> DataFrame:
    return crawl_health(CrawlRun.from_tables(Tables(spark, base)).status)


CRAWL_PLAN_SQL = """
WITH p AS (SELECT p.source, s.slug, s.region, p.max_pages, p.first_url, p.page_url
           FROM portals p JOIN region_slugs s ON p.regional
           UNION ALL
           SELECT source, NULL, 'Neznamy', max_pages, first_url, page_url FROM portals WHERE NOT regional),
g AS (SELECT *, UNNEST(generate_series(1, max_pages)) AS page FROM p)
SELECT source, slug, region, page::INTEGER AS page,
       REPLACE(CASE WHEN slug IS NULL THEN t ELSE REPLACE(t, '{slug}', slug) END, '{page}', CAST(page AS VARCHAR)) AS url
FROM (SELECT *, CASE WHEN page = 1 THEN first_url ELSE page_url END AS t FROM g)
"""

LANDED_PAGE_LABELS_SQL = f"""
WITH plan AS ({CRAWL_PLAN_SQL})
SELECT c.page_id, c.crawl_id, plan.source, p.layout, plan.region, plan.page, c.fetched_at, c.http_status
FROM crawl_pages c JOIN plan ON c.url = plan.url JOIN portals p ON p.source = plan.source
"""
