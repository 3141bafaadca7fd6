"""Finding the source file of each official release.

A release can be fetched three ways, tried in order: its direct CSV link
(tier 1); five download URLs built from its dataset code (tier 2); the
spreadsheet and CSV links on its product page (tier 3).  A candidate is
usable when its latest download succeeded and the file cleans to at least one
label-value row.  Tier 2 tries only its first plausible download (status
200, a body over 100 characters with at least one record); if that one does
not clean, the rest of tier 2 is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.operators.cleaning import normalize_table
from wagelens.sources.csv_files import csv_body_cells, latest_landings
from wagelens.sources.html_nodes import ELEMENT, html_nodes
from wagelens.sources.tables import Tables

CODE_PLACEHOLDER = "{code}"
MIN_TIER2_CHARS = 100
CELL_KEYS = ["reader", "file"]


def data_file_links(stat_releases: DataFrame, url_templates: DataFrame) -> DataFrame:
    """Spreadsheet and CSV links on each release page, absolute, with a reader."""
    base = url_templates.where(F.col("kind") == "link_base").agg(F.min_by("template", "seq")).scalar()
    nodes = html_nodes(stat_releases.select("release_id", "page_html"), ["release_id"], "page_html",
                       frozenset({"a"}), frozenset())
    href = F.lower(F.col("href"))
    links = nodes.where(
        (F.col("kind") == ELEMENT) & (F.col("tag") == "a") & F.col("href").isNotNull()
        & (href.contains(".xls") | href.contains(".csv"))
    )
    link_no = F.row_number().over(Window.partitionBy("release_id").orderBy("node_no"))
    file_url = F.when(F.col("href").startswith("http"), F.col("href")).otherwise(F.concat(base, F.col("href")))
    return links.select(
        "release_id", link_no.cast("int").alias("link_no"), file_url.alias("file_url")
    ).withColumn("reader", F.when(F.col("file_url").endswith(".csv"), "csv").otherwise("excel"))


def dataset_candidates(stat_releases: DataFrame, url_templates: DataFrame,
                       links: DataFrame | None = None) -> DataFrame:
    """Every candidate URL of every release in trial order."""
    templates = (
        url_templates.where(F.col("kind") == "code")
        .dropDuplicates(["kind", "seq"])
        .agg(F.array_sort(F.collect_list(F.struct("seq", "template"))))
        .scalar()
    )
    rel = stat_releases.select("release_id", "dataset", "code", "csv_url")
    tier1 = rel.where(F.col("csv_url").isNotNull()).select(
        "release_id", "dataset", F.lit(1).alias("tier"), F.lit(1).alias("seq"),
        F.col("csv_url").alias("url"), F.lit("csv").alias("reader"),
    )
    tier2 = rel.where(F.col("code").isNotNull()).select(
        "release_id", "dataset", "code", F.explode(templates).alias("_t")
    ).select(
        "release_id", "dataset", F.lit(2).alias("tier"), F.col("_t.seq").alias("seq"),
        F.replace(F.col("_t.template"), F.lit(CODE_PLACEHOLDER), F.col("code")).alias("url"),
        F.lit("csv").alias("reader"),
    )
    if links is None:
        links = data_file_links(stat_releases, url_templates)
    tier3 = links.join(rel.select("release_id", "dataset"), "release_id").select(
        "release_id", "dataset", F.lit(3).alias("tier"), F.col("link_no").alias("seq"),
        F.col("file_url").alias("url"), "reader",
    )
    return tier1.unionByName(tier2).unionByName(tier3).withColumns(
        {"tier": F.col("tier").cast("int"), "seq": F.col("seq").cast("int")}
    )


class SourceChoice:
    """Candidates, their downloaded cells, the cleaned rows and the picks.

    The cleaned rows of every candidate file are persisted: they decide
    usability and are also what the ingest loads.
    """

    def __init__(self, stat_releases: DataFrame, url_templates: DataFrame,
                 landed_files: DataFrame, sheet_cells: DataFrame):
        self.releases = stat_releases
        # Small (a few per release) and read by several steps; the release
        # pages behind tier 3 are decoded once.
        self.candidates = dataset_candidates(stat_releases, url_templates).persist(StorageLevel.MEMORY_AND_DISK)
        landing = latest_landings(landed_files, urls=self.candidates)
        # Joins only carry the length of each body; the bodies themselves go straight to the decoder.
        body_chars = F.length(F.regexp_replace(F.col("content").cast("string"), r"^\x{FEFF}", "")).alias("_chars")
        c = self.candidates.join(landing.select("url", "http_status", body_chars), "url", "left").withColumn(
            "_ok", F.coalesce(F.col("http_status") == 200, F.lit(False))
        )
        csv_urls = c.where(F.col("_ok") & (F.col("reader") == "csv") & F.col("_chars").isNotNull()).select("url")
        csv_files = landing.join(csv_urls, "url", "left_semi").select(F.col("url").alias("file"), "content")
        self.csv_cells = csv_body_cells(csv_files, ["file"]).withColumn("reader", F.lit("csv"))
        excel_files = c.where(F.col("_ok") & (F.col("reader") == "excel")).select(F.col("url").alias("file")).distinct()
        excel_cells = sheet_cells.join(excel_files, "file", "left_semi").withColumn("reader", F.lit("excel"))
        self.files = csv_files.select(F.lit("csv").alias("reader"), "file").union(excel_files.select(F.lit("excel"), "file"))
        self.cells = self.csv_cells.unionByName(excel_cells).persist(StorageLevel.MEMORY_AND_DISK)
        self.cleaned = normalize_table(self.cells, CELL_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
        usable = self.cleaned.select(F.col("reader"), F.col("file").alias("url")).distinct().withColumn(
            "_usable", F.lit(True)
        )
        records = self.cells.where(F.col("reader") == "csv").select(F.col("file").alias("url")).distinct().withColumn("_records", F.lit(True))
        scored = (
            c.join(usable, ["reader", "url"], "left")
            .join(records, "url", "left")
            .withColumn("_usable", F.col("_ok") & F.coalesce("_usable", F.lit(False)))
            .withColumn(
                "_plausible",
                F.col("_ok") & F.coalesce(F.col("_chars") > MIN_TIER2_CHARS, F.lit(False))
                & F.coalesce("_records", F.lit(False)),
            )
        )
        first_tried = F.min(F.when((F.col("tier") == 2) & F.col("_plausible"), F.col("seq"))).over(
            Window.partitionBy("release_id")
        )
        tried = scored.withColumn("_t2", first_tried).where(
            (F.col("tier") != 2) | (F.col("seq") == F.col("_t2"))
        )
        best = F.min(F.struct("tier", "seq", "url", "reader", "dataset"))
        self.picks = (
            tried.where("_usable").groupBy("release_id").agg(best.alias("_b"))
            .select("release_id", "_b.dataset", "_b.tier", "_b.seq", "_b.url", "_b.reader")
        )

    @classmethod
    def from_tables(cls, t: Tables) -> "SourceChoice":
        return cls(t.stat_releases, t.url_templates, t.landed_files, t.sheet_cells)

    def first_usable_source(self) -> DataFrame:
        return self.picks.select("release_id", "dataset", "tier", "seq", "url")

    def ingest_rows(self) -> DataFrame:
        """Cleaned rows of each release's picked file, in file order by ``row_no``."""
        picked = self.picks.select("release_id", "dataset", "reader", F.col("url").alias("file"))
        return picked.join(self.cleaned, ["reader", "file"]).select(
            "release_id", "dataset", F.col("file").alias("url"), "row_no", "region", "value"
        )

    def release_source_report(self) -> DataFrame:
        rel = self.releases.select("release_id", "dataset").join(
            self.picks.select("release_id", "tier"), "release_id", "left"
        )
        return rel.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("releases"),
            F.count_if(F.col("tier") == 1).alias("tier1"),
            F.count_if(F.col("tier") == 2).alias("tier2"),
            F.count_if(F.col("tier") == 3).alias("tier3"),
            F.count_if(F.col("tier").isNull()).alias("without_source"),
        )


# -- jobs over the stored tables ------------------------------------------------
# Each job reads the tables under ``base`` (one Parquet file or folder per
# table) and applies the operators above; the result is a lazy DataFrame.

def data_file_links_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return data_file_links(t.stat_releases, t.url_templates)


def dataset_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dataset_candidates(t.stat_releases, t.url_templates)


def first_usable_source_job(spark: SparkSession, base: str) -> DataFrame:
    return SourceChoice.from_tables(Tables(spark, base)).first_usable_source()


def release_source_report_job(spark: SparkSession, base: str) -> DataFrame:
    return SourceChoice.from_tables(Tables(spark, base)).release_source_report()
