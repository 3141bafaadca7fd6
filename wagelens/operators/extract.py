"""Offers from landed result pages.

Pages are decoded once into a node table (see ``sources.html_nodes``); the
rules below are Spark filters and aggregations over it:

* a string node (text, comment or script content) qualifies when it carries
  a currency amount, and parses to a salary by ``functions.salary``;
* anchor-layout portals title a salary by the last non-empty offer link
  (an ``a`` whose ``href`` contains ``/nabidka/``) among the siblings of the
  salary's own parent element;
* card-layout and generic portals give one offer per card (an ``article`` or
  ``div`` whose class names an offer), with its first title element and
  first parsing salary; a page without cards gives its bare salaries.

The nodes inside an element are numbered from its own number to its ``end_no``, so
the first salary or title inside a card is the next one after it, if that still
lies within the card.  One ordered pass over each page finds them all: no page's
nodes are ever paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.salary import mentions_salary, parse_salary
from wagelens.sources.html_nodes import ELEMENT, STRING_KINDS, html_nodes

# Marker of an offer link's href on anchor-layout portals.
OFFER_LINK_MARK = "/nabidka/"
# Card elements and the class words that mark them (generic portals omit "search").
CARD_TAGS = ("article", "div")
CARD_CLASS = r"(?iu)offer|job|listing|search"
GENERIC_CARD_CLASS = r"(?iu)offer|job|listing"
# Title elements inside a card and the class words that mark them.
TITLE_TAGS = ("h2", "h3", "a")
TITLE_CLASS = r"(?iu)title|name|position"
TITLE_MAX_CHARS = 200
# Every element tag the rules below look at: offer links, cards, titles.
RULE_TAGS = frozenset({"a", *CARD_TAGS, *TITLE_TAGS})


def is_offer_link(tag: Column, cls: Column, href: Column) -> Column:
    return (tag == "a") & F.coalesce(href.contains(OFFER_LINK_MARK), F.lit(False))


def is_title_element(tag: Column, cls: Column, href: Column) -> Column:
    return tag.isin(*TITLE_TAGS) & F.coalesce(cls.rlike(TITLE_CLASS), F.lit(False))


def is_card(tag: Column, cls: Column, layout: Column) -> Column:
    pattern_hit = F.when(layout == "generic", cls.rlike(GENERIC_CARD_CLASS)).otherwise(cls.rlike(CARD_CLASS))
    return tag.isin(*CARD_TAGS) & F.coalesce(pattern_hit, F.lit(False))


def page_nodes(pages: DataFrame, keys=("page_id",), tags: frozenset = RULE_TAGS) -> DataFrame:
    """Node table of the pages with non-NULL html, limited to ``tags`` elements.

    Salary mentions need string nodes only and can pass an empty tag set.
    """
    return html_nodes(pages.where(F.col("html").isNotNull()), list(keys), "html", tags, frozenset(TITLE_TAGS))


def salary_nodes(nodes: DataFrame) -> DataFrame:
    """String nodes that qualify, with their parsed salary (NULL if none)."""
    return nodes.where(F.col("kind").isin(*STRING_KINDS) & mentions_salary("text")).withColumn(
        "salary_offer", parse_salary("text")
    )


def salary_parse(nodes: DataFrame) -> DataFrame:
    return salary_nodes(nodes).select("page_id", "salary_offer")


def salary_mentions(nodes: DataFrame) -> DataFrame:
    return (
        salary_nodes(nodes)
        .where(F.col("salary_offer").isNotNull())
        .select("page_id", "salary_offer", F.lit(None).cast("string").alias("job_title"))
    )


def _cut_title(c: Column) -> Column:
    return F.substring(c, 1, TITLE_MAX_CHARS)


def offers_by_anchor(nodes: DataFrame) -> DataFrame:
    """``page_id, salary_offer, job_title`` from anchor-layout page nodes."""
    links = nodes.where((F.col("kind") == ELEMENT) & is_offer_link(F.col("tag"), F.col("cls"), F.col("href")) & F.col("text").isNotNull())
    parent_titles = links.groupBy("page_id", "parent_no").agg(F.max_by("text", "node_no").alias("title"))
    salaries = salary_nodes(nodes).where(F.col("salary_offer").isNotNull())
    return salaries.join(parent_titles, ["page_id", "parent_no"], "left").select(
        "page_id", "salary_offer", _cut_title(F.col("title")).alias("job_title")
    )


def offers_by_card(nodes: DataFrame) -> DataFrame:
    """``page_id, salary_offer, job_title`` from card and generic page nodes.

    ``nodes`` carries the page's ``layout``, which picks the card pattern.
    """
    element = F.col("kind") == ELEMENT
    salary = F.when(F.col("kind").isin(*STRING_KINDS) & mentions_salary("text"), parse_salary("text"))
    told = nodes.select(
        "page_id", "node_no", "end_no", salary.alias("salary"),
        (element & is_card(F.col("tag"), F.col("cls"), F.col("layout"))).alias("card"),
        F.when(element & is_title_element(F.col("tag"), F.col("cls"), F.col("href")), F.struct("node_no", "text")).alias("title"),
    ).where("salary is not null or card or title is not null")
    page = Window.partitionBy("page_id")
    after = page.orderBy(F.desc("node_no")).rowsBetween(Window.unboundedPreceding, -1)
    met = told.select(
        "page_id", "end_no", "salary", "card",
        F.max("card").over(page).alias("has_cards"),
        F.last(F.when(F.col("salary").isNotNull(), F.struct("node_no", "salary")), ignorenulls=True).over(after).alias("s"),
        F.last("title", ignorenulls=True).over(after).alias("t"),
    )
    inside = F.col("card") & (F.col("s.node_no") <= F.col("end_no"))
    title = F.when(F.col("card") & (F.col("t.node_no") <= F.col("end_no")), F.col("t.text"))
    return met.where(inside | ~F.col("has_cards")).select(
        "page_id", F.when(F.col("card"), F.col("s.salary")).otherwise(F.col("salary")).alias("salary_offer"),
        _cut_title(title).alias("job_title"),
    ).where("salary_offer is not null")


def page_offers(nodes: DataFrame) -> DataFrame:
    """Offers of labelled pages by their portal's layout (``layout`` on nodes)."""
    anchor = offers_by_anchor(nodes.where(F.col("layout") == "anchor"))
    cards = offers_by_card(nodes.where(F.col("layout").isin("card", "generic")))
    return anchor.unionByName(cards)
