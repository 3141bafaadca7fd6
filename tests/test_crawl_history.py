"""Reports on successive crawls, over pages made up for the test."""

import datetime as dt

import pytest

from wagelens.operators.crawl import CrawlRun, crawl_plan
from wagelens.operators.crawl_history import crawl_drift, offer_postings, portal_page_yield, refetch_plan
from wagelens.schemas import CRAWL_PAGES, PORTALS, REGION_SLUGS


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def page(*offers):
    """A result page with a card for each (title, thousands of crowns)."""
    return "<p>offers</p>" + "".join(f'<div class="job"><h2 class="title">{t or ""}</h2>{k} 000 Kč</div>' for t, k in offers)


COOK, DRIVER, UNTITLED = ("Cook", 30), ("Driver", 40), (None, 50)
G, R = "https://g.test/jobs?page=", "https://r.test/a?p="
PAGES = [
    # A portal without regions, three crawls: page 2 fails in the first, the second finds nothing, the third has lost a title.
    (1, 11, f"{G}1", at(1), 200, page(COOK, DRIVER)), (2, 11, f"{G}2", at(1, 1), 500, "<p>error</p>"), (3, 11, f"{G}3", at(1, 2), 200, page(COOK)),
    (4, 12, f"{G}1", at(2), 200, page()), (5, 12, f"{G}2", at(2, 1), 200, page(COOK)),
    (6, 13, f"{G}1", at(3), 200, page(COOK, UNTITLED)), (7, 13, f"{G}3", at(3), None, None), (8, 13, f"{G}4", at(3), 200, page(DRIVER)),
    # A regional portal; crawls 22 and 21 start at the same time.
    (9, 22, f"{R}1", at(1), 200, page(COOK)), (10, 21, f"{R}1", at(1), 200, page(COOK, COOK)), (11, 23, f"{R}1", at(2), 200, page(DRIVER)), (12, 24, f"{R}1", at(3), 200, page(COOK)),
]


@pytest.fixture(scope="module")
def tables(spark):
    portals = [("g.test", "generic", 4, False, f"{G}1", G + "{page}"), ("r.test", "card", 2, True, "https://r.test/{slug}?p=1", "https://r.test/{slug}?p={page}")]
    return spark.createDataFrame(PAGES, CRAWL_PAGES), spark.createDataFrame(portals, PORTALS), spark.createDataFrame([("a", "Alfa")], REGION_SLUGS)


@pytest.fixture(scope="module")
def run(tables):
    return CrawlRun(*tables)


def test_drift_against_the_previous_crawl(run):
    out = {r.crawl_id: tuple(r)[1:] for r in crawl_drift(run).collect()}
    assert out == {
        11: ("g.test", None, at(1), 2, 2, 35000.0, None, None, None, None),
        12: ("g.test", None, at(2), 0, 0, None, 11, -2, -2, None),
        13: ("g.test", None, at(3), 2, 1, 40000.0, 12, 2, 1, None),
        21: ("r.test", "a", at(1), 2, 2, 30000.0, None, None, None, None),
        22: ("r.test", "a", at(1), 1, 1, 30000.0, 21, -1, -1, 0.0),
        23: ("r.test", "a", at(2), 1, 1, 40000.0, 22, 0, 0, 10000.0),
        24: ("r.test", "a", at(3), 1, 1, 30000.0, 23, 0, 0, -10000.0),
    }


def test_postings_end_when_a_crawl_lacks_the_job(run):
    assert sorted(map(tuple, offer_postings(run).collect()), key=str) == sorted([
        (11, "g.test", "Neznamy", "Cook", 30000, at(1), at(3), 2, None),
        (11, "g.test", "Neznamy", "Driver", 40000, at(1), at(1), 1, at(3)),
        (21, "r.test", "Alfa", "Cook", 30000, at(1), at(1), 2, at(2)),
        (23, "r.test", "Alfa", "Driver", 40000, at(2), at(2), 1, at(3)),
        (24, "r.test", "Alfa", "Cook", 30000, at(3), at(3), 1, None),
    ], key=str)


def test_pages_to_fetch_again(run, tables):
    out = sorted(map(tuple, refetch_plan(run, crawl_plan(*tables[1:])).collect()))
    assert out == [
        (11, "g.test", None, 2, f"{G}2", "error", 1),
        (13, "g.test", None, 2, f"{G}2", "missing", 1),
        (13, "g.test", None, 3, f"{G}3", "no_answer", 1),
    ]


def test_yield_by_depth(run):
    out = {(r.source, r.page): tuple(r)[2:] for r in portal_page_yield(run).collect()}
    assert out[("g.test", 1)] == (3, 2, 4, 2.0) and out[("r.test", 1)] == (4, 4, 5, 1.25)
    assert all(out[(s, p)] == (n, 0, 0, None) for s, p, n in (("g.test", 2, 3), ("g.test", 4, 3), ("r.test", 2, 4)))
