"""Page extraction in Spark against a plain-Python walk over the same nodes."""

import re
from collections import Counter

import pytest

from wagelens.operators.crawl import CrawlRun, landed_pages
from wagelens.operators.extract import offers_by_anchor, offers_by_card
from wagelens.sources.html_nodes import parse_nodes
from wagelens.sources.tables import Tables

QUALIFIES = re.compile(r"[0-9]{2,}\s*(?:Kč|CZK)", re.I)
FIRST_RUN = re.compile(r"([0-9][0-9\s]+)")


def _salary(text):
    if not QUALIFIES.search(text):
        return None
    m = FIRST_RUN.search(text)
    if not m:
        return None
    s = m.group(1).replace(" ", "").replace("\xa0", "").rstrip()
    if s.isascii() and s.isdigit() and 15000 <= int(s) <= 200000:
        return int(s)
    return None


def _with_elements_above(nodes):
    """Each node with the elements that hold it, outermost first, found through the parents."""
    by_no = {n[0]: n for n in nodes}
    for n in nodes:
        above, parent = [], n[1]
        while parent:
            above.insert(0, (parent, *by_no[parent][3:6]))
            parent = by_no[parent][1]
        yield *n[:7], above


def _visible_pieces(nodes):
    for no, parent, kind, tag, cls, href, text, anc in nodes:
        if kind in ("text", "cdata") and text.strip():
            yield no, text.strip(), anc


def _py_anchor(html):
    nodes = list(_with_elements_above(parse_nodes(html)))
    is_link = lambda tag, href: tag == "a" and href is not None and "/nabidka/" in href
    pieces = {}
    for no, piece, anc in _visible_pieces(nodes):
        for a in anc:
            if is_link(a[1], a[3]):
                pieces.setdefault(a[0], []).append(piece)
    parent_title = {}
    for no, parent, kind, tag, cls, href, text, anc in nodes:
        if kind == "element" and is_link(tag, href) and no in pieces:
            parent_title[parent] = "".join(pieces[no])
    out = []
    for no, parent, kind, tag, cls, href, text, anc in nodes:
        if kind not in ("element", "page"):
            s = _salary(text)
            if s:
                t = parent_title.get(parent)
                out.append((t[:200] if t else None, s))
    return out


def _py_card(html, layout):
    nodes = list(_with_elements_above(parse_nodes(html)))
    pattern = "offer|job|listing" if layout == "generic" else "offer|job|listing|search"
    is_card = lambda tag, cls: tag in ("article", "div") and cls is not None and re.search(pattern, cls, re.I)
    is_title = lambda tag, cls: tag in ("h2", "h3", "a") and cls is not None and re.search("title|name|position", cls, re.I)
    cards = [n for n in nodes if n[2] == "element" and is_card(n[3], n[4])]
    strings = [n for n in nodes if n[2] not in ("element", "page")]
    if not cards:
        return [(None, s) for s in (_salary(n[6]) for n in strings) if s]
    out = []
    for c in cards:
        inside = lambda n: any(a[0] == c[0] for a in n[7])
        salary = next((s for s in (_salary(n[6]) for n in strings if inside(n)) if s), None)
        if not salary:
            continue
        title_el = next((n for n in nodes if n[2] == "element" and inside(n) and is_title(n[3], n[4])), None)
        title = None
        if title_el is not None:
            title = "".join(p for no, p, anc in _visible_pieces(nodes) if any(a[0] == title_el[0] for a in anc))
        out.append((title[:200] if title else None, salary))
    return out


@pytest.fixture(scope="module")
def run(spark, sf001):
    return CrawlRun.from_tables(Tables(spark, sf001))


@pytest.fixture(scope="module")
def landed(spark, sf001):
    t = Tables(spark, sf001)
    return landed_pages(t.crawl_pages, t.portals, t.region_slugs)


def _spark_offers(run, extractor, layouts):
    got = {}
    for r in run.labelled_offers(extractor, layouts).collect():
        got.setdefault(r["page_id"], Counter())[(r["job_title"], r["salary_offer"])] += 1
    return got


def test_anchor_pages(run, landed):
    pages = landed.where("layout = 'anchor' AND html IS NOT NULL").select("page_id", "html").collect()
    want = {p["page_id"]: Counter(_py_anchor(p["html"])) for p in pages}
    want = {k: v for k, v in want.items() if v}
    assert _spark_offers(run, offers_by_anchor, ["anchor"]) == want
    assert sum(sum(c.values()) for c in want.values()) > 0


def test_card_pages(run, landed):
    pages = landed.where("layout IN ('card', 'generic') AND html IS NOT NULL").select(
        "page_id", "layout", "html").collect()
    want = {p["page_id"]: Counter(_py_card(p["html"], p["layout"])) for p in pages}
    want = {k: v for k, v in want.items() if v}
    assert _spark_offers(run, offers_by_card, ["card", "generic"]) == want


def test_crawl_retries(run):
    from collections import defaultdict

    from wagelens.operators.crawl import crawl_retries

    landings = defaultdict(list)
    for r in run.labelled.select("crawl_id", "page", "page_id", "fetched_at").collect():
        landings[(r["crawl_id"], r["page"])].append((r["fetched_at"], r["page_id"]))
    offers = defaultdict(Counter)
    for r in run.offers.collect():
        offers[r["page_id"]][(r["salary_offer"], r["job_title"])] += 1
    want = {}
    for key, ls in landings.items():
        if len(ls) < 2:
            continue
        first, last = min(ls)[1], max(ls)[1]
        want[key] = (len(ls), first, last, sum(offers[first].values()), sum(offers[last].values()),
                     offers[first] != offers[last])
    got = {
        (r["crawl_id"], r["page"]): (r["landings"], r["first_page_id"], r["counting_page_id"],
                                     r["first_offers"], r["counting_offers"], r["changed"])
        for r in crawl_retries(run.labelled, run.offers).collect()
    }
    assert got == want
    assert len(want) > 0
