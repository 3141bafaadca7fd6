"""Offers from pages: anchor titles, cards, fallbacks and the crawl cutoff."""

import datetime as dt


from wagelens.operators.crawl import crawl_page_status, crawl_health, pagination_cutoff
from wagelens.operators.extract import offers_by_anchor, offers_by_card, page_nodes, salary_parse
from wagelens.sources.html_nodes import parse_nodes


def _offers(spark, fn, html, layout):
    pages = spark.createDataFrame([(1, layout, html)], "page_id long, layout string, html string")
    nodes = page_nodes(pages, ["page_id", "layout"])
    return sorted((r["job_title"], r["salary_offer"]) for r in fn(nodes).collect())


def test_anchor_titles(spark):
    f = offers_by_anchor
    assert _offers(spark, f, '<li><a href="/nabidka/1">Cook</a> 30 000 Kč</li>', "anchor") == [("Cook", 30000)]
    assert _offers(spark, f, '<li><a href="/nabidka/1">Cook</a><span>30 000 Kč</span></li>', "anchor") == [(None, 30000)]
    assert _offers(spark, f, '<li><a href="/nabidka/1">A</a><a href="/nabidka/2">B</a>30 000 Kč</li>', "anchor") == [("B", 30000)]


def test_anchor_ignores_other_links_and_empty_titles(spark):
    html = '<li><a href="/nabidka/1">Cook</a><a href="/firma/2">Firm</a><a href="/nabidka/3"> </a>30 000 Kč</li>'
    assert _offers(spark, offers_by_anchor, html, "anchor") == [("Cook", 30000)]


def test_cards(spark):
    f = offers_by_card
    html = '<div class="job"><h2 class="title">Head <b>cook</b></h2><p>250 Kč</p><p>40 000 Kč</p></div>'
    assert _offers(spark, f, html, "card") == [("Headcook", 40000)]
    nested = '<div class="listing"><div class="job">40 000 Kč</div></div>'
    assert _offers(spark, f, nested, "card") == [(None, 40000), (None, 40000)]
    bare = "<p>40 000 Kč</p><p>50 000 Kč</p>"
    assert _offers(spark, f, bare, "card") == [(None, 40000), (None, 50000)]
    search = '<div class="search"></div><p>40 000 Kč</p>'
    assert _offers(spark, f, search, "card") == []
    assert _offers(spark, f, search, "generic") == [(None, 40000)]


def test_card_first_title_element_even_if_empty(spark):
    html = '<article class="offer"><h3 class="name"></h3><h2 class="title">Late</h2><p>41 000 Kč</p></article>'
    assert _offers(spark, offers_by_card, html, "card") == [(None, 41000)]


def test_long_titles_are_cut(spark):
    title = "x" * 250
    html = f'<div class="job"><h2 class="title">{title}</h2><p>40 000 Kč</p></div>'
    [(t, s)] = _offers(spark, offers_by_card, html, "card")
    assert len(t) == 200 and s == 40000


def test_string_nodes_include_comments_scripts_and_entities(spark):
    # Made-up markup for the test: a comment, a script and an entity spelling.
    html = "<!-- 40 000 Kč --><script>var w='45 000 Kč';</script><p>50 000 K&#269;</p><div>35 000 Kc</div>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = sorted(r["salary_offer"] for r in salary_parse(page_nodes(pages)).collect())
    assert got == [40000, 45000, 50000]


def test_tree_rules():
    rows = parse_nodes("<p>a<br>b</br><span>c</p>d")
    by_text = {r[6]: r for r in rows if r[2] == "text"}
    p_no = [r for r in rows if r[3] == "p"][0][0]
    assert by_text["b"][1] == p_no          # a void element opens no level
    assert by_text["c"][1] != p_no          # inside the span
    assert by_text["d"][1] == 0             # </p> closed the span as well


def test_pagination_cutoff_and_health(spark):
    t0 = dt.datetime(2026, 1, 1)
    labelled = spark.createDataFrame(
        [(10 + p, 7, "portal", None, p, t0, 200, False) for p in (1, 2, 3, 4)],
        "page_id long, crawl_id long, source string, slug string, page int, fetched_at timestamp_ntz, "
        "http_status int, no_html boolean",
    )
    counts = {11: 3, 12: 2, 13: 0, 14: 5}
    offers = spark.createDataFrame(
        [(pid, 30000) for pid, n in counts.items() for _ in range(n)], "page_id long, salary_offer int"
    )
    portals = spark.createDataFrame([("portal", 4)], "source string, max_pages int")
    status = crawl_page_status(labelled, offers, portals)
    kept = sorted((r["page"], r["offers"]) for r in pagination_cutoff(status).collect())
    assert kept == [(1, 3), (2, 2)]
    h = crawl_health(status).collect()[0]
    assert (h["pages_planned"], h["pages_landed"], h["pages_kept"], h["offers_kept"], h["offers_lost"]) == (4, 4, 2, 5, 5)


def test_latest_landing_counts_and_missing_page_stops(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        (1, 1, t0, False), (2, 2, t0, True), (3, 2, t0 + dt.timedelta(hours=1), False),  # retry of page 2 landed later
        (5, 4, t0, False),  # page 3 never landed
    ]
    labelled = spark.createDataFrame(
        [(pid, 1, "portal", None, page, ts, 200, n) for pid, page, ts, n in rows],
        "page_id long, crawl_id long, source string, slug string, page int, fetched_at timestamp_ntz, "
        "http_status int, no_html boolean",
    )
    offers = spark.createDataFrame([(1, 1), (3, 1), (5, 1)], "page_id long, salary_offer int")
    portals = spark.createDataFrame([("portal", 5)], "source string, max_pages int")
    kept = sorted((r["page"], r["page_id"]) for r in pagination_cutoff(crawl_page_status(labelled, offers, portals)).collect())
    assert kept == [(1, 1), (2, 3)]


def test_hidden_strings_are_searched_but_not_titles(spark):
    html = ('<div class="job"><h2 class="title">Cook<template>Chef</template><ruby>x<rt>y</rt></ruby></h2>'
            '<template><p>45 000 Kč</p></template></div>')
    assert _offers(spark, offers_by_card, html, "card") == [("Cookx", 45000)]


def test_crawl_plan_templates(spark):
    from wagelens.operators.crawl import crawl_plan

    portals = spark.createDataFrame([
        ("r.test", "anchor", 2, True, "https://r.test/{slug}", "https://r.test/{slug}?p={page}"),
        ("g.test", "generic", 3, False, "https://g.test/jobs", "https://g.test/jobs?page={page}"),
        ("z.test", "card", 0, True, "https://z.test/{slug}", "https://z.test/{slug}/{page}"),
    ], "source string, layout string, max_pages int, regional boolean, first_url string, page_url string")
    slugs = spark.createDataFrame([("a", "Alfa"), ("b", "Beta")], "slug string, region string")
    got = sorted((r["source"], r["slug"], r["region"], r["page"], r["url"]) for r in crawl_plan(portals, slugs).collect())
    assert got == sorted([
        ("r.test", "a", "Alfa", 1, "https://r.test/a"), ("r.test", "a", "Alfa", 2, "https://r.test/a?p=2"),
        ("r.test", "b", "Beta", 1, "https://r.test/b"), ("r.test", "b", "Beta", 2, "https://r.test/b?p=2"),
        ("g.test", None, "Neznamy", 1, "https://g.test/jobs"), ("g.test", None, "Neznamy", 2, "https://g.test/jobs?page=2"),
        ("g.test", None, "Neznamy", 3, "https://g.test/jobs?page=3"),
    ], key=lambda r: tuple((v is None, str(v)) for v in r))


def test_nested_cards_and_titles(spark):
    html = ('<div class="job"><div class="job"><h3 class="title"></h3><p>30 000 Kč</p></div><a class="name">Late</a></div>'
            '<div class="job">no salary</div><p>40 000 Kč</p>')
    assert sorted(_offers(spark, offers_by_card, html, "card"), key=str) == [(None, 30000), (None, 30000)]
    assert _offers(spark, offers_by_card, "<p>40 000 Kč</p><h2 class='title'>x</h2><p>50 000 Kč</p>", "card") == [(None, 40000), (None, 50000)]


def test_unclosed_tags_cost_no_more_than_closed_ones():
    """Twice as many open elements give twice as many values, not four times."""
    def size(n):
        rows = parse_nodes('<div class="job"><a class="title">Cook <b>45 000 Kč' * n)
        return sum(len(str(v)) for row in rows for v in row)

    assert size(4000) < 2.2 * size(2000)
    outer = parse_nodes('<div class="job"><a class="title">Cook <b>45 000 Kč' * 100)[1]
    assert outer[7] == 500 and outer[6] == ("Cook45 000 Kč" * 20)[:200]


def test_decoded_rows_are_passed_on_in_small_batches():
    import pyarrow as pa

    from wagelens.sources.html_nodes import decoded_rows

    pages = pa.record_batch({"page_id": range(5000), "html": ["<p>" + "a<br>" * 200 + "</p>", None] * 2500})
    schema = pa.schema({"page_id": pa.int64(), "piece": pa.string()})
    cut = decoded_rows(["page_id"], "html", schema, lambda html: [(piece,) for piece in html.split("<br>")])
    found = [*cut([pages])]
    assert max(batch.num_rows for batch in found) < 250_000
    assert sum(batch.num_rows for batch in found) == 2500 * 201
    assert pa.Table.from_batches(found)["page_id"].unique().to_pylist() == [*range(0, 5000, 2)]
