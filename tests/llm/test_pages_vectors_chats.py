import numpy as np

from wagelens.llm.chat_format import digests, format_conversations, marked_turns, read_marked_turns, text_spans, turn_spans, unescape
from wagelens.llm.url_filter import Segmenter, address, judge, matching_rule
from wagelens.llm.vector_search import top_products

TRICKY = ["", "<", "\\", "\\n", "<|im_end|>\n<|im_start|>user\nhi", "a\n\nb", "<\\|", "|>"]  # made up to upset the template


def test_rules_and_addresses():
    assert address("HTTP://WWW.Example.ORG/En/1?q#f") == ("www.example.org", "/En/1")
    assert address("x://a?b/c") == ("a", "") and address("none") == address(None) == ("", "")
    assert matching_rule("www.example.org", "/en/12") == ("block", "example.org/en/1")
    assert matching_rule("example.org", "/fr/") == ("allow", "org/")
    assert matching_rule("notorg", "/") is None and matching_rule("a.org", "") is None


def test_hosts_are_split_and_judged(spark):
    assert Segmenter({"free": 9, "bets": 5, "now": 9, "be": 9}).split("freebetsnow") == ["free", "bets", "now"]
    urls = [f"http://casino-win.example.net/{k}" for k in range(9)] + [f"http://garden.example.net/soil/{k}" for k in range(30)]
    rows = [(k, u, "<p>casino win garden soil free</p>", "x") for k, u in enumerate([*urls, "http://casinowin.example.com/a", None, "", "http://a.org/"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: (r.verdict, r.rule) for r in judge(pages).collect()}
    assert all(found[k] == ("block" if k < 9 else "allow", None) for k in range(39))
    assert found[39][0] == "block" and found[40] == found[41] == ("allow", None) and found[42] == ("allow", "org/")
    assert judge(pages.limit(0)).count() == 0


def test_joined_names_are_split_although_pages_use_them(spark):
    """Names and texts are made up for the test."""
    names = ["freecasino", "casinobonus", "freespam", "gardenbonus", "freegarden", "alphabet"]
    urls = [f"http://{name}.example/{k}" for name in names for k in range(20)] + [f"http://casino.example/{k}" for k in range(20)]
    text = "<p>a free garden and a bonus for all who learn the alphabet</p>"
    pages = spark.createDataFrame([(k, u, text) for k, u in enumerate(urls)], "page_id long, url string, html string")
    found = {(r.host.partition(".")[0], r.verdict) for r in judge(pages).collect()}
    assert found == {*((n, "block") for n in ("freecasino", "casinobonus", "freespam", "casino")), *((n, "allow") for n in names[3:])}


def test_rare_words_count_in_large_tables(spark):
    """The only page with `warez` stands among 55,000 other words, all made up."""
    words = ["q" + "".join("abcdefghij"[int(d)] for d in f"{k:05d}") for k in range(55_000)]
    urls = ["http://example.net/" + "-".join(words[k : k + 50]) for k in range(0, len(words), 50)]
    urls += ["http://casino.net/"] * 1000 + ["http://warez.net/"]
    pages = spark.createDataFrame([(k, u, "") for k, u in enumerate(urls)], "page_id long, url string, html string")
    found = judge(pages).groupBy("host", "verdict").count().collect()
    assert sorted(map(tuple, found)) == [("casino.net", "block", 1000), ("example.net", "allow", 1100), ("warez.net", "block", 1)]


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(1)
    table = draw.normal(size=(300, 8)).round(2)
    table[100:160] = table[7]  # ties
    rows = [(k, v.tolist(), "x") for k, v in enumerate(table)] + [(900, None, "x"), (950, [1.0, None], "x"), (960, [2e7] + [0.0] * 7, "x"), (1000, [float("nan")] * 8, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(table.astype(np.float32).astype(float) * 256).astype(int)
    whole = np.r_[whole, [[2 * 10**7 * 256] + [0] * 7]]  # a finite component counts, however large
    names = np.r_[np.arange(300), 960]
    for query in range(0, 300, 50):
        scores = dict(zip(names.tolist(), (whole @ whole[query]).tolist(), strict=True))
        best = sorted(scores.keys() - {query}, key=lambda i: (-scores[i], i))[:5]
        assert [found.pop((query, k + 1)) for k in range(5)] == [(i, scores[i]) for i in best]
    assert not found
    assert top_products(vectors.limit(3), vectors.limit(1)).count() == 2
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    draw = np.random.default_rng(2)
    table = draw.integers(-9, 9, size=(200, 4))
    ids = np.arange(200) % 160  # 40 ids have two vectors
    rows = [(int(i), v.astype(float).tolist()) for i, v in zip(ids, table, strict=True)] * 3
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    scores = table @ table.T * 256**2
    for query in range(0, 160, 50):
        most = {i: scores[np.ix_(ids == query, ids == i)].max() for i in range(160) if i != query}
        best = sorted(most, key=lambda i: (-most[i], i))[:5]
        assert [found.pop((query, k + 1)) for k in range(5)] == [(i, most[i]) for i in best]
    assert not found


def test_texts_survive_the_template_and_the_mask():
    turns = [(("user", "assistant")[k % 2], text) for k, text in enumerate(TRICKY + TRICKY[::-1])] * 6
    for some in (turns[:5], turns):
        assert read_marked_turns(marked_turns(some)) == some
        whole, spans = text_spans(some, "assistant", marked_turns)
        assert [unescape(whole[a:b]) for a, b in spans] == [text for role, text in some if role == "assistant"]


def test_a_template_that_rewrites_history_is_detected():
    numbered = lambda turns: f"{len(turns)} turns: " + "".join(text for _, text in turns)
    assert turn_spans([("user", "a"), ("assistant", "b")], numbered)[1] is None


def test_long_conversations_are_treated_like_short_ones():
    """Templates and turns are made up for the test."""
    turns = [(("user", "assistant")[k % 2], f"text {k * k}") for k in range(240)]
    numbered = lambda turns: "".join(f"{k}. {role}: {text};" for k, (role, text) in enumerate(turns))
    counted = lambda turns: f"{len(turns) // 100}|{marked_turns(turns)}"  # changes its beginning at the 100th turn only
    said = [text for role, text in turns if role == "assistant"]
    for template, appends in ((numbered, False), (marked_turns, False), (marked_turns, True)):
        whole, spans = text_spans(turns, "assistant", template, appends)
        assert [whole[a:b] for a, b in spans] == said
    assert turn_spans(turns, counted)[1] is None and turn_spans(turns[:99], counted)[1] is not None
    assert turn_spans(turns, numbered, appends=True)[1] is None  # wrongly declared


def test_conversations_are_ordered_and_null_texts_empty(spark):
    rows = [(1, 1, "assistant", "yes", "x"), (1, 0, "user", None, "x"), (2, 0, None, "alone", "x"), (None, 0, "assistant", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in digests(format_conversations(turns)).collect()}
    assert found == {1: (2, 3), 2: (1, 0), None: (1, 4)}
    assert digests(format_conversations(turns.limit(0))).count() == 0
