import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa

from wagelens.llm.decontamination import Regions, _leaks, clean_documents, with_leaks
from wagelens.llm.jaccard_join import distinct_documents, near_duplicates
from wagelens.llm.language import count_grams, grams, identify, known_language_documents, learn_profiles
from wagelens.llm.minhash import near_copies
from wagelens.llm.parities import parities
from wagelens.llm.toxicity import civil_documents, count_features, fit, score

NORTH = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "pel", "dun")
SOUTH = ("hue", "zi", "quo", "ny", "jab", "wex", "eo", "uth")


def sentence(n, seed, syllables=NORTH):
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(syllables) for _ in range(draw.randint(1, 4))) for _ in range(n))


def brute_groups(rows, percent=75):
    """Smallest id reachable over links of a similarity, by comparing all pairs."""
    sets, group = {}, {}
    for doc, text in rows:
        split = (text or "").lower().split()
        sets[doc] = {tuple(split[k : k + 5]) for k in range(max(1, len(split) - 4))} if split else set()
        group[doc] = doc
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {doc: (len(sets[doc]), group[doc]) for doc, _ in rows}


def test_near_duplicates_match_all_pairs(spark):
    draw, rows = random.Random(5), [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one  TWO"), (105, "one two three")]
    for family in range(4):
        base = sentence(60, family).split()
        for copy in range(6):
            changed = [f"new{draw.random()}" if draw.random() < 0.02 * copy else w for w in base]
            rows.append((10 * family + copy, " ".join(changed)))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute_groups(rows)
    assert distinct_documents(docs).count() == len({g for _, g in found.values()})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_only_near_duplicates_are_dropped(spark):
    one, two, three = (sentence(40, k) for k in (21, 22, 23))
    rows = [(None, one), (None, three), (1, one), (1, two), (1, two), (2, two), (3, f"{one} end"), (4, None), (4, "")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, row string")
    found = sorted(((r.doc_id, r.text) for r in distinct_documents(docs).collect()), key=str)
    assert found == sorted([(None, one), (None, three), (1, one), (1, two), (4, None), (4, "")], key=str)


def test_leaks_are_found_despite_case_and_edits(spark):
    items = [(1, sentence(25, 1)), (2, sentence(60, 2)), (3, None), (4, "tiny")]
    quote = items[0][1]
    edited = quote[:30] + "x" + quote[32:70] + "zz" + quote[70:]
    texts = [sentence(50, 9), f"{sentence(9, 3)} {quote.upper()} {sentence(9, 4)}", edited, items[1][1][40:200], quote[:40], None, "", "tiny"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: [leak.item_id for leak in r.leaks] for r in with_leaks(docs, benchmark).collect()}
    assert found == {0: [], 1: [1], 2: [1], 3: [2], 4: [], 5: [], 6: [], 7: [4]}
    assert sorted(r.doc_id for r in clean_documents(docs, benchmark).collect()) == [0, 4, 5, 6]
    assert clean_documents(docs, benchmark.limit(0)).count() == len(texts)


def test_parts_of_items_are_found_wherever_they_start(spark):
    item, around = sentence(80, 5), sentence(9, 6)
    starts = range(len(item) - 55 + 1)
    docs = spark.createDataFrame([(k, f"{around} {item[k : k + 55]} {around}") for k in starts], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert clean_documents(docs, benchmark).isEmpty()


def test_short_items_are_found_as_whole_words(spark):
    texts = ["What is  lomi?", "so: what is\tLOMI? yes", "what is lomi", "somewhat is lomi?", "\u6771\u4eac\u306f\u3069\u3053"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "what is lomi?"), (2, "\u4eac\u306f"), (3, " ")], "item_id long, text string")
    found = {r.doc_id: [tuple(leak) for leak in r.leaks] for r in with_leaks(docs, benchmark).collect()}
    assert found == {0: [], 1: [(1, 4, 0)], 2: [], 3: [], 4: [(2, 1, 0)]}


def test_lines_to_fill_in_are_no_quotes():
    """Exam questions with blank lines, made up for the test."""
    lines = ("_" * 16, "_" * 200, "____ " * 20)
    items = [(k, f"{sentence(15, k)} {lines[k % 3]} {sentence(15, 1000 + k)}") for k in range(300)] + [(900, "_ " * 40)]
    regions = Regions.cut(items)
    texts = ["_" * 1_000_000, "____ " * 50_000, sentence(40, 5000), items[7][1], items[8][1], f"so: {'_ ' * 40}", items[9][1]]
    began = time.monotonic()
    found = [[leak["item_id"] for leak in leaks] for text in texts for leaks in _leaks([text], regions)]
    assert found == [[], [], [], [7], [8], [900], [9]]
    assert time.monotonic() - began < 20


def test_memory_is_bounded_where_texts_repeat_what_many_items_share():
    """Exam questions that all end alike, made up for the test."""
    phrase = "which of these is true? "
    regions = Regions.cut([(k, f"{sentence(12, k)} {phrase}{sentence(12, 1000 + k)}") for k in range(200)])
    quote = f"{sentence(12, 7)} {phrase}{sentence(12, 1007)}"
    tracemalloc.start()
    try:
        found = [[leak["item_id"] for leak in leaks] for leaks in _leaks([phrase * 400, phrase * 20 + quote, "_" * 100_000], regions)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [[], [7], []]
    assert peak < 300_000_000


def test_stages_keep_columns_named_like_their_own(spark):
    names = ("score", "predicted", "lang_pred", "leaks", "column 1")
    rows = [(k, sentence(40, k), "north", *(f"{name} {k}" for name in names)) for k in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, sentence(30, 99))], "item_id long, text string")
    for kept in (known_language_documents(docs), civil_documents(docs, labels), clean_documents(docs, benchmark)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_languages_of_unseen_texts(spark):
    rows = [(k, sentence(40, k, (NORTH, SOUTH)[k % 2]), ("north", "south")[k % 2], "x") for k in range(40)]
    odd = [(90, None, "north", "x"), (91, "", None, "x"), (92, "12 ... 34", "south", "x"), (None, sentence(9, 77), None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, learn_profiles(docs.where("doc_id < 20"))).collect()}
    assert all(found[k][0] == ("north", "south")[k % 2] and 0 < found[k][1] <= 1 for k in range(40))
    assert [found[k] for k in (90, 91, 92)] == [("und", 0.0)] * 3 and found[None][0] == "north"
    assert known_language_documents(docs).count() == 41
    assert identify(docs, {}).where("lang_pred <> 'und'").isEmpty()


def counted(count, *columns):
    """What a counting function gives for one batch, and the most memory it takes meanwhile, in MB."""
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["one", "two"])
    tracemalloc.start()
    try:
        found = list(count(iter([batch])))
        return found, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_grams_of_a_large_batch_are_counted_in_little_memory():
    texts = [sentence(150, k, (NORTH, SOUTH)[k % 2]) for k in range(50)] * 80
    found, peak = counted(count_grams, ["north", "south"] * 2000, texts)
    assert peak < 25
    assert [b.column(0)[0].as_py() for b in found] == ["north", "south"]
    for k, batch in enumerate(found):
        sums = {}
        for text in texts[k:50:2]:
            for code, n in zip(*(x.tolist() for x in grams(text)), strict=True):
                sums[code] = sums.get(code, 0) + 80 * n  # each text stands there 80 times
        assert dict(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)) == sums


def test_features_of_a_large_batch_are_counted_in_little_memory(monkeypatch):
    monkeypatch.setattr("wagelens.llm.toxicity.COUNTED", 5000)
    words = sentence(40_000, 7).split()
    texts = [" ".join([*words[k : k + 40], "common"]) for k in range(0, 40_000, 40)]
    found, peak = counted(count_features, texts, [int(k % 4 == 0) for k in range(1000)])
    assert peak < 1
    sums = [(b.column(1)[i].as_py(), b.column(2)[i].as_py()) for name in ("", "common") for b in found for i in [b.column(0).to_pylist().index(name)]]
    assert [sum(x) for x in zip(*sums, strict=True)] == [1500, 500]


def test_disguised_insults_are_restored(spark):
    """The insults and their spellings are made up for the test."""
    rows = [(k, sentence(30, k) + (" you idiot" if k % 4 == 0 else " you friend"), "x") for k in range(200)]
    labels = [(k, int(k % 4 == 0)) for k in range(200)] + [(5000, 1), (None, 0), (7, None)]
    docs = spark.createDataFrame(rows + [(None, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit(docs, labels)
    plain = sentence(30, 999)
    for spelling in ("idiot", "1d10t", "i d i o t", "idiooot", "i.d.i.o.t", "IDIOT!"):
        assert model.score(f"{plain} {spelling} {plain}") >= 0.7, spelling
    for text in (plain, None, "", f"{plain} friend", "12 34 a1b2c3"):
        assert model.score(text) < 0.7
    assert score(docs, model).count() == 201 and score(docs.limit(0), model).count() == 0
    assert sorted(r.doc_id for r in civil_documents(docs, labels).dropna(subset=["doc_id"]).collect()) == [k for k in range(200) if k % 4]


def test_several_words_of_one_family_tell_more_than_one(spark):
    """The rude word, its many endings and the documents are made up for the test."""

    def text(k, rude):
        return f"{sentence(40, k)} {' '.join('grobu' + ''.join(random.Random(100 * k + i).choices(NORTH, k=3)) for i in range(rude))}"

    rows = [(k, text(k, 4 if k % 5 == 0 else k % 2)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = fit(docs, labels)
    found = [[model.score(text(k, rude)) >= 0.7 for k in range(1000, 1050)] for rude in (0, 1, 4)]
    assert not any(found[0] + found[1]) and sum(found[2]) >= 45


def test_documents_without_labels_teach_the_letters(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "one six"), (3, "Xyq"), (4, "xyq, xyq"), (5, None)], "doc_id long, text string")
    logs = fit(docs, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")).characters.logs
    assert set(logs) == {"^^o", "^on", "one", "ne$", "^^x", "^xy", "xyq", "yq$"}


def test_near_copies_match_all_pairs(spark):
    draw, rows = random.Random(6), [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one  TWO"), (105, "one two three")]
    for family in range(4):
        base = sentence(90, family + 50).split()
        for copy in range(30):  # from exact copies to texts that are only linked through others
            changed = [f"new{draw.random()}" if draw.random() < 0.001 * copy else w for w in base]
            rows.append((30 * family + copy + 200, " ".join(changed)))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows + [(None, "one two"), (None, None)]], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert found.pop(None)[1] is None and found == brute_groups(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in near_copies(docs).collect())
    assert near_copies(docs.limit(0)).count() == 0


def test_parities_never_lose_a_link():
    draw = np.random.default_rng(7)
    one = draw.integers(0, 1 << 63, 5000, dtype=np.uint64)
    for kept in (0, 40, 300, 4990):
        two = np.r_[one[:kept], draw.integers(0, 1 << 63, 60, dtype=np.uint64)]
        differ = sum((a ^ b).bit_count() for a, b in zip(*(np.array(p).view(np.uint64).tolist() for p in parities([one, two])), strict=True))
        assert differ <= len(np.setxor1d(one, two))
