"""Allowing or blocking web pages by their address.

Explicit rules come first.  For all other addresses, host names are split into words (`freebetsnow` into
free, bets, now) by a Viterbi search under the word frequencies of the pages' text, and a multinomial naive Bayes
model scores the words of host and path.  It is taught by the addresses that hold a word of a short list,
and learns from all pages which further words keep such company.

The counts of words and tokens are tables of any size.  Pages are dealt into small groups, and each group gets the
rows of these tables that its addresses ask for.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.storage import settle

#: (action, host and path): the host with its subdomains, and the beginning of the path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: Words that mark an address as unwanted.
SEEDS = ("adult", "bet", "bets", "casino", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")

LONGEST = 24
GROUP = 500  # pages, about, that are looked up together
LETTERS = re.compile(r"[^\W\d_]+")


def address(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of an address; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def matching_rule(host: str, path: str, rules: tuple = RULES) -> tuple[str, str] | None:
    """(action, rule) of the longest rule that fits."""
    fits = []
    for action, rule in rules:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith(f".{name}")) and path.startswith(slash + start):
            fits.append((len(rule), action, rule))
    return max(fits)[1:] if fits else None


@dataclass
class Segmenter:
    """Splits run-together names; an unknown stretch costs more with each letter."""

    words: dict[str, int]
    size: int | None = None  # of the text that the words were counted in, if they are not all of its words
    known: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.total = math.log((sum(self.words.values()) if self.size is None else self.size) + 1)

    def split(self, name: str) -> list[str]:
        if name not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                steps = []
                for begin in range(max(0, end - LONGEST), end):
                    count = self.words.get(name[begin:end])
                    price = self.total - math.log(count) if count else self.total + 3.0 * (end - begin)
                    steps.append((best[begin][0] + price, begin))
                best.append(min(steps))
            out, end = [], len(name)
            while end:
                out.append(name[best[end][1] : end])
                end = best[end][1]
            self.known[name] = out[::-1]
        return self.known[name]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host below its top-level name, and of the path, marked by where they stand."""
        names = LETTERS.findall(host.rpartition(".")[0])
        return [w for n in names for w in self.split(n)] + [f"/{w}" for p in LETTERS.findall(path.lower()) for w in self.split(p)]


def page_words(pages: DataFrame) -> DataFrame:
    """How often each word stands in the pages' text; names in addresses don't count, as they may be run together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags = re.compile(r"<[^>]*>")
        for batch in batches:
            found: Counter[str] = Counter()
            for html in batch.column(0).to_pylist():
                found.update(LETTERS.findall(tags.sub(" ", html or "").lower()))
            kept = {w: n for w, n in found.items() if 1 < len(w) <= LONGEST}
            yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    return pages.select("html").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(url: str | None) -> set[str]:
    """Everything in an address that could be a word."""
    host, path = address(url)
    names = {*LETTERS.findall(host.rpartition(".")[0]), *LETTERS.findall(path.lower())}
    return {n[a:b] for n in names for a in range(len(n)) for b in range(a + 2, min(len(n), a + LONGEST) + 1)}


def _supplied(rows: DataFrame, column: str, keys: Callable, table: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Apply `use` to each group of rows and a dictionary of the table's rows (key, values) that the group asks for.

    `keys` gives the keys that a value of the column asks for.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: dict[int, set[str]] = {}
            for group, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wanted.setdefault(group, set()).update(keys(value))
            for group, some in wanted.items():
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(some), pa.int64()), pa.array(some, pa.string())], names=["group", "key"])

    def apply(data: pa.Table, found: pa.Table) -> pa.Table:
        names, *values = (c.to_pylist() for c in found.columns[1:])
        return use(data, dict(zip(names, zip(*values, strict=True), strict=True)))

    asked = rows.select("group", column).mapInArrow(ask, "group long, key string").distinct()
    answers = asked.join(table.withColumnRenamed(table.columns[0], "key"), "key").select("group", "key", *table.columns[1:])
    return rows.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(apply, schema)


def judge(pages: DataFrame, rules: tuple = RULES, seeds: tuple = SEEDS) -> DataFrame:
    """`page_id`, `host`, `path`, the `rule` that decided (else null) and the `verdict` (allow or block) of every page.

    Null and malformed addresses have an empty host and path and are allowed, as no word speaks against them.
    Repeated rows and null ids stay; other columns are not read.
    """
    words = settle(page_words(pages))
    n_words, size, n_pages = (x or 0 for x in words.agg(F.count("*"), F.sum("n"), F.lit(pages.count())).first())
    usual = max(1, size // (n_words + 1))
    held = {r.word: r.n for r in words.where(F.col("word").isin(*seeds)).collect()}
    marked = {s: max(usual, held.get(s, 0)) for s in seeds}
    size += sum(n - held.get(s, 0) for s, n in marked.items())

    def split(data: pa.Table, found: dict[str, tuple[int]]) -> pa.Table:
        segmenter = Segmenter({w: n for w, (n,) in found.items()} | marked, size)
        tokens = [segmenter.tokens(*address(url)) for url in data.column("url").to_pylist()]
        return data.append_column("tokens", pa.array(tokens, pa.list_(pa.string())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for tokens in batch.column(0).to_pylist():
                unwanted = any(t.lstrip("/") in seeds for t in tokens)
                found[unwanted].update([*tokens, ""])  # the empty word counts addresses
            names = sorted(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in found)], names=["token", "fine", "bad"])

    group = F.pmod(F.xxhash64("page_id", "url"), F.lit(n_pages // GROUP + 1)).alias("group")
    dealt = pages.select(F.col("page_id").cast("long"), "url", group)
    dealt = settle(_supplied(dealt, "url", _parts, words, split, "page_id long, url string, group long, tokens array<string>"))
    sums = dealt.select("tokens").mapInArrow(count, "token string, fine long, bad long").groupBy("token")
    sums = settle(sums.agg(F.sum("fine").alias("fine"), F.sum("bad").alias("bad")))
    fine_pages, bad_pages = next(((r.fine, r.bad) for r in sums.where("token = ''").collect()), (0, 0))
    counts = sums.where("token <> ''")
    n_tokens, *both = (x or 0 for x in counts.agg(F.count("*"), F.sum("fine"), F.sum("bad")).first())
    fine_all, bad_all = (x + n_tokens + 1 for x in both)
    prior = math.log((bad_pages + 1) / (fine_pages + 1))

    def decide(data: pa.Table, found: dict[str, tuple[int, int]]) -> pa.Table:
        odds = {t: math.log((bad + 1) / bad_all) - math.log((fine + 1) / fine_all) for t, (fine, bad) in found.items()}
        rows = []
        for url, tokens in zip(data.column("url").to_pylist(), data.column("tokens").to_pylist(), strict=True):
            host, path = address(url)
            rule = matching_rule(host, path, rules)
            score = prior + math.fsum(odds[t] for t in tokens)
            rows.append((host, path, rule and rule[1], rule[0] if rule else "block" if score > 0 else "allow", score))
        columns = [pa.array([r[k] for r in rows], pa.float64() if k == 4 else pa.string()) for k in range(5)]
        return pa.table([data.column("page_id"), *columns], names=["page_id", "host", "path", "rule", "verdict", "log_odds"])

    schema = "page_id long, host string, path string, rule string, verdict string, log_odds double"
    return _supplied(dealt, "tokens", lambda tokens: tokens, counts, decide, schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
