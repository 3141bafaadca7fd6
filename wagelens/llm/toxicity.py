"""Toxicity scores that see through disguised spelling.

Writers hide insults with look-alike signs (1d10t), spaces or dots between letters, and repeated letters.
Such a spelling is read as a noisy channel: every sign could stand for several letters or for nothing, and a
Viterbi search finds the restored word that a character model of the corpus finds most likely.  The restored
text is scored by words and word beginnings that the labels mark as toxic, and by families: several different words
of one text with the same beginning, which tell more than one such word that stands there by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.batches import numbered

#: Letters that a sign is used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SIGNS = re.escape("".join(LOOKALIKES))
FILLERS = ".-_*~'`,·"

EDGES = ".,;:!?\"'()[]{}<>*#%&~`_-"

WORD = re.compile(r"[^\W\d_]+")
DISGUISE = re.compile(rf"[{SIGNS}{re.escape(FILLERS)}]")
#: Four or more single signs with the same kind of gap.
SPACED = re.compile(rf"(?<![\w{SIGNS}])(?:[\w{SIGNS}][ .\-_*]{{1,2}}){{3,}}[\w{SIGNS}](?![\w{SIGNS}])")
GAP = re.compile(r"[ .\-_*]")
STRETCHED = re.compile(r"([^\W\d_])\1\1")

TRAINING_ROWS = 40_000  # labelled rows that the model is fitted on, drawn by a hash of their id
COUNTED = 200_000  # features that a task counts before it hands them on
BEGINNINGS = (5, 7)
FAMILIES, SEVERAL = (3, 4, 5, 7), 4  # letters that words of a family share; larger families all count as this size
TOXIC_FROM = 0.7
EVIDENCE = 6  # numbers that a text is judged by
NOTHING = (0.0, [])  # what most words tell


class CharacterModel:
    """Trigram letter model, and the Viterbi search that restores a disguised word."""

    def __init__(self, triples: dict[str, float]) -> None:
        pairs: Counter[str] = Counter()
        for triple, n in triples.items():
            pairs[triple[:2]] += n
        self.logs = {t: math.log(n / (pairs[t[:2]] + 5)) for t, n in triples.items()}
        self.restored: dict[str, str] = {}

    def cost(self, before: str, letter: str) -> float:
        return -self.logs.get(before + letter, -9.0)

    def restore(self, shown: str) -> str:
        """The likeliest word behind a lower-case string of letters, signs and fillers."""
        if shown not in self.restored:
            if len(self.restored) > 50_000:
                self.restored.clear()
            paths = {"^^": (0.0, "")}
            for sign in shown:
                ahead: dict[str, tuple[float, str]] = {}
                for before, (cost, word) in paths.items():
                    steps = [(letter, 0.5) for letter in LOOKALIKES.get(sign, "")]
                    if sign.isalpha():
                        steps.append((sign, 0.0))
                    if sign in FILLERS or not steps or before[1] in (sign, *LOOKALIKES.get(sign, "")):
                        steps.append(("", 0.7))  # a gap, or one letter written again
                    for letter, price in steps:
                        state = before[1] + letter if letter else before
                        total = cost + price + (self.cost(before, letter) if letter else 0.0)
                        if state not in ahead or total < ahead[state][0]:
                            ahead[state] = (total, word + letter)
                paths = ahead
            self.restored[shown] = min((cost + self.cost(before, "$"), word) for before, (cost, word) in paths.items())[1]
        return self.restored[shown]

    def words(self, text: str) -> set[str]:
        """The distinct words of a text as written, and those behind signs, fillers and spaces."""
        text = text.lower()
        found = set(WORD.findall(text))
        for token in set(text.split()):
            token = token.strip(EDGES)
            if not token.isalpha() and DISGUISE.search(token) and WORD.search(token):
                found.add(self.restore(token))
        found.update(self.restore(GAP.sub("", m)) for m in SPACED.findall(text))
        return found


def letter_triples(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """How often three letters follow each other in the words of all documents, with `^^` before a word and `$` behind.

    A word that n documents hold counts 1 + log n times; words of a single document do not count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(set(WORD.findall((text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    words = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    each = "explode(transform(sequence(1, length(word) + 1), i -> substring(concat('^^', word, '$'), i, 3))) triple"
    # Whole numbers add up to the same sum in any order.
    sums = words.selectExpr(each, "cast(round((1 + ln(n)) * 1048576) as long) n").groupBy("triple").agg(F.sum("n").alias("n"))
    return {r.triple: r.n / 1048576 for r in sums.orderBy("triple").collect()}


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def beginnings(word: str) -> list[str]:
    return [word[:n] for n in FAMILIES if len(word) > n]


def families(held: Counter[str]) -> list[str]:
    """Marks of the beginnings that several words share: `abc*2` and `abc*3` if three do."""
    return [f"{begin}*{size}" for begin, n in held.items() for size in range(2, min(n, SEVERAL) + 1)]


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (text, toxic), how many clean and toxic texts hold each feature; the feature "" is in every text.

    A feature comes once for about every COUNTED features, to be summed.
    """

    def table() -> pa.RecordBatch:
        names = sorted(found[0].keys() | found[1].keys())
        columns = [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in found)]
        return pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(*batch.columns, strict=True):
            words, held = set(WORD.findall(text.as_py().lower())), found[toxic.as_py()]
            held.update({f for word in words for f in features(word)})
            held.update(families(Counter(b for word in words for b in beginnings(word))))
            held[""] += 1
            if len(found[0]) + len(found[1]) > COUNTED:
                yield table()
                found = (Counter(), Counter())
    yield table()


@dataclass
class ToxicityModel:
    """`counts`: for each telling word or beginning, the clean and toxic training documents that hold it."""

    characters: CharacterModel
    counts: dict[str, tuple[int, int]]
    totals: tuple[int, int]
    slopes: list[float] = field(default_factory=lambda: [0.0] * EVIDENCE)
    known: dict[str, tuple[float, list[str]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.telling = {f.partition("*")[0] for f in self.counts if f[-1:].isdigit()}

    def ratio(self, feature: str, label: int | None = None) -> float:
        """Log ratio of toxic to clean use of a telling feature; a training document's own use is taken out."""
        clean, toxic = self.counts[feature]
        clean, toxic = max(0, clean - (label == 0)), max(0, toxic - (label == 1))
        return max(0.0, math.log((toxic + 0.1) / (self.totals[1] + 1) / ((clean + 0.5) / (self.totals[0] + 1))))

    def weight(self, word: str, label: int | None = None) -> float:
        """The ratio of the word or its clearest beginning."""
        spellings = [word, self.characters.restore(word)] if STRETCHED.search(word) else [word]
        telling = [f for w in spellings for f in features(w) if f in self.counts]
        return max((self.ratio(f, label) for f in telling), default=0.0)

    def evidence(self, text: str | None, label: int | None = None) -> list[float]:
        """A constant, the number of words, then the sum and the clearest of the evidence of words and of families."""
        words, known = self.characters.words(text or ""), self.known
        if len(known) > 200_000:
            known.clear()
        for word in words:
            if word not in known:
                found = self.weight(word), [b for b in beginnings(word) if b in self.telling]
                known[word] = found if any(found) else NOTHING
        clear = [(w, *known[w]) for w in words if known[w] is not NOTHING]
        single = [weight if label is None else self.weight(w, label) for w, weight, _ in clear if weight]
        held = Counter(b for _, _, shared in clear for b in shared)
        joint = [self.ratio(f, label) for f in families(held) if f in self.counts]
        sums = [x for found in (single, joint) for x in (math.log1p(math.fsum(found)), max(found, default=0.0))]
        return [1.0, math.log1p(len(words)), *sums]

    def score(self, text: str | None) -> float:
        total = math.fsum(a * b for a, b in zip(self.slopes, self.evidence(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _logistic(rows: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps with a small ridge."""
    slopes = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ slopes, -30, 30)))
        bend = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(rows.shape[1])
        slopes = slopes + np.linalg.solve(bend, rows.T @ (toxic - chance) - 0.1 * slopes)
    return slopes.tolist()


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most about TRAINING_ROWS labelled documents, drawn by a hash of their id; all documents teach the letters.

    Null labels and documents without a text are left out.  Without any labelled text every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col("toxic") > 0).cast("int").alias("toxic")).dropna()
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    rows = rows.join(F.broadcast(chosen), "id").select("text", "toxic")  # bounded by TRAINING_ROWS

    sums = rows.mapInArrow(count_features, "feature string, clean long, toxic long").groupBy("feature")
    sums = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 1 or feature = ''").persist()
    totals = next(((r.clean, r.toxic) for r in sums.where("feature = ''").collect()), (0, 0))
    ratio = F.col("toxic") / (totals[1] + 1) / ((F.col("clean") + 0.5) / (totals[0] + 1))
    telling = sums.where("toxic > 1 and feature <> ''").withColumn("ratio", ratio).where("ratio > 2")
    counts = {r.feature: (r.clean, r.toxic) for r in telling.orderBy("feature").collect()}
    sums.unpersist()
    model = ToxicityModel(CharacterModel(letter_triples(docs, text_col)), counts, totals)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            found = np.array([model.evidence(text, toxic) for text, toxic in pairs]).reshape(-1, EVIDENCE)
            columns = [pa.FixedSizeListArray.from_arrays(found.ravel(), EVIDENCE).cast(pa.list_(pa.float64())), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["evidence", "toxic"])

    seen = rows.mapInArrow(weigh, "evidence array<double>, toxic int").collect()
    if seen:
        table = np.array(sorted((*r.evidence, r.toxic) for r in seen), float)
        model.slopes = _logistic(table[:, :-1], table[:, -1])
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.7) to every row; null and empty texts are scored as empty.

    Columns of those names are replaced; all others stay.
    """
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    source, text_at = docs.select(*keep), keep.index(text_col)
    model.known, model.characters.restored = {}, {}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.score(text.as_py()) for text in batch.column(text_at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*keep, "score"])

    scored = source.mapInArrow(predict, source.select("*", F.lit(0.0).alias("score")).schema)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs, labels.where(~held_out))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that are not predicted toxic."""
    rows, text = numbered(docs, "text")
    return score(rows, fit(docs, labels), text).where("predicted = 0").select(*rows.columns).toDF(*docs.columns)
