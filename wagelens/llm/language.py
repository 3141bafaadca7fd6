"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent 1- to 3-grams, most frequent first.  A document is
compared to each profile by the out-of-place distance: how far each of its own most frequent n-grams lies
from its place in the profile, or the profile's length where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.llm.batches import numbered, portions

UNKNOWN = "und"
PROFILE = 400  # n-grams in a profile
GRAM_BITS = 21  # a code point
MIN_SCORE = 0.2  # documents less similar to every profile are not taken for text in a known language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters; those beyond the third plane are none."""
    return np.fromiter((chr(c).isalpha() for c in range(0x40000)), bool, 0x40000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of a text in code order, and their counts; runs of other characters count as one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    points = np.where(points < 0x40000, points, 0)
    points = np.r_[0, np.where(_letters()[points], points, 0), 0]
    points = points[np.r_[True, (points[1:] != 0) | (points[:-1] != 0)]]
    pairs = points[:-1] << GRAM_BITS | points[1:]
    triples = pairs[:-1] << GRAM_BITS | points[2:]
    single = points[points != 0]
    return np.unique(np.concatenate([single, pairs, triples]) if single.size else single, return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first, ties by code, at most a profile's length."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE]]


def _summed(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, at = np.unique(np.concatenate([c for c, _ in tables]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([n for _, n in tables]), len(codes)).astype(np.int64)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (lang, text), the n-grams of each language with their counts in the batch.

    Counts are summed after every megabyte of text, so that the n-grams of single texts are not held for long.
    """
    for batch in batches:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in portions([batch], 1):
            some: dict[str, list] = {}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                some.setdefault(lang, [found[lang]] if lang in found else []).append(grams(text))
            found |= {lang: _summed(tables) for lang, tables in some.items()}
        for lang, (codes, counts) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int64()), pa.array(counts)], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Profile of each language from all rows with a language and a text.

    Counts are summed per task before they are shuffled; the result has at most PROFILE n-grams a language.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = labelled.mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


class ProfileMatcher:
    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.langs = sorted(profiles)
        self.codes = np.unique(np.concatenate([*profiles.values(), np.array([1 << 62])]))
        self.places = np.full((len(self.codes), len(self.langs)), PROFILE)
        for k, lang in enumerate(self.langs):
            self.places[np.searchsorted(self.codes, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language (ties: the first by name) and 1 minus its distance over the greatest possible."""
        own = ranked(*grams(text)) if text else np.zeros(0, np.int64)
        if not own.size or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        known = self.codes[at] == own
        places = self.places[at[known]]
        out = np.where(places < PROFILE, np.abs(places - np.flatnonzero(known)[:, None]), PROFILE).sum(axis=0)
        distance = out + PROFILE * int(np.count_nonzero(~known))
        best = int(distance.argmin())
        return self.langs[best], 1 - float(distance[best]) / (PROFILE * len(own))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1: similarity to that language's profile) to every row.

    Null texts and texts without a letter are `und` with score 0.  Columns of those names are replaced; all
    others stay.
    """
    matcher = ProfileMatcher(profiles)
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*keep)
    text_at = keep.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.match(text.as_py()) for text in batch.column(text_at)]
            added = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*keep, "lang_pred", "score"])

    schema = source.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return source.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def known_language_documents(docs: DataFrame) -> DataFrame:
    """Keep the documents that read as one of the languages the `lang` column of all of them teaches."""
    rows, text = numbered(docs, "text")
    found = identify(rows, learn_profiles(docs), text).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE))
    return found.select(*rows.columns).toDF(*docs.columns)
