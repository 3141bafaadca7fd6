"""Finding benchmark passages in training documents, exact or slightly edited.

Benchmark items are cut into overlapping regions: long ones, which may hold more edits, and short ones that start
every few characters, so that a quote of part of an item holds a whole region wherever it starts.  By the q-gram lemma, a text within `e` edits of a region of
`m` characters shares at least `m - q + 1 - q * e` of its q-grams, and they lie near one diagonal (document
position minus region position).  So documents are first searched for stretches holding enough benchmark
q-grams at all, the shared q-grams there are counted in overlapping diagonal bands, and only bands that reach
the bound are verified by an alignment within the band.  Q-grams that a region repeats, as in a line of underscores
to fill in, are left out on both sides, and its bound is lowered by their number.  Items too short or too repetitive
for all that are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.batches import numbered, portions

Q = 8
REGION = 96  # characters; shorter items are one region
QUOTE, STEP = 48, 8  # length and distance of the short regions: any QUOTE + STEP - 1 characters of an item hold one
EDIT_RATE = 0.06
SHORTEST = 24  # items below this length must be quoted whole and without edits
UNSPACED = 0x0E00  # most scripts from here on write no blanks between words
BITS = 22
BENCHMARK_CHARS = 1_000_000  # benchmark text searched for at a time, which bounds what each task holds
SEARCHED = 250_000  # bytes of documents searched at a time
PERIOD = 8  # q-grams that return after at most so many characters count once
PAIRS = 2_000_000  # pairs of equal q-grams in documents and regions held at a time
LEAKS = "array<struct<item_id: long, start: long, edits: int>>"


def _points(text: str) -> np.ndarray:
    """Lower-case code points with every white space as one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").copy()
    points[(points >= 9) & (points <= 13)] = 32
    return points


def _hashes(points: np.ndarray, size: int = Q) -> np.ndarray:
    """A 64-bit hash of the `size` characters from each position on."""
    h, done = points.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while done < size:
        span = min(done, size - done)
        h = h[:-span] * np.uint64(0xC2B2AE3D27D4EB4F) + (h[span:] ^ (h[span:] >> np.uint64(29)))
        done += span
    return h ^ (h >> np.uint64(32))


def _in_word(points: np.ndarray, at: int) -> bool:
    """Whether the characters before and at a position belong to one word."""
    return 0 < at < len(points) and all(p < UNSPACED and chr(p).isalnum() for p in points[at - 1 : at + 1].tolist())


def edits_within(region: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Least edits that turn some part of `text` into `region`, and where that part ends; None if over `most`."""
    whole, wanted = text.tobytes(), region.tobytes()
    exact = whole.find(wanted)
    while exact % 4 and exact > 0:  # code points take four bytes
        exact = whole.find(wanted, exact + 1)
    if exact >= 0:
        return 0, exact // 4 + len(region)
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, point in enumerate(region, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != point))
        row = np.minimum.accumulate(np.r_[i, best] - steps) + steps
        if row.min() > most:
            return None
    return int(row.min()), int(row.argmin())


def least_shared(length: np.ndarray) -> np.ndarray:
    """Q-grams that a text within the edit budget shares with a region of a length."""
    return np.maximum(1, length - Q + 1 - Q * (length * EDIT_RATE).astype(int))


@dataclass
class Regions:
    """Benchmark regions and the positions of their q-grams, sorted by hash."""

    items: np.ndarray  # item of each region
    texts: list[np.ndarray]
    grams: np.ndarray
    region: np.ndarray  # region of each q-gram
    offset: np.ndarray  # its position there
    present: np.ndarray  # by the low bits of the hash, whether any q-gram has them
    lengths: np.ndarray
    needed: np.ndarray  # q-grams that a text within the edit budget shares with each region; 0: not searched for
    short: dict[int, dict[bytes, list[int]]]  # by length, the items of each text that is looked up as it is

    @classmethod
    def cut(cls, benchmark: list[tuple[int, str]]) -> Regions:
        items, texts, short = [], [], {}
        whole = [(item, _points(text.strip())) for item, text in benchmark]
        for item, points in whole:
            if len(points) < SHORTEST:
                continue
            for size, step in ((REGION, REGION // 2), (QUOTE, STEP)):
                last = max(0, len(points) - size)
                if size == REGION or last:
                    for start in sorted({*range(0, last + 1, step), last}):
                        items.append(item)
                        texts.append(points[start : start + size])
        grams = [_hashes(t) for t in texts] or [np.zeros(0, np.uint64)]
        region = np.repeat(np.arange(len(texts)), [len(g) for g in grams][: len(texts)])
        offset = np.concatenate([np.arange(len(g)) for g in grams])
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        flat, region, offset = flat[order], region[order], offset[order]
        again = (flat[1:] == flat[:-1]) & (region[1:] == region[:-1])
        repeated = (np.r_[False, again] | np.r_[again, False])[: len(flat)]
        lengths = np.array([len(t) for t in texts], np.int64)
        usual = least_shared(lengths)
        needed = usual - np.bincount(region[repeated], minlength=len(texts))
        needed[2 * needed < usual] = 0
        kept = ~repeated & (needed[region] > 0)
        flat, region, offset = flat[kept], region[kept], offset[kept]
        searched = {items[r] for r in np.flatnonzero(needed).tolist()}
        for item, points in whole:
            if len(points) and item not in searched:
                short.setdefault(len(points), {}).setdefault(points.tobytes(), []).append(item)
        present = np.zeros(1 << BITS, bool)
        present[(flat & np.uint64((1 << BITS) - 1)).astype(np.int64)] = True
        return cls(np.array(items, np.int64), texts, flat, region, offset, present, lengths, needed, short)

    def search_short(self, points: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(position, item, 0, length) of every short item that stands in a block of texts, not within a longer word."""
        out = []
        for size, texts in self.short.items():
            if len(points) >= size:
                known = _hashes(np.frombuffer(b"".join(texts), points.dtype), size)[::size]
                for at in np.flatnonzero(np.isin(_hashes(points, size), known)).tolist():
                    if not _in_word(points, at) and not _in_word(points, at + size):
                        out += [(at, item, 0, size) for item in texts.get(points[at : at + size].tobytes(), [])]
        return out

    def search(self, points: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(position, item, edits, length) of every region found in a block of texts."""
        if len(points) < Q or not self.texts:
            return []
        lengths = self.lengths
        hashes = _hashes(points)
        shared = self.present[(hashes & np.uint64((1 << BITS) - 1)).astype(np.int64)]
        fresh = shared.copy()
        for back in range(1, PERIOD + 1):
            fresh[back:] &= hashes[back:] != hashes[:-back]
        total, distinct = np.r_[0, np.cumsum(shared)], np.r_[0, np.cumsum(fresh)]
        cover = np.zeros(len(shared) + 1, np.int32)
        for some in (lengths > QUOTE, lengths <= QUOTE):
            some &= self.needed > 0
            if some.any():
                span = int(lengths[some].max() * (1 + EDIT_RATE)) + 1
                ahead = np.minimum(np.arange(len(shared)) + span, len(shared))
                least = self.needed[some].min()  # of q-grams that all differ; a stretch's first may return after its start
                full = np.flatnonzero((total[ahead] - total[:-1] >= least) & (distinct[ahead] - distinct[:-1] >= least - PERIOD))
                np.add.at(cover, full, 1)
                np.add.at(cover, ahead[full], -1)
        if not cover.any():
            return []
        at = np.flatnonzero(shared & (np.cumsum(cover)[:-1] > 0))
        found = np.searchsorted(self.grams, hashes[at], side="right") - np.searchsorted(self.grams, hashes[at])
        turns = -(-int(found.sum()) // PAIRS)
        parts = [slice(None)] if turns == 1 else (self.region % turns == turn for turn in range(turns))
        return [hit for mine in parts for hit in self._aligned(points, hashes, at, mine)]

    def _aligned(self, points: np.ndarray, hashes: np.ndarray, at: np.ndarray, mine: np.ndarray | slice) -> list[tuple[int, int, int, int]]:
        """What `search` finds of some regions, given by their q-grams, where texts have the q-grams at some positions."""
        lengths, grams, regions, offsets = self.lengths, self.grams[mine], self.region[mine], self.offset[mine]
        first, behind = np.searchsorted(grams, hashes[at]), np.searchsorted(grams, hashes[at], side="right")
        found = behind - first
        place = np.repeat(at, found)
        gram = np.arange(len(place)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
        region, diagonal = regions[gram], place - offsets[gram] + REGION
        width = 2 * (int(REGION * EDIT_RATE) + 1)
        out = []
        seen = set()
        for shift in (0, width // 2):  # overlapping bands: any run of diagonals within the budget lies in one whole
            key = region * (1 << 40) + (diagonal + shift) // width
            keys, counts = np.unique(key, return_counts=True)
            for k in keys[counts >= self.needed[keys >> 40]].tolist():
                r, start = k >> 40, (k & ((1 << 40) - 1)) * width - shift - REGION
                begin = max(0, start - width)
                hit = edits_within(self.texts[r], points[begin : start + 2 * width + lengths[r]], int(lengths[r] * EDIT_RATE))
                if hit and (r, begin + hit[1]) not in seen:
                    seen.add((r, begin + hit[1]))
                    out.append((begin + hit[1] - int(lengths[r]), int(self.items[r]), hit[0], int(lengths[r])))
        return out


def _leaks(texts: list[str], regions: Regions) -> list[list[dict]]:
    """Per text, its leaked items with the least edited place of each."""
    parts = [np.r_[_points(t), 0].astype(np.uint32) for t in texts]
    starts = np.cumsum([0, *map(len, parts)])
    found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    points = np.concatenate(parts)
    for at, item, edits, length in regions.search(points) + regions.search_short(points):
        k = int(np.searchsorted(starts, at + length // 2, side="right")) - 1
        best = (edits, max(0, at - int(starts[k])))
        found[k][item] = min(best, found[k].get(item, best))
    return [[{"item_id": i, "start": s, "edits": e} for i, (e, s) in sorted(f.items())] for f in found]


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `leaks`: the benchmark items that each document quotes, with the place and the edits of the closest quote.

    Any 55 characters of an item are found wherever they start, with up to two edits; the whole of an item of 24 to 54
    characters with up to 6 % edits; a shorter item only as it stands, and not within a longer word.  Stretches that
    mostly repeat themselves, such as long lines of underscores, are no quotes unless they are the whole item.  Case and the
    kind of white space do not count as edits; places refer to the lower-case text.  Null and blank texts and items
    have no leaks.  Nothing is shuffled: benchmark text is held in each task, in portions of
    bounded size, with one pass over the documents for each portion.  A column `leaks` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = -(-chars // BENCHMARK_CHARS) or 1
    keep = [c for c in docs.columns if c != "leaks"]
    out = docs.select(*keep, F.array().cast(LEAKS).alias("leaks"))
    text_at, kind = keep.index(text_col), pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("edits", pa.int32())]))
    for turn in range(turns):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn)
        texts = sorted(map(tuple, mine.collect()))

        def search(batches: Iterator[pa.RecordBatch], texts: list = texts) -> Iterator[pa.RecordBatch]:
            regions = Regions.cut(texts)
            for batch in portions(batches, text_at, SEARCHED):
                new = _leaks(batch.column(text_at).fill_null("").to_pylist(), regions)
                both = [[*(a or []), *b] for a, b in zip(batch.column(len(keep)).to_pylist(), new, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(both, kind)], names=batch.schema.names)

        out = out.mapInArrow(search, out.schema)
    return out


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item quoted in a document: ids, place and number of edits."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    rows, text = numbered(docs, "text")
    return with_leaks(rows, benchmark, text).where(F.size("leaks") == 0).select(*rows.columns).toDF(*docs.columns)
