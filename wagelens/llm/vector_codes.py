"""Vector compression: each of eight parts of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by repeated averaging over all vectors, in whole numbers, so that the same vectors always give the
same codes.  The nearest entry is found by walking lists of neighbours: every entry lists the others by their distance
from it.  A search takes the current entry's neighbours in turn; a closer one becomes the current entry, and the search
goes on in that one's list, without the entries it has met.  Once the next neighbour is more than twice as far from the
current entry as the part is, no other entry can be as close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.integer_vectors import TOTALS, add_up, longest, reach, scaled, sound_vectors, totals_batch
from wagelens.llm.storage import settle

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
FEW = 100_000  # labels whose totals are sent to all tasks


class Codebooks:
    """One codebook for each part, with every entry's list of neighbours, nearest first."""

    def __init__(self, entries: list[list[list[int]]]):
        self.entries = entries
        self.values = np.array(entries, object)
        gaps = ((self.values[:, :, None] - self.values[:, None]) ** 2).sum(axis=3)
        self.neighbours = np.array([[sorted(range(len(row)), key=row.__getitem__) for row in part] for part in gaps.tolist()])
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=2)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of (part, place): the number of each part's nearest entry, the lower of equals, and its squared distance."""
        count, parts, width = rows.shape
        exact = 16 * width * max(reach(rows), reach(self.values)) ** 2 < 2**62  # else numbers of any size
        values, gaps = (x.astype(np.int64 if exact else object) for x in (self.values, self.gaps))
        asked = rows.reshape(-1, width).astype(values.dtype)
        part = np.tile(np.arange(parts), count)
        current, place = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
        met = np.zeros((len(asked), values.shape[1]), bool)
        met[:, 0] = True
        best = ((asked - values[part, 0]) ** 2).sum(axis=1)
        active = np.arange(len(asked))
        while active.size:
            at = part[active], current[active], place[active]
            active, entry = active[gaps[at] <= 4 * best[active]], self.neighbours[at][gaps[at] <= 4 * best[active]]
            place[active] += 1
            fresh = ~met[active, entry]
            some, entry = active[fresh], entry[fresh]
            met[some, entry] = True
            far = ((asked[some] - values[part[some], entry]) ** 2).sum(axis=1)
            closer = (far < best[some]) | (far == best[some]) & (entry < current[some])
            moved = some[closer]
            current[moved], best[moved], place[moved] = entry[closer], far[closer], 0
            active = active[place[active] < values.shape[1]]
        return current.reshape(count, parts), best.reshape(count, parts)

    def digest(self) -> str:
        return hashlib.sha256(",".join(str(x) for part in self.entries for entry in part for x in entry).encode()).hexdigest()


def _parted(column: pa.ListArray, width: int) -> np.ndarray:
    return scaled(column, SCALE, PARTS * width).reshape(len(column), PARTS, width)


def first_codebooks(sound: DataFrame, width: int) -> Codebooks | None:
    """The parts of the 16 vectors with the smallest ids; None if no vector has an id."""
    first = sound.where("id is not null").orderBy("id", "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    return Codebooks(_parted(first, width).transpose(1, 0, 2).tolist()) if len(first) else None


def averaged(sound: DataFrame, codebooks: Codebooks, width: int) -> Codebooks:
    """Every entry replaced by the average, rounded down, of the parts nearest to it; entries without any stay."""
    shape = (PARTS, len(codebooks.entries[0]), width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, object)
        for batch in batches:
            rows = _parted(batch.column(0), width)
            codes, _ = codebooks.nearest(rows)
            small = reach(rows) * max(1, len(rows)) < 2**62
            found = np.zeros(shape, np.int64 if small else object)
            np.add.at(found, (np.arange(PARTS), codes), np.concatenate([rows, np.ones((*rows.shape[:2], 1), np.int64)], axis=2).astype(found.dtype))
            total += found
        yield totals_batch(total.ravel())

    totals = np.array(add_up(sound.select("vector").mapInArrow(add, TOTALS), int(np.prod(shape))), object).reshape(shape).tolist()
    return Codebooks([
        [[x // new[-1] for x in new[:-1]] if new[-1] else old for new, old in zip(*part, strict=True)]
        for part in zip(totals, codebooks.entries, strict=True)
    ])


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Each vector as a `code` of 16 hex digits, two for each part, with its `error`, the squared distance lost.

    Components x become floor(4096 x).  `label_error` is the error of all vectors with the same label, nulls together;
    `codebooks_sha256` identifies the fitted codebooks.  Errors are null where a long cannot hold them.

    Rows whose vector is null or has null or non-finite parts are left out; vectors are filled up with zeros to the length
    of the longest, and to a multiple of eight.  Rows with repeated ids each count; those with a null id are coded, but
    only vectors with an id start the codebooks: without any, there are no rows.
    """
    sound = sound_vectors(vectors, vector_col, F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    width = -(-longest(sound) // PARTS)
    codebooks = first_codebooks(sound, width)
    for _ in range(ROUNDS if codebooks else 0):
        codebooks = averaged(sound, codebooks, width)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if codebooks else ():
            codes, far = codebooks.nearest(_parted(batch.column(0), width))
            errors = [e if e < 2**63 else None for e in far.astype(object).sum(axis=1).tolist()]
            texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string()), pa.array(errors, pa.int64())], names=["id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {sound.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    coded = settle(sound.mapInArrow(code, f"{kinds}, code string, error long"))
    total = F.sum(F.col("error").cast("decimal(38,0)"))
    lost = coded.groupBy(F.col("label").alias("of")).agg(F.when(F.count_if(F.col("error").isNull()) == 0, total).alias("lost"))
    lost = lost.select("of", F.expr("try_cast(lost as long)").alias("label_error"))
    few = lost.limit(FEW + 1).count() <= FEW
    joined = coded.join(F.broadcast(lost) if few else lost, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks.digest() if codebooks else None).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all embeddings."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
