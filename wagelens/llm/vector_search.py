"""Exact top-k search by inner product, with an index of pivot distances.

One more dimension gives all vectors the same length, so that the greatest inner product is the nearest
neighbour.  Every vector is filed under its nearest pivot and its distance from it, in rings.  A query first
searches the rings closest to it until it has k results; by the triangle inequality, only rings that reach
into the sphere up to its k-th result can hold better ones, and only those are searched after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.llm.storage import settle

PIVOTS = 32  # drawn from all vectors by a hash of their id
RINGS = 8  # between distance 0 and the greatest possible one
BLOCK = 4096  # vectors or queries compared at a time


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct (id, vector of floor(256 x), squared length), without vectors that have missing or non-finite parts."""
    x = F.col(vector_col)
    sound = F.col(id_col).isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    once = vectors.where(sound).select(id_col, vector_col).distinct()
    whole = once.select(F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    return whole.withColumn("length2", F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of numbers, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where that is exact."""
    most = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    return (one.astype(float) @ two.T.astype(float)).astype(np.int64) if most < 2**53 else one @ two.T


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k rows of the greatest integer inner product, other than itself; ties go to the smaller id.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`; all rows where there are fewer than k.  Components
    become floor(256 x).  Unsound vectors take no part, and shorter ones count as filled up with zeros.
    Repeated rows count once.  An id with several vectors is still one query and one match: the score of two ids is
    the greatest product of any of their vectors.
    """
    rows, asked = (settle(integer_vectors(t, id_col, vector_col)) for t in (vectors, queries))
    width, longest, n_queries = (x or 0 for x in rows.agg(F.max(F.size("vector")), F.max("length2"), F.lit(asked.count())).first())
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = _matrix(drawn.column(0).combine_chunks(), width) if drawn.num_rows else np.zeros((0, width), np.int64)
    pivot_up = np.sqrt(np.maximum(0.0, longest - (pivots.astype(float) ** 2).sum(axis=1)))
    step = 2 * max(longest, 1) ** 0.5 / RINGS

    def distances(found: np.ndarray, up: np.ndarray) -> np.ndarray:
        """To every pivot, with the added dimension `up`."""
        square = (found.astype(float) ** 2).sum(axis=1) + up**2
        return np.sqrt(np.maximum(0.0, square[:, None] + longest - 2 * (_products(found, pivots) + np.outer(up, pivot_up))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column(1), width)
            far = distances(found, np.sqrt(np.maximum(0.0, longest - batch.column(2).to_numpy().astype(float))))
            pivot = far.argmin(axis=1)
            near = far[np.arange(len(far)), pivot]
            cell = pivot * (RINGS + 1) + (near / step).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell), pa.array(near)], names=["id", "vector", "cell", "near"])

    filed = settle(rows.mapInArrow(file, "id long, vector array<long>, cell long, near double"))
    cells = filed.groupBy("cell").agg(F.count("*").alias("n"), F.min("near").alias("low"), F.max("near").alias("high")).orderBy("cell").toPandas()
    numbers, counts, low, high = (cells[c].to_numpy() for c in ("cell", "n", "low", "high"))
    parts, query_parts = -(-counts // BLOCK), -(-n_queries // BLOCK)
    part_of = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(numbers, parts, strict=True) for x in pair]), F.col("cell")) if len(cells) else F.lit(1)
    spread = filed.withColumn("part", F.pmod(F.xxhash64("id"), part_of)).withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(max(0, query_parts - 1)))))

    def reach(found: np.ndarray) -> np.ndarray:
        """The least distance that any vector of each cell can have from each query."""
        far = distances(found, np.zeros(len(found)))[:, numbers // (RINGS + 1)]
        return np.maximum(0.0, np.maximum(low - far, far - high)) * (1 - 1e-9) - 1e-6

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Which parts of which cells a query visits: the nearest until k results are sure, or all others that can matter."""
        for batch in batches:
            found = _matrix(batch.column(1), width)
            least, at = reach(found), []
            order = np.argsort(least, axis=1, kind="stable")
            known = np.take_along_axis(np.cumsum(counts[order], axis=1) - counts[order], np.argsort(order, axis=1), axis=1)
            first = known <= k
            if batch.num_columns > 2:
                kth = batch.column(2).fill_null(-(1 << 62)).to_numpy().astype(float)
                radius = np.sqrt(np.maximum(0.0, (found.astype(float) ** 2).sum(axis=1) + longest - 2 * kth))
                first = ~first & (least <= radius[:, None] * (1 + 1e-9))
            query, cell = np.nonzero(first)
            at = np.repeat(np.arange(len(query)), parts[cell])
            part = np.arange(len(at)) - np.repeat(np.cumsum(parts[cell]) - parts[cell], parts[cell])
            for some in np.array_split(np.arange(len(at)), len(at) // 20_000 + 1):
                taken = batch.select([0, 1]).take(pa.array(query[at[some]]))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(numbers[cell[at[some]]]), pa.array(part[some])], names=["query", "asked", "cell", "part"])

    def compare(key: tuple, data: pa.Table, wanted: pa.Table) -> pa.Table:
        if not data.num_rows or not wanted.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        ids, own = data.column("id").to_numpy(), wanted.column("query").to_numpy()
        scores = _products(_matrix(wanted.column("asked").combine_chunks(), width), _matrix(data.column("vector").combine_chunks(), width))
        best, more = [], k + len(ids) - len(np.unique(ids))  # so many of the greatest products hold k different ids
        for query, row in zip(own, scores, strict=True):
            edge = np.partition(row, -more - 1)[-more - 1] if len(row) > more + 1 else row.min()
            some = np.flatnonzero((row >= edge) & (ids != query))
            some = some[np.lexsort((ids[some], -row[some]))]
            some = some[np.sort(np.unique(ids[some], return_index=True)[1])[:k]] if more > k else some[:k]
            best.append((np.full(len(some), query), ids[some], row[some]))
        return pa.table(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*best, strict=True)), strict=True)))

    keys = ("cell", "part", "query_part")

    def search(wanted: DataFrame) -> DataFrame:
        visits = wanted.mapInArrow(plan, "query long, asked array<long>, cell long, part long")
        visits = visits.withColumn("query_part", F.pmod(F.xxhash64("query"), F.lit(max(1, query_parts))).cast("int"))
        return settle(spread.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(compare, "query long, id long, score long"))

    def ranked(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        return found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("rank", place)

    asked = asked.select(F.col("id").alias("query"), "vector")
    near = search(asked)
    kth = ranked(near).where(F.col("rank") == k).select("query", F.col("score").alias("kth"))
    others = search(asked.join(kth, "query", "left"))
    best = ranked(near.union(others)).where(F.col("rank") <= k)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
