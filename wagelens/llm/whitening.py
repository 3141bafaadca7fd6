"""Whitening: vectors as uncorrelated components of variance 1, from an exact spectrum of their covariance.

The scatter matrix is summed in whole numbers, so its characteristic polynomial is exact: Spark tasks reduce the
matrix to Hessenberg form modulo one prime each, and the Chinese remainder theorem joins their polynomials.  All its
roots are real, so the signs of its coefficients after a shift tell exactly how many roots lie above any number, and
halving encloses each eigenvalue as tightly as wanted.  Inverse iteration then finds the null space of the matrix less
that eigenvalue, in long decimals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import log2, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.integer_vectors import TOTALS, add_up, longest, reach, scaled, sound_vectors, totals_batch
from wagelens.llm.storage import settle

SCALE = 256
TIGHT = 96  # halvings of the interval around an eigenvalue
DIGITS = 120  # of the decimals in which eigenvectors are found
FINE = 120  # bits behind the point of a component in whole numbers
BLOCK = 8192  # rows multiplied at a time


# -- the characteristic polynomial ------------------------------------------------

def _is_prime(n: int) -> bool:
    """Exact for odd numbers of up to 31 bits."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos)):
            return False
    return True


def primes(bits: float) -> list[int]:
    """So many of the greatest primes below 2**31 that their product has more than `bits` bits."""
    found, n = [], (1 << 31) + 1
    while len(found) * 30.99 <= bits:
        n -= 2
        if _is_prime(n):
            found.append(n)
    return found


def polynomial_modulo(matrix: list[list[int]], p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime, the constant one first."""
    size = len(matrix)
    h = np.array([[x % p for x in row] for row in matrix], np.int64).reshape(size, size)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not below.size:
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for m in range(size):
        leading[m + 1, 1:] = leading[m, :-1]
        weights, product = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = h[i, m] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[m + 1] = (leading[m + 1] - (weights[:, None] * leading[: m + 1] % p).sum(axis=0)) % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients for a symmetric matrix without negative eigenvalues; each prime is a row of a Spark job."""
    size = len(matrix)
    most = size * log2(1 + max(1, sum(matrix[i][i] for i in range(size))) / max(1, size)) + 2
    moduli = primes(most)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "rest"])

    table = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(min(len(moduli), spark.sparkContext.defaultParallelism))
    whole, total = prod(moduli), [0] * (size + 1)
    for p, rest in table.mapInArrow(reduce, "p long, rest array<long>").collect():
        others = whole // p
        unit = others * pow(others, -1, p)
        total = [t + unit * r for t, r in zip(total, rest, strict=True)]
    return [t - whole if 2 * t > whole else t for t in (t % whole for t in total)]


# -- its roots and their vectors ----------------------------------------------------

def roots_above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many roots are greater than numerator / 2**bits, if all are real; repeated ones count each time."""
    size = len(polynomial) - 1
    shifted = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    for i in range(size):
        for k in range(size - 1, i - 1, -1):
            shifted[k] += numerator * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def greatest_roots(polynomial: list[int], most: int) -> list[Decimal]:
    """Its greatest positive roots, falling, each to 96 binary digits; repeated ones each time."""
    positive = len(polynomial) - 1 - next(k for k, c in enumerate(polynomial) if c)
    found = []
    for rank in range(1, min(most, positive) + 1):
        power = max(c.bit_length() for c in polynomial) + 1
        low, high = -power, power  # the root lies between two powers of 2
        while high - low > 1:
            middle = (low + high) // 2
            above = roots_above(polynomial, 1 << max(0, middle), max(0, -middle)) >= rank
            low, high = (middle, high) if above else (low, middle)
        bits = TIGHT - low
        below, above = 1 << TIGHT, 2 << TIGHT
        if bits < 0:
            below, above, bits = below << -bits, above << -bits, 0
        for _ in range(TIGHT):
            middle = (below + above) // 2
            below, above = (middle, above) if roots_above(polynomial, middle, bits) >= rank else (below, middle)
        with localcontext(prec=DIGITS):
            found.append(Decimal(below + above) / Decimal(2 << bits))
    return found


def _solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves systems of a matrix of decimals that is almost singular."""
    left, size = matrix.copy(), len(matrix)
    steps, tiny = [], max(map(abs, matrix.flat)) * Decimal(10) ** (10 - DIGITS)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(left[k + i, k]))
        left[[k, pivot]] = left[[pivot, k]]
        if abs(left[k, k]) < tiny:
            left[k, k] = tiny
        factors = left[k + 1 :, k] / left[k, k]
        left[k + 1 :, k:] -= factors[:, None] * left[k, k:]
        steps.append((pivot, factors))

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.copy()
        for k, (pivot, factors) in enumerate(steps):
            x[[k, pivot]] = x[[pivot, k]]
            x[k + 1 :] -= factors * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - (left[k, k + 1 :] * x[k + 1 :]).sum()) / left[k, k]
        return x

    return solve


def unit_vectors(matrix: list[list[int]], roots: list[Decimal]) -> list[np.ndarray]:
    """An eigenvector of length 1 for each root, orthogonal to those before it, in decimals."""
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        whole = np.array([[Decimal(x) for x in row] for row in matrix], object).reshape(len(matrix), len(matrix))
        for root in roots:
            less = whole.copy()
            less[np.diag_indices(len(less))] -= root
            solve = _solver(less)
            vector = np.array([Decimal(1 + 7919 * (i + len(found)) % 1009) for i in range(len(less))], object)
            for _ in range(4):
                vector = solve(vector)
                for other in found:
                    vector = vector - other * (vector * other).sum()
                vector = vector / (vector * vector).sum().sqrt()
            found.append(vector)
    return found


# -- the operator -------------------------------------------------------------------

def _pack(rows: np.ndarray) -> list[bytes]:
    """Equal rows as equal bytes, in the narrowest of three widths that holds the row."""
    most = np.maximum(rows.max(axis=1, initial=0), ~rows.min(axis=1, initial=0))
    return [row.astype("<i2" if m < 1 << 15 else "<i4" if m < 1 << 31 else "<i8").tobytes() for row, m in zip(rows, most, strict=True)]


def _unpack(column: pa.BinaryArray, width: int) -> np.ndarray:
    kinds = {2 * width: "<i2", 4 * width: "<i4", 8 * width: "<i8"}
    return np.array([np.frombuffer(row, kinds[len(row)]) for row in column.to_pylist()], np.int64).reshape(len(column), width)


def _scatter(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A task's number of rows, sums and sums of products."""
    total = np.zeros((width + 1, width + 1), object)
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            rows = _unpack(batch.column(0).slice(begin, BLOCK), width)
            rows = np.c_[np.ones(len(rows), np.int64), rows]
            large = np.abs(rows.astype(float)).max(axis=1) >= 1 << 20  # others have exact products in floating point, which is faster
            some, rest = rows[~large].astype(float), rows[large].astype(object)
            total += (some.T @ some).astype(np.int64)
            if len(rest):
                total += rest.T @ rest
    yield totals_batch(total[np.triu_indices(width + 1)])


@dataclass(frozen=True)
class Whitening:
    """Fitted on n distinct vectors with these sums: unit vectors in units of 2**-120, eigenvalues of n * n * covariance."""

    n: int
    sums: list[int]
    vectors: list[list[int]]
    roots: list[float]
    explained: list[float]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Exactly n * x - sums."""
        small = self.n * reach(rows) + max(map(abs, self.sums), default=0) < 2**62
        kind = np.int64 if small else object
        return rows.astype(kind) * self.n - np.array(self.sums, kind)

    def deviations(self, centred: np.ndarray) -> list[int]:
        exact = centred if reach(centred) ** 2 * max(1, centred.shape[1]) < 2**62 else centred.astype(object)
        return (exact * exact).sum(axis=1).tolist()

    def project(self, centred: np.ndarray) -> np.ndarray:
        """The whitened components; in whole numbers where floating point would lose more than 1e-10."""
        out = np.zeros((len(centred), len(self.roots)))
        for k, (vector, root) in enumerate(zip(self.vectors, self.roots, strict=True)):
            if reach(centred) * max(1, centred.shape[1]) * 2.0**-52 < 1e-10 * root**0.5:
                out[:, k] = centred.astype(float) @ (np.array(vector, float) / 2.0**FINE) / root**0.5
            else:
                out[:, k] = [x / 2**FINE / root**0.5 for x in (centred.astype(object) @ np.array(vector, object)).tolist()]
        return out


def fit_whitening(distinct: DataFrame, width: int, components: int) -> Whitening | None:
    """Fit on a table of distinct packed vectors; None if there are none."""
    size = width + 1
    totals = add_up(distinct.mapInArrow(lambda batches: _scatter(batches, width), TOTALS), size * (size + 1) // 2)
    sums = np.zeros((size, size), object)
    sums[np.triu_indices(size)] = totals
    n, sums = int(sums[0, 0]), np.where(np.tri(size, k=-1, dtype=bool), sums.T, sums)
    if not n:
        return None
    scatter = (n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])).tolist()
    trace = sum(scatter[i][i] for i in range(width))
    roots = greatest_roots(characteristic_polynomial(distinct.sparkSession, scatter), components) if trace else []
    vectors = [[int((x * 2**FINE).to_integral_value()) for x in v] for v in unit_vectors(scatter, roots)]
    return Whitening(n, [int(x) for x in sums[0, 1:]], vectors, [float(r) for r in roots], [float(r / trace) for r in roots])


def identity_error(distinct: DataFrame, model: Whitening, width: int) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity at most, measured on all of them."""
    size = len(model.roots) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = model.project(model.centred(_unpack(batch.column(0), width)))
            white = np.c_[np.ones(len(white)), white]
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["slot", "value"])

    found = distinct.mapInArrow(multiply, "slot long, value double").groupBy("slot").agg(F.sum("value")).collect()
    mean = np.zeros(size * size)
    for slot, value in found:
        mean[slot] = value / model.n
    mean = mean.reshape(size, size)  # the components' own means are 0 but for rounding
    return float(np.abs(mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:]) - np.eye(size - 1)).max(initial=0))


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened components, from the direction of greatest variance down.

    Components c become floor(256 c).  Mean and covariance are those of the distinct vectors.  Returns for each row and
    component: the id, `component` from 1, `n` distinct vectors, `deviation` (squared distance from the mean, times
    n * n; null from 39 digits), `whitened`, `explained` (share of the variance) and `identity_error`, measured over all distinct vectors.

    Rows whose vector is null or has null or non-finite parts are left out, shorter vectors count as filled up with
    zeros, and rows with null or repeated ids each count.  Directions without variance are no components, so that equal
    vectors and empty tables give no rows.  Components of equal variance are any orthogonal ones.
    """
    sound = sound_vectors(vectors, vector_col, F.col(id_col).alias("id"))
    width = longest(sound)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_pack(scaled(batch.column(0), SCALE, width)), pa.binary())], names=["packed"])

    distinct = settle(sound.select("vector").mapInArrow(pack, "packed binary").distinct())
    model = fit_whitening(distinct, width, components)
    error = identity_error(distinct, model, width) if model else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.roots) if model else 0
        for batch in batches if count else ():
            centred = model.centred(scaled(batch.column(0), SCALE, width))
            deviations = pa.array([Decimal(d) if d < 10**38 else None for d in model.deviations(centred)], pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(centred)), count))
            whole = [batch.column(1).take(row), pa.array(np.tile(np.arange(count, dtype=np.int32) + 1, len(centred))), deviations.take(row)]
            doubles = [pa.array(x) for x in (model.project(centred).ravel(), np.tile(model.explained, len(centred)))]
            yield pa.RecordBatch.from_arrays([*whole, *doubles], names=["id", "component", "deviation", "whitened", "explained"])

    kind = sound.schema["id"].dataType.simpleString()
    found = sound.mapInArrow(apply, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    count = F.lit(model.n if model else 0).cast("long").alias("n")
    return found.select(F.col("id").alias(id_col), "component", count, "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
