"""Vectors as whole numbers, and sums of any size over all tasks: the same results however the rows are dealt."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMB = 40  # bits of a total that one row carries, so that a long holds the sum of 8 million of them
TOTALS = "slot long, limb int, value long"


def sound_vectors(vectors: DataFrame, vector_col: str, *others: str) -> DataFrame:
    """`vector` as doubles, and other columns, of the rows whose vector is whole and finite."""
    x = F.col(vector_col)
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return vectors.where(sound).select(x.cast("array<double>").alias("vector"), *others)


def longest(vectors: DataFrame) -> int:
    """The greatest number of components; shorter vectors count as filled up with zeros."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def scaled(column: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """Rows of floor(scale * x); what a long cannot hold becomes the nearest one that it can."""
    sizes = np.diff(column.offsets.to_numpy())
    whole = np.floor(column.flatten().to_numpy() * scale)
    with np.errstate(invalid="ignore"):
        values = np.where(whole >= 2.0**63, 2**63 - 1, np.maximum(whole, -(2.0**63)).astype(np.int64))
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def reach(rows: np.ndarray) -> float:
    """The greatest magnitude in some rows."""
    return float(np.abs(rows.astype(float)).max(initial=0))


def totals_batch(totals: Iterable[int]) -> pa.RecordBatch:
    """A task's totals as rows that Spark can sum: one for each 40 bits of each total."""
    rows = []
    for slot, total in enumerate(totals):
        sign, rest, limb = (-1 if total < 0 else 1), abs(int(total)), 0
        while rest:
            rows.append((slot, limb, sign * (rest & (1 << LIMB) - 1)))
            rest, limb = rest >> LIMB, limb + 1
    slots, limbs, values = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(limbs, pa.int32()), pa.array(values, pa.int64())], names=["slot", "limb", "value"])


def add_up(parts: DataFrame, size: int) -> list[int]:
    """The exact totals over all tasks; their number depends on the vectors' length, not on the rows."""
    totals = [0] * size
    for slot, limb, value in parts.groupBy("slot", "limb").agg(F.sum("value")).collect():
        totals[slot] += value << LIMB * limb
    return totals
