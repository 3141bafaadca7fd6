"""Bounding the text that a task holds at a time, and keeping added columns apart from those of the input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def portions(batches: Iterable[pa.RecordBatch], column: int, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `most` bytes of text in a column; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False) + 1)
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def numbered(rows: DataFrame, column: str) -> tuple[DataFrame, str]:
    """The rows with numbers for column names, which no added column can clash with, and the new name of one column."""
    names = [f"column {k}" for k in range(len(rows.columns))]
    return rows.toDF(*names), names[rows.columns.index(column)]
