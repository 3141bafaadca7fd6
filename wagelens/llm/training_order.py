"""Token shards in training order.

Documents become one stream of token ids, cut into sequences of equal length.  A keyed permutation gives every
sequence its place in the training order: a Feistel network shuffles the numbers below the next power of four,
and a result beyond the number of sequences is sent through again until it falls below (cycle-walking).  So the
order is fixed by the key alone, needs no sorting by random numbers and can be computed from any place on.

Sequences are partitioned by their place and written as shards of fixed-size records: the record of place `p` is
in folder `shard=p // shard_size` at byte `(p % shard_size) * stride`, and a reader can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.byte_bpe import encoder, read_spec, vocabulary
from wagelens.llm.storage import scratch_folder

LENGTH = 1024  # tokens in a sequence
SHARD_SIZE = 8192  # sequences in a shard
ROUNDS = 6


def places(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0..total-1, evaluated at some numbers."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while todo.size:
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """(task, number in it, first and last document, ids): each task's documents as one stream, cut into sequences.

    Every document ends with the vocabulary's end-of-text id, which also fills a task's last sequence.  Null and
    empty texts are that id alone.  Ids are little-endian, of two bytes where the vocabulary allows it.
    """
    spec = read_spec(tokenizer)
    special = vocabulary(spec).special
    end = max(special.values())
    size = "<u2" if end < 1 << 16 else "<u4"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(spec).encode, TaskContext.get().partitionId()
        number, open_ids, open_docs = 0, np.zeros(0, size), []

        def rows(stream: np.ndarray, owners: list) -> pa.RecordBatch:
            count = len(stream) // length
            firsts = np.searchsorted([at for at, _ in owners], np.arange(count + 1) * length, side="right") - 1
            docs_in = [[d for _, d in owners[a : max(a, b - (owners[b][0] == (k + 1) * length)) + 1]] for k, (a, b) in enumerate(zip(firsts, firsts[1:], strict=False))]
            ids = [stream[k * length : (k + 1) * length].tobytes() for k in range(count)]
            return pa.RecordBatch.from_arrays([pa.array([task] * count, pa.int32()), pa.array(range(number, number + count), pa.int64()), pa.array(docs_in, pa.list_(pa.int64())), pa.array(ids, pa.binary())], names=["task", "number", "doc_ids", "ids"])

        for batch in batches:
            parts, owners, at = [open_ids], list(open_docs), len(open_ids)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text, allowed_special="all", disallowed_special=()) if text else []
                owners.append((at, doc))
                parts.append(np.array([*ids, end], size))
                at += len(ids) + 1
            stream = np.concatenate(parts)
            done = len(stream) // length * length
            if done:
                yield rows(stream, owners)
            number += done // length
            open_ids = stream[done:]
            last = max((k for k, (start, _) in enumerate(owners) if start <= done), default=0)
            open_docs = [(max(0, start - done), doc) for start, doc in owners[last:]] if len(open_ids) else []
        if len(open_ids):
            yield rows(np.r_[open_ids, np.full(length - len(open_ids), end, size)], open_docs)

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(cut, "task int, number long, doc_ids array<long>, ids binary")


def write_training_order(docs: DataFrame, folder: str, key: int = 0, tokenizer: str | None = None, length: int = LENGTH, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Write the shards to `folder`/shards and return where each sequence went.

    Columns: `place` in the training order, `shard`, `offset` in bytes, `doc_ids` and `crc` (CRC-32 of the record's
    ids).  A record is the sequence's ids and a closing newline byte.  The key alone decides
    where the n-th sequence goes; sequences are cut within scan tasks, so the same files, read in the same splits, give
    the same shards.
    """
    spark = docs.sparkSession
    sequences(docs, tokenizer, length).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    stored = spark.read.parquet(f"{folder}/sequences")
    starts, total = [], 0
    for row in stored.groupBy("task").count().orderBy("task").collect():
        starts.append((row.task, total))
        total += row["count"]
    offsets = spark.createDataFrame(starts, "task int, start long")

    @F.pandas_udf("long")
    def place(number):
        import pandas as pd

        return pd.Series(places(number.to_numpy(), total, key))

    numbered = stored.join(F.broadcast(offsets), "task").withColumn("place", place(F.col("start") + F.col("number")))
    placed = numbered.withColumn("shard", F.floor(F.col("place") / shard_size))
    records = placed.select("shard", "place", F.col("ids").cast("string").alias("record"))
    parts = max(1, -(-total // shard_size))
    records = records.repartitionByRange(parts, "shard").sortWithinPartitions("shard", "place")
    records.select("shard", "record").write.partitionBy("shard").text(f"{folder}/shards")
    stride = F.octet_length("ids") + 1
    return placed.select("place", "shard", ((F.col("place") % shard_size) * stride).alias("offset"), "doc_ids", F.crc32("ids").alias("crc"))


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of all documents, written to a new folder on shared storage."""
    return write_training_order(spark.read.parquet(f"{folder}/documents.parquet"), scratch_folder(spark, "training-order"))
