"""BPE encoding that encodes passages shared by many documents once, and decoding.

A rolling hash over the last few characters cuts every text at places that its content alone decides, so a
passage repeated elsewhere falls into the same chunks.  Documents with common lines are brought together
by a range partitioning on their smallest line hash (which also splits a hot group over many tasks); each
task keeps a bounded table of the chunks it has encoded and encodes only new ones.

A chunk's own tokens are wrong near its ends, where words and merges cross the cut.  Each join is therefore
encoded again, from the last place before the cut to the first place behind it where every encoding of the
text must have a token border (a space or newline after a visible character).  From such a place on, the
chunk's tokens and the whole text's agree exactly; a chunk without one is joined to its successor whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.batches import portions
from wagelens.llm.byte_bpe import encoder, read_spec, vocabulary

WINDOW = 16  # characters the rolling hash looks back
CHUNK_MASK = 511  # a cut every 512 characters on average
SHORTEST = 64  # cuts closer to the last one are skipped
TABLE_CHARS = 8_000_000  # chunk text a task keeps before it starts its table anew

FIRST_BORDER = re.compile(r"\S(?=[ \n])")
LAST_BORDER = re.compile(r"[\s\S]*\S(?=[ \n])")


def chunk_cuts(texts: list[str]) -> list[list[int]]:
    """For each text, its inner cut positions by the rolling hash."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    rolling = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") * np.uint32(2654435761)
    for shift, factor in ((1, 31), (2, 961), (4, 923521), (8, 1353309697)):  # each doubles the window
        rolling[shift:] = rolling[shift:] + rolling[:-shift] * np.uint32(factor)
    found = np.flatnonzero(((rolling ^ (rolling >> 15)) & CHUNK_MASK) == 0) + 1
    owner = np.searchsorted(starts, found, side="right") - 1
    cuts: list[list[int]] = [[] for _ in texts]
    for k, at in zip(owner.tolist(), (found - starts[owner]).tolist(), strict=True):
        if at >= WINDOW and at - (cuts[k][-1] if cuts[k] else 0) >= SHORTEST and at < sizes[k]:
            cuts[k].append(at)
    return cuts


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the tokens of the chunks seen so far."""

    def __init__(self, spec: str) -> None:
        self.encoding, self.special = encoder(spec), list(vocabulary(spec).special)
        self.table: dict[str, tuple[str, bytes, str] | None] = {}
        self.kept = self.encoded = 0

    def plain(self, text: str) -> bytes:
        self.encoded += len(text)
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def chunk(self, text: str) -> tuple[str, bytes, str] | None:
        """Text up to the first sure token border, the tokens up to the last, the text behind; None without borders."""
        if text not in self.table:
            if self.kept > TABLE_CHARS:
                self.table, self.kept = {}, 0
            first = FIRST_BORDER.search(text)
            if first:
                last = LAST_BORDER.match(text).end()
                self.table[text] = (text[: first.end()], self.plain(text[first.end() : last]), text[last:])
            else:
                self.table[text] = None
            self.kept += len(text)
        return self.table[text]

    def encode(self, text: str, cuts: list[int]) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all", disallowed_special=())).tobytes()
        out, open_text = [], ""
        for begin, end in zip([0, *cuts], [*cuts, len(text)], strict=True):
            known = self.chunk(text[begin:end])
            if known is None:
                open_text += text[begin:end]
            else:
                out += [self.plain(open_text + known[0]), known[1]]
                open_text = known[2]
        return b"".join([*out, self.plain(open_text)])


def _smallest_line(text: Column) -> Column:
    return F.array_min(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line)))


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, exactly as the tokenizer's library gives them for the whole text.

    Returns the id, `ids` (binary: little-endian unsigned 32-bit integers) and `n_tokens`, one row per input
    row.  Null and empty texts give no ids; null and repeated ids stay as they are; other columns are not
    read.  Strings that the vocabulary lists as special become their one id.
    """
    spec = read_spec(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ChunkEncoder(spec)
        for batch in portions(batches, 1):
            texts = batch.column(1).to_pylist()
            ids = [chunks.encode(text, cuts) for text, cuts in zip(texts, chunk_cuts(texts), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    near = source.repartitionByRange(_smallest_line(F.col("text")), F.xxhash64(F.col(id_col)))
    kind = source.schema[0].dataType.simpleString()
    encoded = near.mapInArrow(encode_batches, f"`{id_col}` {kind}, ids binary")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add `text`, decoded from the column `ids`; special tokens are written out, broken UTF-8 becomes U+FFFD."""
    spec, ids_at = read_spec(tokenizer), encoded.columns.index("ids")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_bytes = encoder(spec).decode_bytes
        for batch in portions(batches, ids_at):
            texts = [to_bytes(array("I", ids)).decode("utf-8", "replace") for ids in batch.column(ids_at).fill_null(b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode_batches, encoded.select("*", F.lit("").alias("text")).schema)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet")))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
