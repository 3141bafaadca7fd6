"""Near-duplicate texts by MinHash with tensored banding.

A text's signature is two small collections of bands, each band the hash of a few minhashes.  Every pair of a band from
one collection and a band from the other is the key of one table: 20 bands, made of 40 minhashes, give the keys of 100
tables, which would otherwise need 400.  Texts that share a key are candidates, and only the comparison of their whole
shingle sets links them.  Two texts of similarity 0.85 share no key with a probability of 1 in 180,000, those of 0.9 with
1 in 8 million.

Exact copies are one node.  In each table entry, all nodes are compared with a central one; what is left to compare are
nodes of an entry that these links have not joined.  Before whole sets travel, their parities must agree: 1024 bits, each
telling whether an odd number of a set's shingles fall on it.  Every bit that differs is a shingle that only one of two
sets has, so that this check never loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.batches import portions
from wagelens.llm.components import components
from wagelens.llm.jaccard_join import shingle_sets
from wagelens.llm.parities import alike, parities
from wagelens.llm.storage import settle

PERCENT = 85  # similarity from which texts are linked
BANDS = 10  # in each of the two collections
MINHASHES = 2  # in a band
FILTER_BITS = 24
COMPARED = 4_000_000  # bytes of sets unpacked at a time
FACTORS = np.random.default_rng(13).integers(1 << 62, 1 << 63, size=2 * BANDS * MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def identity(shingles: np.ndarray) -> int:
    """A 63-bit identity of a set."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(shingles.tobytes()) >> 1


def bands(sets: list[np.ndarray]) -> np.ndarray:
    """The bands of some sets, none of them empty: those of the first collection, then those of the second."""
    if not sets:
        return np.zeros((0, 2 * BANDS), np.int64)
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    least = np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in FACTORS], axis=1).reshape(len(sets), 2 * BANDS, MINHASHES)
    joined = least[:, :, 0]
    for k in range(1, MINHASHES):
        joined = (joined ^ joined >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + least[:, :, k]
    return joined.view(np.int64)


def _described(texts: DataFrame) -> DataFrame:
    """(id, node, n, bands, odd) of every text; without words, all but id and n are null."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            sets = shingle_sets(batch.column(1).to_pylist())
            filled = [s for s in sets if len(s)]
            columns = [map(identity, filled), bands(filled).tolist(), parities(filled)]
            at = pa.array(np.cumsum([len(s) > 0 for s in sets]) - 1, mask=np.array([not len(s) for s in sets], bool))
            node, found, odd = (pa.array(c, kind).take(at) for c, kind in zip(columns, (pa.int64(), *[pa.list_(pa.int64())] * 2), strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), node, pa.array(map(len, sets), pa.int64()), found, odd], names=["id", "node", "n", "bands", "odd"])

    return settle(texts.mapInArrow(describe, "id long, node long, n long, bands array<long>, odd array<long>"))


def _entries(nodes: DataFrame) -> DataFrame:
    """(key, node, copies) for every table entry that several nodes may share.

    A node's band that no other node has can be in no shared key, so most nodes get no keys at all.
    """
    placed = nodes.select("node", "copies", F.posexplode("bands").alias("slot", "band"))
    shared = placed.groupBy("slot", "band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    kept = placed.join(shared, ["slot", "band"], "left_semi").groupBy("node", "copies").agg(F.collect_list(F.struct("slot", "band")).alias("bands"))
    first, second = (F.filter("bands", lambda b, low=low: (b["slot"] >= low) & (b["slot"] < low + BANDS)) for low in (0, BANDS))
    keys = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))
    return settle(kept.select(F.explode(keys).alias("key"), "node", "copies"))


def _ordered(pairs: DataFrame, one: str, two: str) -> DataFrame:
    """Distinct pairs with the smaller node as `a`."""
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def _central_pairs(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of a node and the central one of a shared entry that can be linked.

    The text that others were made from tends to have most exact copies.
    """
    central = entries.groupBy("key").agg(F.max(F.struct("copies", "node")).alias("hub"))
    met = _ordered(entries.join(central, "key").where("node <> hub.node"), "node", "hub.node")
    one, two = (nodes.select(F.col("node").alias(c), F.struct("n", "odd").alias(f"of_{c}")) for c in "ab")
    return met.join(one, "a").join(two, "b").where(alike("of_a", "of_b", PERCENT)).select("a", "b")


def _other_pairs(entries: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of nodes that share an entry, are in different groups and can be linked.

    Nodes that share an entry share its first band, too, and have far fewer bands than entries.
    """
    entries = entries.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("part", F.coalesce("component", "node"))
    open_keys = entries.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = entries.join(open_keys, "key", "left_semi").select("node", "part").distinct()
    mixed = settle(nodes.join(apart, "node").select("node", "part", "n", "odd", F.posexplode(F.slice("bands", 1, BANDS)).alias("slot", "band")))
    one, two = mixed.alias("l"), mixed.alias("r")
    return one.join(two, F.expr(f"l.slot = r.slot and l.band = r.band and l.part < r.part and {alike('l', 'r', PERCENT)}")).transform(_ordered, "l.node", "r.node")


def _sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of some nodes (node, id of one text that has it).

    A bitmap of fixed size over the ids spares most other texts; the join removes the rest.
    """
    slot = f"pmod(id, {1 << FILTER_BITS})"
    bits = nodes.selectExpr(f"shiftright({slot}, 6) word", f"shiftleft(1L, cast({slot} & 63 as int)) bit")
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[words.column(0).to_numpy()] = words.column(1).to_numpy()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy() & ((1 << FILTER_BITS) - 1)
            for wanted in portions([batch.filter(pa.array(bitmap[at >> 6] >> (at & 63) & 1 == 1))], 1):
                found = {identity(s): s.tobytes() for s in shingle_sets(wanted.column(1).to_pylist()) if len(s)}
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], names=["node", "shingles"])

    held = texts.select("id", "text").mapInArrow(collect, "node long, shingles binary")
    return held.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _linked(pairs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    sets = settle(_sets(texts, nodes.select("node", "id").join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, COMPARED):
            one, two = ([np.frombuffer(s, np.uint64) for s in batch.column(k).to_pylist()] for k in (2, 3))
            either = [len(np.union1d(x, y)) for x, y in zip(one, two, strict=True)]
            linked = [100 * (len(x) + len(y) - u) >= PERCENT * u for x, y, u in zip(one, two, either, strict=True)]
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    both = pairs.select("a", "b").join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
    return settle(both.select("a", "b", "one", "two").mapInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of 5-word shingles have a Jaccard similarity of at least 0.85, directly or in chains.

    Returns the id, `n_shingles`, `component_id`, the smallest id of the group, and `kept`, which is true for the text
    with that id; one row per input row.  A text with fewer words is one shingle; null texts and texts without words
    have none and are alone.  Rows with a null id are alone and kept, too.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = _described(texts)
    texts = texts.where("id is not null")
    named = described.where("node is not null and id is not null")
    nodes = settle(named.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n", "bands", "odd"))))
    entries = _entries(nodes)

    compared = settle(_central_pairs(entries, nodes))
    links = _linked(compared, texts, nodes)
    groups = settle(components(links))
    others = settle(_other_pairs(entries, nodes, groups).join(compared, ["a", "b"], "left_anti"))
    if not others.isEmpty():
        groups = settle(components(links.union(_linked(others, texts, nodes))))

    located = described.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("part", F.coalesce("component", "node"))
    smallest = located.where("part is not null and id is not null").groupBy("part").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    found = located.join(smallest, "part", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
