"""Near-duplicate texts: exact Jaccard join on word shingles, and the groups its links make.

If two sets are similar enough, then under *any* order of all shingles their prefixes (the first quarter of
each set) share a shingle.  Prefixes under a first order find candidates; a candidate pair must then also
share prefix shingles under other orders before the sets themselves are compared.  All orders put shingles
that many documents share last, so that popular passages rarely meet in a prefix.  How many share each is estimated
from a table of fixed size, in which all shingles of all documents are counted by some bits of their hash.

Groups of copies are never expanded into all their pairs.  Equal sets are one node.  Nodes that share a prefix
shingle are first compared with a few of them only; almost all near copies are connected after that.  What is left
to compare are pairs with a common prefix shingle whose nodes are still in different groups, and whose parities (see
`parities`) do not rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.llm.batches import portions
from wagelens.llm.components import components
from wagelens.llm.parities import alike, parities
from wagelens.llm.storage import settle

WORDS = 5  # in a shingle
PERCENT = 75  # similarity from which texts are linked
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
CELL_BITS, RANGES = 22, 256  # size of the table of frequencies, and the parts it is summed in; any gives the same links
FILTER_BITS = 24
COMPARED = 4_000_000  # bytes of sets unpacked at a time
COUNTED = 8_000_000  # bytes of text among which a task looks for shared shingles
HUBS = 4  # nodes that all others with a common prefix shingle are compared with first


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, 0x5851F42D4C957F2D, np.uint64))


#: A number for each byte, the same for A-Z and a-z.
LETTERS = _mix(np.frombuffer(bytes(range(256)).lower(), np.uint8) + np.uint64(0x632BE59BD9B4E019))
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word in some UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(np.r_[True, BLANK[data], True]))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not starts.size:
        return starts, np.zeros(0, np.uint64)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
    values = LETTERS[data[~BLANK[data]]] * _powers(int(sizes.max()))[place]
    return starts, _mix(np.add.reduceat(values, firsts) + sizes.astype(np.uint64))


def _roll(words: np.ndarray, size: int) -> np.ndarray:
    rolled = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        rolled = _mix(rolled * np.uint64(0x9FB21C651E98DF25) + words[k : k + len(rolled)])
    return rolled


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles; of all its words if they are fewer than five.

    Words are what ASCII white space leaves; A-Z count as a-z.
    """
    parts = [t.encode() for t in texts]
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    starts, words = _word_hashes(np.frombuffer(b"\n".join(parts), np.uint8))
    shingles, first = _roll(words, WORDS), np.searchsorted(starts, begins).tolist()
    whole = lambda a, b: _roll(words[a:b], b - a) if b > a else words[:0]
    return [np.unique(shingles[a : b - WORDS + 1]) if b - a >= WORDS else whole(a, b) for a, b in zip(first, first[1:], strict=False)]


def _digest(shingles: np.ndarray) -> int:
    """A 63-bit identity of a set."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(shingles.tobytes()) >> 1


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


@dataclass(frozen=True)
class Common:
    """For each cell, eight times the binary logarithm of how often documents hold one of its shingles."""

    levels: np.ndarray

    def level(self, shingles: np.ndarray) -> np.ndarray:
        return self.levels[_cells(shingles)].astype(np.uint64)


def prefix(shingles: np.ndarray, order: int, common: Common) -> np.ndarray:
    """The shingles of a set that come first under an order, in order, as many as a similar set cannot all lack."""
    size = len(shingles) - (PERCENT * len(shingles) + 99) // 100 + 1
    ranks = _mix(shingles * np.uint64(order)) >> np.uint64(8) | common.level(shingles) << np.uint64(56)
    return shingles[np.argsort(ranks)[:size]]


def promising(one: np.ndarray, two: np.ndarray, one_size: int, two_size: int) -> bool:
    """Whether sets of these sizes can be linked, given their prefixes under one order (see `_strong`)."""
    shared = len(np.intersect1d(one, two, assume_unique=True))
    most = shared + max(one_size - len(one), two_size - len(two))
    return shared > 0 and (100 + PERCENT) * most >= PERCENT * (one_size + two_size)


def similar(one: np.ndarray, two: np.ndarray, common: Common) -> bool:
    """Whether two sets are linked: first by their prefixes under the last order, then in full."""
    if not promising(prefix(one, ORDERS[2], common), prefix(two, ORDERS[2], common), len(one), len(two)):
        return False
    both = len(one) + len(two) - len(np.union1d(one, two))
    return 100 * both >= PERCENT * (len(one) + len(two) - both)


def _described(texts: DataFrame) -> DataFrame:
    """One row per text (id, node, n, odd), and each task's table of frequencies in packed parts (n is their number).

    A node is the identity of a set, so exact copies share it; texts without words have none.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in portions(batches, 1, COUNTED):
            sets = [s for part in portions([batch], 1) for s in shingle_sets(part.column(1).to_pylist())]
            nodes = [_digest(s) if len(s) else None for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            bits = iter(parities([s for s in sets if len(s)]))
            odd = pa.array([next(bits) if len(s) else None for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), sizes, odd, pa.nulls(len(sets), pa.binary())], names=names)
            different = [*dict(zip(nodes, sets, strict=True)).values()]  # exact copies count once
            if different:
                np.add.at(held, _cells(np.concatenate(different)), np.uint32(1))  # in place: a second table would double the memory
        if held.any():
            # The same byte of all numbers side by side packs best.
            parts = [pa.compress(p.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for p in held.reshape(RANGES, -1)]
            none = (pa.nulls(RANGES, kind) for kind in (pa.int64(), pa.int64(), pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([next(none), next(none), pa.array(range(RANGES), pa.int64()), next(none), pa.array(parts, pa.binary())], names=names)

    names = ["id", "node", "n", "odd", "held"]
    return settle(texts.mapInArrow(describe, "id long, node long, n long, odd array<long>, held binary"))


def _frequencies(described: DataFrame) -> Common:
    """The sum of all tasks' tables, which is of fixed size."""
    size = (1 << CELL_BITS) // RANGES

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                planes = np.frombuffer(pa.decompress(held, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1)
                sums[part] = sums.get(part, 0) + np.ascontiguousarray(planes.T).view(np.uint32)[:, 0].astype(np.int64)
        levels = [np.minimum(8 * np.log2(1 + n), 255).astype(np.uint8).tobytes() for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(levels, pa.binary())], names=["part", "levels"])

    levels = np.zeros((RANGES, size), np.uint8)
    for row in described.where("held is not null").select("n", "held").repartition("n").mapInArrow(add, "part long, levels binary").collect():
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return Common(levels.ravel())


def _postings(texts: DataFrame, common: Common) -> DataFrame:
    """(shingle, node, size n of its set, early) for the prefix of every set under the first order.

    Sets of equal size can lack even fewer of each other's shingles: `early` marks so many, a seventh of the set.  Of
    two linked sets of any sizes, the first common shingle is early in the smaller one.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in portions(batches, 0):
            new = {_digest(s): s for s in shingle_sets(batch.column(0).to_pylist()) if len(s)}
            firsts = {node: prefix(s, ORDERS[0], common) for node, s in new.items() if node not in seen}
            seen = seen | firsts.keys() if len(seen) < 100_000 else set(firsts)  # exact copies in one task post once
            if firsts:
                repeats = [len(f) for f in firsts.values()]
                sizes = np.repeat([len(new[n]) for n in firsts], repeats)
                early = np.concatenate([np.arange(n) for n in repeats]) <= sizes - np.ceil(2 * PERCENT * sizes / (100 + PERCENT) - 1e-9)
                columns = np.repeat(np.array([*firsts]), repeats), sizes, early
                shingles = np.concatenate(list(firsts.values())).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), *map(pa.array, columns)], names=["shingle", "node", "n", "early"])

    return texts.select("text").mapInArrow(post, "shingle long, node long, n long, early boolean")


def _strong(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that share enough prefix shingles to be linked.

    Of two sets, the one whose prefix ends first has all its shared prefix shingles in the other's prefix too, so
    they have at most `shared` shingles in common and those behind that prefix; links need 3/7 of both sizes.
    """
    behind = F.greatest(*(F.ceil(F.col(n) * PERCENT / 100) - 1 for n in ("a_n", "b_n")))
    return pairs.where((F.col("shared") + behind) * (100 + PERCENT) >= PERCENT * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def _sets(texts: DataFrame, nodes: DataFrame, common: Common) -> DataFrame:
    """The whole sets of some nodes, each with the id of a text that has it, and their prefixes under the second order.

    A bitmap of fixed size over the ids spares most other texts; the join removes the rest.
    """
    slot = f"pmod(id, {1 << FILTER_BITS})"
    bits = nodes.selectExpr(f"shiftright({slot}, 6) word", f"shiftleft(1L, cast({slot} & 63 as int)) bit")
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[words.column(0).to_numpy()] = words.column(1).to_numpy()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            at = batch.column(0).to_numpy() & ((1 << FILTER_BITS) - 1)
            wanted = batch.filter(pa.array(bitmap[at >> 6] >> (at & 63) & 1 == 1))
            found = {_digest(s): s for s in shingle_sets(wanted.column(1).to_pylist()) if len(s)}
            firsts = [prefix(s, ORDERS[1], common).tobytes() for s in found.values()]
            columns = [pa.array(firsts, pa.binary()), pa.array([s.tobytes() for s in found.values()], pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), *columns], names=["node", "first", "shingles"])

    held = texts.select("id", "text").mapInArrow(collect, "node long, first binary, shingles binary")
    return settle(held.join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def _verified(pairs: DataFrame, texts: DataFrame, owners: DataFrame, common: Common) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar; `owners` has the id of one text for each node."""
    pairs = settle(pairs)
    sets = _sets(texts, owners.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi"), common)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, COMPARED):
            one, two = ([np.frombuffer(s, np.uint64) for s in batch.column(k).to_pylist()] for k in (2, 3))
            yield batch.filter(pa.array([similar(x, y, common) for x, y in zip(one, two, strict=True)], pa.bool_())).select(["a", "b"])

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, COMPARED):
            one, two = ([np.frombuffer(s, np.uint64) for s in batch.column(k).to_pylist()] for k in (2, 3))
            sizes = (batch.column(k).to_pylist() for k in (4, 5))
            yield batch.filter(pa.array(list(map(promising, one, two, *sizes)), pa.bool_())).select(["a", "b"])

    firsts = sets.select("node", "first", (F.octet_length("shingles") / 8).cast("long").alias("n"))
    met = pairs.join(firsts.toDF("a", "one", "a_n"), "a").join(firsts.toDF("b", "two", "b_n"), "b")
    pairs = met.select("a", "b", "one", "two", "a_n", "b_n").mapInArrow(narrow, "a long, b long")
    whole = sets.select("node", "shingles")
    both = pairs.join(whole.toDF("a", "one"), "a").join(whole.toDF("b", "two"), "b").select("a", "b", "one", "two")
    return settle(both.mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of 5-word shingles have a Jaccard similarity of at least 0.75, directly or in chains.

    Returns the id, `n_shingles` and `component_id`, the smallest id of the group, one row per input row.
    A text with fewer words is one shingle; null texts and texts without words have none and are alone.
    Rows with a null id are alone, too, and link no others.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = _described(texts)
    texts = texts.where("id is not null")
    owners = described.where("node is not null and id is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("odd").alias("odd"))
    common = _frequencies(described)

    group = Window.partitionBy("shingle")
    by_size = group.orderBy("n", "node")
    posted = _postings(texts, common).withColumns({"before": F.lag("node").over(by_size), "copies": F.count("*").over(Window.partitionBy("shingle", "n", "node"))})
    posted = posted.where("before is null or before <> node").withColumns({"less": F.lag("n").over(by_size), "more": F.lead("n").over(by_size)})
    # Only shingles that a set of similar size also has can lead to a link.
    near = f"100 * less >= {PERCENT} * n or 100 * n >= {PERCENT} * more"
    shared = settle(posted.where(near).select("shingle", "node", "n", "early", "copies"))

    # The text that others were copied from shares most of its prefix, with exact copies too; others are drawn by hash.
    central = F.sum("copies").over(Window.partitionBy("node")) / F.col("n")
    hubs = [F.max(F.struct("central", "node", "n")).over(group), *(F.max(F.struct(F.xxhash64("node", F.lit(k)), "node", "n")).over(group) for k in range(1, HUBS))]
    each = "explode(array_distinct(transform(hubs, h -> struct(h.node, h.n)))) hub"
    first = shared.withColumn("central", central).withColumn("hubs", F.array(*(F.struct(h["node"].alias("node"), h["n"].alias("n")) for h in hubs))).selectExpr("node", "n", each)
    first = first.where(f"node <> hub.node and 100 * least(n, hub.n) >= {PERCENT} * greatest(n, hub.n)")
    first = first.groupBy(F.expr("hub.node a"), F.expr("node b"), F.expr("hub.n a_n"), F.expr("n b_n")).agg(F.count("*").alias("shared"))
    links = _verified(_strong(first), texts, owners, common)
    grouped = components(links)

    placed = shared.join(grouped.withColumnRenamed("id", "node"), "node", "left")
    placed = placed.select("shingle", "node", "n", "early", F.coalesce("component", "node").alias("part"))
    open_groups = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    mixed = settle(placed.join(open_groups.where("low < high"), "shingle", "left_semi").join(owners.select("node", "odd"), "node"))
    left, right = mixed.alias("l"), mixed.alias("r")
    linkable = f"l.early and l.n <= r.n and 100 * l.n >= {PERCENT} * r.n and (l.n < r.n or r.early and l.node < r.node) and {alike('l', 'r', PERCENT)}"
    apart = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.part") != F.col("r.part")) & F.expr(linkable))
    apart = apart.selectExpr("l.node a", "r.node b", "l.n a_n", "r.n b_n").distinct()
    firsts = mixed.groupBy("node").agg(F.collect_list("shingle").alias("shingles"))
    apart = apart.join(firsts.toDF("a", "one"), "a").join(firsts.toDF("b", "two"), "b").withColumn("shared", F.size(F.array_intersect("one", "two")))
    more = _verified(_strong(apart), texts, owners, common)

    joined = components(links.union(more)) if not more.isEmpty() else grouped
    located = described.where("held is null").drop("held").join(joined.withColumnRenamed("id", "node"), "node", "left")
    located = located.withColumn("part", F.coalesce("component", "node"))
    smallest = located.where("part is not null and id is not null").groupBy("part").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return located.join(smallest, "part", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group.

    Rows with equal ids but different texts are documents of their own; of rows that share both, one stays.  Rows
    with a null id all stay, as nothing tells them apart.
    """
    row = F.xxhash64("doc_id", "text")
    named = docs.where("doc_id is not null")
    keyed = named.select("doc_id", row.alias("row"), "text")
    groups = near_duplicates(keyed, "row").select("row", "component_id").distinct()
    first = F.min(F.struct("doc_id", "row")).alias("first")
    kept = groups.join(keyed.select("doc_id", "row"), "row").groupBy("component_id").agg(first).select("first.*").distinct()
    whole = named.select(F.struct(*docs.columns).alias("doc"), "doc_id", row.alias("row"))
    chosen = whole.join(kept, ["doc_id", "row"], "left_semi").dropDuplicates(["doc_id", "row"])
    return chosen.select("doc.*").union(docs.where("doc_id is null"))
