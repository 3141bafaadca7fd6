"""Exact token counts without building tokens, by a finite-state transducer compiled from the BPE merges.

The transducer reads bytes.  A state holds what later merges can still depend on: for every place in the
last few bytes where a vocabulary token may have begun, how the token before that place can merge with it,
and how many tokens lie since.  Each transition carries the change in the number of tokens, so their sum at
the end of a word is the word's token count.  States and transitions are compiled when a text first needs
them and kept in a table for the rest of the worker's life.

Texts are cut into fixed chunks that run through the table side by side.  A chunk that contains a word start
maps every incoming state to the same outgoing one; a chunk inside one long word is run again from the
state its predecessor hands over, until the chain of maps is settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.batches import portions
from wagelens.llm.byte_bpe import read_spec, vocabulary

LETTER, NUMBER, OTHER, SPACE, BLANK, END = range(6)
CHUNK = 512  # bytes that one lane of the transducer reads
MAX_STATES = 200_000  # a fuller table is compiled anew, between portions of text
NEVER = 1 << 30


@lru_cache(maxsize=2)
def character_classes(spec: str) -> bytes:
    """The class of each code point, found by asking the tokenizer's own splitter which characters it joins."""
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str

    def joined(before: str, points: np.ndarray) -> np.ndarray:
        """Which code points stay in one word with the character before them."""
        out = []
        for some in np.array_split(points, max(1, len(points) // 50_000)):
            starts = {begin for _, (begin, _) in split("\n".join(before + chr(p) for p in some))}
            out.append([3 * k + 1 not in starts for k in range(len(some))])
        return np.concatenate(out).astype(bool)

    classes = np.full(0x110000, OTHER, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x40000]  # no letter, number or blank lies beyond
    points = points[~joined(".", points)]
    classes[points] = BLANK
    classes[points[joined("a", points)]] = LETTER
    classes[points[joined("1", points)]] = NUMBER
    classes[32] = SPACE
    return classes.tobytes()


class CountingTransducer:
    """Lazily compiled transducer from bytes to changes of the token count; state 0 is the start of a word."""

    def __init__(self, spec: str) -> None:
        v = vocabulary(spec)
        self.born, self.parts = v.born, v.parts
        self.prefixes = {t[:i] for t in v.born for i in range(1, len(t))}
        self.merge = {pair: v.born[t] for t, pair in v.parts.items()}
        self.soonest: dict[tuple[bytes, bytes], int] = {}  # token, first bytes of what follows -> first merge of the two
        for (left, right), rank in self.merge.items():
            for i in range(len(right) + 1):
                key = (left, right[:i])
                self.soonest[key] = min(rank, self.soonest.get(key, NEVER))
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict = {}
        self._signs: dict = {}
        self.clear()

    def clear(self) -> None:
        self.column = np.full(256, -1, np.int64)
        self.width, self.columns = 128, []
        self.next = np.full((4096, self.width), -1, np.int32)
        self.change = np.zeros((4096, self.width), np.int8)
        self.states = [((b"", None, 0),)]
        self.number = {((b"", (), 0),): 0}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces a token shows on one side while it is being built, each with the rank that ends it."""
        if token not in self._edges[side]:
            inner = self._edge(self.parts[token][side], side) if token in self.parts else []
            ended = [(inner[0][0], self.born[token]), *inner[1:]] if inner else []
            self._edges[side][token] = [(token, NEVER), *ended]
        return self._edges[side][token]

    def fits(self, left: bytes | None, token: bytes) -> bool:
        """Whether the two tokens can stand side by side: no merge would have joined pieces across the border."""
        if left is None:
            return True
        key = (left, token)
        if key not in self._fits:
            self._fits[key] = not any(
                (rank := self.merge.get((a, c))) is not None and rank < a_ends and rank <= c_ends
                for a, a_ends in self._edge(left, 1)
                for c, c_ends in self._edge(token, 0)
            )
        return self._fits[key]

    def _sign(self, left: bytes | None, begun: bytes) -> tuple:
        """All that matters of the token before a place, for tokens that begin there with these bytes."""
        if left is None:
            return ()
        key = (left, begun)
        if key not in self._signs:
            sign = []
            for a, ends in self._edge(left, 1):
                soonest = self.soonest.get((a, begun), NEVER)
                for i in range(1, len(begun)):
                    soonest = min(soonest, self.merge.get((a, begun[:i]), NEVER))
                if soonest < ends:
                    sign.append((a, ends))
            self._signs[key] = tuple(sign)
        return self._signs[key]

    def compile(self, state: int, byte: int) -> None:
        """Add one transition.  A state lists (bytes since a place, token before it, tokens since), longest first."""
        letter, places = bytes([byte]), self.states[state]
        token, since = next((b + letter, n) for b, left, n in places if b + letter in self.born and self.fits(left, b + letter))
        change = 1 - since
        moved = [(b + letter, left, n + change) for b, left, n in places if b + letter in self.prefixes]
        places = (*moved, (b"", token, 0))
        key = tuple((b, self._sign(left, b), n) for b, left, n in places)
        to = self.number.setdefault(key, len(self.states))
        if to == len(self.states):
            self.states.append(places)
            if to == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        self.next[state, self.column[byte]] = to
        self.change[state, self.column[byte]] = change

    def use(self, data: np.ndarray) -> np.ndarray:
        """The table columns of these bytes; bytes seen for the first time get a new column."""
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if self.column[byte] < 0:
                self.column[byte] = len(self.columns)
                self.columns.append(int(byte))
        if len(self.columns) > self.width:
            self.next = np.pad(self.next, ((0, 0), (0, 256 - self.width)), constant_values=-1)
            self.change = np.pad(self.change, ((0, 0), (0, 256 - self.width)))
            self.width = 256
        return self.column.astype(np.uint8)[data]

    def step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = state * self.width + column
        to = self.next.ravel().take(at)
        if to.min() < 0:
            for missing in np.unique(at[to < 0]).tolist():
                self.compile(missing // self.width, self.columns[missing % self.width])
            to = self.next.ravel().take(at)
        return to.astype(np.int64), self.change.ravel().take(at)

    def changes(self, data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """The change of the token count at each byte; fresh marks the bytes that start a word."""
        if len(self.states) > MAX_STATES:
            self.clear()
        lanes = -(-len(data) // CHUNK)
        pad = lanes * CHUNK - len(data)
        columns = np.pad(self.use(data), (0, pad)).reshape(lanes, CHUNK).T.copy()
        fresh = np.pad(fresh, (0, pad), constant_values=True).reshape(lanes, CHUNK).T.copy()
        out = np.empty((CHUNK, lanes), np.int8)
        assumed = np.zeros(lanes, np.int64)
        state = assumed
        for t in range(CHUNK):
            state, out[t] = self.step(state * ~fresh[t], columns[t])
        while True:
            handed = np.r_[0, state[:-1]]
            lane = np.flatnonzero((handed != assumed) & ~fresh[0])
            if not lane.size:
                return out.T.ravel()[: len(data)]
            assumed[lane] = handed[lane]
            now = handed[lane]
            for t in range(CHUNK):
                inside = ~fresh[t, lane]
                lane, now = lane[inside], now[inside]
                if not lane.size:
                    break
                now, out[t, lane] = self.step(now, columns[t, lane])
            state[lane] = now


def word_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the tokenizer's split pattern starts a word, from neighbouring characters alone."""
    before, after = np.r_[END, classes[:-1]].astype(np.uint8), np.r_[classes[1:], END].astype(np.uint8)
    blank, blank_before = (classes == SPACE) | (classes == BLANK), (before == SPACE) | (before == BLANK)
    blank_after = (after == SPACE) | (after == BLANK)
    starts = np.where(blank, ~blank_before | (~blank_after & (after != END)), (before != SPACE) & (classes != before))
    starts |= classes == END
    quotes = np.flatnonzero((points == 39) & starts)
    if quotes.size:
        padded = np.r_[points, 0, 0, 0]
        one, two = padded[quotes + 1], padded[quotes + 2]
        is_pair = lambda a, b: (one == ord(a)) & (two == ord(b))
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(is_pair("r", "e") | is_pair("v", "e") | is_pair("l", "l"), 2, 0))
        quotes, size = quotes[size > 0], size[size > 0]
        starts[quotes + 1] = False
        ends = quotes + size + 1
        starts[ends[ends < len(starts)]] = True
    return starts


@lru_cache(maxsize=1)
def transducer(spec: str) -> CountingTransducer:
    return CountingTransducer(spec)


def count_tokens(texts: list[str], spec: str, classes: bytes) -> np.ndarray:
    """Token counts of a few texts: special strings count one, the parts around them are separate texts."""
    special = list(vocabulary(spec).special)
    owner, parts, extra = range(len(texts)), texts, np.zeros(len(texts), np.int64)
    if any(s in text for text in texts for s in special):
        import regex

        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
        pieces = [cut.split(text) for text in texts]
        owner = [k for k, found in enumerate(pieces) for _ in found]
        parts, extra = [p for found in pieces for p in found], np.array([len(found) - 1 for found in pieces])
    joined = "\0".join(parts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    kinds = np.frombuffer(classes, np.uint8)[points]
    kinds[ends] = END
    starts = word_starts(points, kinds)
    offsets = np.cumsum(1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000))
    data = np.frombuffer(joined.encode(), np.uint8)
    fresh = np.zeros(len(data), bool)
    fresh[np.r_[0, offsets[:-1]][starts]] = True
    changes = transducer(spec).changes(data, fresh)
    firsts = np.r_[0, offsets[ends][:-1]]
    counts = np.add.reduceat(changes, firsts, dtype=np.int64) - 1  # the closing NUL is a token of its own
    np.add.at(extra, np.asarray(owner), counts)
    return extra


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact number of tokens of every text under a byte-level BPE vocabulary.

    Returns the id, `n_bytes` (UTF-8), `n_tokens` and `over_limit`, one row per input row, nothing
    shuffled.  A null text counts as empty (0 tokens); null and repeated ids stay as they are; other
    columns are not read.  Strings that the vocabulary lists as special count as one token.
    """
    spec = read_spec(tokenizer)
    classes = character_classes(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            text = batch.column(1).fill_null("")
            tokens = pa.array(count_tokens(text.to_pylist(), spec, classes))
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(text).cast(pa.int64()), tokens], names=names)

    source = docs.select(F.col(id_col), F.col(text_col))
    names = [id_col, "n_bytes", "n_tokens"]
    kind = source.schema[0].dataType.simpleString()
    counted = source.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds 512 tokens."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"))
