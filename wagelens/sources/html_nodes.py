"""Decoding landed HTML into a node table.

Each page becomes rows of ``(node_no, parent_no, kind, tag, cls, href, text,
end_no)`` in document order.  The decoder is the standard library's
lenient HTML parser with the tree rules of common scraping tools: void
elements never open a level, an end tag closes back to its nearest open
match (and is ignored when nothing matches), unclosed tags stay open until
an enclosing end tag or the end of the page.  Character references are
decoded; runs of character data between markup are merged into one node.

Numbers count all nodes of the page, so the nodes inside an element are exactly
those numbered from ``node_no + 1`` to its ``end_no``: a rule such as "inside an
offer card" compares numbers, and a page's rows grow with its markup however
deeply its elements are nested.  An element's ``text`` is the start of its
visible text.  All matching rules live in Spark; this module only turns text
into rows.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

# Elements that never contain anything (HTML void elements and obsolete ones
# treated alike by common tree builders).
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
})
# Elements whose strings are not visible text: script and style content,
# template content and ruby annotations.  Their strings are still string
# nodes (a salary search sees them) but never count towards a title.
HIDDEN_TEXT_ELEMENTS = frozenset({"script", "style", "template", "rt", "rp"})

# Characters of an element's visible text that are kept.
TEXT_CHARS = 200

# Input whose decoded rows a task holds at a time.
HELD = 1_000_000

NODE_FIELDS = [
    T.StructField("node_no", T.IntegerType()),
    T.StructField("parent_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("cls", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("end_no", T.IntegerType()),
]

# Node kinds.  Every kind except ``element`` is a string node; only ``text``
# and ``cdata`` count towards an element's visible text (``raw`` is a string
# inside a hidden-text element).
ELEMENT, TEXT, COMMENT, RAW, CDATA, DECL = "element", "text", "comment", "raw", "cdata", "decl"
# One row per decoded page (node 0), so "the page has markup" is known from
# the node table without reading the markup column again.
PAGE = "page"
VISIBLE_TEXT_KINDS = (TEXT, CDATA)
STRING_KINDS = (TEXT, COMMENT, RAW, CDATA, DECL)


class _NodeBuilder(HTMLParser):
    def __init__(self, keep_tags: frozenset | None = None, text_tags: frozenset | None = None):
        super().__init__(convert_charrefs=True)
        self.keep_tags = keep_tags
        self.text_tags = text_tags
        self.rows: list[list] = []
        self.stack: list[tuple] = []  # open elements: number, tag, row if kept, visible pieces before it
        self.pieces: list[str] = []  # the page's visible text
        self.open_counts: Counter = Counter()
        self.hidden_open = 0
        self.buf: list[str] = []
        self.next_no = 1

    def _emit(self, kind, tag=None, cls=None, href=None, text=None) -> list | None:
        no = self.next_no
        self.next_no += 1
        if kind in VISIBLE_TEXT_KINDS:
            self.pieces.append(text.strip())
        if kind == ELEMENT and self.keep_tags is not None and tag not in self.keep_tags:
            return None
        row = [no, self.stack[-1][0] if self.stack else 0, kind, tag, cls, href, text, no]
        self.rows.append(row)
        return row

    def _close(self) -> str:
        """Close the innermost open element; its tag."""
        _, tag, row, before = self.stack.pop()
        self.open_counts[tag] -= 1
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden_open -= 1
        if row is not None:
            row[7] = self.next_no - 1
            if self.text_tags is None or tag in self.text_tags:
                start = "".join(self.pieces[before : before + TEXT_CHARS])  # no piece is empty
                row[6] = start[:TEXT_CHARS] or None
        return tag

    def close(self):
        super().close()
        self._flush()
        while self.stack:
            self._close()

    def _flush(self):
        if self.buf:
            text = "".join(self.buf)
            self.buf = []
            if text.strip():
                self._emit(RAW if self.hidden_open else TEXT, text=text)

    def _start(self, tag, attrs, self_closing):
        self._flush()
        a = {}
        for k, v in attrs:
            a[k] = "" if v is None else v
        no = self.next_no
        row = self._emit(ELEMENT, tag, a.get("class"), a.get("href"))
        if tag in VOID_ELEMENTS and not self_closing:
            return
        self.stack.append((no, tag, row, len(self.pieces)))
        self.open_counts[tag] += 1
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden_open += 1

    def _end(self, tag):
        self._flush()
        if self.open_counts[tag] <= 0:
            return
        while self._close() != tag:
            pass

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)
        self._end(tag)

    def handle_endtag(self, tag):
        self._end(tag)

    def handle_data(self, data):
        self.buf.append(data)

    def handle_comment(self, data):
        self._flush()
        if data.strip():
            self._emit(COMMENT, text=data)

    def handle_decl(self, decl):
        self._flush()
        self._emit(DECL, text=decl)

    def handle_pi(self, data):
        self._flush()
        self._emit(DECL, text=data)

    def parse_marked_section(self, i, report=1):
        """Marked sections of unknown kinds read as comments, up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def unknown_decl(self, data):
        self._flush()
        if data.startswith("CDATA["):
            if data[6:].strip():
                self._emit(CDATA, text=data[6:])
        else:
            self._emit(DECL, text=data)


def parse_nodes(html: str, keep_tags: frozenset | None = None, text_tags: frozenset | None = None) -> list[list]:
    """Node rows of one page (no page key); malformed markup is read leniently to its end.

    The first row is the page itself (node 0, kind ``page``).  With
    ``keep_tags``, element rows are limited to those tags, and with
    ``text_tags`` their text to these; numbers stay those of the full tree.
    """
    b = _NodeBuilder(keep_tags, text_tags)
    b.feed(html)
    b.close()
    return [[0, None, PAGE, None, None, None, None, b.next_no - 1], *b.rows]


def decoded_rows(keys: list[str], column: str, arrow_schema, decode):
    """A function for ``mapInArrow``: the rows that ``decode`` makes of each value of ``column``, after the row's ``keys``.

    Rows are passed on whenever those of about ``HELD`` bytes of input, or that many values, have come together: a task
    holds the rows of a few inputs, however many arrive in one batch.
    """
    import pyarrow as pa

    def run(batches):
        data, held = [[] for _ in arrow_schema.names], 0
        for batch in batches:
            for i in range(batch.num_rows):
                value = batch.column(column)[i].as_py()
                if value is None:
                    continue
                rows = decode(value)
                for values, key in zip(data, keys, strict=False):
                    values.extend([batch.column(key)[i].as_py()] * len(rows))
                for values, found in zip(data[len(keys):], zip(*rows, strict=True), strict=False):
                    values.extend(found)
                held += len(value) + len(rows) * len(data)
                if held >= HELD:
                    yield pa.RecordBatch.from_pydict(dict(zip(arrow_schema.names, data, strict=True)), schema=arrow_schema)
                    data, held = [[] for _ in data], 0
        yield pa.RecordBatch.from_pydict(dict(zip(arrow_schema.names, data, strict=True)), schema=arrow_schema)
    return run


def html_nodes(pages: DataFrame, keys: list[str], text_col: str = "html",
               keep_tags: frozenset | None = None, text_tags: frozenset | None = None) -> DataFrame:
    """One row per node of every page; ``keys`` are carried onto each node.

    Pages are decoded where they sit (small inputs are first spread over the
    cores); a page with NULL markup yields nothing.  ``keep_tags`` limits the
    element rows, and ``text_tags`` those with text, to the tags the caller's
    rules read.
    """
    schema = T.StructType([pages.schema[k] for k in keys] + NODE_FIELDS)
    fn = decoded_rows(list(keys), text_col, to_arrow_schema(schema), lambda html: parse_nodes(html, keep_tags, text_tags))
    return spread(pages.select(*keys, text_col)).mapInArrow(fn, schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before Python decoding.

    Large inputs already arrive in many scan partitions and are decoded where
    they sit; inputs whose scanned tables together are smaller than one scan
    split per core would otherwise be decoded by one or a few tasks.  The
    sizes come from the plan's leaf relations, so nothing runs.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except AttributeError:
        # No access to the plan (a remote session): decode where the rows are.
        return df
    if size < cores * split:
        return df.repartition(cores)
    return df
