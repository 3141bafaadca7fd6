"""Formatting conversations for training with any chat template, and finding what each turn contributed.

A template is a function from a list of (role, text) to one string; nothing is known of its inside.  Rendering
longer and longer prefixes of a conversation shows each turn's span as what the output grew by.  A template
that changes earlier output when a turn is added is detected, and such a conversation gets no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

START, STOP = "<|im_start|>", "<|im_end|>"
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings inside a text: no `<|` is left, and `unescape` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def marked_turns(turns: Turns) -> str:
    """The default template: each turn between control strings, its role on the first line."""
    return "".join(f"{START}{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}{STOP}\n" for role, text in turns)


def read_marked_turns(formatted: str) -> Turns:
    """The turns that `marked_turns` wrote."""
    parts = (part.removeprefix(START).partition("\n") for part in formatted.split(f"{STOP}\n")[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in parts]


def turn_spans(turns: Turns, template: Template, appends: bool = False) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and where each turn stands in it; no spans if the template rewrites history.

    Every prefix is rendered whole, which takes time by the square of the number of turns.  For a template declared
    to write each turn whatever came before its predecessor (`appends`), a turn's share is what it adds to that one; if
    the shares do not make up the whole output, the declaration is wrong and there are no spans.
    """
    whole, spans = template(turns), []
    known = "" if appends else template([])
    for n in range(1, len(turns) + 1):
        if appends and n > 1:
            before, now = template(turns[n - 2 : n - 1]), template(turns[n - 2 : n])
        else:
            before, now = known, template(turns[:n])
        if not now.startswith(before):
            return whole, None
        begin = spans[-1][1] if spans else len(known)
        spans.append((begin, begin + len(now) - len(before)))
        if appends and whole[slice(*spans[-1])] != now[len(before) :]:
            return whole, None
        known = now
    return whole, spans if not spans or spans[-1][1] == len(whole) else None


def text_spans(turns: Turns, role: str, template: Template, appends: bool = False) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and where the texts of one role stand in it, without the template's own signs.

    What the template puts around a text shows when two texts without a common first and last letter are tried in its
    place.
    """
    whole, spans = turn_spans(turns, template, appends)
    if spans is None:
        return whole, None
    frame: tuple[str, str] | None = None
    out = []
    for n, ((speaker, _), (begin, end)) in enumerate(zip(turns, spans, strict=True)):
        if speaker != role:
            continue
        share = whole[begin:end]
        if frame is None or not (share.startswith(frame[0]) and share.endswith(frame[1])):
            before = turns[max(0, n - 1) : n] if appends else turns[:n]
            known = len(template(before)) if before or not appends else 0
            tried = [template([*before, (role, probe)])[known:] for probe in ("a", "b")]
            frame = commonprefix(tried), commonprefix([t[::-1] for t in tried])[::-1]
        out.append((begin + len(frame[0]), end - len(frame[1])))
    return whole, out


def format_conversations(turns: DataFrame, template: Template = marked_turns, learn_role: str = "assistant", appends: bool = False) -> DataFrame:
    """One row per conversation: `formatted`, and `loss_spans` (start, end), the characters to learn from.

    Turns are taken by `turn`, equal ones by role and text; null roles and texts are empty, and null ids make one
    conversation.  `loss_spans` is null where the template rewrites history.  `appends` spares work on very long
    conversations (see `turn_spans`).  Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_spans([(t["role"], t["text"]) for t in c], learn_role, template, appends) for c in batch.column(1).to_pylist()]
            spans = [s and [{"start": a, "end": b} for a, b in s] if s is not None else None for _, s in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f for f, _ in found], pa.string()), pa.array(spans, kind)], names=["conv_id", "formatted", "loss_spans"])

    return whole.mapInArrow(write, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from conversations formatted by the default template: turns, text to learn from, sizes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_marked_turns(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans or [])
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                hashes = [sha256(x.encode()).hexdigest() for x in (said, learnt)]
                rows.append((conv, len(turns), hashes[0], len(learnt), hashes[1], len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(read, schema)
