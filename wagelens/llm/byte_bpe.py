"""Byte-level BPE vocabularies read from a tokenizer's JSON file.

The driver reads the file; its text (a few MB at most) travels with the tasks, and each Python worker
builds what it needs from it once.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

#: How byte-level vocabularies split text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_spec(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default `byte_bpe_50k.json` in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(encoding="utf-8")


@dataclass(frozen=True)
class Vocabulary:
    ids: dict[bytes, int]  # token bytes -> id
    born: dict[bytes, int]  # token bytes -> position of the merge that makes it; -1 for single bytes
    parts: dict[bytes, tuple[bytes, bytes]]  # merged token -> its two parts
    special: dict[str, int]  # strings that are one token wherever they stand


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter: itself if printable, else the next free one from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """Parse a byte-level BPE vocabulary; other kinds of tokenizer raise ValueError."""
    data = json.loads(spec)
    model, pre = data["model"], data.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or data.get("normalizer"):
        raise ValueError("a byte-level BPE vocabulary without normalizer and prefix space is needed")
    letters = _byte_letters()
    as_bytes = lambda token: bytes(letters[c] for c in token)
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    ids = {as_bytes(token): i for token, i in model["vocab"].items() if token not in special}
    born, parts = {bytes([b]): -1 for b in range(256)}, {}
    for rank, pair in enumerate(model["merges"]):
        left, right = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
        if left + right not in born:
            born[left + right], parts[left + right] = rank, (left, right)
    return Vocabulary(ids, born, parts, special)


@lru_cache(maxsize=2)
def encoder(spec: str):
    """An encoder with the file's ids, built on tiktoken's merge loop, which is several times faster on unseen words."""
    import tiktoken

    v = vocabulary(spec)
    in_order = sorted(v.parts, key=v.born.__getitem__)
    if [v.ids[t] for t in in_order] != sorted(v.ids[t] for t in in_order):
        raise ValueError("ids must follow the order of the merges")
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=v.ids, special_tokens=v.special)
