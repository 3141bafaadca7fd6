"""A small summary of a set that shows most dissimilar pairs without the sets themselves.

Each bit tells whether an odd number of a set's elements fall on it.  A bit that differs between two sets is due to an
element that only one of them has, so the number of such bits never exceeds that of these elements.
"""

from __future__ import annotations

import numpy as np

PARITIES = 1024


def parities(sets: list[np.ndarray]) -> list[list[int]]:
    """For each set the bits on which an odd number of its shingles fall."""
    found = []
    for begin in range(0, len(sets), 1000):
        some = sets[begin : begin + 1000]
        at = np.concatenate(some) % np.uint64(PARITIES) + np.repeat(np.arange(len(some), dtype=np.uint64) * np.uint64(PARITIES), list(map(len, some)))
        odd = np.bincount(at.astype(np.int64), minlength=PARITIES * len(some)) & 1
        found += np.packbits(odd.astype(np.uint8).reshape(len(some), PARITIES), axis=1).view(np.int64).tolist()
    return found


def alike(a: str, b: str, percent: int) -> str:
    """SQL: whether two sets, each with its size `n` and its bits `odd`, can reach a similarity."""
    differ = " + ".join(f"bit_count({a}.odd[{k}] ^ {b}.odd[{k}])" for k in range(PARITIES // 64))
    sizes = f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
    return f"{sizes} and {100 + percent} * ({differ}) <= {100 - percent} * ({a}.n + {b}.n)"
