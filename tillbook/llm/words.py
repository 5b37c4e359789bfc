"""Words and word windows of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and tab to carriage return. Working on
the UTF-8 bytes of a whole batch keeps the per-word cost at a few nanoseconds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value per byte; with fold_case, A to Z share those of a to z."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for texts of under 2^bits bytes."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        power = np.full(1 << bits, base, np.uint64)
        power[0] = 1
        out.append(np.multiply.accumulate(power))
    return out[0], out[1]


@dataclass
class Words:
    """Hashes of all words of a batch; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def words(column: pa.Array, fold_case: bool = False) -> Words:
    """Split and hash the words of every text of a column."""
    raw, at = text_bytes(column)
    size = len(raw)
    is_space = np.zeros(256, bool)
    is_space[list(SPACES)] = True
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~is_space[raw]
    cut = np.zeros(size + 1, bool)  # a text ends here, so a word ends too
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    power, back = _powers(max(21, (size + 1).bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[raw] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, at), starts, ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; window i starts at word i (it may cross texts)."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_STEP) + hashes[k : k + count]
    return mix(out)


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles, A to Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    found = words(column, fold_case=True)
    every = windows(found.hashes, width)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(every[a : b - width + 1]))
        elif b > a:
            out.append(windows(found.hashes[a:b], b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
