"""Secrets in text: known forms, and random-looking strings found by sliding-window entropy.

Known forms are assignments to a password-like name, access key ids and long hexadecimal strings.
Beyond them, every long run of key characters is a candidate. A window slides over it and the
Shannon entropy of the window follows from letter counts that change by one letter in and one
out per step. What counts as random depends on the class of the characters: hexadecimal windows
reach at most 4 bits, windows of letters and digits more. Allow-listed strings are left alone; a
placeholder word excuses only the part of a run that it stands in.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Bits per character from which a window of 20 characters looks random, by character class.
HEX_BITS, MIXED_BITS = 3.1, 3.7
_HEX_ONLY = re.compile(r"[0-9A-Fa-f-]+")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
# Random-looking strings that are no secrets: UUIDs, paths of plain words, dates.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[/_=-]*[A-Za-z]+([/_=-]+([A-Za-z]+|[0-9]{1,4}))*[/_=-]*|[0-9_=/+-]+",
    re.IGNORECASE,
)
# Alphabets and counting, and words that mark a made-up value.
_PLACEHOLDER = re.compile("abcdefgh|12345678|01234567|example|placeholder|xxxx", re.IGNORECASE)
_PART = re.compile("[A-Za-z0-9]+")
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_span(text: str) -> tuple[int, int] | None:
    """From the start of the first to the end of the last window that looks random."""
    if not _DIGIT.search(text) or not _LETTER.search(text) or ALLOWED.fullmatch(text):
        return None
    least = HEX_BITS if _HEX_ONLY.fullmatch(text) else MIXED_BITS
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, letter in enumerate(text):
        n = counts.get(letter, 0)
        counts[letter] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= least:
                first, last = (i - WINDOW + 1 if first is None else first), i + 1
            n = counts[text[i - WINDOW + 1]]
            counts[text[i - WINDOW + 1]] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    return None if first is None else (first, last)


def without_placeholders(run: str) -> list[tuple[int, str]]:
    """Start and text of what is left of a run of key characters when parts with placeholders are cut out."""
    if not _PLACEHOLDER.search(run):
        return [(0, run)]
    left: list[tuple[int, int]] = []
    joined = False
    for part in _PART.finditer(run):
        if _PLACEHOLDER.search(part[0]):
            joined = False
        else:
            left.append((left.pop()[0] if joined else part.start(), part.end()))
            joined = True
    return [(start, run[start:end]) for start, end in left]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in code points, in order; kinds are places in ``KINDS``.

    An entropy span is left out where a known form already covers part of it.
    """
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    # The known spans as stretches that don't touch, so that one search finds whether a place is free.
    starts: list[int] = []
    ends: list[int] = []
    for start, _, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for m in _CANDIDATE.finditer(text):
        for offset, text_left in without_placeholders(m[0]):
            found = random_span(text_left)
            if found:
                start, end = m.start() + offset + found[0], m.start() + offset + found[1]
                after = bisect_right(ends, start)
                if after == len(ends) or end <= starts[after]:
                    spans.append((start, 3, end))
    return sorted(spans)


def _written(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        found = [find_secrets(text) for text in tables.texts_of(batch)]
        counts = [pa.array([sum(s[1] == kind for s in spans) for spans in found], pa.int64()) for kind in range(4)]
        known = [_written(s for s in spans if s[1] < 3) for spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts[:3], pa.array([hashlib.sha256(k.encode()).hexdigest() for k in known], pa.string()), pa.array(map(_written, found), pa.string()), counts[3]],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy"],
        )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: counts by kind, a digest of the known forms' spans, and all spans.

    ``spans`` lists ``kind:start:end`` in order of place, in code points. Null texts count as
    empty and hold none. Every row gives one row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"
    )


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(tables.read(spark, data_dir, "documents"))
