"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are improved by Lloyd rounds in which Spark adds up the parts of every entry. Within a batch the
nearest entries are found with two trees of bounding boxes, one over the parts and one over the entries. A
pair of nodes whose boxes are further apart than some other entry can be is left out. Once only one entry remains for
a node of parts, the whole node is assigned by its stored sums. What is still open in a leaf is decided by exact
distances in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables, vectors
from tillbook.llm.joins import join_per_key

STEPS_PER_UNIT = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LEAF = 32
# Numbers of this size or more are left out: squared distances would not fit 64 bits.
LARGEST = 2.0**16


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Vector entries as whole numbers: floor(256 x)."""
    return np.floor(values * STEPS_PER_UNIT).astype(np.int64)


def part_bounds(length: int, parts: int) -> list[int]:
    """Where each of ``parts`` consecutive parts starts, and the end; lengths differ by one if they can't be equal."""
    return [length * p // parts for p in range(parts + 1)]


@dataclass
class Boxes:
    """A binary tree over points: level l cuts them into 2^l runs of ``order``, each with its bounding box."""

    points: np.ndarray
    leaf: int
    order: np.ndarray = field(init=False)
    bounds: list[np.ndarray] = field(default_factory=list)
    low: list[np.ndarray] = field(default_factory=list)
    high: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        count = len(self.points)
        self.order = np.arange(count)
        depth = max(0, (count // self.leaf).bit_length() - 1)
        for level in range(depth + 1):
            bounds = (np.arange(2**level + 1) * count) >> level
            here = self.points[self.order]
            self.bounds.append(bounds)
            self.low.append(np.minimum.reduceat(here, bounds[:-1]))
            self.high.append(np.maximum.reduceat(here, bounds[:-1]))
            if level < depth:  # sort every run along its widest side, so that halving it gives the next level
                node = np.repeat(np.arange(2**level), np.diff(bounds))
                widest = np.argmax(self.high[-1] - self.low[-1], axis=1)[node]
                self.order = self.order[np.lexsort((here[np.arange(count), widest], node))]

    @property
    def depth(self) -> int:
        return len(self.bounds) - 1


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all runs, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)


@dataclass
class Assignment:
    """Nearest entry of every point, and number and sums of the points of every entry."""

    codes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def nearest_entries(tree: Boxes, entries: np.ndarray) -> Assignment:
    """The nearest entry of each point of ``tree``; of equally near ones the first."""
    count, width = tree.points.shape
    size = len(entries)
    # Fill up to a power of two with copies of the last entry, so that every leaf holds one.
    full = 1 << (size - 1).bit_length()
    numbers = np.minimum(np.arange(full), size - 1)
    targets = Boxes(entries[numbers], leaf=1)
    numbers = numbers[targets.order]
    points = tree.points[tree.order]
    running = np.zeros((count + 1, width), np.int64)
    np.cumsum(points, axis=0, out=running[1:])
    codes = np.empty(count, np.int64)
    found = Assignment(np.empty(count, np.int64), np.zeros(size, np.int64), np.zeros((size, width), np.int64))

    node = target = np.zeros(1, np.int64)  # pairs still open, by node and then by target
    for step in range(max(tree.depth, targets.depth) + 1):
        level, below = min(step, tree.depth), min(step, targets.depth)
        low, high = tree.low[level][node], tree.high[level][node]
        target_low, target_high = targets.low[below][target], targets.high[below][target]
        least = np.square(np.maximum(0, np.maximum(low - target_high, target_low - high))).sum(axis=1)
        most = np.square(np.maximum(high - target_low, target_high - low)).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        pairs = np.diff(first, append=len(node))
        near = least <= np.repeat(np.minimum.reduceat(most, first), pairs)  # an equal distance may be a tie, so it stays
        node, target = node[near], target[near]
        bounds = tree.bounds[level]
        first = np.flatnonzero(np.diff(node, prepend=-1))
        pairs = np.diff(first, append=len(node))
        if below == targets.depth:
            sole = first[pairs == 1]
            starts, ends = bounds[node[sole]], bounds[node[sole] + 1]
            winner = numbers[target[sole]]
            codes[_runs(starts, ends - starts)] = np.repeat(winner, ends - starts)
            np.add.at(found.counts, winner, ends - starts)
            np.add.at(found.sums, winner, running[ends] - running[starts])
            rest = np.repeat(pairs > 1, pairs)
            node, target = node[rest], target[rest]
            if not len(node):
                break
        if level < tree.depth:
            node, target = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([target, target])
        if below < targets.depth:
            node, target = np.concatenate([node, node]), np.concatenate([2 * target, 2 * target + 1])
        by_node = np.lexsort((target, node))
        node, target = node[by_node], target[by_node]
    else:
        # Leaves with several entries left: compare every point of a leaf with each of them.
        lengths = tree.bounds[-1][node + 1] - tree.bounds[-1][node]
        point = _runs(tree.bounds[-1][node], lengths)
        entry = np.repeat(numbers[target], lengths)
        rank = np.square(points[point] - entries[entry]).sum(axis=1) * size + entry
        best = np.full(count, np.iinfo(np.int64).max)
        np.minimum.at(best, point, rank)
        point = np.unique(point)
        winner = best[point] % size
        codes[point] = winner
        np.add.at(found.counts, winner, 1)
        np.add.at(found.sums, winner, points[point])
    found.codes[tree.order] = codes
    return found


def _parts(values: np.ndarray, bounds: list[int]) -> list[np.ndarray]:
    whole = whole_numbers(values)
    return [np.ascontiguousarray(whole[:, a:b]) for a, b in zip(bounds, bounds[1:])]


def first_codebooks(rows: DataFrame, bounds: list[int], entries: int) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids; equal ids go by vector."""
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    return _parts(np.array([r.vector for r in start]), bounds)


def lloyd_round(rows: DataFrame, bounds: list[int], codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moves to the mean of its parts, rounded down; entries without parts stay."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            if batch.num_rows:
                for total, part, book in zip(totals, _parts(vectors.matrix(batch), bounds), codebooks):
                    found = nearest_entries(Boxes(part, LEAF), book)
                    total[:, 0] += found.counts
                    total[:, 1:] += found.sums
        flat = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["place", "total"])

    sums = rows.select("vector").mapInArrow(add, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    flat = np.array([r.total for r in sums.orderBy("place").collect()], np.int64)
    moved = []
    for book in codebooks:
        table, flat = np.split(flat, [len(book) * (book.shape[1] + 1)])
        table = table.reshape(len(book), -1)
        moved.append(np.where(table[:, :1] > 0, table[:, 1:] // np.maximum(table[:, :1], 1), book))
    return moved


def encode(rows: DataFrame, bounds: list[int], codebooks: list[np.ndarray]) -> DataFrame:
    """``rows`` with ``code`` (a byte per part) and ``error`` (squared distances in whole numbers) in place of ``vector``."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, error = [], np.zeros(batch.num_rows, np.int64)
                for part, book in zip(_parts(vectors.matrix(batch), bounds), codebooks):
                    codes.append(nearest_entries(Boxes(part, LEAF), book).codes)
                    error += np.square(part - book[codes[-1]]).sum(axis=1)
                packed = [row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)]
                kept = batch.drop_columns(["vector"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(packed, pa.binary()), pa.array(error)], [*kept.schema.names, "code", "error"])

    others = [f for f in rows.schema.fields if f.name != "vector"]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    return rows.select(*(f.name for f in others), "vector").mapInArrow(apply, ", ".join([*columns, "code binary", "error long"]))


def compress(
    embeddings: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """The code of every vector, and the codebooks (an array of entries per part).

    The rows are ``vec_id``, ``label``, ``code`` (a byte per part, so ``entries`` is 256 at most) and ``error``.
    Vectors that ``vectors.usable`` leaves out have no row. Repeated rows and equal or null ids count as often as they
    occur. With fewer vectors than ``entries`` the codebooks are shorter. An empty table gives no rows and no
    codebooks. Other columns are ignored.
    """
    columns = [F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding")]
    rows, length = vectors.usable(embeddings.select(*columns), "embedding", LARGEST)
    if not length:
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    bounds = part_bounds(length, min(parts, length))
    codebooks = first_codebooks(rows, bounds, entries)
    for _ in range(rounds):
        codebooks = lloyd_round(rows, bounds, codebooks)
    return encode(rows, bounds, codebooks), codebooks


def embeddings_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label and a digest of the codebooks."""
    coded, codebooks = compress(tables.read(spark, data_dir, "embeddings"))
    coded = tables.stage(coded, "vector_codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("vectors"))
    entries = ",".join(str(x) for book in codebooks for x in book.ravel())
    return join_per_key(coded, tables.stage(labels, "label_errors"), ["label"], "vectors").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )
