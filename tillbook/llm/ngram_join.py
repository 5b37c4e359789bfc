"""N-gram Jaccard join: a blocked sparse matrix product of documents by n-grams.

Rows are distinct shingle sets, columns are shingles, and a product of rows counts the
shingles that two texts share. Three size bounds keep the product small without losing a link:

1. Sets of n and m shingles link only if the smaller has at least the threshold's share of the larger.
2. Two linked sets share a shingle among the rarest ``n - ceil(threshold * n) + 1`` of each. Only
   those columns are multiplied to find candidates. Rarity comes from counters over all
   documents, in a table of fixed size; any order is correct, rare shingles first is fast.
3. Shared shingles found there plus all that can follow must reach the overlap needed.

Columns are dealt over tasks in ranges. A column with few documents gives candidate pairs, counted over all
columns. A column with many (large groups of near copies) gives a chain of edges, not pairs.
Candidates that hang together form clusters, and each cluster's rows are multiplied in full by
blocks of bounded size: a large cluster becomes many block pairs, spread over tasks, and
each returns only the edges that join what was apart.

A cluster of several blocks is first compared with a few of its own rows, the pivots. Most copies of one
text link with one of them, which settles them as one group at a cost in proportion to their number. Products
are then needed only for rows outside that group, among themselves and against the group.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import tables
from tillbook.llm.components import connected_components, local_roots
from tillbook.llm.words import shingle_sets

COUNTER_BITS = 22
COUNTER_PARTS = 64
PAIRS_UP_TO = 48
RANGE_ENTRIES = 250_000
BLOCK_ROWS = 2048
BLOCK_ENTRIES = 2_000_000
PIVOTS = 8
FILTER_BITS = 24


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set of hashes, signed; with the set's size it names the set."""
    return int(np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15)) ^ np.add.reduce(shingles)) - (1 << 63)


def _at_least(percent: int, n: np.ndarray) -> np.ndarray:
    """The smallest whole number that is at least percent % of n."""
    return -(-percent * n // 100)


def _profile(width: int):
    """Per document its set's identity and size, and per task the counters of all its shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        schema = pa.schema([("doc_id", pa.int64()), ("set_id", pa.int64()), ("n", pa.int64()), ("part", pa.int32()), ("counts", pa.binary())])
        for batch in tables.slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            cells = np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)
            cells, times = np.unique(cells, return_counts=True)
            counts[cells] += times.astype(np.uint32)
            none = [None] * len(sets)
            columns = [batch.column("doc_id").cast(pa.int64()), [_set_id(s) if len(s) else 0 for s in sets], [len(s) for s in sets], none, none]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        for part, cells in enumerate(np.split(counts, COUNTER_PARTS)):
            if cells.any():
                yield pa.RecordBatch.from_pylist([{"part": part, "counts": zlib.compress(cells.tobytes(), 1)}], schema=schema)

    return run


def _add_counters(table: pa.Table) -> pa.Table:
    total = np.zeros((1 << COUNTER_BITS) // COUNTER_PARTS, np.uint64)
    for blob in table.column("counts"):
        total += np.frombuffer(zlib.decompress(blob.as_py()), np.uint32)
    # Quarter steps of the binary logarithm fit a byte; 0 stays for shingles of a single document.
    level = np.where(total > 1, np.ceil(4 * np.log2(np.maximum(total, 1))), 0).astype(np.uint8)
    return pa.table({"part": table.column("part")[:1], "levels": pa.array([level.tobytes()], pa.binary())})


def _rare_columns(levels: bytes, percent: int, width: int, ranges: int):
    """The rarest shingles of every set, dealt into ranges of columns as packed arrays."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = np.frombuffer(levels, np.uint8)
        for batch in tables.slices(batches, most=1 << 20):
            seen, columns, owners, sizes = set(), [], [], []
            for s in shingle_sets(batch.column("text"), width):
                if not len(s) or (name := _set_id(s)) in seen:
                    continue
                seen.add(name)
                level = rarity[s >> np.uint64(64 - COUNTER_BITS)]
                most = len(s) - int(_at_least(percent, len(s))) + 1
                first = np.argsort(level, kind="stable")[:most]
                first = first[level[first] > 0]
                columns.append(s[first])
                owners.append(np.full(len(first), name, np.int64))
                sizes.append(np.full(len(first), len(s), np.int64))
            if not any(map(len, columns)):
                continue
            column, owner, size = map(np.concatenate, (columns, owners, sizes))
            # Multiplying the top half of the hash by the number of ranges deals columns evenly.
            place = ((column >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[order], prepend=np.uint64(ranges + 1)))
            packed = [np.split(x[order], cuts[1:]) for x in (column, owner, size.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(place[order][cuts].astype(np.int32))] + [pa.array([x.tobytes() for x in part], pa.binary()) for part in packed],
                names=["place", "columns", "owners", "sizes"],
            )

    return run


def _unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)


def _candidates(percent: int):
    """Multiply one range of columns: pairs with their shared columns, chains for crowded columns."""

    def run(table: pa.Table) -> pa.Table:
        column, owner, size = _unpack(table, "columns", np.uint64), _unpack(table, "owners", np.int64), _unpack(table, "sizes", np.int32).astype(np.int64)
        order = np.lexsort((owner, size, column))
        column, owner, size = column[order], owner[order], size[order]
        again = np.zeros(len(column), bool)
        again[1:] = (column[1:] == column[:-1]) & (owner[1:] == owner[:-1]) & (size[1:] == size[:-1])
        column, owner, size = column[~again], owner[~again], size[~again]
        _, start, length = np.unique(column, return_index=True, return_counts=True)
        crowded = np.repeat(length > PAIRS_UP_TO, length)
        pairs: list[np.ndarray] = []
        for k in range(1, min(PAIRS_UP_TO, int(length.max(initial=1)))):
            a = np.flatnonzero((column[k:] == column[:-k]) & ~crowded[k:] & (100 * size[:-k] >= percent * size[k:]))
            pairs.append(np.stack([owner[a], size[a], owner[a + k], size[a + k]], 1))
        a = np.flatnonzero((column[1:] == column[:-1]) & crowded[1:] & (100 * size[:-1] >= percent * size[1:]))
        chains = np.stack([owner[a], size[a], owner[a + 1], size[a + 1]], 1)
        if len(chains):
            names, ends = np.unique(chains[:, [0, 2]], return_inverse=True)
            ends = ends.reshape(-1, 2)
            root = local_roots(len(names), ends[:, 0], ends[:, 1])
            joined = np.flatnonzero(root != np.arange(len(names)))
            chains = np.stack([names[root[joined]], names[joined]], 1)
        found = np.concatenate(pairs) if pairs else np.zeros((0, 4), np.int64)
        swap = found[:, 0] > found[:, 2]
        found[swap] = found[swap][:, [2, 3, 0, 1]]
        found, shared = np.unique(found, axis=0, return_counts=True)
        none = np.zeros(len(chains), np.int64)
        data = [np.concatenate(x) for x in ((found[:, 0], chains[:, 0] if len(chains) else none), (found[:, 2], chains[:, 1] if len(chains) else none), (found[:, 1], none), (found[:, 3], none), (shared, none))]
        return pa.table([pa.array(x, pa.int64()) for x in data], names=["a", "b", "size_a", "size_b", "shared"])

    return run


def _needed(percent: int, a: str, b: str):
    """Overlap from which two sets of these sizes link."""
    return F.ceil((F.col(a) + F.col(b)) * percent / (100 + percent))


def _chosen_sets(bits: bytes, width: int):
    """Shingle sets of the documents that a small bitmap lets through."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(bits, np.uint8)
        for batch in tables.slices(batches):
            cell = _filter_cell(batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
            batch = batch.filter(pa.array((wanted[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1))
            if batch.num_rows:
                sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return run


def _filter_cell(ids: np.ndarray) -> np.ndarray:
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _bitmap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of a task's document ids, as one bitmap of fixed size."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        bits[_filter_cell(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))] = True
    if bits.any():
        yield pa.RecordBatch.from_pylist([{"bits": zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)}])


def _or_bitmaps(frame: DataFrame) -> bytes:
    """Merge the tasks' bitmaps, two megabytes each, one after the other."""
    total = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in frame.coalesce(16).mapInArrow(_bitmap, "bits binary").toLocalIterator():
        total |= np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return total.tobytes()


def _linked_pairs(percent: int):
    """The pairs of a row and a pivot that link."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for row, pivot in zip(batch.column("shingles"), batch.column("pivot_shingles")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (row, pivot))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _multiply(percent: int):
    """All rows of one block, or of two blocks against each other: the links that join what was apart."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("doc_id")
        ids = rows.column("doc_id").to_numpy()
        side = rows.column("block").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("shingles")]
        n = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), n)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times[column] > 1
        owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
        left, right = [], []
        if len(column):
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            overlap = np.zeros((len(sets), len(sets)), np.float32)
            for start in range(0, int(column[-1]) + 1, 1024):
                a, b = np.searchsorted(column, (start, start + 1024))
                some, rank = np.unique(owner[a:b], return_inverse=True)
                block = np.zeros((len(some), 1024), np.float32)
                block[rank, column[a:b] - start] = 1
                overlap[np.ix_(some, some)] += block @ block.T
            for i in range(len(sets)):
                shared = overlap[i, i + 1 :].astype(np.int64)
                linked = 100 * shared >= percent * (n[i] + n[i + 1 :] - shared)
                if side.min() != side.max():
                    linked &= side[i + 1 :] != side[i]
                hit = np.flatnonzero(linked) + i + 1
                left.append(np.full(len(hit), i))
                right.append(hit)
        root = local_roots(len(sets), np.concatenate(left), np.concatenate(right)) if left else np.arange(len(sets))
        joined = np.flatnonzero(root != np.arange(len(sets)))
        return pa.table({"a": pa.array(ids[root[joined]], pa.int64()), "b": pa.array(ids[joined], pa.int64())})

    return run


def jaccard_components(
    docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents that links between similar texts hold together.

    Two documents link when their sets of ``width``-word shingles (A to Z lower-cased) have a Jaccard
    similarity of at least ``percent`` %. Returns ``doc_id`` (a whole number), ``n_shingles`` and
    ``component_id``, the smallest id that links reach, one row per input row. Documents without words
    (null, empty or blank text) link with nothing. Equal texts link. Rows with a null id stay alone
    with a null component. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profile = tables.stage(
        texts.mapInArrow(_profile(width), "doc_id long, set_id long, n long, part int, counts binary"), "profile"
    )
    documents = profile.where("part is null").select("doc_id", "set_id", "n")
    sets = tables.stage(
        documents.where("n > 0 and doc_id is not null").groupBy("set_id", "n").agg(F.min("doc_id").alias("first_id")), "sets"
    )
    links = _similar_sets(spark, texts, profile, sets, percent, width)
    roots = connected_components(links)
    classes = sets.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_id", "n", F.coalesce("root", "first_id").alias("class_id")
    )
    return documents.join(classes, ["set_id", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("class_id"))).otherwise(F.col("doc_id")).alias("component_id")
    )


def _similar_sets(spark: SparkSession, texts: DataFrame, profile: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """Edges between first documents of similar, different sets; enough of them to keep all groups whole."""
    summed = profile.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(_add_counters, "part int, levels binary")
    parts = {row.part: row.levels for row in summed.collect()}
    empty = bytes((1 << COUNTER_BITS) // COUNTER_PARTS)
    levels = b"".join(parts.get(k, empty) for k in range(COUNTER_PARTS))
    entries = sets.agg(F.sum("n")).first()[0] or 0
    ranges = 16 + int(entries * (100 - percent) / 100 / RANGE_ENTRIES)

    found = tables.stage(
        texts.mapInArrow(_rare_columns(levels, percent, width, ranges), "place int, columns binary, owners binary, sizes binary")
        .groupBy("place")
        .applyInArrow(_candidates(percent), "a long, b long, size_a long, size_b long, shared long"),
        "candidates",
    )
    after = F.ceil(F.greatest("size_a", "size_b") * percent / 100) - 1
    pairs = (
        found.groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum("shared").alias("shared"))
        .where((F.col("shared") == 0) | (F.col("shared") + after >= _needed(percent, "size_a", "size_b")))
    )
    clusters = connected_components(pairs).withColumnRenamed("node", "set_id").withColumnRenamed("root", "cluster")
    members = tables.stage(
        sets.join(clusters, "set_id").select(F.col("first_id").alias("doc_id"), "cluster", "n"), "members"
    )

    def sets_of(chosen: DataFrame) -> DataFrame:
        run = _chosen_sets(_or_bitmaps(chosen.select("doc_id")), width)
        return texts.mapInArrow(run, "doc_id long, shingles binary").join(chosen, "doc_id")

    pivot_links, settled = _settle(members, sets_of, percent)
    sided = members.join(settled.withColumn("settled", F.lit(True)), "doc_id", "left").withColumn(
        "settled", F.coalesce("settled", F.lit(False))
    )
    blocks = sided.groupBy("cluster").agg(_blocks(~F.col("settled")).alias("open"), _blocks(F.col("settled")).alias("closed"))
    # Settled rows have blocks of their own, which meet open blocks but not each other.
    chosen = tables.stage(sided.join(blocks.where("open > 0"), "cluster"), "open_clusters")
    draw = F.xxhash64("doc_id")
    block = F.when(F.col("settled"), F.col("open") + F.pmod(draw, F.greatest("closed", F.lit(1)))).otherwise(F.pmod(draw, F.col("open")))
    others = F.sequence(F.lit(0), F.col("open") + F.when(F.col("settled"), 0).otherwise(F.col("closed")) - 1)
    rows = (
        sets_of(chosen)
        .withColumn("block", block.cast("int"))
        .select("doc_id", "shingles", "cluster", "block", F.explode(others).alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other")
    )
    links = rows.groupBy("cluster", "low", "high").applyInArrow(_multiply(percent), "a long, b long")
    return links.unionByName(pivot_links)


def _blocks(counted: Column) -> Column:
    """Blocks of bounded size for the counted rows of a group."""
    rows, entries = F.count_if(counted), F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0))
    return F.ceil(F.greatest(rows / BLOCK_ROWS, entries / BLOCK_ENTRIES)).cast("int")


def _settle(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of pivots in clusters of several blocks, and the ids in each such cluster's largest linked group."""
    spark = members.sparkSession
    large = members.groupBy("cluster").agg(_blocks(F.lit(True)).alias("blocks")).where("blocks > 1").select("cluster")
    rows = tables.stage(members.join(large, "cluster"), "large_clusters")
    if rows.isEmpty():
        return spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "doc_id long")
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("doc_id"), "doc_id")
    pivots = tables.stage(rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= PIVOTS).drop("nth"), "pivots")
    pivot_sets = sets_of(pivots).select("cluster", F.col("doc_id").alias("b"), F.col("shingles").alias("pivot_shingles"), F.col("n").alias("pivot_n"))
    pairs = (
        sets_of(rows)
        .join(pivot_sets, "cluster")
        .where(100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n"))
        .select(F.col("doc_id").alias("a"), "b", "shingles", "pivot_shingles")
    )
    links = tables.stage(pairs.mapInArrow(_linked_pairs(percent), "a long, b long").where("a <> b"), "pivot_links")
    grouped = rows.join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = grouped.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("size", "root"))["root"].alias("root"))
    return links, tables.stage(grouped.join(largest, ["cluster", "root"]).select("doc_id"), "settled")


def documents_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return jaccard_components(tables.read(spark, data_dir, "documents"))
