"""Token sequences written in training order, as binary shards of fixed stride.

Texts are encoded, joined with an end token between them and cut into sequences of equal length. A
keyed permutation gives every sequence its slot in the training order: a Feistel network over the next
even number of bits, walked on while it leaves the range. It needs no sort and no table, and anyone with the
key can compute it. Slots fill shards in order, so sequence s lies at byte ``s % per_shard * stride`` of shard
``s // per_shard``, and a reader starts anywhere with one seek.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, tables
from tillbook.llm.words import mix
from tillbook.session import job_folder

SEQUENCE_BYTES = 2048
SHARD_SEQUENCES = 8192
ROUNDS = 6
# Byte-level token ids are the UTF-8 bytes; 255 is in no UTF-8 text and ends each document.
END_OF_TEXT = b"\xff"
END_TOKEN = "<|endoftext|>"


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequences ``index`` of ``count``: a different one for each, in keyed order."""
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots = np.array(index, np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> half, slots[walking] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & low)
        slots[walking] = left << half | right
        walking = slots >= count
    return slots.astype(np.int64)


def byte_ids(texts: list[str]) -> list[bytes]:
    """Byte-level token ids."""
    return [text.encode() for text in texts]


def vocabulary_ids(definition: str) -> tuple[Callable[[list[str]], list[bytes]], bytes]:
    """An encoder to the ids of a tokenizer file's text, and its end token; ids take two bytes, or four in large vocabularies.

    A text may spell out a special token. Its letters are encoded as such, so only real ends of texts have the end token.
    """
    own = bpe.tokenizer(definition)
    kind = "<u2" if len(own.names) <= 1 << 16 else "<u4"

    def encode(texts: list[str]) -> list[bytes]:
        return [np.frombuffer(ids, "<u4").astype(kind).tobytes() for ids in bpe.tokenizer(definition).encode(texts, special=False)]

    return encode, np.array([own.special[END_TOKEN]], kind).tobytes()


def _sequences(encode: Callable[[list[str]], list[bytes]], end: bytes, size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[list[int | None]]]]:
    """Cut a task's texts into sequences, and name the documents in each. The last one is filled up with end tokens."""
    rest, owners = b"", []
    for batch in tables.slices(batches, most=1 << 20):
        encoded = encode(tables.texts_of(batch))
        data = rest + b"".join(x for ids in encoded for x in (ids, end))
        ends = np.cumsum([len(ids) + len(end) for ids in encoded]) + len(rest)
        starts = np.concatenate([[len(rest)], ends[:-1]])
        ids = batch.column("doc_id").to_pylist()
        full = len(data) // size
        first = np.searchsorted(ends, np.arange(full + 1) * size, "right")
        last = np.searchsorted(starts, np.arange(1, full + 2) * size, "left")
        named = [ids[a:b] for a, b in zip(first, last)]
        named[0] = owners + named[0]
        yield [data[i * size : (i + 1) * size] for i in range(full)], named[:full]
        rest, owners = data[full * size :], named[full] if len(data) > full * size else []
    if rest:
        yield [rest + end * ((size - len(rest)) // len(end))], [owners]


def write_in_training_order(
    docs: DataFrame,
    folder: str,
    key: int = 1,
    encode: Callable[[list[str]], list[bytes]] = byte_ids,
    end: bytes = END_OF_TEXT,
    sequence_bytes: int = SEQUENCE_BYTES,
    shard_sequences: int = SHARD_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all texts as shards into a shared folder and return where each sequence went.

    ``encode`` gives the packed token ids of texts, ``end`` the packed id that ends a text; the length of
    ``end`` must divide ``sequence_bytes``. Returns ``slot``, ``shard``, ``byte_offset`` and ``doc_ids`` (the
    documents with tokens in it, in order), one row per sequence. Each text is in there once and
    whole. Null and empty texts are an end token alone. Texts are joined in the order of the input's
    rows, so the same files, splits and key give the same shards. Texts are encoded once, into a staged table. An
    empty table writes nothing. Shards appear under their names only when complete, so a task may run twice.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId(), 0
        for data, named in _sequences(encode, end, sequence_bytes, batches):
            places = np.arange(done, done + len(data))
            done += len(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(data), task)), pa.array(places), pa.array(named, pa.list_(pa.int64())), pa.array(data, pa.binary())],
                names=["task", "place", "doc_ids", "tokens"],
            )

    sequences = tables.stage(rows.mapInArrow(cut, "task long, place long, doc_ids array<long>, tokens binary"), "sequences", "zstd")
    # One row per input split.
    counts = {r.task: r.sequences for r in sequences.groupBy("task").agg(F.count("*").alias("sequences")).collect()}
    starts, total = {}, 0
    for task in sorted(counts):
        starts[task], total = total, total + counts[task]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)  # packs ids closer than the shuffle's own compression
        for batch in batches:
            first = np.array([starts[task] for task in batch.column("task").to_pylist()], np.int64)
            packed = [codec.compress(tokens.as_buffer(), asbytes=True) for tokens in batch.column("tokens")]
            slots = permute(first + batch.column("place").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots // shard_sequences), pa.array(slots), batch.column("doc_ids"), pa.array(packed, pa.binary())],
                names=["shard", "slot", "doc_ids", "tokens"],
            )

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        shard = table.column("shard")[0].as_py()
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{path}/shard-{shard:08d}.bin"
        codec = pa.Codec("zstd")
        draft = f"{name}.{TaskContext.get().taskAttemptId()}"
        with files.open_output_stream(draft) as out:
            for tokens in table.column("tokens"):
                out.write(codec.decompress(tokens.as_buffer(), sequence_bytes))
        files.move(draft, name)
        offset = pa.array((table.column("slot").to_numpy() - shard * shard_sequences) * sequence_bytes)
        return pa.table([table.column("slot"), table.column("shard"), offset, table.column("doc_ids")], names=["slot", "shard", "byte_offset", "doc_ids"])

    # The permutation fills every shard with equally many sequences, so groups are even and small.
    placed = sequences.mapInArrow(place, "shard long, slot long, doc_ids array<long>, tokens binary")
    written = placed.groupBy("shard").applyInArrow(write, "slot long, shard long, byte_offset long, doc_ids array<long>")
    return tables.stage(written, "shard_index") if total else spark.createDataFrame([], written.schema)


def read_sequences(folder: str, start: int, sequence_bytes: int = SEQUENCE_BYTES, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[bytes]:
    """Sequences in training order from slot ``start`` on, to begin or resume a training run."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    shard, skip = divmod(start, shard_sequences)
    while files.get_file_info(name := f"{path}/shard-{shard:08d}.bin").type == pyarrow.fs.FileType.File:
        with files.open_input_file(name) as source:
            source.seek(skip * sequence_bytes)
            while tokens := source.read(sequence_bytes):
                yield tokens
        shard, skip = shard + 1, 0


def documents_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of vocabulary ids in training order, in a new folder of shards; ``path`` names each shard."""
    folder = job_folder(spark, "training_order")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    encode, end = vocabulary_ids(bpe.read_definition())
    index = write_in_training_order(tables.read(spark, data_dir, "documents"), folder, encode=encode, end=end)
    return index.withColumn("path", F.format_string(f"{folder.replace('%', '%%')}/shard-%08d.bin", "shard"))
