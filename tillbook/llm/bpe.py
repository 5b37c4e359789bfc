"""Byte-pair encoding with a segment tree over adjacent pair ranks.

Each leaf of the tree holds the merge rank of one adjacent pair, so the root names the leftmost
pair of lowest rank. A merge changes three leaves and the nodes above them; encoding stops when no pair is
left that can merge. The cost of a word grows as n log n, however long it is.

Merges never cross white space, so a task keeps the ids of the chunks it has met, and the
new words of many texts are merged side by side in numpy, one tree per word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_CHUNKS = 700_000
_NONE = 1 << 62
_PLACE_BITS = 32
# These count as white space for str.split, but not for tokenizers.
_NOT_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Merges:
    """Merge ranks of pairs of ids, looked up for whole arrays at once."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        """``pairs`` holds left id, right id and the id they become, in order of rank."""
        left, right, self.becomes = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], _NONE)
        self.order = np.append(self.order, 0)

    def ranks(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair as one number, so that the least is the leftmost of lowest rank."""
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.order[at] << _PLACE_BITS | place, _NONE)


def merge_words(ids: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge the adjacent pairs of every row until none can merge.

    Rows are words of letter ids, filled up with -1; merged-away places become -1 too. One segment
    tree per row holds the ranks, and all rows take their next merge together.
    """
    ids = ids.copy()
    rows, count = ids.shape
    width = 1 << (count - 1).bit_length()
    tree = np.full((rows, 2 * width), _NONE)
    tree[:, width : width + count - 1] = merges.ranks(ids[:, :-1], ids[:, 1:], np.arange(count - 1))
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    def put(row: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
        node = width + place
        tree[row, node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    after = np.tile(np.arange(1, count + 1), (rows, 1))
    before = np.tile(np.arange(-1, count), (rows, 1))
    row = np.flatnonzero(tree[:, 1] != _NONE)
    while len(row):
        best = tree[row, 1]
        here = best & ((1 << _PLACE_BITS) - 1)
        gone = after[row, here]
        ids[row, here] = merges.becomes[best >> _PLACE_BITS]
        ids[row, gone] = -1
        follower = after[row, gone]
        after[row, here] = follower
        before[row, follower] = here
        next_id = np.where(follower < count, ids[row, np.minimum(follower, count - 1)], -1)
        put(row, gone, _NONE)
        put(row, here, merges.ranks(ids[row, here], next_id, here))
        earlier = before[row, here]
        some = earlier >= 0
        left = row[some], earlier[some]
        put(*left, merges.ranks(ids[left], ids[left[0], here[some]], earlier[some]))
        row = row[tree[row, 1] != _NONE]
    return ids


class Tokenizer:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file's text.

    Covers byte-level BPE with word ends, lower-casing and a split pattern. ``known`` maps chunks without
    white space to their ids, packed as little-endian 32-bit integers.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.inner = np.array([vocabulary[letter] for letter in byte_letters()])
        self.last = np.array([vocabulary[letter + (model.get("end_of_word_suffix") or "")] for letter in byte_letters()])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: token for token, i in [*vocabulary.items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return _SPACE.split(text) if _NOT_SPACE.search(text) else text.split()

    def _words(self, chunk: str) -> list[str]:
        """Split a chunk by the pattern; letters, and letters before a full stop or comma, need no search."""
        if chunk.isalpha():
            return [chunk]
        if chunk[-1:] in (".", ",") and chunk[:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        return self.words.findall(chunk)

    def _learn(self, chunks: Iterable[str]) -> None:
        """Add the ids of new chunks, merging their new words together, short ones with short ones."""
        parts = {chunk: self._words(chunk) for chunk in chunks}
        by_width: dict[int, list[str]] = {}
        for word in {word for words in parts.values() for word in words if word not in self.known}:
            by_width.setdefault(max(3, (len(word.encode()) - 1).bit_length()), []).append(word)
        for width, words in by_width.items():
            step = max(1, (1 << 18) >> width)
            for start in range(0, len(words), step):
                some = words[start : start + step]
                raw = [word.encode() for word in some]
                lengths = np.array([len(r) for r in raw])
                letters = np.frombuffer(b"".join(raw), np.uint8)
                ends = np.cumsum(lengths)
                ids = self.inner[letters]
                ids[ends - 1] = self.last[letters[ends - 1]]
                grid = np.full((len(some), 1 << width), -1)
                grid[np.arange(1 << width) < lengths[:, None]] = ids
                grid = merge_words(grid, self.merges)
                kept = grid >= 0
                packed = grid[kept].astype("<u4").tobytes()
                stops = (4 * np.cumsum(kept.sum(1))).tolist()
                self.known.update((word, packed[a:b]) for word, a, b in zip(some, [0, *stops], stops))
        for chunk, words in parts.items():
            if len(words) != 1 or words[0] != chunk:
                self.known[chunk] = b"".join([self.known[word] for word in words])

    def encode(self, texts: list[str], special: bool = True) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers.

        Special tokens in it are kept whole, or with ``special`` off encoded like any other text.
        """
        if len(self.known) >= REMEMBERED_CHUNKS:
            self.known.clear()
        split = []
        for text in texts:
            if not special or self.special_pattern is None or not self.special_pattern.search(text):
                split.append(self._chunks(text))
                continue
            pieces = []
            for piece in self.special_pattern.split(text):
                if piece in self.special:
                    self.known["\n" + piece] = np.array([self.special[piece]], "<u4").tobytes()
                    pieces.append("\n" + piece)
                else:
                    pieces += self._chunks(piece)
            split.append(pieces)
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def decode(self, packed: bytes) -> str:
        """The tokens' names with spaces between them, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for all tasks of a worker."""
    return Tokenizer(definition)


def read_definition(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file, read where the job starts; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian 32-bit integers) of every text; null texts have no ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(definition).encode
        for batch in tables.slices(batches, most=1 << 20):
            ids = pa.array(encode(tables.texts_of(batch)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def round_trip(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens`` and digests of the ids and of the decoded text.

    With ``keep_ids`` the column ``ids`` holds the ids as packed little-endian 32-bit integers.
    Null texts count as empty. Every row gives one row; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(definition)
        for batch in tables.slices(batches, most=1 << 20):
            packed = own.encode(tables.texts_of(batch))
            columns = [
                pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()),
                pa.array([hashlib.sha256(own.decode(ids).encode()).hexdigest() for ids in packed], pa.string()),
            ]
            kept = [pa.array(packed, pa.binary())] if keep_ids else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *kept], names=names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]
    # One function does all: two in a row would take two Python workers, each with its own tokenizer, for every task.
    return rows.mapInArrow(run, schema)


def documents_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return round_trip(tables.read(spark, data_dir, "documents"), read_definition())
