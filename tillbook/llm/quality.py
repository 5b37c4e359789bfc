"""Text quality by compression.

Two zstandard dictionaries, one of good and one of bad labelled text, compress every
block of a text. A block that the good dictionary shortens more reads like good text. The
normalised difference of the two sizes, over the text and in its worst blocks, and the good size per
byte (very small for endless repetition) go through a logistic regression fitted on labelled
texts that no dictionary has seen, which makes the score a calibrated probability.

Blocks are compressed in three views: the bytes themselves; letters reduced to their
kind, which shows shouting and symbol noise in any language; and the same with each
run of letters as one, which shows how words and punctuation alternate.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables
from tillbook.llm.labelled import Logistic, fold, sample

FOLDS, HELD_OUT = 5, 0
DICTIONARY_DOCS = 1000
CALIBRATION_DOCS = {0: 1500, 1: 2500}
BLOCKS_PER_DOC = 12
PASSING_SCORE = 0.3

# Lower-case letters and the first byte of any other letter, capitals, digits.
_KINDS = bytes(
    97 if 97 <= b < 123 or b >= 0xC0 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256)
)
_LATER_BYTES = bytes(range(0x80, 0xC0))
_WORD = re.compile(rb"A+a*|a+")


def _kinds(text: bytes) -> bytes:
    return text.translate(_KINDS, _LATER_BYTES)


def _pattern(text: bytes) -> bytes:
    return _WORD.sub(lambda word: word[0][:1], _kinds(text))


# View, bytes in a block, bytes of a dictionary.
VIEWS = ((bytes, 1024, 65536), (_kinds, 256, 65536), (_pattern, 128, 32768))


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, max(len(text), 1), size)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def build_dictionaries(good: list[str], bad: list[str], view, block: int, size: int) -> tuple[bytes, bytes]:
    """Dictionaries of good and bad blocks in one view.

    Bad texts often hold good passages. After a first round, only those bad blocks stay in the dictionary
    that it shortens more than the good dictionary does.
    """

    def pool(texts: list[str]) -> list[bytes]:
        draw = random.Random(3)
        blocks = []
        for text in texts:
            own = _blocks(view(text.encode()), block)
            blocks += draw.sample(own, min(BLOCKS_PER_DOC, len(own)))
        draw.shuffle(blocks)
        return blocks

    good_data = b"\n".join(pool(good))[-size:]
    bad_blocks = pool(bad)
    bad_data = b"\n".join(bad_blocks)[-size:]
    by_good = _compressor(good_data)
    for _ in range(2):
        by_bad = _compressor(bad_data)
        telling = [b for b in bad_blocks if len(by_good.compress(b)) >= len(by_bad.compress(b)) + 2]
        bad_data = b"\n".join(telling)[-size:] or bad_data
    return good_data, bad_data


@dataclass
class QualityModel:
    """Dictionaries of every view and the calibration; small enough to ship with each task."""

    dictionaries: list[tuple[bytes, bytes]]
    calibration: Logistic | None
    base_rate: float

    def features(self, texts: Iterable[str]) -> np.ndarray:
        pairs = [(_compressor(good), _compressor(bad)) for good, bad in self.dictionaries]
        rows = []
        for text in texts:
            raw, row = text.encode(), []
            for (view, block, _), (good, bad) in zip(VIEWS, pairs):
                blocks = _blocks(view(raw), block)
                by_good = np.array([len(good.compress(b)) for b in blocks], float)
                by_bad = np.array([len(bad.compress(b)) for b in blocks], float)
                length = np.array([max(len(b), 1) for b in blocks])
                lean = np.sort((by_bad - by_good) / np.maximum(by_bad, by_good))
                density = np.sort(by_good / length)
                all_good, all_bad = by_good.sum(), by_bad.sum()
                row += [(all_bad - all_good) / max(all_bad, all_good), lean[0], lean[len(lean) // 4]]
                # Both very dense and very loose text is odd, so density counts squared as well.
                size = [min(x, 1.0) for x in (all_good / length.sum(), density[0], density[len(density) // 4])]
                row += [*size, *(x * x for x in size)]
            rows.append(row)
        return np.array(rows)

    def score(self, texts: list[str]) -> np.ndarray:
        if self.calibration is None:
            return np.full(len(texts), self.base_rate)
        return self.calibration.score(self.features(texts))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled texts outside the held-out fold.

    With fewer than four texts of either label there is nothing to tell apart, and every text
    gets the share of good ones among the labelled.
    """
    most = {value: DICTIONARY_DOCS + count for value, count in CALIBRATION_DOCS.items()}
    texts = sample(docs, labels, "quality", most, FOLDS, HELD_OUT)
    known = len(texts[0]) + len(texts[1])
    rate = len(texts[1]) / known if known else 0.5
    if min(len(texts[0]), len(texts[1])) < 4:
        return QualityModel([], None, rate)
    cut = {value: min(DICTIONARY_DOCS, len(own) // 2) for value, own in texts.items()}
    dictionaries = [build_dictionaries(texts[1][: cut[1]], texts[0][: cut[0]], *view) for view in VIEWS]
    model = QualityModel(dictionaries, None, rate)
    rest = texts[0][cut[0] :] + texts[1][cut[1] :]
    marks = np.repeat([0, 1], [len(texts[0]) - cut[0], len(texts[1]) - cut[1]])
    model.calibration = Logistic.fit(model.features(rest), marks, ridge=1.0)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.3 or more) of every text.

    The score is the probability that a text is good. Null and empty texts get the score of an empty
    text. Every row gives one row, repeated and null ids included; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            scores = pa.array(model.score(tables.texts_of(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), scores], names=["doc_id", "held_out", "score"])

    held_out = F.coalesce(fold(id_col, FOLDS) == HELD_OUT, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= PASSING_SCORE).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores 0.3 or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, text_col):
            yield batch.filter(pa.array(model.score(tables.texts_of(batch, text_col)) >= PASSING_SCORE))

    return docs.mapInArrow(run, docs.schema)


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from their labels."""
    docs = tables.read(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, tables.read(spark, data_dir, "labels")))
