"""Quality rules as weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains. No rule
decides alone: expectation-maximisation over the votes of all texts estimates how often each rule is
right, and a text stays if its posterior probability of being good is at least one half.

Texts with equal votes have equal posteriors. So the estimation needs only how often each
combination of votes occurs, at most 3 to the power of the number of rules, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables
from tillbook.llm.words import text_bytes, windows, words

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEPT_FROM = 0.5
# Rule: (good up to, bad from) of a ratio in which less is better; between them it abstains.
RULES = {
    "symbols_per_word": (0.05, 0.25),
    "marks_per_letter": (0.06, 0.1),
    "words_with_odd_marks": (0.05, 0.25),
    "exclamations_per_word": (0.05, 0.3),
    "capitals_per_letter": (0.2, 0.5),
    "repeated_lines": (0.1, 0.3),
    "repeated_words": (0.2, 0.4),
    "odd_word_length": (0.0, 3.0),
    "words_per_sentence_end": (60.0, 200.0),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _lookup(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = _lookup(b" \t\n\x0b\x0c\r")
_SYMBOL = _lookup(b"#*$%&|<>")
_CAPITAL = _lookup(range(65, 91))
_DIGIT = _lookup(range(48, 58))
_LETTER = _lookup([*range(65, 91), *range(97, 123), *range(0xC0, 256)])
_INNER = _lookup(range(0x80, 0xC0))  # later bytes of a code point
_STOP = _lookup(b".!?")
_MARK = _lookup(range(33, 127)) & ~_LETTER & ~_DIGIT
_ODD_MARK = _MARK & ~_lookup(b".,;:?'\"()-")


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those among them that equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window found twice or more."""
    every = windows(hashes, 3)
    if not len(every):
        return 0
    _, which, times = np.unique(every, return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts behind the rules for every text, and the votes as one base-3 number."""
    raw, at = text_bytes(column)
    found = words(column)

    def per_text(is_counted: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(is_counted)])[at])

    n_words = np.diff(found.first)
    lines = np.array([_repeated_lines(t or "") for t in column.to_pylist()], np.int64).reshape(-1, 2)
    repeated = np.array([_repeated_words(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:])], np.int64)
    chars = per_text(~_SPACE[raw] & ~_INNER[raw])
    symbols, letters = per_text(_SYMBOL[raw]), np.maximum(per_text(_LETTER[raw]), 1)
    odd = np.concatenate([[0], np.cumsum(_ODD_MARK[raw])])
    odd_words = np.diff(np.concatenate([[0], np.cumsum(odd[found.ends] > odd[found.starts])])[found.first])
    some = np.maximum(n_words, 1)
    length = chars / some
    ratios = {
        "symbols_per_word": symbols / some,
        "marks_per_letter": per_text(_MARK[raw]) / letters,
        "words_with_odd_marks": odd_words / some,
        "exclamations_per_word": per_text(raw == 33) / some,
        "capitals_per_letter": per_text(_CAPITAL[raw]) / letters,
        "repeated_lines": lines[:, 1] / np.maximum(lines[:, 0], 1),
        "repeated_words": repeated / some,
        "odd_word_length": np.maximum(np.maximum(3 - length, length - 10), 0),
        "words_per_sentence_end": n_words / np.maximum(per_text(_STOP[raw]), 1),
    }
    votes = np.zeros(len(column), np.int64)
    for name, (good, bad) in RULES.items():
        votes = votes * 3 + np.where(ratios[name] <= good, 1, np.where(ratios[name] >= bad, 2, 0))
    return {"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines[:, 1], "n_repeat_words": repeated, "votes": votes}


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        values = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(values[c], pa.int64()) for c in [*COUNTS, "votes"])], names=["doc_id", *COUNTS, "votes"]
        )


def posteriors(votes: np.ndarray, times: np.ndarray, rules: int = len(RULES), rounds: int = 200) -> np.ndarray:
    """Probability of being good for every combination of votes, by expectation-maximisation.

    Rules are taken to err independently. A bad text mostly fails one or two rules and passes
    the others, so the start is that rules hardly ever blame a good text and catch a quarter of the bad
    ones; this also fixes which of the two classes is the good one.
    """
    digits = votes[:, None] // 3 ** np.arange(rules - 1, -1, -1) % 3
    good, bad = (digits == 1).astype(float), (digits == 2).astype(float)
    share = 0.8
    # How often a rule calls a good text good, and a bad text bad.
    on_good, on_bad = np.full(rules, 0.99), np.full(rules, 0.25)
    chance = np.full(len(votes), share)
    for _ in range(rounds):
        for_good = np.log(share) + good @ np.log(on_good) + bad @ np.log(1 - on_good)
        for_bad = np.log(1 - share) + good @ np.log(1 - on_bad) + bad @ np.log(on_bad)
        chance = 1 / (1 + np.exp(np.clip(for_bad - for_good, -500, 500)))
        g, b = times * chance, times * (1 - chance)
        share = np.clip(g.sum() / times.sum(), 0.05, 0.95)
        on_good = np.clip((g @ good + 9) / (g @ (good + bad) + 10), 0.6, 0.999)
        on_bad = np.clip((b @ bad + 1) / (b @ (good + bad) + 5), 0.05, 0.999)
    return chance


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, hard limits and the weakly supervised verdict of every text.

    ``base_failed`` marks texts with under 50 words or with more than half of their words in repeated
    three-word windows. ``kept`` is false for those, and else whether ``good_chance`` is at least one half.
    Null texts have no words. Every row gives one row; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = tables.stage(
        rows.mapInArrow(_measured, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in [*COUNTS, "votes"])), "rule_votes"
    )
    seen = measured.where(f"n_words >= {FEWEST_WORDS}").groupBy("votes").count().orderBy("votes").collect()
    votes, times = np.array([r[0] for r in seen], np.int64), np.array([r[1] for r in seen], float)
    chances = posteriors(votes, times) if len(seen) else np.zeros(0)
    # At most one row for each combination of votes: 3^9 rows.
    table = spark.createDataFrame([(int(v), float(c)) for v, c in zip(votes, chances)], "votes long, good_chance double")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(F.broadcast(table), "votes", "left").select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & (F.coalesce("good_chance", F.lit(0.0)) >= KEPT_FROM)).alias("kept"),
        "good_chance",
    )


def documents_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all documents."""
    return judge(tables.read(spark, data_dir, "documents"))
