"""Small tables of documents with the oddities that every operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Columns with names that operators use inside.
CLASHING = ["score", "held_out", "size", "target", "digest", "part", "copies", "n", "set_id", "place", "start", "votes", "ids", "slot", "keep_id", "component_id", "host", "wrapper", "copy", "times"]


def sentence(seed: int, words: int) -> str:
    """Invented words that differ from seed to seed."""
    state, out = seed * 7919 + 1, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append("".join("bcdfglmnprst"[state >> k & 7] + "aeiou"[(state >> k) % 5] for k in (3, 9, 15)))
    return " ".join(out)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and empty texts, a very long one, repeated rows, nulls in every other column, clashing columns."""
    long_text = sentence(5, 60_000)
    rows = [
        (1, sentence(1, 80), "en", "a", 1),
        (2, sentence(1, 80).replace(" ", "\n"), "en", "a", 1),
        (3, None, "en", "b", None),
        (4, "", None, None, 0),
        (5, " \t\n", "en", "b", 3),
        (6, long_text, "en", "c", len(long_text)),
        (7, sentence(2, 3), "de", None, 9),
        (7, sentence(2, 3), "de", None, 9),
        (8, "Ünïcödé 😀 " + sentence(3, 60), None, "c", 5),
        (None, sentence(4, 60), "en", "a", 5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", *(f"'x' AS {name}" for name in CLASHING))


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
