"""Exact duplicates by a tree-merge of sorted digest runs.

Every text becomes a small digest row. Rows start spread over parts by document, each
part a sorted run with one row per distinct text. The number of a part has a third of its bits
settled in each of three rounds: parts that differ in these bits alone exchange shares of their runs, chosen by the
same bits of the digest, and merge what they receive. Each merge keeps the best row of a text and adds up
its copies. After the last round a text lies in one part. A text that fills a third
of the table sends a handful of rows per part and round, never its whole group.

The number of parts doubles with the table, so that a task's run keeps its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables

SPACES = " \t\n\x0b\x0c\r"
# A digest alone decides nothing: rows merge only if a second hash and the length agree too.
KEY = ["digest", "check", "letters"]
ROUNDS = 3
# At least 64 parts; more once a part would hold more than this many documents.
LEAST_BITS = 6
PART_ROWS = 2_000_000


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: digests of its text without white space, and its original length."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, SPACES, "")
    return docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("chars"), bare.alias("bare")).select(
        "doc_id",
        "chars",
        F.unhex(F.sha2(F.col("bare"), 256)).alias("digest"),
        F.xxhash64("bare").alias("check"),
        F.char_length("bare").alias("letters"),
    )


def _merge(runs: DataFrame, part: Column, parts: int) -> DataFrame:
    """Send each row to its next part, one task each, sort there, and merge the rows of one text."""
    return (
        runs.withColumn("part", part.cast("int"))
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", *KEY)
        .groupBy("part", *KEY)
        .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    )


def merge_runs(rows: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The best row and the number of copies of every distinct text.

    ``rows`` are stored digests; they are counted first.
    """
    bits = max(LEAST_BITS, (rows.count() // part_rows).bit_length())
    parts = 2**bits
    best = F.struct((-F.col("chars")).alias("shortness"), F.col("doc_id").alias("keep_id"))
    runs = (
        rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
        .groupBy("part", *KEY)
        .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("copies"))
    )
    for first in range(ROUNDS):
        settled = sum(1 << bit for bit in range(first, bits, ROUNDS))
        runs = _merge(runs, F.col("part").bitwiseAND(F.lit(parts - 1 - settled)) + F.col("check").bitwiseAND(F.lit(settled)), parts)
    return runs.select(*KEY, "best.keep_id", F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays of every group of texts that are equal apart from white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the group's row with the most
    characters, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the text
    without white space. Null texts count as empty, and empty texts are equal to each other.
    A null id sorts before all others; rows that share an id are kept or dropped together.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    rows = tables.stage(digests(docs, id_col, text_col), "digests")
    return rows.join(merge_runs(rows), KEY).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def documents_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(tables.read(spark, data_dir, "documents"))
