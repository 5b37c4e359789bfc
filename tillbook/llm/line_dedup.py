"""Lines that many documents share: drop them everywhere but in the first document.

Lines are exploded, normalised and hashed; the documents of every hash are counted, and the
places of lines over the threshold go back to their documents, which are put together again from the
places that are left. Only hashes and places are shuffled by line. Each text moves once, to meet
its places.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables
from tillbook.llm.joins import join_per_key

SPACES = " \t\n\x0b\x0c\r"
SHORTEST = 10
# Two 64-bit hashes make a line's key, so that different lines share one only by an accident that needs 2^64 lines.
KEY = ["line_hash", "line_check"]
# Documents are told apart by id and text: copies of a row lose the same lines, and texts that share an id keep their own places.
DOCUMENT = ["doc_id", "text_hash"]


def line_places(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Hashes and place (from 1) of every line of ``docs`` (doc_id, text) that is long enough to count.

    A line is compared without white space at its ends and with A to Z in lower case.
    """
    folded = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), "\n")
    lines = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(folded).alias("place", "line"))
    return (
        lines.withColumn("line", F.btrim("line", F.lit(SPACES)))
        .where(F.char_length("line") >= shortest)
        .select(*DOCUMENT, F.xxhash64("line").alias("line_hash"), F.xxhash64(F.lit(1), "line").alias("line_check"), (F.col("place") + 1).alias("place"))
    )


def drop_shared_lines(
    docs: DataFrame, least_documents: int = 2, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the lines that at least ``least_documents`` documents hold.

    The document with the smallest id keeps them, all its repeats of them included. Lines of fewer than ``shortest``
    characters always stay. Returns ``doc_id``, ``text``, ``n_lines`` (before dropping) and ``n_dropped``, one row per
    row of ``docs``. A null or empty text is one empty line. Rows that share an id are one document in the
    count. Rows without an id keep all lines and count for no other. Other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    places = tables.stage(line_places(texts, shortest), "line_places")
    shared = places.groupBy(*KEY).agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    shared = tables.stage(shared.where(F.col("documents") >= least_documents).drop("documents"), "shared_lines")
    dropped = (
        join_per_key(places, shared, KEY, "lines")
        .where("doc_id != first_id")
        .groupBy(*DOCUMENT)
        .agg(F.collect_set("place").alias("dropped"))
    )
    split = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size("lines")), "dropped"), lambda place: F.element_at("lines", place))
    return split.join(dropped, DOCUMENT, "left").select(
        "doc_id",
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without shared lines, as digests of what is left of them."""
    kept = drop_shared_lines(tables.read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
