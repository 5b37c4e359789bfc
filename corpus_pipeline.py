"""From raw documents to a tokenised training mix: the stages and how to run them.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and read
back as the next stage's documents. All but the last return the columns of ``docs``.

A null text counts as empty, and a null id as an id like any other. Rows that share an id are one document to every
stage: they are kept, dropped and repeated together, and never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, exact_dedup, mixing, ngram_join, quality, tables


def _drop(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; a null id matches a null id."""
    unwanted = ids.select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(unwanted, docs["doc_id"].eqNullSafe(unwanted["dropped_id"]), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, tables.read(spark, data_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are equal apart from white space."""
    return _drop(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that similar texts link."""
    groups = ngram_join.jaccard_components(docs)
    return _drop(docs, groups.where("not component_id <=> doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target weight.

    A document stays as often as the mix takes its whole text, a part of it rounded to the nearest. Rows that
    share an id stay equally often.
    """
    mixed = mixing.mix(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    taken = mixed.select("mixed_id", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("times")).where("times > 0")
    copies = docs.join(taken, docs["doc_id"].eqNullSafe(taken["mixed_id"]))
    copy = F.explode(F.sequence(F.lit(1), taken["times"])).alias("copy")
    return copies.select(*(docs[c] for c in docs.columns), copy).toDF(*docs.columns, "copy of document").drop("copy of document")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (``ids``, packed 32-bit integers), their number, and digests of the ids and of the text they decode to."""
    return bpe.round_trip(docs, bpe.read_definition(), keep_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
