"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words. Sources win blocks by the highest
quotients target / (2k - 1), which gives whole numbers of blocks. A source's documents form
a stream in seeded random order, and its blocks are the first ones of that stream, read again
from the start when the source gives more than it has. Every output shard has its quota of each
source's blocks, the next ones of the stream. What each document adds, and to which shards, follows
from its place in the stream, so no block is ever listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import tables

MOST_REPEATS = 3
BLOCK_WORDS = 16
DOCS_PER_RUN = 20_000
SHARDS = 64


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Words of every document; a null text has none."""
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), words.cast("long").alias("size")
    )


def targets(sizes: DataFrame) -> DataFrame:
    """Per source its size, its number of documents and the words that the mix wants from it.

    Sources in code point order, null last, weigh 1, 2, 3, repeating. A target stops at three times
    the source's size; what it leaves goes to the others by weight. The level at which all targets
    add up to the total is the largest of the levels found by capping sources in order of
    cap / weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    filling = Window.orderBy("full_at", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("weight", F.pmod(F.col("place") - 1, F.lit(3)) + 1)
        .withColumn("most", F.col("source_size") * MOST_REPEATS)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after),
        )
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "place", "source_size", "source_docs", "total", "target")
    )


def block_quotas(wanted: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of each source by highest quotients; all blocks together hold the total size.

    Dividing targets by the block size and rounding gives each source's blocks up to a margin that follows
    from its share and the number of sources, so only quotients within that margin are ranked.
    """
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("quotient"), "place")
    near = (
        wanted.where("target > 0")
        .withColumn("sources", F.count(F.lit(1)).over(everything))
        .withColumn("margin", F.ceil(F.col("target") / F.col("total") * (2 * F.col("sources") + 1)) + 1)
        .withColumn("about", F.floor(F.col("target") / block_words + 0.5))
        .withColumn("sure", F.greatest(F.col("about") - F.col("margin"), F.lit(0)))
        .withColumn("left", F.ceil(F.col("total") / block_words) - F.sum("sure").over(everything))
    )
    won = (
        near.select("place", "target", "left", F.explode(F.sequence(F.col("sure") + 1, F.col("about") + F.col("margin"))).alias("k"))
        .withColumn("quotient", F.col("target") / (2 * F.col("k") - 1))
        .withColumn("rank", F.row_number().over(ranked))
        .where("rank <= left")
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("extra"))
    )
    return (
        wanted.join(near.select("place", "sure"), "place", "left")
        .join(won, "place", "left")
        .withColumn("blocks", F.coalesce(F.col("sure"), F.lit(0)) + F.coalesce(F.col("extra"), F.lit(0)))
        .drop("sure", "extra")
    )


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Blocks of each source in each of ``shards`` output shards, even to within one block."""
    return quotas.select("source", "blocks", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).select(
        "source",
        "shard",
        (F.floor(F.col("blocks") * (F.col("shard") + 1) / shards) - F.floor(F.col("blocks") * F.col("shard") / shards)).alias("blocks"),
    )


def shard_of(block: Column, blocks: Column, shards: int) -> Column:
    """The shard whose quota by :func:`shard_quotas` holds a source's block number ``block``, from 0."""
    return F.floor(((block + 1) * shards - 1) / blocks).cast("int")


def mix(
    docs: DataFrame,
    seed: int = 7,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shards: int = SHARDS,
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source), ``taken``, ``source`` and ``shards``: per copy
    that the mix takes of the document, the output shard in which it begins.
    Null texts and texts without words have size 0 and give nothing; documents without a source form
    one source. Equal ids are ordered by size. The same seed gives the same mix. Other columns are
    ignored, and an empty table gives an empty result.
    """
    sizes = tables.stage(word_counts(docs, id_col, text_col, source_col), "sizes")
    quotas = tables.stage(block_quotas(targets(sizes), block_words), "quotas").withColumnRenamed("source", "from_source")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    runs = F.ceil(F.col("source_docs") / DOCS_PER_RUN)
    drawn = (
        sizes.join(quotas, F.col("source").eqNullSafe(F.col("from_source")))
        .withColumn("draw", draw)
        .withColumn("run", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * runs))
    )
    earlier = Window.partitionBy("place").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        drawn.groupBy("place", "run")
        .agg(F.sum("size").alias("run_size"))
        .select("place", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start"))
    )
    here = Window.partitionBy("place", "run").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    words = F.least(F.col("blocks") * block_words, F.col("source_size") * MOST_REPEATS)

    def begins_in(copy: Column) -> Column:
        return shard_of(F.floor((copy * F.col("source_size") + F.col("start")) / block_words), F.col("blocks"), shards)

    return (
        drawn.join(starts, ["place", "run"])
        .withColumn("start", F.col("run_start") + F.sum("size").over(here) - F.col("size"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(words / F.greatest("source_size", F.lit(1)))).otherwise(0))
        .withColumn("rest", words - F.col("passes") * F.col("source_size"))
        .withColumn(
            "taken",
            F.col("passes") * F.col("size")
            + F.greatest(F.lit(0), F.least(F.col("start") + F.col("size"), F.col("rest")) - F.col("start")),
        )
        .withColumn("copies", F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))).otherwise(0))
        .withColumn("shards", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), begins_in)).otherwise(F.array()))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "source", "shards")
    )


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix(tables.read(spark, data_dir, "documents"))
