"""Mix sources to target weights.

Each source gets a target number of words.  Its documents are laid out in a fixed random
order and read over again where the target exceeds the source, at most ``MOST_EPOCHS``
times; the draw stops where the target is met.  What is drawn from a source is cut into
blocks of about equal size.

A splitting tree deals the blocks out among the output shards: each node draws half of its
blocks at random without replacement for its left child and leaves the rest to its right
one, so the number of blocks of each source in a child follows the multivariate
hypergeometric distribution and adds up to the source's quota exactly.  The tree works on
blocks, whose number depends on the number of shards and sources, not on the rows.  Within its
shard each copy has a random place, so that sorting a shard by it shuffles the blocks' rows.

The random order comes from a hash of the rows, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import WORD, text_of
from crashlens.session import new_run_dir

MOST_EPOCHS = 3
BUCKET_BITS = 10
BUCKET_ROWS = 1 << 17
BLOCKS_PER_SHARD = 64


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): the words to take from each source.

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, ... and share the sum of all
    sizes.  No target exceeds ``MOST_EPOCHS`` times its source; the excess goes to the others by
    weight.  With the sources ordered by how soon they fill up, a source is full if an equal
    share per weight of what is left would exceed its limit.
    """
    everything = Window.orderBy("fills", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("fills", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    alone = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(float(MOST_EPOCHS))
    return sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("weight", (F.col("place") - 1) % 3 + 1) \
        .withColumn("fills", limit / F.col("weight")) \
        .withColumn("share", (F.sum("source_size").over(alone) - F.coalesce(F.sum(limit).over(everything), F.lit(0.0))) / F.sum("weight").over(rest)) \
        .withColumn("level", F.max(F.when(F.col("share") <= F.col("fills"), F.col("share"))).over(alone)) \
        .withColumn("target", F.least(limit, F.col("level") * F.col("weight"))) \
        .select("source", "source_size", "target")


def deal_blocks(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """Add ``shards`` to (source, target): for each of the source's blocks, the shard that gets it."""
    share = F.coalesce(F.try_divide("target", F.sum("target").over(Window.partitionBy(F.lit(1)))), F.lit(0.0))
    quota = F.greatest(F.lit(1), F.round(F.col("share") * (BLOCKS_PER_SHARD << depth)).cast("int"))
    blocks = sources.withColumn("share", share).select("source", F.explode(F.sequence(F.lit(0), quota - 1)).alias("block")).withColumn("shard", F.lit(0))
    for level in range(depth):
        drawn = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"), "source", "block")
        blocks = blocks.withColumns({"place": F.row_number().over(drawn), "n": F.count(F.lit(1)).over(Window.partitionBy("shard"))}) \
            .select("source", "block", (F.col("shard") * 2 + (F.col("place") * 2 > F.col("n")).cast("int")).alias("shard"))
    dealt = blocks.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("block", "shard"))).alias("dealt")) \
        .select(F.col("source").alias("dealt_source"), F.col("dealt.shard").alias("shards"))
    return sources.join(dealt, F.col("source").eqNullSafe(F.col("dealt_source"))).drop("dealt_source")


def mix(documents: DataFrame, depth: int = 4, seed: int = 7) -> DataFrame:
    """Every row of ``documents`` with a column ``mix`` that says what the mix takes of it.

    ``mix`` has ``size`` (words), ``source_size``, ``target`` (both of the source), ``shards``:
    the output shard of each copy taken, so its length is the number of copies, and ``places``:
    for each copy a random number to sort its shard by.  ``depth`` sets the number of shards,
    ``2 ** depth``.  Rows of one source are laid out in parallel by the
    leading bits of their hash, more of them the more rows there are: however large a source is,
    about ``BUCKET_ROWS`` of its rows at most are put in order together.  NULL texts and
    texts without words have size 0; a NULL source is a source of its own.  A column named
    ``mix`` is replaced; other columns stay.
    """
    spark = documents.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    bits = max(BUCKET_BITS, (documents.count() // BUCKET_ROWS).bit_length())
    sized = documents.drop("mix").select("*", word_count().alias("__size"), order.alias("__order"), F.col("source").alias("__source")) \
        .withColumn("__bucket", F.shiftright("__order", 64 - bits))
    path = new_run_dir(spark, "mix")
    sized.groupBy("__source", "__bucket").agg(F.sum("__size").alias("words")).write.parquet(f"{path}/buckets")
    buckets = spark.read.parquet(f"{path}/buckets")
    sizes = buckets.groupBy(F.col("__source").alias("source")).agg(F.sum("words").alias("source_size"))
    deal_blocks(targets(sizes), depth, seed).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")

    line = Window.partitionBy("__source").orderBy("__bucket")
    starts = buckets.select(F.col("__source").alias("__source_from"), F.col("__bucket").alias("__bucket_from"),
                            (F.sum("words").over(line) - F.col("words")).alias("__before"))
    placed = sized.join(starts, F.col("__source").eqNullSafe(F.col("__source_from")) & (F.col("__bucket") == F.col("__bucket_from")))
    within = Window.partitionBy("__source", "__bucket").orderBy("__order", "doc_id", "__size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("__before") + F.sum("__size").over(within) - F.col("__size") / 2
    laid = placed.withColumn("__middle", middle).join(sources.withColumnsRenamed({c: f"__{c}_of" for c in sources.columns}),
                                                      F.col("__source").eqNullSafe(F.col("__source_of")))
    length, target, shards = F.col("__source_size_of"), F.col("__target_of"), F.col("__shards_of")
    copies = F.when(target > F.col("__middle"), F.ceil((target - F.col("__middle")) / length)).otherwise(0).cast("int")
    block = lambda copy: F.least(F.size(shards), F.floor((copy * length + F.col("__middle")) / target * F.size(shards)).cast("int") + 1)
    taken = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda c: F.element_at(shards, block(c)))) \
        .otherwise(F.array().cast("array<int>"))
    places = F.transform(taken, lambda _, c: F.xxhash64(F.lit(seed), F.lit("place"), c, "__order"))
    return laid.select(*(F.col(f"`{c}`") for c in documents.columns if c != "mix"), F.struct(
        F.col("__size").alias("size"), length.alias("source_size"), target.alias("target"), taken.alias("shards"),
        places.alias("places")).alias("mix"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of all sources takes."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken"))
