"""Benchmark decontamination by a prefix-filtered set join.

A document is contaminated where it contains an item of a benchmark: ten consecutive words
of it, or the whole item if it is shorter.  Such a window can only occur where all its words
do, so looking for its rarest word is enough to find every candidate.  Words are ordered by
how often they occur in the documents, each window is joined on the first one in that order
(the prefix that containment of the whole window needs), the window's length and the word's
place in it must fit into the document, and the words there are then compared exactly.

Windows are broadcast in blocks of at most ``BLOCK_WINDOWS`` rows; a larger benchmark takes
more passes over the documents.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import alphanumeric_words, ascii_lower, text_of
from crashlens.session import new_run_dir

WINDOW = 10
BLOCK_WINDOWS = 100_000


def lowered_words() -> Column:
    return alphanumeric_words(ascii_lower(text_of("text")))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, window): the word windows of each item as arrays; an item without words has none."""
    items = benchmark.select("item_id", lowered_words().alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")).distinct()


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """``table`` in parts small enough to broadcast."""
    n = max(1, math.ceil(table.count() / BLOCK_WINDOWS * 1.2)) if not table.isEmpty() else 1
    return [table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) if n > 1 else table for i in range(n)]


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``documents``.

    ``n_hit`` counts the words inside any occurrence of a window of ``benchmark`` (``item_id``,
    ``text``); ``items`` lists the items with such windows as sorted strings.  Letters A-Z are
    compared without case.  NULL texts have no words; NULL item ids are left out of ``items``.
    Rows are reported one by one, also where they share a ``doc_id`` or have none.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "decontamination")
    item_windows(benchmark, size).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    # Rows with one id are told apart by their text; equal rows are found together and counted.
    texts = documents.select("doc_id", F.xxhash64("text").alias("key"), lowered_words().alias("words"))

    # How often the benchmark's words occur in the documents.
    wanted = windows.select(F.explode("window").alias("word")).distinct()
    every = texts.select(F.explode("words").alias("word"))
    reduce(DataFrame.union, (every.join(F.broadcast(part), "word").groupBy("word").count() for part in _blocks(wanted, "word"))) \
        .write.parquet(f"{path}/words")
    known = spark.read.parquet(f"{path}/words")

    # A window with a word that no document has cannot occur; the inner join drops that word, and the size check the window.
    ranked = windows.select("window").distinct().select("window", F.posexplode("window").alias("offset", "word")).join(known, "word") \
        .groupBy("window").agg(F.min(F.struct("count", "word", "offset")).alias("rarest"), F.count(F.lit(1)).alias("found")) \
        .where(F.col("found") == F.size("window")).select(F.col("rarest.word").alias("word"), "rarest.offset", "window")
    ranked.write.parquet(f"{path}/prefixes")
    prefixes = spark.read.parquet(f"{path}/prefixes")

    # An empty word closes each text and finds a row of its own, so documents without a hit stay and tell their length.
    closed = texts.select("doc_id", "key", F.concat("words", F.array(F.lit(""))).alias("words"))
    end = spark.range(1).select(F.lit("").alias("word"), F.lit(0).alias("offset"), F.array().cast("array<string>").alias("window"))

    def hits(part: DataFrame) -> DataFrame:
        start = F.col("at") - F.col("offset")
        inside = (start >= 0) & (start + F.size("window") < F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        return closed.select("doc_id", "key", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(part), "word") \
            .where((F.col("word") == "") | (inside & same)) \
            .select("doc_id", "key", F.when(F.col("word") == "", F.col("at")).alias("n_words"),
                    F.when(F.col("word") != "", F.struct(start.alias("start"), (start + F.size("window")).alias("stop"))).alias("hit"),
                    F.when(F.col("word") != "", F.array_join("window", " ")).alias("window"))

    parts = _blocks(prefixes, "window")
    found = reduce(DataFrame.union, (hits(part.union(end) if i == 0 else part) for i, part in enumerate(parts)))
    covered = F.aggregate(
        F.array_sort(F.collect_set("hit")), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, h: F.struct(F.greatest(done["end"], h["stop"]).alias("end"),
                                 (done["n"] + F.greatest(F.lit(0), h["stop"] - F.greatest(done["end"], h["start"]))).alias("n")),
        lambda done: done["n"])
    per_document = found.groupBy("doc_id", "key").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"), covered.alias("n_hit"), F.collect_set("window").alias("windows"))
    items = windows.select(F.array_join("window", " ").alias("window"), F.col("item_id").cast("string").alias("item"))
    found_items = per_document.select("*", F.explode_outer("windows").alias("window")).join(items, "window", "left").groupBy("doc_id", "key") \
        .agg(*(F.max(c).alias(c) for c in ("n_words", "n_hit", "copies")), F.array_sort(F.collect_set("item")).alias("items"))
    return found_items.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit", "items", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark table, and from which items."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
