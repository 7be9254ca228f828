"""Prepare a corpus for training: judge, deduplicate, decontaminate, mix, and store as token ids.

Each stage takes the session, the documents the stage before it kept, and the folder of tables;
it returns the documents it keeps, with the columns of ``documents``.  The last one returns the
index of the stored token files.  ``run`` writes each stage's result and reads it again, so a lost
executor never costs more than one stage.

Rows are judged one by one, whether or not their ``doc_id`` is NULL or repeated.  For that the
first stage numbers the rows in a column ``__row``, which stays until the sources are mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import contamination
from crashlens.llm.mixing import mix
from crashlens.llm.quality_rules import base_failed, learn_from, rejected, text_statistics
from crashlens.llm.simhash import near_duplicate_groups
from crashlens.llm.token_files import token_files
from crashlens.session import new_run_dir


ROW = "__row"


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base checks and the rules learned from the labels table, each with its own ``__row``.

    Each text is judged by itself, also where rows have no id or share one.
    """
    rules, path = learn_from(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), new_run_dir(spark, "verdicts")
    judged = text_statistics(docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != ROW)).alias("__document")))
    # Stored first: a filter on the verdict would make Spark copy all statistics into each condition.
    judged.select("__document.*", F.monotonically_increasing_id().alias(ROW), (~base_failed() & ~rejected(rules)).alias("__kept")) \
        .write.parquet(path)
    return spark.read.parquet(path).where("__kept").drop("__kept")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id come after all others; of rows with the same id, or none, the first ``__row`` stays.
    """
    groups = near_duplicate_groups(docs.select(F.col(ROW).alias("doc_id"), "text"), shingle=4, distance=4)
    first = groups.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW) \
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(*(f"`{c}`" for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no part of a benchmark item; other rows with the same id don't matter."""
    found = contamination(docs.select(F.col(ROW).alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit = 0").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(*(f"`{c}`" for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, once for each copy."""
    rows = docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())
    # Only row numbers go through the mix; texts join those that it takes.
    taken = mix(rows.select(ROW, "doc_id", "text", "source")).select(ROW, F.explode("mix.shards").alias("__shard"))
    return rows.join(taken, ROW).select(*(F.col(f"`{c}`") for c in docs.columns if c != ROW))


def stored_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return token_files(spark, docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token files", stored_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs, path = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
