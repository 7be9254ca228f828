"""Small document tables for the tests; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"
ODD = [None, "", " \n\t ", "one", "Ünïcode ÉTÉ wörds 😀 a", "word " * 30_000, "the same text again", "the same text again"]


def documents(spark: SparkSession, texts: list, partitions: int = 3, **columns) -> DataFrame:
    """A documents table of ``texts`` with ids from 1 and a column that operators may name too."""
    rows = [(i + 1, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["web"] * len(texts))[i],
             len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
