"""Language identification by prediction by partial matching (PPM).

For every language a context tree over bytes is learned: how often each byte
follows the two bytes before it, the one before it, and none.  A text's code
length under a language is the number of bits an arithmetic coder would need with
those frozen statistics.  A byte not seen after the longest context costs an escape
and is coded after the next shorter one, down to a flat distribution.  The language
with the shortest code wins.

The statistics come from all learned texts.  They hold the different three-byte strings
of each language with their counts, so they grow with the languages' spelling, not with
the corpus, and the driver can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.batches import text_blocks

START = b"\n\n"
UNDETERMINED = "und"


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the two before it as one number, and where the texts start.

    Two line breaks stand before each text.
    """
    joined = np.frombuffer(START + START.join(t.lower() for t in texts), np.uint8).astype(np.uint32)
    codes = (joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 2) - lengths - 2
    keep = np.ones(len(codes), bool)
    for gap in (starts[1:] - 2, starts[1:] - 1):
        keep[gap] = False
    return codes[keep], np.cumsum(lengths) - lengths


def context_counts(documents: DataFrame) -> DataFrame:
    """(lang, code, n): how often each byte follows the two before it, per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch, texts in text_blocks(batches):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                codes, n = np.unique(_codes(own)[0], return_counts=True)
                if lang in held:
                    codes, at = np.unique(np.concatenate([held[lang][0], codes]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([held[lang][1], n])).astype(np.int64)
                held[lang] = codes, n
        for lang, (codes, n) in held.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()),
                                              "code": pa.array(codes, pa.int32()), "n": pa.array(n, pa.int64())})

    return documents.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL") \
        .mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class ContextTree:
    """Frozen statistics of one language: only contexts that occur, and only the bytes seen after them.

    For contexts of no, one and two bytes: the sorted contexts with their chance of an escape,
    and the sorted contexts with a following byte and its chance.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray):
        self.levels = []
        for order in range(3):
            followed, place = np.unique(codes & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(place, n)
            contexts, own, kinds = np.unique(followed >> 8, return_inverse=True, return_counts=True)
            both = np.bincount(own, counts) + kinds
            self.levels.append((contexts.astype(np.uint32), kinds / both, followed.astype(np.uint32), counts / both[own]))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """What the last byte of each code costs after the two before it."""
        chance = np.full(len(codes), 1 / 256)
        for order, (contexts, escapes, followed, chances) in enumerate(self.levels):
            wanted = codes & np.uint32((1 << 8 * (order + 1)) - 1)
            at, known = _at(contexts, wanted >> 8)
            chance[known] *= escapes[at[known]]
            at, known = _at(followed, wanted)
            chance[known] = chances[at[known]]
        return -np.log2(chance)


class ContextTrees:
    """The context trees of all languages, by name."""

    def __init__(self, langs: np.ndarray, codes: np.ndarray, n: np.ndarray):
        self.langs = sorted(set(langs.tolist()))
        self.trees = [ContextTree(codes[langs == lang], n[langs == lang]) for lang in self.langs]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text (rows) under each language (columns)."""
        codes, starts = _codes(texts)
        out = np.zeros((len(texts), len(self.langs)))
        full = np.array([bool(t) for t in texts])
        if full.any():
            # Each different code is looked up once per language.
            at, different = pd.factorize(codes)
            for k, tree in enumerate(self.trees):
                out[full, k] = np.add.reduceat(tree.bits(different)[at], starts[full])
        return out


def learn_languages(documents: DataFrame) -> ContextTrees:
    """Context trees of every non-NULL ``lang`` in ``documents``, from all its texts."""
    rows = context_counts(documents).toPandas()
    return ContextTrees(rows["lang"].to_numpy(), rows["code"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))


def predict_languages(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``documents``' ``doc_id`` with ``lang_pred`` and ``score``, from ``text`` alone.

    ``score`` is the predicted language's share of probability among all learned ones; of
    equally likely languages the first by name is predicted.
    A NULL text or one without a letter gives ``und`` with score 0, as does every text
    if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in text_blocks(batches):
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if model.langs:
                bits = model.code_lengths(texts)
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, t in enumerate(texts):
                    if any(map(str.isalpha, t.decode())):
                        names[i], scores[i] = model.langs[best[i]], float(share[i])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                              "score": pa.array(scores, pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document is in ``fold`` of ``folds``, by the CRC-32 of its id as text (NULL id: yes)."""
    key = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")
    return F.coalesce(F.crc32(key) % folds == fold, F.lit(True))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    trees = learn_languages(documents.where(~in_fold("doc_id", 4, 2)))
    return predict_languages(documents, trees) \
        .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
