import math
import pickle
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import language_id
from tests.llm.rows import ODD, documents


def plain_bits(text: bytes, counts: dict) -> float:
    """Code length of a text, one byte and one context length at a time."""
    text, total = b"\n\n" + text.lower(), 0.0
    for i in range(2, len(text)):
        chance = 1.0
        for order in (2, 1, 0):
            seen = counts[text[i - order:i], order]
            n = sum(seen.values())
            if seen[text[i]]:
                chance *= seen[text[i]] / (n + len(seen))
                break
            chance *= len(seen) / (n + len(seen)) if n else 1
        else:
            chance /= 256
        total -= math.log2(chance)
    return total


def test_code_lengths_match_plain_coding(spark):
    texts = {"en": ["The cat", "that hat", "a"], "de": ["Über die", "der Hut"]}
    rows = [(t, lang) for lang, own in texts.items() for t in own]
    trees = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    probes = [b"the hut", b"", "über zq".encode(), b"a"]
    got = trees.code_lengths(probes)
    for k, lang in enumerate(trees.langs):
        counts = defaultdict(Counter)
        for t in texts[lang]:
            t = b"\n\n" + t.encode().lower()
            for i in range(2, len(t)):
                for order in (0, 1, 2):
                    counts[t[i - order:i], order][t[i]] += 1
        assert got[:, k] == pytest.approx([plain_bits(p, counts) for p in probes], rel=1e-5)


def test_model_holds_only_contexts_that_occur():
    # Every byte value occurs, in 100 made-up languages.
    codes = np.arange(256) << 16 | np.arange(256) << 8 | np.arange(256)
    langs = np.repeat(np.array([f"l{i:02}" for i in range(100)], object), 256)
    trees = language_id.ContextTrees(langs, np.tile(codes, 100), np.ones(25600))
    assert len(pickle.dumps(trees)) < 100 * 256 * 100
    same = trees.code_lengths([b"abc"])
    assert same.shape == (1, 100) and (same == same[0, 0]).all()


def test_odd_rows(spark):
    df = documents(spark, ODD + ["123 !?"], lang=["en", "en", None, "fr", "fr", "en", "en", None, "en"])
    trees = language_id.learn_languages(df)
    got = {r.doc_id: r for r in language_id.predict_languages(df, trees).collect()}
    assert len(got) == len(ODD) + 1
    assert [got[i].lang_pred for i in (1, 2, 3, 9)] == ["und"] * 4
    assert got[6].lang_pred == "en" and all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.learn_languages(df.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(df, nothing).collect()} == {"und"}
    assert language_id.predict_languages(df.limit(0), trees).collect() == []


def test_held_out_accuracy(spark, sf001):
    pred = language_id.language_job(spark, sf001).where("held_out AND lang_pred <> 'und'")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 100").select("doc_id", "lang")
    assert pred.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
