import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import markov
from tests.llm.rows import ODD, documents, prose


def small_model(rng, classes=5, states=3):
    chances = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.uniform(0.1, 1, shape))
    return markov.MarkovModel(chances(states), chances(states, states), chances(states, classes))


def plain_paths(m, seq):
    """Chance of every hidden path, the state before the first symbol included."""
    for path in product(range(len(m.start)), repeat=len(seq) + 1):
        p = m.start[path[0]]
        for a, b, c in zip(path, path[1:], seq):
            p *= m.step[a, b] * m.emit[b, c]
        yield path, p


def test_likelihood_and_expected_counts_match_all_paths(monkeypatch):
    rng = np.random.default_rng(2)
    m, texts = small_model(rng), [[0], [1, 2, 4, 0, 3], [2, 2]]
    classes, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    counts, totals = np.zeros(3 + 9 + 15), []
    for t in texts:
        paths = list(plain_paths(m, t))
        totals.append(sum(p for _, p in paths))
        for path, p in paths:
            counts[path[0]] += p / totals[-1]
            for a, b, c in zip(path, path[1:], t):
                counts[3 + 3 * a + b] += p / totals[-1]
                counts[12 + 5 * b + c] += p / totals[-1]
    # Texts give the same whether they fit into one piece or not.
    for piece in (1024, 2, 1):
        monkeypatch.setattr(markov, "PIECE", piece)
        expected, likelihood = markov.expected_counts(m, classes, lengths)
        assert expected == pytest.approx(counts) and likelihood == pytest.approx(np.log(totals).sum())
        assert markov.log_likelihoods(m, classes, lengths) == pytest.approx(np.log(totals))


def test_scores(spark, tmp_path):
    texts = ODD + [prose(i, 60, 300) for i in range(60)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in markov.markov_scores_job(spark, str(tmp_path)).collect()}
    split = lambda t: [w for w in re.split("[ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in t or "")) if w] + ["\0"]
    out = {i + 1: zlib.crc32(str(i + 1).encode()) % 7 == 2 for i in range(len(texts))}
    counts = Counter(w for i, t in enumerate(texts) if not out[i + 1] for w in split(t))
    total = sum(counts.values())
    for i, t in enumerate(texts):
        r, own = rows[i + 1], split(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i + 1], len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def scored(df):
    counts = markov.word_counts(df)
    held = markov.vocabulary(counts)
    texts = markov.as_classes(df, held)
    return markov.score(texts, counts, held, markov.train(texts, held.own + markov.ENDINGS)).collect()


def test_rare_words_join_and_empty_table(spark, monkeypatch):
    df = documents(spark, [prose(i, 60, 300) for i in range(40)])
    whole = {r.doc_id: r for r in scored(df)}
    monkeypatch.setattr(markov, "HEAD", 50)
    monkeypatch.setattr(markov, "OWN", 40)
    for r in scored(df):
        assert r.n_known == r.n_tokens and r.base_score == pytest.approx(whole[r.doc_id].base_score)
    monkeypatch.setattr(markov, "HEAD", 0)
    assert {r.doc_id: r.base_score for r in scored(df)} == pytest.approx({i: r.base_score for i, r in whole.items()})
    assert scored(df.limit(0)) == []


def test_training_raises_the_likelihood_of_all_texts(spark, monkeypatch):
    """Words come in pairs; a guess from a single text has not seen most of them."""
    df = documents(spark, [" ".join(f"a{j % 7} b{(i + j) % 50}" for j in range(i % 30)) for i in range(300)])
    held = markov.vocabulary(markov.word_counts(df))
    texts = markov.as_classes(df, held)
    monkeypatch.setattr(markov, "START_TEXTS", 1)
    reached, gathered = [], markov._gathered
    monkeypatch.setattr(markov, "_gathered", lambda *a: (lambda r: (reached.append(r[1]), r)[1])(gathered(*a)))
    markov.train(texts, held.own + markov.ENDINGS)
    assert len(reached) > 3 and all(b > a for a, b in zip(reached[:-2], reached[1:-1]))
    assert reached[-1] - reached[-2] <= markov.LEAST_RISE * abs(reached[-1])


def test_beats_independent_words_on_held_out_texts(spark, sf001):
    held = markov.markov_scores_job(spark, sf001).where("held_out")
    model, base = held.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.97 * base and base < 0
