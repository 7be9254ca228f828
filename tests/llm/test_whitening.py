import math

import numpy as np
import pytest

from crashlens.llm import whitening
from crashlens.llm.whitening import Spectrum

SCHEMA = "vec_id long, embedding array<float>, steps string"


def plain(rows):
    x = np.floor(np.array(rows, np.float32).astype(float) * 1024) + 100_000
    apart = x - x.mean(0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    return x.astype(int), apart, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("length, n", [(1, 5), (3, 2), (6, 50), (40, 300)])
def test_spectrum_matches_whole_matrix(length, n):
    rng = np.random.default_rng(length)
    x = np.floor(rng.normal(size=(n, length)) * 100 * rng.uniform(0, 1, length)) + 100_000
    if length == 6:  # equal entries and repeated rows leave directions without variance
        x[:, 1], x[10:30] = x[:, 0], x[5]
    half = Spectrum.of_nothing(length).with_rows(x[:n // 3])
    s = half.with_spectrum(Spectrum.of_nothing(length).with_rows(x[n // 3:]))
    apart = x - x.mean(0)
    assert s.n == n and s.vectors.T @ s.vectors == pytest.approx(np.eye(length), abs=1e-12)
    assert s.vectors * s.values @ s.vectors.T == pytest.approx(apart.T @ apart, rel=1e-11, abs=1e-9 * max(1, s.values[-1]))


def test_job_matches_plain_whitening(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 40)
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(200, 12)) * np.linspace(0.1, 1, 12)).tolist()
    good[7] = good[8]
    odd = [None, [], [None] + good[0][1:], [math.nan] + good[0][1:], [math.inf] + good[0][1:], [1.0] * 5]
    ids = [*range(198), 5, None]
    spark.createDataFrame([(i, v, "x") for i, v in zip(ids, good)] + [(500 + i, v, "x") for i, v in enumerate(odd)], SCHEMA) \
        .repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitening_job(spark, str(tmp_path)).collect()
    x, apart, values, vectors = plain(good)
    deviation, along = ((len(x) * x - x.sum(0)) ** 2).sum(1), apart @ vectors[:, :8] / np.sqrt(values[:8])
    assert len(rows) == 200 * 8 and {r.n for r in rows} == {200} and max(r.identity_error for r in rows) < 1e-9
    for k in range(8):
        own = {(r.vec_id, r.deviation): r for r in rows if r.component == k + 1}
        got = np.array([own[i, int(d)].whitened for i, d in zip(ids, deviation)])
        assert got * np.sign(got @ along[:, k]) == pytest.approx(along[:, k], abs=1e-8)
        assert own[0, int(deviation[0])].explained == pytest.approx(values[k] / values.sum())


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 1.0]], [[0.5, 1.0]] * 4])
def test_nothing_to_scale(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitening_job(spark, str(tmp_path)).collect() == []
