from hashlib import sha256

import numpy as np
import pytest

from crashlens.llm import substrings
from tests.llm.rows import ODD, documents, prose


def plain_removal(texts: list, size: int) -> dict:
    """Byte by byte, against all strings that start earlier."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - size + 1):
            own = data[k:k + size]
            if own in seen:
                gone[k:k + size] = True
            seen.add(own)
        spans = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if len(data) else 0
        out[i + 1] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("partitions, fragments, records", [(1, 1 << 16, 10_000), (4, 3, 7)])
def test_matches_plain_removal(spark, monkeypatch, partitions, fragments, records):
    monkeypatch.setattr(substrings, "FRAGMENTS", fragments)
    shared = [prose(1000 + i, 40 + 7 * i) for i in range(4)]
    texts = [t if t is None or len(t) < 1000 else "word " * 300 for t in ODD] + ["a" * 150, "b" * 99, "b" * 100, "b" * 101] + [
        " ".join([prose(i, i % 40), shared[i % 4], prose(200 + i, 20), shared[(i * 3) % 4][i:] if i % 3 else "Tail"]) for i in range(30)]
    texts += [texts[14], texts[14] + " more", shared[0][40:] + shared[0], shared[1].replace("w1", "é1")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    try:
        rows = substrings.remove_substrings(documents(spark, texts, partitions)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert got == plain_removal(texts, 100)


def test_job_digests_and_a_long_text(spark, tmp_path):
    texts = [prose(5, 8000), "-" * 100_000, prose(5, 8000)[500:900] + " end", None, "short"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substrings.substrings_job(spark, str(tmp_path)).collect()}
    assert got == {i: (*r[:3], sha256(r[3]).hexdigest()) for i, r in plain_removal(texts, 100).items()}


def test_missing_ids_and_empty_table(spark):
    text = prose(3, 60)
    df = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in substrings.remove_substrings(df).collect()), key=str)
    assert got == [(5, 0), (5, 0), (7, len(text)), (None, 0)]
    assert substrings.remove_substrings(df.limit(0)).collect() == []
