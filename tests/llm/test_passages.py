import re
from hashlib import sha256

import pytest

from crashlens.llm import passages
from tests.llm.rows import ODD, documents, prose


def plain_removal(texts: list, size: int) -> dict:
    """Word by word, against all windows of the texts before."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        windows = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(size)}
        out[i + 1] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
        seen.update(windows)
    return out


@pytest.mark.parametrize("partitions, records", [(1, 10_000), (5, 3)])
def test_matches_plain_removal(spark, partitions, records):
    shared = [prose(1000 + i, 70) for i in range(4)]
    texts = ODD + ["word " * 100] + [
        " ".join([prose(i, i % 90), shared[i % 4], prose(200 + i, 30), shared[(i * 3) % 4] if i % 3 else "Tail"]) for i in range(40)]
    texts += [texts[12], texts[12] + " more", shared[0][40:] + "\n" + shared[0], shared[1].replace("w1", "W1")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    try:
        rows = passages.remove_passages(documents(spark, texts, partitions)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == plain_removal(texts, 50)


def test_job_digests(spark, tmp_path):
    texts = [prose(5, 3000), "a\tb  c", prose(5, 3000)[900:1900] + " end", None, "word " * 500]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.passages_job(spark, str(tmp_path)).collect()}
    assert got == {i: (*r[:2], sha256(r[2].encode()).hexdigest()) for i, r in plain_removal(texts, 50).items()}


def test_repeated_and_missing_ids(spark):
    text = prose(3, 60)
    df = spark.createDataFrame([(5, text), (5, "x " + text), (None, text), (7, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in passages.remove_passages(df).collect()), key=str)
    assert got == [(5, 0), (5, 0), (7, 60), (None, 0)]
    assert passages.remove_passages(df.limit(0)).collect() == []
