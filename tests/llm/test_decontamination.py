import re
from hashlib import sha256

import pytest

from crashlens.llm import decontamination
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(10, len(own))
        for window in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [100_000, 40])
def test_matches_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", limit)
    items = [(i, prose(i, 8 + i, 500)) for i in range(12)] + [
        (20, "one"), (21, None), (22, "?!"), (100, "the same text"), (23, "The SAME, text"), (24, "É wörds"), (25, "word " * 12), (26, prose(3, 11, 500))]
    texts = ODD + [prose(50 + i, 30) + " " + items[i % 12][1].upper() + ", " + prose(90 + i, 20) for i in range(20)] + [
        items[4][1], " ".join(items[11][1].split()[3:15]), " ".join(items[11][1].split()[:9]), "a The-same_text b"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    assert got == {i + 1: plain_hits(t, items) for i, t in enumerate(texts)}


def test_job_reports_each_row_and_item_digests(spark, tmp_path):
    items = [(3, prose(1, 10)), (20, prose(1, 10) + " more"), (4, "never seen")]
    rows = [(1, prose(1, 10), 0), (1, prose(1, 10), 1), (1, "clean", 2), (None, "clean", 3), (None, "x " + prose(1, 10), 4), (None, None, 5), (None, None, 6)]
    spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = []
    for doc_id, text, _ in rows:
        n, hit, found = plain_hits(text, items)
        expected.append((doc_id, n, hit, len(found), sha256(",".join(found).encode()).hexdigest(), hit > 0))
    assert sorted(map(tuple, decontamination.decontamination_job(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    df, benchmark = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(tuple, decontamination.contamination(df, benchmark).collect())) == [(1, 2, 0, []), (2, 0, 0, [])]
    assert decontamination.contamination(df.limit(0), benchmark).collect() == []
