from collections import Counter, defaultdict

import pytest

from crashlens.llm import mixing
from tests.llm.rows import ODD, documents, prose


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = left / max(1, sum(weight[s] for s in sizes if s not in full))
        over = {s for s in sizes if s not in full and share * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else share * weight[s] for s in sizes}
        full |= over


def test_targets_and_draws(spark):
    texts = [prose(i, 5 + i % 60) for i in range(900)]
    sources = [["big", "é", "a", None, "tiny"][0 if i % 3 else i % 5] if i % 90 else "tiny" for i in range(900)]
    df = documents(spark, texts + ODD[:5], source=sources + ["a", None, "empty", "big", "é"])
    rows = mixing.mix(df).collect()
    assert len(rows) == len(texts) + 5
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.mix["size"] == len((r.text or "").split()) and len(r.mix.shards) <= 3
        sizes[r.source] += r.mix["size"]
        taken[r.source] += r.mix["size"] * len(r.mix.shards)
    expected = plain_targets(sizes)
    for r in rows:
        assert r.mix.target == pytest.approx(expected[r.source]) and r.mix.source_size == sizes[r.source]
    assert all(abs(taken[s] - expected[s]) <= 40 for s in sizes)
    again = mixing.mix(df.repartition(7)).collect()
    assert sorted((r.doc_id, r.mix) for r in again) == sorted((r.doc_id, r.mix) for r in rows)
    words = Counter()
    for r in rows:
        for shard in r.mix.shards:
            words[shard] += r.mix["size"]
    assert set(words) == set(range(16)) and max(words.values()) < 2 * min(words.values())


def test_shards_are_shuffled(spark):
    df = documents(spark, [prose(i, 40) for i in range(600)], source=["ab"[i % 2] for i in range(600)])
    rows = mixing.mix(df, depth=1).collect()
    copies = sorted((shard, place, r.source, r.doc_id) for r in rows for shard, place in zip(r.mix.shards, r.mix.places, strict=True))
    assert len({c[:2] for c in copies}) == len(copies) > 500
    for shard in (0, 1):
        sources = [source for s, _, source, _ in copies if s == shard]
        changes, share = sum(a != b for a, b in zip(sources, sources[1:])), sources.count("a") / len(sources)
        assert changes / len(sources) == pytest.approx(2 * share * (1 - share), abs=0.1)
    other = {r.doc_id: r.mix.places for r in mixing.mix(df, depth=1, seed=8).collect()}
    assert any(r.mix.places and other[r.doc_id] and r.mix.places != other[r.doc_id] for r in rows)


def test_more_buckets_give_the_same_mix(spark, monkeypatch):
    df = documents(spark, [prose(i, 10) for i in range(300)], source=["ab"[i % 7 > 0] for i in range(300)])
    mixed = sorted((r.doc_id, r.mix) for r in mixing.mix(df).collect())
    monkeypatch.setattr(mixing, "BUCKET_BITS", 1)
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 20)
    assert sorted((r.doc_id, r.mix) for r in mixing.mix(df).collect()) == mixed


def test_tree_keeps_quotas(spark):
    sources = spark.createDataFrame([("a", 600.0), (None, 300.0), ("c", 0.0)], "source string, target double")
    got = {r.source: r.shards for r in mixing.deal_blocks(sources, 3, 1).collect()}
    assert {s: len(v) for s, v in got.items()} == {"a": 341, None: 171, "c": 1}
    sizes = Counter(x for v in got.values() for x in v)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 3


def test_no_words_and_no_rows(spark):
    df = documents(spark, [None, "", "  "], source=["a", None, "b"])
    assert [len(r.mix.shards) for r in mixing.mix(df).collect()] == [0, 0, 0]
    assert mixing.mix(df.limit(0)).collect() == []
