import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crashlens.llm import simhash
from tests.llm.rows import ODD, documents, prose


def plain_print(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_documents_match_plain_grouping(spark):
    base = [prose(i, 80) for i in range(12)]
    texts = ODD + base + [t + " end" for t in base[:6]] + [t.replace(" w1", " x1", 1) for t in base] + base[:3]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i + 1: plain_print(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 4)


@pytest.mark.parametrize("limit", [20_000, 8])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "CELL_LIMIT", limit)
    rng = random.Random(5)
    prints = set()
    for _ in range(40):  # chains and clusters of fingerprints a few bits apart
        p = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 30])):
            prints.add(p)
            for b in rng.sample(range(64), rng.randrange(1, 7)):
                p ^= 1 << b
    prints = dict(enumerate(prints))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()]
    nodes = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    links = simhash.near_links(nodes, 4)
    assert links.count() < 40 * len(prints)
    found = {r.node: r.component for r in simhash.link_components(links, "a", "b").collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints, 4)


def test_embedding_gives_the_manhattan_distance():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 64, 200, np.uint64)
    counts = np.array([[(int(p) >> s & 3).bit_count() for s in range(0, 64, 2)] for p in prints])
    points = simhash.embedding(prints)
    got = np.bitwise_count(points[:, None] ^ points[None])
    assert (got == np.abs(counts[:, None] - counts[None]).sum(2)).all()
    assert (got <= np.bitwise_count(prints[:, None] ^ prints[None])).all()


def test_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "only here"), (7, "a b")], "doc_id long, text string")
    got = simhash.near_duplicate_groups(df).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicate_groups(df.limit(0)).collect() == []
