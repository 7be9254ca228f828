import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crashlens.llm import packing
from tests.llm.rows import ODD, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cost(places, costs, bounds, length):
    """Padding of all sequences and the cuts between them."""
    return sum(length - (b - a) for a, b in zip(bounds, bounds[1:])) + sum(costs[places.index(b)] for b in bounds[1:-1])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 9)), min_size=1, max_size=25), st.integers(10, 20))
def test_cuts_are_the_cheapest(steps, length):
    places, costs = [0, *np.cumsum([s for s, _ in steps]).tolist()], [0, *(c for _, c in steps)]
    least = {0: 0}
    for j, b in enumerate(places[1:], 1):
        least[b] = costs[j] + min(least[a] + length - (b - a) for a in places[:j] if b - a <= length)
    bounds = packing.cheapest_cuts(np.array(places), np.array(costs), length) + places[-1:]
    assert all(0 < b - a <= length for a, b in zip(bounds, bounds[1:]))
    assert cost(places, costs, bounds, length) == least[places[-1]] - costs[-1]


def test_possible_cuts():
    places, costs = packing.possible_cuts(np.array([10, 400]), np.array([4, 10, 100, 130]), 2048)
    inner = {p: 32 for p in [*range(18, 100, 8), *range(138, 400, 8)]}
    assert dict(zip(places.tolist(), costs.tolist())) == inner | {0: 0, 4: 8, 10: 0, 100: 8, 130: 8, 400: 0}


@pytest.mark.parametrize("left, lengths", [(1300, [1024, 256, 16, 4]), (512, [512]), (2047, [2047]), (2048, [2048]), (1, [1])])
def test_closing_lengths(left, lengths):
    assert packing.closing_lengths(left, 2048) == lengths


def packed(df, length):
    return packing.pack_documents(df, FILE, 1, length).collect()


@pytest.mark.parametrize("length", [64, 2048])
def test_every_id_once_and_in_order(spark, length):
    texts = ODD + [". ".join(prose(100 * i + j, 3 + i % 9) for j in range(i % 40)) for i in range(120)]
    tokenizer, pieces, padding = Tokenizer.from_file(FILE), {}, 0
    for r in packed(documents(spark, texts), length):
        ids = np.frombuffer(r.ids, "<u4")
        assert 0 < len(ids) <= length
        padding += 0 if len(ids) & (len(ids) - 1) == 0 else length - len(ids)
        assert [p.offset for p in r.pieces] == np.cumsum([0, *(p.length for p in r.pieces)])[:-1].tolist()
        assert sum(p.length for p in r.pieces) == len(ids)
        for p in r.pieces:
            pieces.setdefault(p.doc_id, []).append((p.start, ids[p.offset:p.offset + p.length].tolist(), p.doc_tokens, r.sequence_id))
    total = 0
    for i, text in enumerate(texts, 1):
        own, at = sorted(pieces.pop(i)), 0
        assert own == sorted(own, key=lambda p: p[3])
        for start, ids, _, _ in own:
            assert start == at
            at += len(ids)
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for p in own for x in p[1]] == whole and {p[2] for p in own} == {len(whole)}
        total += len(whole)
    assert not pieces and padding < 0.12 * total


def test_open_sequence_goes_on_with_the_next_batch(spark, monkeypatch):
    df = spark.createDataFrame([(i, "one two. three") for i in range(300)], "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = packed(df, 64)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [p.doc_id for r in rows for p in r.pieces if p.start == 0] == list(range(300))
    assert sum(len(r.ids) for r in rows[:-3]) >= 0.9 * 4 * 64 * len(rows[:-3])


def test_job_checksums_repeated_ids_and_empty_table(spark, tmp_path):
    texts, tokenizer = ["b b", "a.", None, "x"], Tokenizer.from_file(FILE)
    spark.createDataFrame([(3, texts[0], 1), (3, texts[1], 2), (1, texts[2], 3), (None, texts[3], 4)], "doc_id long, text string, ids int") \
        .coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packing_job(spark, str(tmp_path)).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    joined = {}
    for r in rows:
        joined[r.doc_id] = joined.get(r.doc_id, 0) + r.length
    assert joined == {3: len(ids[0]) + len(ids[1]), 1: 1, None: len(ids[3])}
    assert all(r.ids_crc32 == zlib.crc32(np.array(ids[2], "<u4").tobytes()) for r in rows if r.doc_id == 1)
    assert packed(spark.createDataFrame([], "doc_id long, text string"), 2048) == []
