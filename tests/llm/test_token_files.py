import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crashlens.llm import token_files
from tests.llm.rows import ODD, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=70), st.data())
def test_packing_round_trip(bits, ids, data):
    ids = np.array([i % 2**bits for i in ids], "<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert token_files.unpack(packed, bits, start, end).tolist() == ids[start:end].tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abSé.,!'sİß \n\t ́<|endoftext>ENDOF9½ω😀"), max_size=40))
def test_word_encoder_matches_whole_text_encoding(text):
    encoder = token_files.word_encoder(FILE)
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == whole


def test_index_matches_plain_encoding(spark):
    texts = ODD + [prose(i, 40) for i in range(30)] + ["It's end. <|endoftext|> <|ENDOFTEXT|> don't!!"]
    df = documents(spark, texts)
    got = sorted(map(tuple, token_files.token_files(spark, df).collect()))
    tokenizer, start, expected = Tokenizer.from_file(FILE), 0, []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i + 1, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_random_access_repeated_and_missing_ids(spark, tmp_path):
    df = spark.createDataFrame([(3, "b b"), (3, "a"), (None, "x"), (1, None)], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(df, path, FILE, end_id=2)
    assert sorted(len(ids) for ids in token_files.read_document(spark, path, 3)) == [2, 3]
    assert [ids.tolist() for ids in token_files.read_document(spark, path, 1)] == [[2]]
    assert token_files.read_document(spark, path, 2) == []
    assert token_files.read_token_index(spark, path).count() == 4


@pytest.mark.parametrize("rows", [[]])
def test_empty_table(spark, rows):
    assert token_files.token_files(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect() == []
