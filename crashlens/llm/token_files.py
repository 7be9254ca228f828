"""Token-ID files: documents encoded, bit-packed and stored as blocks.

Every id takes the minimum number of bits that the vocabulary needs.  A file
holds blocks of whole documents in ascending ``doc_id`` order; each block keeps
where its documents start, so a reader finds a document by its id, computes its
bit range and unpacks just that range with numpy.

Parquet is the container: any store that Spark can write takes the files, the
commit protocol keeps retried tasks from leaving half a file, and row-group
statistics on ``min_doc_id`` and ``max_doc_id`` lead a reader to the right blocks.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.batches import text_blocks
from crashlens.session import new_run_dir

BLOCK_SCHEMA = ("shard int, block int, first long, bits int, min_doc_id long, max_doc_id long, "
                "doc_ids array<bigint>, ends array<int>, ids binary")
BLOCK_IDS = 1 << 18
#: Texts are encoded so many bytes at a time; each different word among them is looked up once.
ENCODED_BYTES = 16 << 20
MARKS = string.punctuation.encode()
PLAIN = (string.ascii_lowercase + string.digits).encode()
#: Latin letters that stay one letter each in lower case; a dotted capital I becomes two characters.
LETTERS = {c for c in map(chr, range(0x250)) if c.isalpha()} - {"\u0130"}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive little-endian fields of ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids at positions ``start`` to ``end`` (exclusive) of packed ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", end - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    raw = np.frombuffer(data, np.uint8, (end * bits + 7) // 8 - first, first)
    flat = np.unpackbits(raw, bitorder="little")[start * bits - 8 * first:][:(end - start) * bits]
    wide = np.zeros((end - start, 32), np.uint8)
    wide[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Encodes texts through a tokenizer file, one distinct word at a time.

    For tokenizers that never join characters across white space, part letters from
    marks and ignore the case of A-Z, a text's ids are those of its words in turn.  Words repeat far
    more than texts, so their ids are kept, for up to ``max_words`` words.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, int(self.tokenizer.get_vocab_size() - 1).bit_length())
        # Small letters a-z are what normalising gives, so words of these alone can skip it.
        self.small_letters = Tokenizer.from_file(path)
        self.small_letters.normalizer = None
        self.max_words = max_words
        self.known = {b"": b""}

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of ``words``; closing marks after a letter or digit are a piece of their own."""
        cut, pieces = {}, set()
        for w in words:
            stem = w.rstrip(MARKS)
            if 0 < len(stem) < len(w) and (stem[-1] in PLAIN or stem[-1] > 127 and stem.decode()[-1] in LETTERS) and b"<|" not in w:
                cut[w] = stem, w[len(stem):]
                pieces.update(cut[w])
            else:
                pieces.add(w)
        small, letters, others = [], [], []
        for p in pieces.difference(self.known):
            (small if p.isalpha() and p.islower() else letters if LETTERS.issuperset(p.decode()) else others).append(p)
        self._learn_together(self.small_letters, small)
        self._learn_together(self.tokenizer, letters)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in cut.items())

    def _learn_together(self, tokenizer, words: list[bytes]) -> None:
        """Encode words of letters as texts of many words, which say for each id which word it belongs to."""
        for first in range(0, len(words), 1000):
            some = words[first:first + 1000]
            text = tokenizer.encode(b" ".join(some).decode(), add_special_tokens=False)
            ids = np.array(text.ids, "<u4").tobytes()
            ends = (np.searchsorted(np.array(text.word_ids, np.int64), np.arange(len(some) + 1)) * 4).tolist()
            self.known.update((w, ids[i:j]) for w, i, j in zip(some, ends, ends[1:]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        # Special tokens are matched in the text as written, so "<|" keeps its case.
        lower = pa.array([t if b"<|" in t else t.lower() for t in texts], pa.large_binary())
        split = pc.ascii_split_whitespace(lower.cast(pa.large_string()))
        words = split.values.dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.max_words:
            # The words met first include nearly all frequent ones.
            self.known = dict(islice(self.known.items(), self.max_words // 2))
        if new := set(distinct).difference(self.known):
            self._learn(new)
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        if data is None:
            return [b""] * len(texts)
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data)
        return [bytes(data[i:j]) for i, j in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the later tasks of a worker process."""
    return WordEncoder(path)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and store them as packed blocks at ``path``.

    ``end_id`` closes each document.  A NULL or empty text is just that id.  Rows
    with equal ids stay apart, ordered by a hash of the text; rows without an id
    come first.  Other columns are ignored.  A block ends with the document that
    brings it to ``BLOCK_IDS`` ids, so it is bounded by that and the longest text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, held = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            known = [d for d in doc_ids if d is not None]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first": first, "bits": encoder.bits,
                "min_doc_id": min(known, default=None), "max_doc_id": max(known, default=None),
                "doc_ids": doc_ids, "ends": np.cumsum([len(p) // 4 for p in parts]).tolist(),
                "ids": pack(ids, encoder.bits)}], schema=BLOCK_ARROW)

        for batch, texts in text_blocks(batches, block_bytes=ENCODED_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= BLOCK_IDS:
                    yield row()
                    block, first = block + 1, first + held
                    doc_ids, parts, held = [], [], 0
        if doc_ids:
            yield row()

    ordered = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")) \
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(encode, BLOCK_SCHEMA) \
        .write.option("compression", "zstd").parquet(path)


BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
    ("min_doc_id", pa.int64()), ("max_doc_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int32())), ("ids", pa.binary())])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: where its ids start in the corpus, how many, and their CRC-32.

    Everything is worked out from the stored blocks.
    """
    blocks = spark.read.parquet(path)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = b["ends"]
                starts = [0, *ends[:-1]]
                ids = unpack(b["ids"], b["bits"], 0, ends[-1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()), "shard": pa.array([b["shard"]] * len(ends), pa.int32()),
                    "at": pa.array([b["first"] + s for s in starts], pa.int64()),
                    "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())})

    docs = blocks.select("shard", "first", "bits", "doc_ids", "ends", "ids") \
        .mapInArrow(index, "doc_id long, shard int, at long, n_tokens long, ids_crc32 long")
    # One row per shard: its place in the corpus.
    totals = blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1).cast("long")).alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return docs.join(before, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document by random access: one array per stored row with that id."""
    found = spark.read.parquet(path).where((F.col("min_doc_id") <= doc_id) & (F.col("max_doc_id") >= doc_id))
    out = []
    for b in found.orderBy("shard", "block").toLocalIterator():
        for start, end, d in zip([0, *b["ends"][:-1]], b["ends"], b["doc_ids"]):
            if d == doc_id:
                out.append(unpack(b["ids"], b["bits"], start, end))
    return out


def token_files(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Store ``documents`` as token files in a new run folder and index them from there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "token_files")
    write_token_files(documents, path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return read_token_index(spark, path)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and report where and what the stored ids are."""
    return token_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
