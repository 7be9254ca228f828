"""Texts of Arrow batches as byte strings, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard

BLOCK_BYTES = 4 << 20


def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with each ``text`` (NULL: empty) compressed, for a shuffle of whole texts.

    Compressed one by one, texts take a third less room than in Spark's own shuffle compression.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch, texts in text_blocks(batches):
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(map(pack, texts), pa.binary()))


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text", block_bytes: int = BLOCK_BYTES,
                packed: bool = False) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes (NULL: empty).

    A slice holds texts of ``block_bytes`` together, or a single longer one, so
    that a task's working memory does not depend on how many rows a batch has.
    ``packed`` texts are those of ``pack_texts``.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        column = batch.column(text)
        texts = [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]
        if packed:
            texts = list(map(unpack, texts))
        start = held = 0
        for i, t in enumerate(texts):
            if held and held + len(t) > block_bytes:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]
