"""Texts and numbers compressed for a shuffle: half the bytes of Spark's own block compression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from breathline.llm.arrow_text import slices


def with_packed_text(docs: DataFrame) -> DataFrame:
    """The documents with their text compressed, to be moved at less cost."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for part in slices(batches):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            at = part.schema.get_field_index("text")
            packed = pa.array([codec.compress(t or b"", asbytes=True) for t in texts], pa.binary())
            size = pa.array([len(t or b"") for t in texts], pa.int64())
            yield part.set_column(at, "text", packed).append_column("n_bytes", size)

    kinds = ", ".join(f"{c} {'binary' if c == 'text' else t}" for c, t in docs.dtypes)
    return docs.mapInArrow(compress, kinds + ", n_bytes long")


def unpacked(packed: bytes, n_bytes: int) -> bytes:
    """Text of with_packed_text()."""
    return pa.decompress(packed, decompressed_size=n_bytes, codec="zstd", asbytes=True) if n_bytes else b""


def with_plain_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of with_packed_text() with its texts as they were."""
    texts = [unpacked(t, n) for t, n in zip(batch.column("text").to_pylist(),
                                            batch.column("n_bytes").to_pylist())]
    return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.large_binary()))


def packed_numbers(values: np.ndarray) -> bytes:
    """Numbers, compressed byte place by byte place."""
    places = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def unpacked_numbers(data: bytes, n: int, kind: type) -> np.ndarray:
    """Numbers of packed_numbers()."""
    size = np.dtype(kind).itemsize
    places = pa.decompress(data, decompressed_size=n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(size, n).T).view(kind).ravel()
