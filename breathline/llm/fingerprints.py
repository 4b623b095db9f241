"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Each distinct word shingle is hashed once; its hash names a bin and competes for
that bin's minimum. An empty bin copies the value of an occupied one, found by
trying the other bins in an order that belongs to the empty bin alone, so two
documents borrow from the same place whenever they can. A fingerprint keeps the
low bits of every bin; agreement by chance is taken out of the likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm.arrow_text import shingles_of, slices, words_of

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
RANGE_DOCUMENTS = 4_000
MAX_RANGES = 10_000
FIRST_ID = -(1 << 63)

RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")

# Row t: the bin that each bin asks at its t-th try.
_TRIES = np.stack([np.random.Generator(np.random.PCG64(b)).permutation(BINS)
                   for b in range(BINS)], axis=1)


def sketches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the low bits of all bins, and whether it has any words."""
    shingles, first = shingles_of(words_of(texts, lower=True), SHINGLE_WORDS)
    n = len(texts)
    cell = np.repeat(np.arange(n), np.diff(first)) * BINS + (shingles % np.uint64(BINS)).astype(int)
    least = np.full(n * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, cell, shingles // np.uint64(BINS))
    least = least.reshape(n, BINS)
    filled = np.zeros(n * BINS, dtype=bool)
    filled[cell] = True
    filled = filled.reshape(n, BINS)
    has_words = filled.any(axis=1)
    row, column = np.nonzero(~filled & has_words[:, None])
    for step in _TRIES:
        if not len(row):
            break
        asked = step[column]
        hit = filled[row, asked]
        least[row[hit], column[hit]] = least[row[hit], asked[hit]]
        row, column = row[~hit], column[~hit]
    return (least & np.uint64((1 << BITS) - 1)).astype(np.uint8), has_words


def pack(bits: np.ndarray, has_words: np.ndarray) -> list[str]:
    """Hexadecimal form, one digit per bin; empty for a text without words."""
    whole = ((bits[:, ::2] << BITS) | bits[:, 1::2]).astype(np.uint8)
    return [row.tobytes().hex() if some else "" for row, some in zip(whole, has_words)]


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    same = np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)
    chance = 2.0 ** -BITS
    return max(0.0, (float(same.mean()) - chance) / (1 - chance))


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal documents into ranges of rising doc_id, each followed by the next range's first row.

    Range bounds are ids that occur, so the row after a range is known by its id
    alone. Columns: doc_id, text, id_range, borrowed.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("order_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.col("doc_id").cast("long").alias("doc_id"))
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.min("order_id"), F.percentile_approx("order_id", shares, 10 * ranges)).first()
    if found[0] is None:
        bounds = np.array([FIRST_ID])
    else:
        bounds = np.unique([found[0], *found[1]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order_id = batch.column("order_id").to_numpy()
            own = np.searchsorted(bounds, order_id, side="right") - 1
            firsts = np.flatnonzero(bounds[own] == order_id)
            rows = np.concatenate([np.arange(len(own)), firsts])
            borrowed = np.arange(len(rows)) >= len(own)
            id_range = np.where(borrowed, (own[rows] - 1) % len(bounds), own[rows])
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(rows)).columns, pa.array(id_range, pa.int32()),
                 pa.array(borrowed)],
                names=["order_id", "text", "doc_id", "id_range", "borrowed"])

    dealt = docs.mapInArrow(
        deal, "order_id long, text string, doc_id long, id_range int, borrowed boolean")
    return (dealt.repartition(len(bounds), "id_range")
            .sortWithinPartitions("id_range", "borrowed", "order_id", "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, and compare with the next document.

    The next document is the one with the next higher doc_id, after the last one
    the first; rows with equal ids follow each other by text, and a null id comes
    first. Null counts as empty. A text without words has an empty fingerprint,
    which is like another empty one (1.0) and like nothing else (0.0). Other
    columns are ignored; an empty table gives an empty result.
    """
    ranges = min(MAX_RANGES, max(1, -(-docs.count() // RANGE_DOCUMENTS)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row seen: (range, doc_id, text, fingerprint)
        for part in slices(batches):
            names = pack(*sketches(part.column("text")))
            rows = []
            for row in zip(part.column("id_range").to_pylist(), part.column("borrowed").to_pylist(),
                           part.column("doc_id").to_pylist(), part.column("text").to_pylist(), names):
                if waiting and waiting[0] == row[0] and not waiting[1]:
                    rows.append((*waiting[2:], row[3], row[4]))
                waiting = row
            if not rows:
                continue
            doc_id, text, name, next_text, next_name = zip(*rows)
            edited = [edited_text(a, b) for a, b in zip(text, next_text)]
            edited_name = pack(*sketches(pa.array(edited, pa.large_string())))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_id, pa.int64()), pa.array(map(len, text), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(name), pa.array(edited_name),
                pa.array(map(likeness, name, edited_name), pa.float64()),
                pa.array(map(likeness, name, next_name), pa.float64()),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                      "near_edited", "near_next"])

    return in_ranges(docs, ranges).mapInArrow(compare, RESULT)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
