"""Text quality scores from a generalised additive model with pairwise interactions.

A score is an intercept plus one table entry per feature and per chosen pair of
features, so scoring adds up bins. The tables are learned by cyclic boosting: every
round visits each feature in turn, grows a tree of a few leaves on that feature
alone, and adds a small part of it to the feature's table. Pairs are boosted in
the same way on what the single features leave unexplained.

Features describe form (lengths, character classes, repetition), never the
language, source or id of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from breathline.llm.arrow_text import (prefix_hashes, range_hashes, shingles_of, slices, text_bytes,
                                       words_of)

TRAINING_ROWS = 20_000
BINS = 32
FEATURES = ("words", "word_length", "capitals", "digits", "punctuation", "symbols", "not_ascii",
            "lines", "capital_words", "symbol_ends", "distinct_words", "distinct_shingles",
            "distinct_lines")

_CLASS = np.zeros((6, 256), dtype=np.int64)
_CLASS[0, 65:91] = 1
_CLASS[1, 48:58] = 1
_CLASS[2, [33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 1  # ! " ' ( ) , - . : ; ?
_CLASS[3] = 1
_CLASS[3, [*range(33), *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 0
_CLASS[3, np.flatnonzero(_CLASS[2])] = 0
_CLASS[4, 128:] = 1
_CLASS[5, 10] = 1


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values between consecutive positions."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])


def _distinct_share(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct entries per entry of each text; 1 for a text without entries."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    key = np.sort((text << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    distinct = np.bincount((key[new] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    return np.where(count > 0, distinct / np.maximum(count, 1), 1.0)


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null counts as empty."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    n_words, size = np.diff(words.first), np.maximum(np.diff(offsets), 1)
    some = np.maximum(n_words, 1)
    share = [_sums(kind[data], offsets) / size for kind in _CLASS]
    last = data[words.end - 1] if len(words.end) else data[:0]
    capital = _CLASS[0][data[words.start]] & _CLASS[0][data[np.maximum(words.end - 1, 0)]] \
        if len(words.end) else np.zeros(0, dtype=np.int64)
    symbol_end = _CLASS[3][last] | (last == 33)
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    lines = range_hashes(prefix_hashes(data), starts, ends)
    shingles, first = shingles_of(words)
    return np.stack([
        np.log1p(n_words), _sums(words.end - words.start, words.first) / some, *share[:5],
        share[5] * 100, _sums(capital, words.first) / some, _sums(symbol_end, words.first) / some,
        _distinct_share(words.hash, words.first), _distinct_share(shingles, first),
        _distinct_share(lines, np.searchsorted(starts, offsets)),
    ], axis=1)


def _best_split(g: np.ndarray, h: np.ndarray, damping: float) -> tuple[float, int]:
    """Gain and place of the best cut of a histogram (0: none helps)."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl ** 2 / (hl + damping) + gr ** 2 / (hr + damping)
    if not len(gain):
        return 0.0, 0
    at = int(gain.argmax())
    return float(gain[at] - g.sum() ** 2 / (h.sum() + damping)), at + 1


def _line_tree(g: np.ndarray, h: np.ndarray, leaves: int, damping: float) -> np.ndarray:
    """Values, per bin, of a tree of so many leaves on one feature."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        found = [(*_best_split(g[a:b], h[a:b], damping), a, b) for a, b in parts]
        gain, cut, a, b = max(found)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = -g[a:b].sum() / (h[a:b].sum() + damping)
    return out


def _plane_tree(g: np.ndarray, h: np.ndarray, damping: float) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the rows once, then each side's columns once."""
    gc, hc = np.cumsum(g, axis=0)[:-1], np.cumsum(h, axis=0)[:-1]
    best, out = 0.0, np.zeros_like(g)
    sides = []
    for gs, hs in ((gc, hc), (g.sum(axis=0) - gc, h.sum(axis=0) - hc)):
        gl, hl = np.cumsum(gs, axis=1)[:, :-1], np.cumsum(hs, axis=1)[:, :-1]
        gr, hr = gs.sum(axis=1, keepdims=True) - gl, hs.sum(axis=1, keepdims=True) - hl
        gain = gl ** 2 / (hl + damping) + gr ** 2 / (hr + damping)
        at = gain.argmax(axis=1)
        sides.append((gain[np.arange(len(gain)), at], at + 1))
    total = sides[0][0] + sides[1][0]
    row = int(total.argmax())
    best = float(total[row] - g.sum() ** 2 / (h.sum() + damping))
    for rows, (_, cut) in zip((slice(0, row + 1), slice(row + 1, None)), sides):
        for columns in (slice(0, cut[row]), slice(cut[row], None)):
            out[rows, columns] = -g[rows, columns].sum() / (h[rows, columns].sum() + damping)
    return best, out


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and a table per chosen pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        b = self.bins(x)
        total = self.intercept + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, pair_rounds: int = 60, n_pairs: int = 6,
        rate: float = 0.1, leaves: int = 3, damping: float = 1.0) -> AdditiveModel:
    """Learn the model. Without both labels present it predicts their smoothed share."""
    n, k = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    edges = [np.unique(np.quantile(x[:, i], np.arange(1, BINS) / BINS)) if n else np.zeros(0)
             for i in range(k)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((k, BINS)), [],
                          np.zeros((0, BINS, BINS)))
    if n == 0 or y.min() == y.max():
        return model
    b = model.bins(x)
    total = np.full(n, model.intercept)

    def slopes(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return (np.bincount(cell, p - y, minlength=cells),
                np.bincount(cell, p * (1 - p), minlength=cells))

    for _ in range(rounds):
        for i in range(k):
            step = rate * _line_tree(*slopes(b[:, i], BINS), leaves, damping)
            model.tables[i] += step
            total += step[b[:, i]]
    cells = {(i, j): b[:, i] * BINS + b[:, j] for i, j in combinations(range(k), 2)}
    square = lambda cell: [s.reshape(BINS, BINS) for s in slopes(cell, BINS * BINS)]
    gains = {pair: _plane_tree(*square(cell), damping)[0] for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(pair_rounds):
        for table, pair in zip(model.pair_tables, model.pairs):
            step = rate * _plane_tree(*square(cells[pair]), damping)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most max_rows labelled documents that aren't held out, chosen by a hash of the id.

    A document with several labels counts by their mean; null labels are ignored.
    """
    chosen = (labels.select("doc_id", "quality").where(~held_out() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), *map(pa.array, x.T)], names=["label", *FEATURES])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("label", "text")
              .mapInArrow(measure, "label double, " + ", ".join(f"{f} double" for f in FEATURES))
              .toPandas())  # some numbers for each of max_rows ids
    sample = sample.sort_values(list(sample.columns))  # the same model for any order of rows
    return fit(sample[list(FEATURES)].to_numpy(float), sample["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The documents with a column quality_score, the probability of good quality.

    Null and empty texts are scored like any other. Each row is scored alone; an
    existing column of that name is replaced.
    """
    docs = docs.drop("quality_score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(model.score(features(part.column("text"))))],
                names=[*part.schema.names, "quality_score"])

    added = StructField("quality_score", DoubleType())
    return docs.mapInArrow(add, StructType([*docs.schema.fields, added]))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from labelled documents and score all. Columns: doc_id, held_out, score, predicted."""
    scored = score(docs.select(F.col("doc_id").cast("long"), "text"), train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/labels.parquet"))
