"""Pack tokenized documents into fixed-length training sequences.

Vector best-fit: every sequence has three capacities (tokens, documents, and the
attention cost, which is the sum of squared piece lengths). Pieces are placed in
order of falling size, each into the open sequence that satisfies every capacity
and scores best, by weighted dot product or by the norm of what would be left.

Tokenizing runs where the texts lie; only piece lengths move. Pieces are dealt by
hash into groups of bounded expected size, which are packed independently, so a
group costs at most one badly filled sequence.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm.arrow_text import slices

GROUP_DOCUMENTS = 8_000
CACHED_WORDS = 1_000_000
# Marks that compose with some lower-case ASCII letter but not with its capital.
LONE_MARKS = [mark.encode() for mark in "\u0307\u0308\u030a\u030c\u0331"]

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
PACKED = PIECES + ", sequence_id long, offset long"
# Per vocabulary file: the ids of words met so far in this Python worker.
_encoded: dict[str, dict[bytes, bytes]] = {}


def plain_case(text: bytes) -> bytes:
    """The UTF-8 text with A-Z lower-cased, where that can't change its tokens.

    The vocabulary lower-cases anyway, but after composing characters, and after
    looking for its special tokens.
    """
    if b"<|" in text or not text.isascii() and any(mark in text for mark in LONE_MARKS):
        return text
    return text.lower()


def encode_words(tokenizer, words: set[bytes], known: dict[bytes, bytes]) -> None:
    """Add the ids of UTF-8 words, as little-endian 32-bit numbers, to known.

    Commas and stops after an ASCII letter or digit are tokens of their own, so
    the word before them is encoded once for all its endings.
    """
    parts = {}
    for word in words:
        core = word.rstrip(b",.")
        if core != word and core[-1:].isalnum():
            parts[word] = core, word[len(core):]
    new = list(words.difference(parts).union(*parts.values()).difference(known))
    found = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
    for word, encoded in zip(new, found):
        known[word] = array("I", encoded.ids).tobytes()
    for word, (core, ending) in parts.items():
        known[word] = known[core] + known[ending]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """One row per piece of a document: its token ids followed by id 0, cut at `capacity`.

    The vocabulary drops white space and never joins across it, so each distinct
    word is encoded once per worker and a document is the concatenation.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = _encoded.setdefault(tokenizer_path, {})
        for part in slices(batches):
            split = [plain_case(t or b"").replace(b"\n", b" ").split(b" ")
                     for t in part.column("text").cast(pa.large_binary()).to_pylist()]
            new = set().union(*split).difference(known)
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = set().union(*split)
            encode_words(tokenizer, new, known)
            rows = []
            for doc_id, words in zip(part.column("doc_id").to_pylist(), split):
                ids = b"".join(map(known.__getitem__, words)) + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float],
             weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    rule "norm" takes the sequence with the smallest weighted norm of residual
    capacity after placement, "dot" the one whose residual has the smallest
    weighted dot product with the piece's demand. Ties go to the oldest sequence.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule: {rule}")
    lengths = np.asarray(lengths, dtype=np.float64)
    caps, weight = np.asarray(capacities, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    demand = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1) / caps
    if len(demand) and demand.max() > 1 + 1e-12:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    order = np.argsort(-demand.max(axis=1), kind="stable")
    least = np.minimum.accumulate(demand[order][::-1], axis=0)[::-1]  # of what is still to come
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, used, name = np.empty((64, 3)), np.empty(64, np.int64), np.empty(64, np.int64)
    n_open = n_bins = 0
    for step, i in enumerate(order):
        need = demand[i]
        chosen = -1
        if n_open:
            rest = left[:n_open] - need
            fits = (rest >= -1e-12).all(axis=1)
            if fits.any():
                cost = (rest ** 2) @ weight if rule == "norm" else left[:n_open] @ (weight * need)
                chosen = int(np.where(fits, cost, np.inf).argmin())
        if chosen < 0:
            if n_open == len(left):
                left, used, name = (np.concatenate([x, np.empty_like(x)]) for x in (left, used, name))
            chosen, n_open = n_open, n_open + 1
            left[chosen], used[chosen], name[chosen] = 1.0, 0, n_bins
            n_bins += 1
        sequence[i], offset[i] = name[chosen], used[chosen]
        left[chosen] -= need
        used[chosen] += int(lengths[i])
        if (left[chosen] < least[step] - 1e-12).any():  # nothing to come fits: close it
            n_open -= 1
            left[chosen:n_open] = left[chosen + 1:n_open + 1].copy()
            used[chosen:n_open] = used[chosen + 1:n_open + 1].copy()
            name[chosen:n_open] = name[chosen + 1:n_open + 1].copy()
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048,
                   max_documents: int | None = None, max_attention: float | None = None,
                   weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
                   rule: str = "norm") -> DataFrame:
    """Pack every document into sequences of at most `capacity` tokens.

    max_documents and max_attention bound the pieces and the summed squared piece
    lengths of a sequence; by default they can't bind before the tokens do.
    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is the closing id alone. Repeated rows are packed once
    each. Other columns are ignored. An empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    caps = (float(capacity), float(max_documents or capacity), float(max_attention or capacity ** 2))
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(pieces["length"].to_numpy(), caps, weights, rule)
        return pieces.drop(columns="pack_group").assign(
            sequence_id=(np.int64(key[0]) << 32) + sequence, offset=offset)

    pieces = tokenized_pieces(docs, path, capacity)
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int")
    return (pieces.withColumn("pack_group", group).groupBy("pack_group")
            .applyInPandas(pack, PACKED))


def packed_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into 2048-token sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
