"""Exact byte-level BPE in linear time, and decoding by an offset table.

Instead of applying merges in rank order, the encoder walks a piece of text from
left to right, taking the longest vocabulary entry at each place (all matches come
from one Aho-Corasick pass). Two neighbouring tokens may stand side by side only
if no merge would have crossed their border first; where they may not, a shorter
entry is tried, and a place from which nothing leads on is never visited again.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm.arrow_text import slices

# White space as Unicode defines it; the library classes differ at U+001C-001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRETOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Where none of these occurs, white space stays grouped when a text is cut before each space.
SPACE_PAIRS = [" " + chr(c) for c in (*range(9, 14), 32)]
WIDE_SPACE_PAIRS = [" " + chr(c) for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
CACHED_WORDS = 800_000
CACHED_PAIRS = 2_000_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        import ahocorasick

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, byte_of = spec["model"], byte_symbols()
        plain = lambda s: "".join(chr(byte_of[c]) for c in s)  # one character per byte
        text = {i: plain(s) for s, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {s: i for i, s in text.items()}
        self.length = [len(text.get(i, "")) for i in range(max(text) + 1)]
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            left, right = model["vocab"][left], model["vocab"][right]
            self.rank[left, right] = rank
            self.parts.setdefault(ids[text[left] + text[right]], (left, right, rank))
        self.shorter = [next((ids[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in ids), -1)
                        for s in (text.get(i, "") for i in range(max(text) + 1))]
        self.matcher = ahocorasick.Automaton()
        for s, i in ids.items():
            self.matcher.add_word(s, i)
        self.matcher.make_automaton()
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self._edges = {}, {}
        self._fits: dict[tuple[int, int], bool] = {}
        entries = {i: s.encode("latin-1") for i, s in text.items()}
        entries |= {i: s.encode() for s, i in self.special.items()}
        blobs = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.offsets = np.cumsum([0, *map(len, blobs)])
        self.blob = np.frombuffer(b"".join(blobs), dtype=np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at this end while `token` is being built, and when each is used up."""
        known = self._edges[side].get(token)
        if known is None:
            known, until, at = [], float("inf"), token
            while True:
                known.append((at, until))
                if at not in self.parts:
                    break
                until = self.parts[at][2]
                at = self.parts[at][side]
            self._edges[side][token] = known
        return known

    def compatible(self, a: int, b: int) -> bool:
        """Whether BPE leaves the border between a and b alone. Equal merges go left to right."""
        fits = self._fits.get((a, b))
        if fits is None:
            fits = not any(
                (m := self.rank.get((x, y))) is not None and m < x_until and m <= y_until
                for x, x_until in self._edge(a, 1) for y, y_until in self._edge(b, 0))
            if len(self._fits) >= CACHED_PAIRS:
                self._fits.clear()
            self._fits[a, b] = fits
        return fits

    def encode_pretoken(self, pretoken: str) -> list[int]:
        """Token ids of one pre-token."""
        s = pretoken.encode().decode("latin-1")
        length, shorter = self.length, self.shorter
        longest = [-1] * len(s)
        for last, token in self.matcher.iter(s):  # by rising end: the longest comes last
            longest[last + 1 - length[token]] = token
        fits, ids, dead, at, token = self._fits.get, [], set(), 0, longest[0]
        while True:
            before = ids[-1] if ids else -1
            while token >= 0:
                if at + length[token] not in dead:
                    if before < 0:
                        break
                    fit = fits((before, token))
                    if fit or fit is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at += length[token]
                if at == len(s):
                    return ids
                token = longest[at]
            else:
                dead.add(at)
                token = ids.pop()
                at -= length[token]
                token = shorter[token]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in it count as such."""
        ids = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for pretoken in PRETOKEN.findall(part):
                    ids += self.encode_pretoken(pretoken)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        start = self.offsets[ids]
        size = self.offsets[np.asarray(ids) + 1] - start
        shift = start - np.cumsum(size) + size
        return self.blob[np.repeat(shift, size) + np.arange(size.sum())].tobytes().decode(
            "utf-8", "replace")


class CachedEncoder:
    """Encodes whole texts word by word, each distinct word once while it is remembered."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.words: dict[str, bytes] = {}
        self.pretokens: dict[str, list[int]] = {}

    def _after_space(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            if len(self.pretokens) >= CACHED_WORDS // 2:
                self.pretokens.clear()
            ids: list[int] = []
            for pretoken in PRETOKEN.findall(" " + word):
                own = self.pretokens.get(pretoken)
                if own is None:
                    own = self.pretokens[pretoken] = self.bpe.encode_pretoken(pretoken)
                ids += own
            found = self.words[word] = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        pairs = SPACE_PAIRS if text.isascii() else SPACE_PAIRS + WIDE_SPACE_PAIRS
        if (not text or text[-1] == " " or any(p in text for p in pairs)
                or any(s in text for s in self.bpe.special)):
            return np.array(self.bpe.encode(text), dtype=np.uint32)
        first, *words = text.split(" ")
        try:
            rest = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            rest = b"".join(map(self._after_space, words))
        return np.concatenate([np.array(self.bpe.encode(first), dtype=np.uint32),
                               np.frombuffer(rest, dtype=np.uint32)])


_encoders: dict[str, CachedEncoder] = {}


def worker_encoder(path: str) -> CachedEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(ByteBpe(path))
    return _encoders[path]


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text and decode it again, as digests.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 (the decoded text in UTF-8). A null or empty text has no tokens.
    Each row is treated alone: repeated rows and other columns have no effect, and
    an empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        number = [str(i) for i in range(len(encoder.bpe.offsets))]
        for part in slices(batches):
            n, ids_sha, text_sha = [], [], []
            for text in part.column("text").to_pylist():
                ids = encoder.encode(text or "")
                n.append(len(ids))
                decimal = ",".join(map(number.__getitem__, ids.tolist()))
                ids_sha.append(hashlib.sha256(decimal.encode()).hexdigest())
                text_sha.append(hashlib.sha256(encoder.bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, RESULT)


def document_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """BPE round trip of all documents."""
    return encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"))
