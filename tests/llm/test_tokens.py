"""Token operators against the tokenizers library and exhaustive search."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from breathline.llm import bpe, packing, token_counts

# Made-up pieces that meet the vocabularies' special cases.
PIECES = [" ", "  ", "\n", "\n\n", "\t", "a", "the", "The", "'s", "IT'S", "É", "ß", "日本", "1", "23", "...", ",",
          "!!", " \n", "\x1c", "\x85", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "😀", "ẖ", "H̱", "Σ"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 25))) for _ in range(3000)]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_matches_library(texts):
    own = bpe.worker_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, want in zip(texts, library("byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text)
        assert ids.tolist() == want.ids
        assert own.bpe.decode(ids) == text


def test_bpe_digests_of_odd_rows(table, corpus):
    want, tokenizer = Counter(), library("byte_bpe_50k.json")
    for i, t in corpus:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        want[i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
             hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.encode_and_decode(table(corpus)).collect())) == want
    assert bpe.encode_and_decode(table([])).count() == 0


def test_packing_keeps_every_token(table, corpus, texts):
    docs = [*corpus, *enumerate(texts[:300], 1000)]
    rows = packing.pack_documents(table(docs)).collect()
    want, tokenizer = Counter(), library("word_bpe_49k.json")
    for i, t in docs:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            own = ids[at:at + 2048]
            want[i, piece, at, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 2048) + 1
    assert packing.pack_documents(table([])).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(0).integers(1, 78, 500)
    sequence, _ = packing.best_fit(lengths, (100, 4, 6000), rule=rule)
    assert np.bincount(sequence, lengths).max() <= 100
    assert np.bincount(sequence).max() <= 4
    assert np.bincount(sequence, lengths ** 2).max() <= 6000


def test_token_counts_match_exhaustive_search():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.6, "ab": -3.0, "▁ab": -6.0, "bb": -9.0}
    single = [-10.0] * 256

    @cache
    def best(rest):
        if not rest:
            return 0.0, 0
        options = [(p + best(rest[len(s):])[0], best(rest[len(s):])[1] - 1)
                   for s, p in pieces.items() if rest.startswith(s)]
        if rest[0] not in pieces:
            own = len(rest[0].encode())
            options.append((best(rest[1:])[0] - 10.0 * own, best(rest[1:])[1] - own))
        return max(options)

    draw = random.Random(1)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(300)}
    found = token_counts.count_words(words, pieces, single)
    assert set(found) == words
    for word, (tokens, score) in found.items():
        want = best("▁" + word)
        assert tokens == -want[1] and score == pytest.approx(want[0])


def test_token_counts_of_odd_rows(table, corpus):
    rows = token_counts.count_tokens(table(corpus)).collect()
    assert Counter((r.doc_id, r.n_words) for r in rows) == Counter(
        (i, len((t or "").encode().split())) for i, t in corpus)
    assert all((r.n_tokens > 0) == (r.n_words > 0) and r.log_score <= 0 for r in rows)
    assert token_counts.count_tokens(table([])).count() == 0
