"""Learned operators and fingerprints: held-out quality, exact counts and estimates."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from breathline.llm import fingerprints, language_model, quality_model


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(0)
    x = draw.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert (0, 1) in model.pairs


def test_quality_on_held_out_documents(spark, table, corpus):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(["ab", "cde", "fgh", "i"], k=50)) if i % 2 else
             " ".join(draw.choices(["AB!!", "C$$$", "D%%%"], k=50))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, None)], "doc_id long, quality int")
    got = quality_model.score_documents(table(rows), labels).collect()
    assert len(got) == 400 and all(r.predicted == r.doc_id % 2 for r in got if r.held_out)
    odd = quality_model.score_documents(table(corpus), labels.limit(0)).collect()
    assert len(odd) == len(corpus) and {r.score for r in odd} == {0.5}
    assert quality_model.score_documents(table([]), labels).count() == 0


def test_language_model_counts_and_held_out_score(table, corpus):
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    got = language_model.score_texts(table(corpus), held_out).collect()
    split = lambda t: ["".join(c.lower() if c.isascii() else c for c in w.decode())
                       for w in (t or "").encode().split()] + ["\n"]
    count = Counter()
    for i, t in corpus:
        if i is None or i % 5 != 1:
            count.update(split(t))
    total, distinct = sum(count.values()), len(count)
    want = Counter()
    for i, t in corpus:
        own = split(t)
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in own)
        want[i, len(own), sum(count[w] > 0 for w in own), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert language_model.score_texts(table([]), held_out).count() == 0


def test_repeated_held_out_text_scores_better_than_unigrams(table):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdef", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=100)) for _ in range(30)]
    rows = [*enumerate(texts), *enumerate(texts[:10], 100)]
    got = language_model.score_texts(table(rows), F.col("doc_id") >= 100).where("held_out").collect()
    assert len(got) == 10 and all(r.score > r.base_score + 50 for r in got)


def test_word_that_always_follows_its_context_is_nearly_certain(table):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdef", k=6)) for _ in range(500)]
    rows = [(i, " ".join(f"{w} left right" for w in draw.choices(words, k=100))) for i in range(60)]
    rows += [(100, "left"), (101, "left right")]
    got = {r.doc_id: r.score for r in language_model.score_texts(table(rows), F.col("doc_id") >= 100).collect()}
    # both start alike; a text end is common after "right" but never seen after "left"
    assert got[101] > got[100]
    many = [(i, "left right " * 2000) for i in range(5)] + [(100, "left right " * 50)]
    score = language_model.score_texts(table(many), F.col("doc_id") >= 100).where("held_out").first().score
    assert score > -5  # 101 tokens; all but the first and the last are certain


def test_parent_counts_contexts_not_tokens(spark, table):
    """A word of one context is less likely in a new context than one of many, if as frequent."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdef", k=6)) for _ in range(300)]
    rows = [(i, f"{w} many san fran") for i, w in enumerate(words)] + [(1000, "unseen many"), (1001, "unseen fran")]
    got = {r.doc_id: r.score for r in language_model.score_texts(table(rows), F.col("doc_id") >= 1000).collect()}
    assert got[1000] - math.log10(1 / 300) > got[1001]


def test_sweeps_seat_only_words_of_repeated_pairs(table, monkeypatch):
    """Words whose pairs all occur once are rated at the end, not written in every sweep."""
    rated, seated_anew = [], language_model.seated_anew

    def seat(pairs, words, sweep):
        rated.append({r.key for r in words.select("key").collect()})
        return seated_anew(pairs, words, sweep)

    monkeypatch.setattr(language_model, "seated_anew", seat)
    rows = [(i, f"red fox {2 * i}x {2 * i + 1}x") for i in range(50)]
    got = language_model.score_texts(table(rows), F.lit(False)).collect()
    assert len(got) == 50 and all(r.n_known == 5 and math.isfinite(r.score) for r in got)
    # "red", "fox" and the text end that "red" always follows
    assert rated and all(len(keys) == 3 for keys in rated)


def test_fingerprints_estimate_the_similarity(table, corpus):
    got = fingerprints.fingerprint_documents(table(corpus)).collect()
    rows = sorted(((fingerprints.FIRST_ID if i is None else i, t or "") for i, t in corpus))
    assert len(got) == len(rows)

    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    want = {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        a, b = shingles(text), shingles(fingerprints.edited_text(text, after))
        want.setdefault((i, len(text)), []).append(len(a & b) / len(a | b) if a | b else 1.0)
    for r in got:
        key = fingerprints.FIRST_ID if r.doc_id is None else r.doc_id, r.n_chars
        assert min(abs(r.near_edited - w) for w in want[key]) < 0.15
    names = {}
    for r in got:
        names.setdefault((r.doc_id, r.n_chars), set()).add(r.fingerprint)
    assert all(len(n) == 1 for n in names.values())
    assert fingerprints.fingerprint_documents(table([])).count() == 0
