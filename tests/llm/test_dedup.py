"""Duplicate removal and similarity joins against brute force."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from breathline.llm import embedding_join, graph_dedup, shingle_join, suffix_dedup
from breathline.llm.components import connected_components


def lowered_words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()


def roots(n, links):
    """Smallest member of each index's group."""
    at = list(range(n))
    for _ in range(n):
        before = list(at)
        for a, b in links:
            at[a] = at[b] = min(at[a], at[b])
        if at == before:
            return at
    return at


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shingle_groups_match_brute_force(table, corpus):
    sets = []
    for _, text in corpus:
        w = lowered_words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    ids = [i for i, _ in corpus]
    group = roots(len(sets), links)
    smallest = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None),
                       default=None) for g in set(group)}
    want = Counter((i, len(s), smallest[g]) for i, s, g in zip(ids, sets, group) if i is not None)
    got = shingle_join.similar_groups(table(corpus))
    found = got.select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.where("doc_id is not null").collect())) == want
    kept = {r.text_key for r in got.where("kept and n_shingles > 0").collect()}
    assert len(kept) == len({g for g, s in zip(group, sets) if s})
    assert shingle_join.similar_groups(table([])).count() == 0


def test_shared_entries_of_many_small_parts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_ENTRIES", 50)
    draw = random.Random(4)
    sets = {key: draw.sample(range(-400, 400), 8) for key in range(-60, 60)}
    for key in sets:
        if key % 3 == 0:  # an entry that a third of all classes have
            sets[key][0] = 7_000
    rows = [(key, abs(key) % 5, entries) for key, entries in sets.items() for _ in range(1 + key % 2)]
    schema = "set_key long, needed long, rarest array<long>"
    classes = Counter(e for entries in sets.values() for e in set(entries))
    want = {(e, key, abs(key) % 5) for key, entries in sets.items() for e in entries if classes[e] > 1}
    rarest = spark.createDataFrame(rows, schema).repartition(7)
    assert set(map(tuple, shingle_join.shared_entries(rarest, 1_000).collect())) == want
    assert shingle_join.shared_entries(spark.createDataFrame([], schema), 0).count() == 0


def test_entries_take_little_memory():
    draw = np.random.default_rng(5)
    n, own = 4_000, 100
    entries = draw.integers(-1 << 62, 1 << 62, n * own)
    entries[own:2 * own] = entries[:own]  # two classes with all entries in common
    batch = pa.record_batch({"set_key": np.arange(n), "needed": np.full(n, 4), "rarest": pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1) * own, pa.int32()), pa.array(entries))})

    def peak(work):
        tracemalloc.start()
        result = work()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return result, most / (n * own)

    parts, packing = peak(lambda: pa.Table.from_batches(shingle_join.packed_entries(iter([batch]), 1)))
    found, finding = peak(lambda: shingle_join.entries_in_common(parts.filter(pc.equal(parts["home"], "0"))))
    assert sorted(parts["n"].to_pylist()) == [2 * own, (n - 1) * own] and not len(found)
    assert packing < 60 and finding < 60, (packing, finding)


def test_overlap_product_in_many_bands(monkeypatch):
    monkeypatch.setattr(shingle_join, "COLUMNS", 7)
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 60, 50, dtype=np.uint64)
    sets = [np.unique(draw.choice(base, draw.integers(20, 50), replace=False)) for _ in range(60)]
    links = [(a, b) for a in range(60) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert links and shingle_join.linked_groups(sets, 80).tolist() == roots(60, links)


def test_repeated_starts_match_counting():
    draw = random.Random(3)
    for _ in range(100):
        window = draw.choice([8, 9, 16, 30, 50])
        parts = [bytes(draw.choices(b"ab", k=draw.randint(0, 80))) for _ in range(4)]
        texts = [b"".join(draw.choices(parts, k=draw.randint(0, 4))) for _ in range(draw.randint(1, 8))]
        count = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
        want = [[count[t[i:i + window]] > 1 for i in range(len(t) - window + 1)] for t in texts]
        assert [x.tolist() for x in suffix_dedup.repeated_starts(texts, window)] == want


def test_passage_quoted_by_many_texts_is_not_sorted_in_one_group(table, monkeypatch):
    draw = random.Random(8)
    write = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, short = write(300), write(190)
    texts = [write(250) + (passage if i % 2 else short) + write(250) for i in range(300)]
    real = suffix_dedup.repeated_starts

    def bounded(texts, window):
        assert sum(map(len, texts)) < 100_000
        return real(texts, window)

    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    got = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.with_repeats_cut(table([*enumerate(texts)])).collect()}
    count = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for i, text in enumerate(texts):
        cut = {j + k for j in range(len(text) - 199) if count[text[j:j + 200]] > 1 for k in range(200)}
        assert got[i] == "".join(c for j, c in enumerate(text) if j not in cut)


def covered_flags(size, starts, window):
    flags = np.zeros(size, dtype=bool)
    for i in starts:
        flags[i:i + window] = True
    return flags


def test_repeated_bytes_match_brute_force(table, corpus):
    texts = [(t or "").encode() for _, t in corpus]
    count = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for (doc_id, _), t in zip(corpus, texts):
        gone = covered_flags(len(t), [i for i in range(len(t) - 199) if count[t[i:i + 200]] > 1], 200)
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[doc_id, kept, len(t), int(gone.sum()), len(suffix_dedup.true_runs(gone)[0])] += 1
    got = suffix_dedup.with_repeats_cut(table(corpus))
    assert {"lang", "score", "text_key"} < set(got.columns)
    rows = got.select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in rows) == want
    assert suffix_dedup.with_repeats_cut(table([])).count() == 0


def test_earlier_passages_match_brute_force(table, corpus):
    split = [(t or "").encode().split() for _, t in corpus]
    order = [graph_dedup.LAST_ID if i is None else i for i, _ in corpus]
    first: dict = {}
    for i, w in zip(order, split):
        for at in range(len(w) - 49):
            key = tuple(w[at:at + 50])
            first[key] = min(first.get(key, i), i)
    want = Counter()
    for (doc_id, _), i, w in zip(corpus, order, split):
        gone = covered_flags(len(w), [a for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < i], 50)
        want[doc_id, b" ".join(x for x, g in zip(w, gone) if not g).decode(), len(w), int(gone.sum())] += 1
    got = graph_dedup.without_earlier_passages(table(corpus)).collect()
    assert Counter(map(tuple, got)) == want
    assert graph_dedup.without_earlier_passages(table([])).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "CELL", 20)
    monkeypatch.setattr(embedding_join, "PART", 16)
    draw = np.random.default_rng(5)
    x = np.repeat(draw.normal(size=(60, 8)), 3, axis=0) + draw.normal(scale=0.25, size=(180, 8))
    x[10] = x[11] = x[12]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, rows[0][1], None),
           (904, [1.0, None] * 4, 1), (905, [], 1), (906, [1.0, 2.0], 1)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a in range(180) for b in range(a) if (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.93]
    number, group = Counter(i for link in links for i in link), roots(180, links)
    want = {(i, number[i], group[i], group[i] == i) for i in range(180)} | {(r[0], 0, r[0], True) for r in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    assert set(map(tuple, embedding_join.similar_vectors(table).collect())) == want
    assert embedding_join.similar_vectors(table.limit(0)).count() == 0
