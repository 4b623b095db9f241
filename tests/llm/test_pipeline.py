"""The corpus pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ("spans", "row_key", "n_bytes", "kept", "kept_id", "text_key", "quality_score", "needed")
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture(scope="module")
def documents(spark):
    """Documents from (doc_id, text) pairs; every extra column holds its own name."""
    return lambda rows: spark.createDataFrame([(i, t, len(t or ""), *EXTRA) for i, t in rows], SCHEMA)


def written(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


def contents(docs) -> list[tuple]:
    assert docs.columns[3:] == list(EXTRA)
    rows = docs.collect()
    assert all(tuple(r)[3:] == EXTRA for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_one_row_of_each_similar_group_stays(spark, documents):
    first, second, third = (written(i, 100) for i in range(3))
    near = lambda words: " ".join([*words[:-1], "changed"])
    first, second, third, *copies = *map(" ".join, (first, second, third)), near(first), near(second), near(third)
    rows = [(1, first), (2, second), (2, copies[0]),  # a near copy under the id of a kept document
            (3, copies[1]), (None, third), (None, copies[2]), (1, first), (4, None), (5, ""), (None, None)]
    kept = contents(corpus_pipeline.keep_one_of_similar(spark, documents(rows), ""))
    assert [r for r in kept if r[1] in (third, copies[2])] in ([(None, third)], [(None, copies[2])])
    rest = [r for r in kept if r[1] not in (third, copies[2])]
    assert rest == sorted([(1, first), (2, second), (4, None), (5, ""), (None, None)], key=repr)
    assert corpus_pipeline.keep_one_of_similar(spark, documents([]), "").count() == 0


def test_repeated_passages_go_and_columns_stay(spark, documents):
    passage, own = " ".join(written(5, 60)), " ".join(written(6, 20))
    cut = corpus_pipeline.cut_repeated_passages(
        spark, documents([(1, "A" + passage), (2, "B" + passage), (3, own), (None, None)]), "")
    assert contents(cut) == sorted([(1, "A"), (2, "B"), (3, own), (None, "")], key=repr)
    assert all(r.n_chars == len(r.text) for r in cut.collect())


def test_whole_run(spark, documents, tmp_path):
    good = [(i, " ".join(written(i, 80))) for i in range(40)]
    bad = [(i, "!!! $$$ " * 30 + str(i)) for i in range(40, 80)]
    documents([*good, *bad, (None, good[0][1]), (80, good[1][1])]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(40))
