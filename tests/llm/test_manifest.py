"""Merkle manifest against a direct construction, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from breathline.llm import manifest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of a tree with three children per parent, and the hashes beside each leaf's path."""
    beside, level, at = [[] for _ in hashes], hashes, list(range(len(hashes)))
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for leaf, place in enumerate(at):
            beside[leaf] += [h for i, h in enumerate(runs[place // 3]) if i != place % 3]
            at[leaf] = place // 3
        level = [sha(*run) for run in runs]
    return level[0], beside


ROWS = ([(i, "web", f"text {i}\n", "en") for i in range(260)] + [(i, "é", None, None) for i in range(300, 304)]
        + [(400, None, "", "en"), (500, "", "x" * 9000, "de"), (None, "web", "no id", "en"),
           (7, "web", "text 7\n", "en"), (7, "web", "other", "en")])


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with extra columns whose names are used inside."""
    return (spark.createDataFrame(ROWS, "doc_id long, source string, text string, lang string")
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumns({c: F.lit(5) for c in ("tree", "hash", "rank", "root", "size", "kids", "block", "leaf")}))


def test_proofs_lead_to_the_root(documents):
    found = manifest.prove(documents.withColumn("leaf", manifest.document_leaf())).select(
        "*", manifest.proof_digest(F.col("proof")).alias("digest"),
        manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    def leaf(i, source, text, lang):
        values = (i, source, lang, None if text is None else len(text), text)
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    sources = {}
    for row in ROWS:
        sources.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(
            (-1 if row[0] is None else row[0], leaf(*row)))
    tops = [tree([h for _, h in sorted(leaves)]) for _, leaves in sorted(sources.items())]
    root, above = tree([top for top, _ in tops])
    expected = sorted((h, top, root, sha(*own, *more), root)
                      for (_, leaves), (top, beside), more in zip(sorted(sources.items()), tops, above)
                      for (_, h), own in zip(sorted(leaves), beside))
    assert sorted((r.leaf, r.subroot, r.root, r.digest, r.folded) for r in found) == expected
    assert all(r.tree == r.kids == 5 for r in found)


def test_a_changed_text_does_not_verify(documents):
    rows = documents.where("source = 'web'").select(
        "doc_id", "source", manifest.document_leaf().alias("leaf"),
        manifest.document_leaf(F.replace("text", F.lit("\n"), F.lit(""))).alias("changed"))
    holds = manifest.prove(rows).select(
        (F.col("leaf") == F.col("changed")).alias("same"),
        (manifest.folded(F.col("changed"), F.col("proof")) == F.col("root")).alias("verified")).collect()
    assert all(r.same == r.verified for r in holds) and {r.verified for r in holds} == {True, False}


def test_one_row_and_none(documents):
    rows = documents.withColumn("leaf", manifest.document_leaf())
    only = manifest.prove(rows.where("doc_id = 400")).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert manifest.prove(rows.limit(0)).count() == 0
