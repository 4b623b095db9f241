"""Exact Jaccard self-join of documents on distinct word shingles.

Documents with equal sets form one class. Of each set only the first entries, in an
order that puts frequent shingles last, take part in the search: with a similarity
of t, 1 - t + SPARE of a set must hold at least t * SPARE entries of any similar
set. Classes with fewer repeated entries leave. Of the others' entries only so many,
again with frequent ones last, decide who can meet: any two similar sets have one of
these in common, and classes joined by them, directly or through others, form a block.
A passage that many texts quote comes last and so rarely joins blocks.
Entries cross the network once, packed, and only
those that several classes have come back as rows. Within a block the overlaps of
all sets are one sparse product of the document by shingle incidence with its
transpose, added up a band of columns at a time; sets that can no longer reach
the overlap that their size demands leave the product early. Only links that join
something new are kept, never all pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.llm.arrow_text import mix, shingles_of, slices, words_of
from breathline.llm.components import connected_components
from breathline.llm.packed_text import packed_numbers, unpacked, unpacked_numbers, with_packed_text
from breathline.session import fresh_dir, work_root

SHINGLE_WORDS = 5
PERCENT = 80
SPARE = 5               # per cent of a set that is searched beyond the least that finds a link
FREQUENT = 100_000      # entries of the table that puts frequent shingles last
COUNTED_AT_ONCE = 4_000_000
PART_ENTRIES = 2_000_000  # entries packed together, and of one range of shingles
PARTS = pa.schema({"home": pa.string(), "n": pa.int64(), "n_keys": pa.int64(), "shingles": pa.binary(),
                   "owners": pa.binary(), "keys": pa.binary(), "needed": pa.binary()})
LAST_ID = (1 << 63) - 1  # stands for a missing id
BLOCK = 1_024           # sets on each side of one product
COLUMNS = 4_096         # shingles of one band

Batches = Iterator[pa.RecordBatch]


def ceil_percent(percent: int, n: int, whole: int = 100) -> int:
    """So many parts of n, rounded up."""
    return -(-percent * n // whole)


def distinct_shingles(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    shingles, first = shingles_of(words_of(texts, lower=True), k)
    return [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]


def frequent_shingles(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents with their counts, sorted by hash.

    They only set the order in which sets are compared, so approximate counts do:
    a shingle counts where it occurs three times in the same stretch of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def frequent() -> pa.RecordBatch:
            shingles = np.concatenate(held)
            shingles.sort()
            hashes, n = np.unique(shingles[2:][shingles[2:] == shingles[:-2]], return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(n + 2)], names=["shingle", "n"])

        for part in slices(batches):
            own = distinct_shingles(part.column("text"), k)
            held += own
            size += sum(map(len, own))
            if size > COUNTED_AT_ONCE:
                yield frequent()
                held, size = [], 0
        if size:
            yield frequent()

    top = (docs.select("text").mapInArrow(count, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    hashes = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["n"].to_numpy(np.int64)[order]


def repeated(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted numbers stand there more than once."""
    same = ordered[1:] == ordered[:-1]
    return np.append(False, same) | np.append(same, False)


def shingle_digests(docs: DataFrame, k: int) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles and set_key (null without words)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = distinct_shingles(part.column("text"), k)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(set_key, sets), pa.int64())],
                names=["doc_id", "text_key", "n_shingles", "set_key"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        digest, "doc_id long, text_key long, n_shingles long, set_key long")


def set_key(shingles: np.ndarray) -> int | None:
    """One number for a set of shingles; none for an empty set."""
    if not len(shingles):
        return None
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def rarest_shingles(docs: DataFrame, k: int, percent: int) -> Callable[[Batches], Batches]:
    """Function from texts to rows of set_key and rarest shingles, one per text with words.

    A similar set has at least `needed` of these among its own.
    """
    hashes, counts = frequent_shingles(docs, k)

    def choose(batches: Batches) -> Batches:
        for part in slices(batches):
            sets = [s for s in distinct_shingles(part.column("text"), k) if len(s)]
            rarest = []
            for s in sets:
                keep = len(s) - ceil_percent(percent, len(s)) + ceil_percent(SPARE, len(s))
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
                    s = s[np.argsort(np.where(hashes[at] == s, counts[at], 0), kind="stable")]
                rarest.append(s[:keep])
            if sets:
                ends = np.cumsum([0, *map(len, rarest)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_key, sets), pa.int64()),
                     pa.array([ceil_percent(SPARE * percent, len(s), 10_000) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.concatenate(rarest).view(np.int64)))],
                    names=["set_key", "needed", "rarest"])

    return choose


def packed_entries(batches: Batches, ranges: int) -> Batches:
    """The entries of all classes in packed rows, in order of their shingles.

    An entry is a shingle, its class and the entries that a link of the class needs.
    What several classes of one part have is known to be shared: it goes into a row
    of its own, and the part's range of shingles gets it only once. So a range holds
    an entry once per part, however many documents have it. In memory an entry is a
    shingle and the place of its class; classes have their keys once.
    """
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    held: list[pa.RecordBatch] = []
    known: set[int] = set()
    size = 0

    def flush() -> pa.RecordBatch:
        keys, needed = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("set_key", "needed"))
        lists = [b.column("rarest") for b in held]
        owner = np.repeat(np.arange(len(keys), dtype=np.uint32),
                          np.concatenate([np.diff(x.offsets.to_numpy()) for x in lists]))
        shingles = np.concatenate([x.flatten().to_numpy() for x in lists]).view(np.uint64)
        del lists
        held.clear()
        known.clear()
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        del order
        shared = repeated(shingles)

        def row(home: str, shingles: np.ndarray, owner: np.ndarray) -> dict:
            own, at = np.unique(owner, return_inverse=True)
            return {"home": home, "n": len(shingles), "n_keys": len(own),
                    "shingles": packed_numbers(np.diff(shingles, prepend=np.uint64(0))),
                    "owners": packed_numbers(at.astype(np.uint32)),
                    "keys": packed_numbers(keys[own]), "needed": packed_numbers(needed[own])}

        rows = [row(uuid.uuid4().hex, shingles[shared], owner[shared])] if shared.any() else []
        first = np.append(True, shingles[1:] != shingles[:-1])
        shingles, owner = shingles[first], owner[first]
        cuts = [0, *np.searchsorted(shingles, borders), len(shingles)]
        rows += [row(str(i), shingles[a:b], owner[a:b])
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_pylist(rows, PARTS)

    for batch in batches:
        # equal sets have equal entries: one of them stands for all
        new = [key not in known and not known.add(key) for key in batch.column("set_key").to_pylist()]
        held.append(batch.filter(pa.array(new, pa.bool_())))
        size += len(held[-1].column("rarest").flatten())
        if size >= PART_ENTRIES:
            yield flush()
            size = 0
    if size:
        yield flush()


def entries_in_common(parts: pa.Table) -> pa.Table:
    """The entries of one range of shingles, packed by packed_entries(), that several classes have."""
    ends = np.cumsum(parts.column("n").to_numpy())
    shingles, owner = np.empty(ends[-1], dtype=np.uint64), np.empty(ends[-1], dtype=np.uint32)
    keys, needed, n_keys = [], [], 0
    for end, p in zip(ends, (p for batch in parts.to_batches(1) for p in batch.to_pylist())):
        np.cumsum(unpacked_numbers(p["shingles"], p["n"], np.uint64), out=shingles[end - p["n"]:end])
        np.add(unpacked_numbers(p["owners"], p["n"], np.uint32), np.uint32(n_keys), out=owner[end - p["n"]:end])
        keys.append(unpacked_numbers(p["keys"], p["n_keys"], np.int64))
        needed.append(unpacked_numbers(p["needed"], p["n_keys"], np.int64))
        n_keys += p["n_keys"]
    order = np.argsort(shingles)
    shingles = shingles[order]
    shared = repeated(shingles)  # few are, and only their classes are looked up
    shingles, owner = shingles[shared], owner[order[shared]]
    keys, needed = np.concatenate(keys)[owner], np.concatenate(needed)[owner]
    start = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
    several = np.minimum.reduceat(keys, start) != np.maximum.reduceat(keys, start)
    keep = np.repeat(several, np.diff(np.append(start, len(shingles))))
    return pa.table({"shingle": shingles[keep].view(np.int64), "set_key": keys[keep],
                     "needed": needed[keep]})


def shared_entries(rows: DataFrame, total: int, choose: Callable[[Batches], Batches] = iter) -> DataFrame:
    """Entries (shingle, set_key, needed) that several classes have; some may come twice.

    rows: set_key, needed and rarest, or what `choose` makes them of in the same task.
    total: how many entries there are, about.
    """
    ranges = max(1, -(-total // PART_ENTRIES))
    return (rows.mapInArrow(lambda batches: packed_entries(choose(batches), ranges),
                            "home string, n long, n_keys long, shingles binary, owners binary, keys binary, needed binary")
            .groupBy("home").applyInArrow(entries_in_common, "shingle long, set_key long, needed long"))


def meeting_places(entries: DataFrame) -> DataFrame:
    """(set_key, first): classes that have an entry in common, each with the smallest of them.

    Any two similar classes are joined by an entry, for both have it among their rarest.
    entries: distinct shingle, set_key, needed; the shared entries of each class.
    """
    work_root(entries.sparkSession)
    counts = entries.groupBy("set_key").agg(F.count("*").alias("own"), F.first("needed").alias("least"))
    entries = (entries.join(counts.where("own >= least"), "set_key")
               .select("shingle", "set_key", (F.col("own") - F.col("least") + 1).alias("most")).checkpoint())
    counts = entries.groupBy("shingle").agg(F.count("*").alias("n"))
    order = Window.partitionBy("set_key").orderBy("n", "shingle")
    rare = (entries.join(counts.where("n > 1"), "shingle").withColumn("place", F.row_number().over(order))
            .where("place <= most").select("shingle", "set_key").checkpoint())
    first = rare.groupBy("shingle").agg(F.min("set_key").alias("first"))
    return rare.join(first, "shingle").where("first != set_key").select("set_key", "first").distinct()


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that it reaches over links."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    columns, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), size)
    shared = np.bincount(column, minlength=len(columns)) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # 100 * overlap >= percent * union, solved for the overlap
    need = -(-percent * (size[:, None] + size) // (100 + percent))
    overlap = np.zeros((n, n), dtype=np.float32)
    left = np.bincount(row, minlength=n)
    alive = np.arange(n)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        band = np.zeros((n, min(COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        band[row[a:b], column[a:b] - start] = 1
        left = left - np.bincount(row[a:b], minlength=n)
        overlap[np.ix_(alive, alive)] += band[alive] @ band[alive].T
        reach = overlap[np.ix_(alive, alive)] + np.minimum(left[alive][:, None], left[alive])
        np.fill_diagonal(reach, 0)
        alive = alive[(reach >= need[np.ix_(alive, alive)]).any(axis=1)]
        if not len(alive):
            break
    linked = overlap >= need
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            group[i] = i
            front = np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
                group[front] = i
    return group


def block_links(members: DataFrame, percent: int, k: int) -> DataFrame:
    """Links (a, b) that connect the sets of each block. members: block, set_key, packed text.

    Small blocks share a task. A large one is cut into parts, of which every two
    meet in a task of their own. Texts travel, being smaller than their shingles.
    """
    sizes = members.groupBy("block").agg(F.count("*").alias("n"))
    tasks = max(1, -(-members.count() // BLOCK))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), "parts").cast("int")
    placed = (members.join(sizes, "block").withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.expr(
                  "if(parts = 1, array(0), sequence(0, parts - 1))")))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
              .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks)))
                          .otherwise(F.xxhash64("block", "low", "high"))))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby(["block", "low", "high"], sort=False):
            own = own.drop_duplicates("set_key")
            keys = own["set_key"].to_numpy()
            if len(keys) > 1:
                texts = pa.array(map(unpacked, own["text"], own["n_bytes"]), pa.large_binary())
                sets = [s for part in slices([pa.record_batch({"text": texts})])
                        for s in distinct_shingles(part.column("text"), k)]
                first = keys[linked_groups(sets, percent)]
                out.append(pd.DataFrame({"a": keys, "b": first})[first != keys])
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return (placed.select("task", "block", "low", "high", "set_key", "text", "n_bytes")
            .groupBy("task").applyInPandas(links, "a long, b long"))


def similar_groups(docs: DataFrame, percent: int = PERCENT, k: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents linked by a shingle Jaccard similarity of at least percent / 100.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that is reachable
    over links), text_key (xxhash64 of the text) and kept, which is true for one text
    of each group: that of the smallest doc_id, null being the largest. Letters A-Z
    are lower-cased. A text of fewer than k words is one shingle; null texts and texts
    without words have none, link with nothing and are kept. Rows with one doc_id are
    separate documents; a null id is never a component. Rows that repeat both id and
    text are kept or not together. Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    folder = fresh_dir(spark, "shingle-digests")
    shingle_digests(docs, k).write.parquet(folder)
    digests = spark.read.parquet(folder)
    place = F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_key")
    classes = digests.where("set_key is not null").groupBy("set_key").agg(F.min(place).alias("first_text"))

    total = (digests.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent + SPARE) // 100
    entries = shared_entries(docs.select("text"), total, rarest_shingles(docs, k, percent)).distinct()
    blocks = connected_components(meeting_places(entries), "set_key", "first").toDF("set_key", "block")
    chosen = blocks.join(classes, "set_key").select("block", "set_key", "first_text.*")
    folder = fresh_dir(spark, "similar-texts")
    (with_packed_text(docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_key", "text"))
     .join(chosen, ["id", "text_key"]).select("block", "set_key", "text", "n_bytes").write.parquet(folder))
    joined = connected_components(block_links(spark.read.parquet(folder), percent, k))
    named = joined.join(classes, F.col("node") == F.col("set_key")).select(
        "set_key", "component", "first_text")
    smallest = named.groupBy("component").agg(F.min("first_text").alias("group_text"))
    own = classes.join(named.join(smallest, "component").select("set_key", "group_text"), "set_key", "left")
    own = own.select("set_key", F.coalesce("group_text", "first_text").alias("group_text"))
    return digests.join(own, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "group_text.id", "doc_id")).alias("component_id"), "text_key",
        F.coalesce(place == F.col("group_text"), F.lit(True)).alias("kept"))


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
