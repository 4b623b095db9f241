"""Remove every byte that lies in a long repeated string, exactly.

Whether a string of WINDOW bytes occurs elsewhere shows in a suffix array: equal
prefixes are neighbours. Sorting all suffixes of a corpus would move many times its
size, so they are first dealt out: equal windows share an anchor (see anchors.py),
and windows with different anchors need no comparison. Runs of windows whose whole
surroundings occur twice are settled by counting. Two equal windows also agree on one
long side of their anchor; a run that shares neither side with another has no repeat.
What is left, where a repeat begins or ends, is sorted in groups by a difference-cover algorithm: name the
sampled triples, recurse on the names, merge in the remaining suffixes, and compare
neighbours in the resulting order. An anchor with more surroundings than a group may
hold, as of a passage that many texts quote, has its single windows counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.llm.anchors import anchor_runs
from breathline.llm.arrow_text import (INVERSE, mix, powers, prefix_hashes, range_hashes, slices,
                                       text_bytes)
from breathline.llm.packed_text import unpacked, with_packed_text
from breathline.session import fresh_dir

WINDOW = 200
GRAM = 24
GROUP_BYTES = 1 << 20
WORD = 8  # bytes of one symbol of the sorted strings


def name_tuples(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of the tuples of equally placed entries."""
    out = columns[0].astype(np.uint64)
    top = int(out.max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if top * width >= 1 << 64:
            out = np.unique(out, return_inverse=True)[1].astype(np.uint64)
            top = int(out.max(initial=0)) + 1
        out = out * np.uint64(width) + column.astype(np.uint64)
        top *= width
    return np.unique(out, return_inverse=True)[1].astype(np.int64) + 1


def suffix_ranks(s: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of s, where those that agree in `depth` symbols may tie.

    s holds numbers from 1; past its end follow zeros.
    """
    n = len(s)
    if n == 0 or depth <= 1:
        return s.astype(np.int64)
    t = np.concatenate([s, np.zeros(3, dtype=s.dtype)])
    one, two = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([one, two])
    names = name_tuples(t[sample], t[sample + 1], t[np.minimum(sample + 2, n + 2)])
    if names.max() < len(names) and depth > 3:
        # a zero-like border keeps the two residues apart: both end in the text's end
        names = suffix_ranks(names, -(-depth // 3) + 1)
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = names
    rest = np.arange(0, n, 3)
    # order against residue 1 by (symbol, rank), against residue 2 by (symbol, symbol, rank)
    one, two = one[one < n], two[two < n]
    by_one = name_tuples(t[np.concatenate([rest, one])], rank[np.concatenate([rest, one]) + 1])
    both = np.concatenate([rest, two])
    by_two = name_tuples(t[both], t[both + 1], rank[both + 2])
    out = np.empty(n, dtype=np.int64)
    k = len(rest)
    own, ones, twos = np.sort(by_one[:k]), np.sort(by_one[k:]), np.sort(by_two[k:])
    own_two = np.sort(by_two[:k])
    sampled = np.sort(rank[np.concatenate([one, two])])
    out[rest] = (np.searchsorted(own, by_one[:k]) + np.searchsorted(ones, by_one[:k])
                 + np.searchsorted(twos, by_two[:k]))
    out[one] = np.searchsorted(sampled, rank[one]) + np.searchsorted(own, by_one[k:])
    out[two] = np.searchsorted(sampled, rank[two]) + np.searchsorted(own_two, by_two[k:])
    return out + 1


def repeated_starts(texts: list[bytes], window: int = WINDOW) -> list[np.ndarray]:
    """For each text, whether the window at each start occurs at another start of any text."""
    size = np.array([len(t) for t in texts])
    room = -(-size // WORD) * WORD + WORD  # at least one empty byte ends every text
    first = np.concatenate([[0], np.cumsum(room)])
    data = np.zeros(first[-1] + WORD, dtype=np.uint8)
    for at, text in zip(first, texts):
        data[at:at + len(text)] = np.frombuffer(text, dtype=np.uint8)
    n = int(first[-1])
    words = np.zeros(n, dtype=np.uint64)
    for i in range(WORD):
        words = (words << np.uint64(8)) | data[i:i + n]
    # lay the text out so that each symbol's successor starts one word later
    layout = np.arange(n).reshape(-1, WORD).T.ravel()
    place = np.arange(n).reshape(WORD, -1).T.ravel()
    rank = suffix_ranks(name_tuples(words)[layout], -(-window // WORD))[place]
    starts = np.concatenate([at + np.arange(max(0, k - window + 1)) for at, k in zip(first, size)])
    order = starts[np.argsort(rank[starts], kind="stable")]
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    steps = [*range(0, window - WORD + 1, WORD), window - WORD] if window >= WORD else []
    for step in steps:  # compare neighbours
        near = np.flatnonzero(same)
        same[near] = words[order[near] + step] == words[order[near + 1] + step]
    found = np.zeros(n, dtype=bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return [found[at:at + max(0, k - window + 1)] for at, k in zip(first, size)]


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true entries."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def window_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor, of every text. docs: row_key, text.

    left and right are hashes of the anchor with the bytes before and after it that make
    up half of a window's rest; null where no window of the run reaches so far. Equal
    windows lie equally around their anchors, so they share one of the two.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = min(GRAM, window)
        half = -(-(window - gram) // 2)
        for part in slices(batches):
            data, first = text_bytes(part.column("text"))
            if len(data) < window:
                continue
            sums = prefix_hashes(data)
            grams = (sums[gram:] - sums[:-gram]) * powers(INVERSE, len(sums))[:len(data) - gram + 1]
            text, start, last, anchor = anchor_runs(grams, gram, window, first)
            shape = ((anchor - start) << 20 | (last - start)).astype(np.uint64)
            context = mix(range_hashes(sums, start, last + window) ^ mix(shape))
            before, after = anchor - half < start, anchor + gram + half > last + window
            left = range_hashes(sums, np.where(before, anchor, anchor - half), anchor + gram)
            right = range_hashes(sums, anchor, np.where(after, anchor, anchor + half) + gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(grams[anchor]).view(np.int64)), pa.array(context.view(np.int64)),
                 part.column("row_key").take(pa.array(text)),
                 pa.array((start - first[text]).astype(np.int32)),
                 pa.array((last - start + 1).astype(np.int32)),
                 pa.array(mix(left).astype(np.uint32).view(np.int32), mask=before),
                 pa.array(mix(~right).astype(np.uint32).view(np.int32), mask=after)],
                names=["anchor", "context", "row_key", "start", "starts", "left", "right"])

    return docs.mapInArrow(runs, "anchor long, context long, row_key long, start int, starts int, "
                                 "left int, right int")


def possible_repeats(contexts: DataFrame) -> DataFrame:
    """The contexts that share their left or right side with another of the same anchor."""
    sides = contexts.withColumn("side", F.explode(F.array("left", "right"))).where("side is not null")
    shared = sides.groupBy("anchor", "side").agg(F.count("*").alias("n")).where("n > 1")
    return (sides.join(shared, ["anchor", "side"], "left_semi")
            .select("anchor", "context", "row_key", "start", "starts").distinct())


def crowded_anchors(unclear: DataFrame, window: int) -> DataFrame:
    """Anchors whose surroundings are too many bytes for one group."""
    return (unclear.groupBy("anchor").agg(F.sum(F.col("starts") + window).alias("size"))
            .where(F.col("size") > GROUP_BYTES).select("anchor"))


def places_with_text(docs: DataFrame, unclear: DataFrame) -> DataFrame:
    """Each document's packed text with its places of unclear contexts."""
    places = unclear.groupBy("row_key").agg(
        F.collect_list(F.struct("anchor", "context", "start", "starts")).alias("places"))
    return (docs.select("row_key", "text", "n_bytes").dropDuplicates(["row_key"]).join(places, "row_key")
            .select("text", "n_bytes", "places"))


def counted_repeats(docs: DataFrame, unclear: DataFrame, window: int) -> DataFrame:
    """What settle() returns, from counts of every single window.

    Contexts of one anchor differ, and a context has no window twice, so a window that
    counts more than once is a repeat.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, size, places in zip(*(batch.column(c).to_pylist()
                                              for c in ("text", "n_bytes", "places"))):
                sums = prefix_hashes(np.frombuffer(unpacked(packed, size), np.uint8))
                starts = np.array([p["starts"] for p in places])
                at = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
                first = np.repeat([p["start"] for p in places], starts) + at
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat([p[c] for p in places], starts)) for c in ("anchor", "context")),
                     pa.array(at), pa.array(mix(range_hashes(sums, first, first + window)).view(np.int64))],
                    names=["anchor", "context", "at", "window"])

    folder = fresh_dir(docs.sparkSession, "single-windows")
    (places_with_text(docs, unclear).mapInArrow(windows, "anchor long, context long, at long, window long")
     .write.parquet(folder))
    single = docs.sparkSession.read.parquet(folder)
    repeated = single.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("anchor", "context").orderBy("at"))
    return (single.join(repeated, ["anchor", "window"], "left_semi")
            .select("anchor", "context", "at", (F.col("at") - place).alias("run"))
            .groupBy("anchor", "context", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .drop("run"))


def settle(docs: DataFrame, unclear: DataFrame, window: int) -> DataFrame:
    """Repeated starts within unclear contexts: anchor, context, first and last place.

    docs: row_key and packed text; unclear: one place of each context.
    """
    crowded = crowded_anchors(unclear, window)
    counted = None
    if not crowded.isEmpty():
        counted = counted_repeats(docs, unclear.join(crowded, "anchor", "left_semi"), window)
        unclear = unclear.join(crowded, "anchor", "left_anti")
    total = unclear.agg(F.sum(F.col("starts") + window)).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, size, places in zip(*(batch.column(c).to_pylist()
                                              for c in ("text", "n_bytes", "places"))):
                text = unpacked(packed, size)
                rows += [(p["anchor"], p["context"], text[p["start"]:p["start"] + p["starts"] + window - 1])
                         for p in places]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                    names=["anchor", "context", "text"])

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (anchor, context), flags in zip(zip(rows["anchor"], rows["context"]),
                                            repeated_starts(list(rows["text"]), window)):
            out += [(anchor, context, a, b) for a, b in zip(*true_runs(flags))]
        return pd.DataFrame(out, columns=["anchor", "context", "first", "last"], dtype="int64")

    found = (places_with_text(docs, unclear)
             .mapInArrow(cut, "anchor long, context long, text binary")
             .groupBy(F.pmod("anchor", F.lit(groups)).alias("g"))
             .applyInPandas(sort, "anchor long, context long, first long, last long"))
    return found if counted is None else found.union(counted)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row_key, spans) of documents with repeated windows; spans are runs of starts (first, last).

    docs: row_key, text. Spans may touch or overlap.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "window-runs")
    window_runs(docs, window).write.parquet(folder)
    runs = spark.read.parquet(folder)
    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("n"))
    kinds = contexts.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    marked = (contexts.join(kinds.where("total > 1"), "anchor")
              .where("n > 1 or kinds > 1").select("anchor", "context", "n", "kinds"))
    folder = fresh_dir(spark, "marked-runs")
    runs.join(marked, ["anchor", "context"]).write.parquet(folder)
    marked = spark.read.parquet(folder)
    unclear = (marked.where("kinds > 1").groupBy("anchor", "context")
               .agg(F.min(F.struct("row_key", "start", "starts", "left", "right")).alias("p"))
               .select("anchor", "context", "p.*"))
    folder = fresh_dir(spark, "unclear-runs")
    possible_repeats(unclear).write.parquet(folder)
    found = settle(with_packed_text(docs), spark.read.parquet(folder), window)
    spans = marked.where("n > 1").select(
        "row_key", F.col("start").cast("long").alias("first"),
        (F.col("start") + F.col("starts") - 1).cast("long").alias("last"))
    spans = spans.union(marked.where("n = 1").join(found, ["anchor", "context"]).select(
        "row_key", F.col("start") + F.col("first"), F.col("start") + F.col("last")))
    return spans.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def covered(spans: list[dict], window: int, size: int) -> list[tuple[int, int]]:
    """Maximal covered byte ranges (from, to) of runs of window starts."""
    out: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last + window)
        else:
            out.append([first, last + window])
    return [(a, min(b, size)) for a, b in out]


def with_repeats_cut(docs: DataFrame, window: int = WINDOW, as_text: bool = False) -> DataFrame:
    """The documents without the bytes of repeated windows.

    Adds kept (binary; with as_text a string without characters cut in two), n_bytes, n_removed and n_spans; existing columns of those
    names and row_key are replaced, and text is dropped. Every byte in a string of
    `window` bytes that starts anywhere else too, in the same document or another,
    goes; repeats are judged on the input. Null texts count as empty, texts shorter
    than the window stay, and repeated rows are copies of each other.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "row_key", "spans")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select("row_key", "text").where("text is not null"), window)
    joined = with_packed_text(keyed).join(spans, "row_key", "left").drop("row_key")
    others = [c for c in docs.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c != "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for packed, size, spans in zip(*(batch.column(c).to_pylist()
                                             for c in ("text", "n_bytes", "spans"))):
                text, ranges = unpacked(packed, size), covered(spans, window, size)
                ends = [0, *(x for r in ranges for x in r), size]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                removed.append(size - len(kept[-1]))
                count.append(len(ranges))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others),
                 pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text
                 else pa.array(kept, pa.binary()),
                 batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                names=[*others, "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(
        cut, f"{kinds}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice, as digests."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        F.col("doc_id").cast("long"), "text")
    return with_repeats_cut(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
