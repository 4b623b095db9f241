"""Remove words of long passages that an earlier document already holds, exactly.

The corpus is read as a de Bruijn graph of word k-mers. A window of k words is an
edge; windows in a row that share an anchor (see anchors.py) travel as one edge, so
a passage is a short path. Edges that are always followed by the same edge, and that
edge always preceded by them, are compacted into one path by joins; the coordinates
of the path in its first document tell where each further copy begins and ends.
Where paths branch inside an edge, its windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm.anchors import anchor_runs
from breathline.llm.arrow_text import BASE, INVERSE, mix, powers, sequence_hashes, slices, words_of
from breathline.llm.components import connected_components
from breathline.llm.packed_text import unpacked, with_packed_text
from breathline.llm.suffix_dedup import covered
from breathline.session import fresh_dir

WINDOW = 50
GRAM = 10
LAST_ID = (1 << 63) - 1  # a document without an id comes after all others
EDGE = ["anchor", "context"]

EDGES = ("anchor long, context long, before long, after long, row_key long, order_id long, "
         "start int, last int")


def graph_edges(docs: DataFrame, window: int) -> DataFrame:
    """Edges of every text in order, each with its neighbours (0 at either end)."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = min(GRAM, window)
        for part in slices(batches):
            words = words_of(part.column("text"))
            if len(words.hash) < window:
                continue
            grams = sequence_hashes(words.hash, gram)
            text, start, last, anchor = anchor_runs(grams, gram, window, words.first)
            # a context is its words, in order: prefix sums of a polynomial over word hashes
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                words.hash * powers(BASE, len(words.hash)))])
            shape = ((anchor - start) << 20 | (last - start)).astype(np.uint64)
            context = mix((sums[last + window] - sums[start]) * powers(INVERSE, len(sums))[start] ^ mix(shape))
            joined = text[1:] == text[:-1]
            after, before = np.zeros_like(context), np.zeros_like(context)
            after[:-1][joined] = context[1:][joined]
            before[1:][joined] = context[:-1][joined]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.view(np.int64)) for x in (mix(grams[anchor]), context, before, after)),
                 part.column("row_key").take(rows), part.column("order_id").take(rows),
                 pa.array((start - words.first[text]).astype(np.int32)),
                 pa.array((last - words.first[text]).astype(np.int32))],
                names=[*EDGE, "before", "after", "row_key", "order_id", "start", "last"])

    return docs.select("row_key", "order_id", "text").mapInArrow(edges, EDGES)


def compacted_paths(edges: DataFrame) -> DataFrame:
    """(context, path) of edges on unbranched stretches. edges: one row per distinct edge."""
    follows = edges.where("after_low = after_high and after_low != 0").select(
        F.col("context").alias("a"), F.col("after_low").alias("b"))
    leads = edges.where("before_low = before_high and before_low != 0").select(
        F.col("before_low").alias("a"), F.col("context").alias("b"))
    return connected_components(follows.join(leads, ["a", "b"])).toDF("context", "path")


def branching_windows(docs: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """Windows of branching edges that an earlier document than the edge's first one holds.

    edges: anchor, context and the first place of each (source: order_id, start,
    row_key, last). Result: anchor, context, offset in the edge.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, size, places in zip(*(batch.column(c).to_pylist()
                                              for c in ("text", "n_bytes", "places"))):
                words = words_of(pa.array([unpacked(packed, size)], pa.large_binary()))
                whole = sequence_hashes(words.hash, window)
                own = [whole[p["source"]["start"]:p["source"]["last"] + 1] for p in places]
                count = [len(o) for o in own]
                which = np.repeat(np.arange(len(places)), count)
                column = lambda values: pa.array(np.array(values, dtype=np.int64)[which])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own).view(np.int64)),
                     column([p["anchor"] for p in places]), column([p["context"] for p in places]),
                     column([p["source"]["order_id"] for p in places]),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in count]))],
                    names=["window", *EDGE, "first_id", "offset"])

    places = edges.groupBy(F.col("source.row_key").alias("row_key")).agg(
        F.collect_list(F.struct(*EDGE, "source")).alias("places"))
    folder = fresh_dir(docs.sparkSession, "branching-windows")
    (with_packed_text(docs.select("row_key", "text")).dropDuplicates(["row_key"]).join(places, "row_key")
     .select("text", "n_bytes", "places")
     .mapInArrow(windows, "window long, anchor long, context long, first_id long, offset int")
     .write.parquet(folder))
    found = docs.sparkSession.read.parquet(folder)
    earliest = (found.groupBy("window").agg(F.min("first_id").alias("earliest"),
                                            F.max("first_id").alias("latest"))
                .where("earliest < latest").select("window", "earliest"))
    return found.join(earliest, "window").where("earliest < first_id").select(*EDGE, "offset")


def earlier_spans(docs: DataFrame, window: int) -> DataFrame:
    """(row_key, spans): runs of window starts that a document with a smaller id holds too."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "graph-edges")
    graph_edges(docs, window).write.parquet(folder)
    placed = spark.read.parquet(folder)
    distinct = placed.groupBy(*EDGE).agg(
        F.count("*").alias("n"), F.min(F.struct("order_id", "start", "row_key", "last")).alias("source"),
        *(f(c).alias(f"{c}_{name}") for c in ("before", "after")
          for f, name in ((F.min, "low"), (F.max, "high"))))
    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"))
    folder = fresh_dir(spark, "repeated-edges")
    (distinct.join(kinds.where("total > 1"), "anchor").where("n > 1 or kinds > 1")
     .write.parquet(folder))
    edges = spark.read.parquet(folder)

    repeated = edges.where("n > 1")
    named = repeated.join(compacted_paths(repeated), "context", "left").select(
        *EDGE, F.coalesce("path", "context").alias("path"), F.col("source.order_id").alias("first_id"),
        F.col("source.start").alias("source_start"))
    copies = placed.join(named, EDGE).where("order_id > first_id").groupBy(
        "row_key", "path", (F.col("start") - F.col("source_start")).alias("shift")).agg(
        F.min("start").alias("low"), F.max("last").alias("high"),
        F.sum(F.col("last") - F.col("start") + 1).alias("windows"),
        F.collect_set(F.struct(F.col("start").alias("first"), "last")).alias("parts"))
    # a copy is one span if its edges lie as closely as in the source
    spans = copies.select("row_key", F.explode(F.when(
        F.col("windows") == F.col("high") - F.col("low") + 1,
        F.array(F.struct(F.col("low").alias("first"), F.col("high").alias("last"))))
        .otherwise(F.col("parts"))).alias("span"))

    branching = edges.where("kinds > 1").select(*EDGE, "source")
    offsets = branching_windows(docs, branching, window).groupBy(*EDGE).agg(
        F.collect_set("offset").alias("offsets"))
    firsts = branching.select(*EDGE, F.col("source.order_id").alias("order_id"))
    inner = placed.join(offsets.join(firsts, EDGE), [*EDGE, "order_id"]).select(
        "row_key", F.explode(F.transform("offsets", lambda o: F.struct(
            (F.col("start") + o).alias("first"), (F.col("start") + o).alias("last")))).alias("span"))
    return spans.union(inner).groupBy("row_key").agg(F.collect_set("span").alias("spans"))


def without_earlier_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words of passages that a document with a smaller doc_id holds.

    Columns: doc_id, kept (the remaining words joined by one space), n_words and
    n_removed. A word goes if any `window` consecutive words around it also occur
    in a document with a smaller id; passages are judged on the input. Null texts
    have no words, shorter texts stay whole, rows with equal ids don't affect each
    other, and a null id counts as the largest. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumns({
        "row_key": F.xxhash64("doc_id", "text"),
        "order_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))})
    joined = with_packed_text(docs.select("doc_id", "row_key", "text")).join(
        earlier_spans(docs, window), "row_key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for packed, size, spans in zip(*(batch.column(c).to_pylist()
                                             for c in ("text", "n_bytes", "spans"))):
                words = unpacked(packed, size).split()
                ranges = covered(spans, window, len(words))
                ends = [0, *(x for r in ranges for x in r), len(words)]
                left = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
                kept.append(b" ".join(left).decode())
                total.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], names=["doc_id", "kept", "n_words", "n_removed"])

    return joined.select("doc_id", "text", "n_bytes", "spans").mapInArrow(
        cut, "doc_id long, kept string, n_words long, n_removed long")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without passages of 50 words seen before, as digests."""
    cut = without_earlier_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
