"""Exact cosine range join of embeddings within a label.

Equal vectors form one class. On unit vectors a cosine bound is a distance bound r,
so the join is a metric range join: pivots cut a label into cells by nearest pivot,
and a vector also goes to every other cell whose border lies within r of it. By the
triangle inequality nothing farther away can have a partner there. Every cell then
counts the links of its own vectors alone, against all that it was sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.llm.components import connected_components
from breathline.session import fresh_dir

MIN_COSINE = 0.93
CELL = 4_096        # distinct vectors for which a label gets one more pivot
MAX_PIVOTS = 64     # of one label
PART = 4_096        # vectors on each side of one comparison

USABLE = """label is not null and size(embedding) > 0 and forall(embedding, x ->
 x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"""


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int, int]]:
    """Links (row or column side, index, first row) that connect all that `linked` connects."""
    rows = np.flatnonzero(linked.any(axis=1))
    new_row, new_column = np.zeros(len(linked), dtype=bool), linked.any(axis=0)
    new_row[rows] = True
    out = []
    for root in rows:
        if not new_row[root]:
            continue
        new_row[root] = False
        front = np.array([root])
        while len(front):
            columns = np.flatnonzero(linked[front].any(axis=0) & new_column)
            new_column[columns] = False
            out += [(1, c, root) for c in columns]
            front = np.flatnonzero(linked[:, columns].any(axis=1) & new_row)
            new_row[front] = False
            out += [(0, r, root) for r in front]
    return out


def in_cells(classes: DataFrame, radius: float) -> DataFrame:
    """Send every class to its own cell and to those within reach. Adds cell and native."""
    space = ["label", "width"]
    sizes = classes.groupBy(*space).agg(F.count("*").alias("n")).where(F.col("n") > CELL)
    nth = F.row_number().over(Window.partitionBy(*space).orderBy(F.xxhash64("first_id"), "first_id"))
    chosen = (classes.withColumn("nth", nth).where(F.col("nth") <= MAX_PIVOTS).join(sizes, space)
              .where(F.col("nth") <= F.ceil(F.col("n") / CELL))
              .select(*space, "embedding").toPandas())
    pivots = {key: unit_rows(own["embedding"]) for key, own in chosen.groupby(space)}

    def place(frames):
        for frame in frames:
            out = []
            for key, own in frame.groupby(space):
                p = pivots.get(key)
                if p is None:
                    out.append(own.assign(cell=0, native=True))
                    continue
                x = unit_rows(own["embedding"])
                square = 2 - 2 * x @ p.T
                home = square.argmin(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * p @ p.T, 0))[home]
                beyond = square - square[np.arange(len(x)), home][:, None]
                sent = beyond <= 2 * apart * radius + 1e-9  # twice apart times the way to the border
                row, cell = np.nonzero(sent)
                out.append(own.iloc[row].assign(cell=cell, native=cell == home[row]))
            if out:
                yield pd.concat(out)

    return classes.mapInPandas(
        place, "first_id long, label string, width int, copies long, embedding array<float>, "
               "cell int, native boolean")


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least min_cosine.

    Columns: vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable over links) and kept (whether that is its own). A vector that
    is null or zero, or has a null or non-finite component, or has no label, links
    with nothing; so do vectors of different lengths. Repeated rows count as
    separate, linked vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"),
        F.col("embedding").cast("array<float>")).withColumn("usable", F.coalesce(
            F.expr(USABLE), F.lit(False)))
    key = F.when(F.col("usable"), F.struct(F.xxhash64("label", "embedding").alias("k"),
                                           F.xxhash64("embedding", "label").alias("l")))
    rows = rows.withColumn("vector_key", key)
    folder = fresh_dir(spark, "vector-classes")
    (rows.where("usable").groupBy("vector_key")
     .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
          F.first("label").alias("label"), F.first("embedding").alias("embedding"))
     .write.parquet(folder))
    classes = spark.read.parquet(folder)
    placed = in_cells(classes.select("first_id", "label", F.size("embedding").alias("width"),
                                     "copies", "embedding"), float(np.sqrt(2 - 2 * min_cosine)))
    cell = ["label", "width", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("first_id"), "parts").cast("int")
    every = F.expr("sequence(0, parts - 1)")
    placed = placed.join(parts, cell).withColumn("own", own)
    columns = [*cell, "first_id", "copies", "embedding"]
    sides = placed.where("native").select(
        *columns, F.col("own").alias("row_part"), F.explode(every).alias("column_part"),
        F.lit(True).alias("row_side")).union(placed.select(
            *columns, F.explode(every).alias("row_part"), F.col("own").alias("column_part"),
            F.lit(False).alias("row_side")))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        a, b = both[both["row_side"]], both[~both["row_side"]]
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype="int64")
        ids, others = a["first_id"].to_numpy(), b["first_id"].to_numpy()
        linked = unit_rows(a["embedding"]) @ unit_rows(b["embedding"]).T >= min_cosine
        linked &= ids[:, None] != others
        n = linked @ b["copies"].to_numpy()
        ties = [((others if side else ids)[i], ids[root], 0) for side, i, root in spanning_links(linked)]
        return pd.concat([pd.DataFrame({"a": ids, "b": ids, "n_links": n})[n > 0],
                          pd.DataFrame(ties, columns=["a", "b", "n_links"], dtype="int64")])

    folder = fresh_dir(spark, "vector-links")
    (sides.groupBy(*cell, "row_part", "column_part")
     .applyInPandas(compare, "a long, b long, n_links long").write.parquet(folder))
    links = spark.read.parquet(folder)
    joined = connected_components(links.where("a != b"))
    counted = links.where("a = b").groupBy("a").agg(F.sum("n_links").alias("found"))
    named = (classes.select("vector_key", "first_id", "copies")
             .join(counted, F.col("first_id") == F.col("a"), "left")
             .join(joined, F.col("first_id") == F.col("node"), "left")
             .select("vector_key", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "first_id").alias("first_id")))
    component = F.coalesce("first_id", "vec_id")
    return rows.select("vec_id", "vector_key").join(named, "vector_key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
