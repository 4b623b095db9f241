"""Hard negatives for contrastive training, with exact integer scores by the Four-Russians method.

Components become integers. A candidate is stored as bit planes, in which each byte holds
one bit of eight dimensions. For an anchor, the sums of all 256 subsets of the same eight
components are tabulated once, so a byte indexes the part of the inner product that its
plane and dimensions add. Planes are joined by shift and add, which gives the full score.
Anchors meet candidates in blocks of bounded size, first for the positives, then for the
negatives that the positives' scores admit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breathline.llm.blocks import meet
from breathline.session import fresh_dir

POSITIVES = 5
NEGATIVES = 3
EASIEST, HARDEST = 50, 95  # a negative's score, in percent of the positive's
SCALE = 256
ANCHOR_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384
TABLE_ANCHORS = 64         # anchors whose tables are in use at once
LARGEST = 2 ** 31          # components must be smaller after scaling

FINITE = """label is not null and size(embedding) > 0 and forall(embedding, x ->
 x is not null and not isnan(x) and abs(x) < double('inf'))"""


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of whole vectors: per row and plane, a byte for every 8 dimensions."""
    bits = vectors[:, None, :] >> np.arange(planes)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per 8 dimensions, the sum of every subset of their components: group x subset x anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), dtype=np.int64)
    padded[:anchors.shape[1]] = anchors.T
    members = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.stack([members @ padded[8 * g:8 * g + 8] for g in range(groups)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact scores of all candidates (rows) against the anchors (columns) of the tables."""
    scores = np.zeros((planes.shape[0], sums.shape[2]), dtype=np.int64)
    for plane in reversed(range(planes.shape[1])):
        added = sum(table[planes[:, plane, group]] for group, table in enumerate(sums))
        # the highest plane holds the sign, whose weight is negative
        scores = -added if plane == planes.shape[1] - 1 else 2 * scores + added
    return scores


def _unpacked(rows: pd.DataFrame, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows["planes"]), dtype=np.uint8).reshape(len(rows), planes, -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def mine(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hard negatives of every anchor and positive, by integer inner product.

    Both tables have vec_id, label and embedding; `anchors` are usually some of `vectors`.
    Components count as floor(256 * x). An anchor's positives are its 5 best other rows of the
    same label. For each, the 3 best rows of other labels are returned whose score is 50 to
    95 percent of the positive's. Ties go to the smaller vec_id.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component take no part; zero vectors do. Vectors of different lengths never
    meet. Repeated rows count once, a row with an anchor's own id is not its partner, and
    other columns are ignored. Raises ValueError for components of 2 ** 23 or more.
    """
    spark = vectors.sparkSession

    def whole(table: DataFrame) -> DataFrame:
        return (table.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                             F.col("embedding").cast("array<double>"))
                .where("vec_id is not null and " + FINITE).distinct())

    usable = whole(vectors)
    largest = usable.agg(F.max(F.expr(
        "greatest(abs(array_max(embedding)), abs(array_min(embedding)))"))).first()[0] or 0.0
    if largest * SCALE >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE} in size, found {largest}")
    planes = int(largest * SCALE).bit_length() + 2

    def pack(frames):
        for frame in frames:
            bits = [bit_planes(np.floor(SCALE * v).astype(np.int64)[None], planes).tobytes()
                    for v in frame["embedding"]]
            yield frame.assign(width=frame["embedding"].map(len), planes=bits).drop(columns="embedding")

    folder = fresh_dir(spark, "bit-planes")
    usable.mapInPandas(pack, "vec_id long, label string, width int, planes binary").write.parquet(folder)
    candidates = spark.read.parquet(folder)
    asked = whole(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "embedding")

    def scored(asking: pd.DataFrame, block: pd.DataFrame, by: list[str]):
        """Parts of the anchors with the candidates they may meet, and the scores of the two."""
        asking = asking.assign(width=asking["embedding"].map(len))
        partners = dict(list(block.groupby(by)))
        for key, same in asking.groupby(by):
            if key not in partners:
                continue
            bits = _unpacked(partners[key], planes)
            for start in range(0, len(same), TABLE_ANCHORS):
                part = same.iloc[start:start + TABLE_ANCHORS]
                sums = subset_sums(np.floor(SCALE * np.stack(part["embedding"])).astype(np.int64))
                yield part, partners[key], inner_products(sums, bits).T

    def find_positives(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, partners, scores in scored(asking, block, ["width", "label"]):
            ids = partners["vec_id"].to_numpy()
            for anchor, row in zip(part["anchor_id"], scores):
                other = ids != anchor
                out += [(anchor, ids[other][i], row[other][i])
                        for i in _best(row[other], ids[other], POSITIVES)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def first(found: DataFrame, keys: list[str], score: str, partner: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), partner)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = first(meet(asked, candidates, ANCHOR_BLOCK, CANDIDATE_BLOCK, find_positives,
                           "anchor_id long, positive_id long, positive_score long"),
                      ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    per_anchor = positives.groupBy("anchor_id").agg(
        F.collect_list("positive_id").alias("positive_ids"),
        F.collect_list("positive_score").alias("positive_scores"))
    folder = fresh_dir(spark, "anchor-positives")
    asked.join(per_anchor, "anchor_id").write.parquet(folder)

    def find_negatives(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, partners, scores in scored(asking, block, ["width"]):
            ids, labels = partners["vec_id"].to_numpy(), partners["label"].to_numpy()
            for own, row in zip(part.itertuples(), scores):
                differs = (labels != own.label) & (ids != own.anchor_id)
                for positive, limit in zip(own.positive_ids, own.positive_scores):
                    fits = np.flatnonzero(differs & (100 * row >= EASIEST * limit)
                                          & (100 * row <= HARDEST * limit))
                    out += [(own.anchor_id, positive, ids[i], limit, row[i])
                            for i in fits[_best(row[fits], ids[fits], NEGATIVES)]]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id",
                                          "positive_score", "negative_score"])

    negatives = meet(spark.read.parquet(folder), candidates, ANCHOR_BLOCK, CANDIDATE_BLOCK,
                     find_negatives, "anchor_id long, positive_id long, negative_id long, "
                                     "positive_score long, negative_score long")
    return first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id",
                 NEGATIVES).select("anchor_id", "positive_id", "rank", "negative_id",
                                   "positive_score", "negative_score")
