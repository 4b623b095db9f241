"""From raw documents to packed training sequences, in four stages.

Every stage takes what the one before it kept. Results pass from stage to stage as
Parquet tables in the session's shared folder, so a lost executor costs a stage's
task, not the run. Documents have the columns doc_id and text, null or not; columns
of any other name are carried along. A stage given an empty table returns one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm import packing, quality_model, shingle_join, suffix_dedup
from breathline.session import fresh_dir


def carried(docs: DataFrame) -> DataFrame:
    """The documents with neutral names for all columns but doc_id and text."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"carried_{i}" for i, c in enumerate(docs.columns)))


def restored(result: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs, by their own names, from a result made of carried(docs)."""
    return result.select(*(changed.get(name, F.col(now)).alias(name)
                           for name, now in zip(docs.columns, carried(docs).columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, rejects.

    Null and empty texts are scored like any other; repeated rows get equal scores.
    """
    model = quality_model.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return restored(quality_model.score(carried(docs), model).where("quality_score >= 0.5"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id.

    A missing id counts as the largest. Documents that share an id are told apart by
    their texts; rows that repeat both count as one document. Texts without words are
    similar to nothing and stay.
    """
    kept = (shingle_join.similar_groups(docs).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text")).distinct())
    rows = carried(docs)
    chosen = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_text"))
    return restored(rows.join(kept, chosen, "left_semi").dropDuplicates(["doc_id", "text"]), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once; documents stay, if shorter.

    Null texts become empty. The texts of repeated rows are copies of each other, so
    from 200 bytes on they are cut from all of them. n_chars follows the new text.
    """
    cut = suffix_dedup.with_repeats_cut(carried(docs), as_text=True)
    return restored(cut, docs, text=F.col("kept"), n_chars=F.length("kept").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens. An empty text is its closing token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
