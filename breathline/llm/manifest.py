"""Merkle manifest of a dataset: one root for all rows, and a short proof for each of them.

Rows are the leaves of one tree per source, and the tops of these trees are the leaves of a
last one. In every tree, three neighbours have one parent. A leaf's rank, written in base
three, is its path: grouping the last digit away makes the parents, whose structs nest their
children. That goes on within blocks of 3 ** 4 neighbours, so no row outgrows a block, and
the tops of the blocks are grouped on in the same way. On the way back a block's structs are
opened again, and every child takes along the hashes beside it: its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breathline.session import fresh_dir

FAN = 3
DIGITS = 4
BLOCK = FAN ** DIGITS


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over '-' for each null and else the value's length in UTF-8 bytes, ':' and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf and its proof lead."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(
        F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _kept(table: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Rank the leaves (tree, hash, row, order columns) of each tree from 0, and add its size.

    Ranges of all leaves are ranked apart, so one tree may hold most of them.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _kept(leaves.repartitionByRange(parts, "tree", *order)
                  .withColumn("range", F.spark_partition_id()), "ranged-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("tree", "range").agg(F.count("*").alias("n")).select(
        "tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
        F.sum("n").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return (dealt.withColumn("within", within).join(ranges, ["tree", "range"])
            .select("tree", (F.col("first") + F.col("within")).alias("rank"), "size", "hash", "row"))


def _grouped(nodes: DataFrame) -> DataFrame:
    """Group the digits of the nodes' ranks away, which leaves one nested row per block."""
    level = nodes.select(
        "tree", F.floor(F.col("rank") / BLOCK).alias("block"), "size", "hash", F.col("row").alias("kids"),
        *[F.pmod(F.floor(F.col("rank") / FAN ** d), F.lit(FAN)).cast("int").alias(f"digit{d}")
          for d in range(DIGITS)])
    level = level.repartition("tree", "block")  # all groupings below fit this partitioning
    for d in range(DIGITS):
        child = F.struct(F.col(f"digit{d}").alias("digit"), "hash", "kids")
        level = level.groupBy("tree", "block", "size", *[f"digit{up}" for up in range(d + 1, DIGITS)]).agg(
            F.array_sort(F.collect_list(child), lambda a, b: a["digit"] - b["digit"]).alias("kids"))
        hashes = F.transform("kids", lambda kid: kid["hash"])
        # a tree of fewer leaves has its top further down
        level = level.withColumn("hash", F.when(
            F.col("size") > FAN ** d, F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0]))
    return level


def _climbed(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Levels of nested blocks from the ranked leaves up, and the top of every tree."""
    levels, nodes = [], leaves
    while True:
        levels.append(_kept(_grouped(nodes), "tree-blocks"))
        nodes = levels[-1].select("tree", F.col("block").alias("rank"), "hash",
                                  F.ceil(F.col("size") / BLOCK).alias("size"), F.struct("block").alias("row"))
        if nodes.where("size > 1").isEmpty():
            return levels, nodes.select("tree", "hash")


def _opened(level: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes (hash, row) in a level's blocks; `above` has each block's proof and other columns."""
    more = [c for c in above.columns if c != "proof"]
    nodes = level.drop("hash").join(above, ["tree", "block"])
    for d in reversed(range(DIGITS)):
        def with_step(kid: Column, i: Column) -> Column:
            side = lambda first, n: F.array_join(F.slice(F.col("kids.hash"), first, n), "")
            return F.struct(kid.alias("kid"), side(F.lit(1), i).alias("before"),
                            side(i + 2, F.lit(FAN)).alias("after"))

        step = F.array(F.struct("at.before", "at.after"))
        nodes = (nodes.select(*more, "size", "proof", F.explode(F.transform("kids", with_step)).alias("at"))
                 .select(*more, "size", F.col("at.kid.hash").alias("hash"), F.col("at.kid.kids").alias("kids"),
                         F.when(F.col("size") > FAN ** d, F.concat(step, "proof")).otherwise(F.col("proof"))
                         .alias("proof")))
    return nodes.drop("size", "block").withColumnRenamed("kids", "row")


def _descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves under `tops` (tree, proof and other columns), each with its whole proof."""
    nodes = tops.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        nodes = _opened(level, nodes).withColumn("block", F.col("row.block")).drop("hash", "row")
    return _opened(levels[0], nodes)


def prove(rows: DataFrame) -> DataFrame:
    """Add subroot, root and proof to rows that have doc_id, source and leaf (a hash as hex text).

    Leaves ascend by doc_id within a source, sources by their UTF-8 bytes, nulls first. The
    subroot is the top of the source's tree; `folded(leaf, proof)` gives the root. Rows that
    repeat a doc_id, or have none, are leaves of their own, in the order of their hashes. All
    columns are kept, so leave out long texts; any named like a new one is replaced. An empty
    table gives an empty result.
    """
    columns = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # '-' sorts before '=', so rows without a source come first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = _kept(rows.select(tree.alias("tree"), F.col("leaf").alias("hash"), F.struct(*columns).alias("row"),
                               F.monotonically_increasing_id().alias("place")), "leaves")
    levels, subroots = _climbed(_ranked(leaves.withColumn("id", F.col("row.doc_id")), ["id", "hash", "place"]))
    sources = subroots.select(F.lit("").alias("tree"), "hash", F.struct("tree").alias("row"),
                              F.col("tree").alias("source_tree"))
    top_levels, root = _climbed(_ranked(sources, ["source_tree"]))
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    branches = _descended(top_levels, root.select("tree", F.col("hash").alias("root"), no_steps.alias("proof")))
    return _descended(levels, branches.select(
        F.col("row.tree").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")).select(
            "row.*", "subroot", "root", "proof")


def document_leaf(text: Column | None = None) -> Column:
    """Hash of a document's doc_id, source, lang, n_chars and text, or another text in its place."""
    return leaf_hash(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")],
                     F.col("text") if text is None else text)
