"""Order-dependent operators that stay distributed when one key is hot.

A plain ``Window.partitionBy(station).orderBy(time)`` sends a station's whole
history to one task.  These helpers split each key's ordered rows into buckets
that are monotone in the order (for example the UTC day of a timestamp), work
inside each (key, bucket) in parallel, and stitch bucket boundaries together
through a table with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, keys: list[str], order_col: str, bucket: Column) -> DataFrame:
    """All pairs of consecutive distinct values of ``order_col`` within each key.

    Returns ``keys..., prev, next``.  ``bucket`` must be non-decreasing in
    ``order_col`` (e.g. ``to_date(time)``) so a bucket boundary is also an
    order boundary.
    """
    b = df.select(*keys, F.col(order_col).alias("_v"), bucket.alias("_b")).distinct()
    w = Window.partitionBy(*keys, "_b").orderBy("_v")
    inner = (b.withColumn("prev", F.lag("_v").over(w))
             .where(F.col("prev").isNotNull())
             .select(*keys, "prev", F.col("_v").alias("next")))
    bounds = b.groupBy(*keys, "_b").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    across = (bounds.withColumn("prev", F.lag("_hi").over(wb))
              .where(F.col("prev").isNotNull())
              .select(*keys, "prev", F.col("_lo").alias("next")))
    return inner.unionByName(across)


def number_rows(df: DataFrame, keys: list[str], order_cols: list[str], bucket: Column,
                name: str = "row_no") -> DataFrame:
    """Dense 1-based row numbers in ``order_cols`` order within each key (or globally).

    Rows are numbered inside each (key, bucket) in parallel and shifted by the
    row counts of the key's earlier buckets.  ``bucket`` must be
    non-decreasing in the order.  The offsets table has one row per
    (key, bucket).
    """
    tagged = df.withColumn("_b", bucket)
    counts = tagged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wo = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))) \
        .orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_b").orderBy(*order_cols)
    local = tagged.withColumn("_local", F.row_number().over(w))
    return (local.join(offsets, [*keys, "_b"])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_b", "_off", "_local"))


def number_rows_by_group(df: DataFrame, group: str, order_cols: list[str], bucket: Column,
                         name: str = "row_no") -> DataFrame:
    """Dense 1-based numbers over all rows in (``group``, ``order_cols``) order.

    Two levels, so no window ever runs without a partition key over large
    data: rows are numbered within each group (split by ``bucket``), then
    shifted by the sizes of the earlier groups, from a table with one row
    per group.
    """
    local = number_rows(df, [group], order_cols, bucket, "_in_group")
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(F.lit(0)).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_group_off"))
    return (local.join(offsets, group)
            .withColumn(name, (F.col("_group_off") + F.col("_in_group")).cast("long"))
            .drop("_group_off", "_in_group"))


def range_bucket(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Tag rows with a balanced bucket that is monotone in ``order_col``.

    Rows are range-partitioned on the column (boundaries come from a sample)
    and the partition index becomes ``_range``; the result is checkpointed to
    the shared checkpoint folder so the assignment is fixed for later use.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from breathline.session import work_root
    work_root(spark)
    ranged = df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id())
    return ranged.checkpoint(eager=True)
