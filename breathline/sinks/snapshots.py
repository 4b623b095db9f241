"""Partitioned Parquet tables that change in a single step.

Rows are never overwritten.  A write puts the partitions it changes into a new
version folder, and then a snapshot: one small file that names, for every
partition, the version that counts.  The newest snapshot is the table, so the
change happens when its file is renamed into place.  A run that stops before
that leaves the table as it was, and readers never see a mix of old and new
partitions.  One writer per table is assumed.

Old versions stay on disk, which lets running queries finish and allows going
back; remove versions that no kept snapshot names when they are no longer needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breathline.sinks.tables import path_exists


class SnapshotTable:
    """A table of ``schema`` rows plus the partition columns ``keys``, under ``root``.

    ``summary`` maps names to aggregates kept per partition in the snapshot, such
    as the greatest id, so they are known without a scan of the rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: T.StructType,
                 summary: dict[str, F.Column], summary_schema: T.StructType):
        self.spark, self.schema, self.summary = spark, schema, summary
        self.keys = keys.fieldNames()
        self.rows_path, self.snapshots_path = root.rstrip("/") + "/rows", root.rstrip("/") + "/snapshots"
        version = T.StructField("version", T.StringType())
        self._stored = T.StructType([*schema.fields, version, *keys.fields])
        self._listed = T.StructType([*keys.fields, version, *summary_schema.fields,
                                     T.StructField("snapshot", T.IntegerType())])

    def number(self) -> int:
        """Number of the current snapshot; 0 before the first."""
        if not path_exists(self.spark, self.snapshots_path):
            return 0
        return self._snapshots().agg(F.max("snapshot")).first()[0] or 0

    def _snapshots(self) -> DataFrame:
        return self.spark.read.schema(self._listed).parquet(self.snapshots_path)

    def partitions(self) -> DataFrame:
        """The current snapshot: each partition's keys, version and summary."""
        number = self.number()
        if not number:
            return self.spark.createDataFrame([], self._listed).drop("snapshot")
        # A snapshot without partitions has one row without a version.
        return self._snapshots().where((F.col("snapshot") == number) & F.col("version").isNotNull()).drop("snapshot")

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Rows of the current snapshot with their keys, or of the given partitions (keys) of it."""
        if not self.number():
            return self.spark.createDataFrame([], self._stored).drop("version")
        current = self.partitions().select("version", *self.keys)
        if partitions is not None:
            current = current.join(partitions, self.keys, "left_semi")
        rows = self.spark.read.schema(self._stored).parquet(self.rows_path)
        return rows.join(current, ["version", *self.keys], "left_semi").drop("version")

    def view_text(self, columns: list[str]) -> str:
        """SQL that always reads the newest snapshot, for views that outlast this session."""
        keys = " AND ".join(f"r.{k} = s.{k}" for k in ["version", *self.keys])
        return (f"SELECT {', '.join('r.' + c for c in columns)} FROM parquet.`{self.rows_path}` r "
                f"LEFT SEMI JOIN (SELECT * FROM parquet.`{self.snapshots_path}` WHERE snapshot = "
                f"(SELECT max(snapshot) FROM parquet.`{self.snapshots_path}`)) s ON {keys}")

    def replace(self, rows: DataFrame, touched: DataFrame | None, sort_cols: list[str]) -> None:
        """Make ``rows`` the whole content of the ``touched`` partitions, or of the table when None."""
        version = "v" + uuid.uuid4().hex
        before = self.number()
        if not before:  # an empty table still has a file that tells its schema
            blank = self.spark.createDataFrame([], self.schema).coalesce(1)
            blank.write.parquet("/".join([self.rows_path, f"version={version}", *[
                f"{f.name}={'0' if f.dataType == T.LongType() else '1970-01-01'}"
                for f in self._stored.fields if f.name in self.keys]]))
        # Rebalancing splits large partitions over several files and tasks.
        (rows.select(*self.schema.fieldNames(), *self.keys).hint("rebalance", *self.keys)
         .sortWithinPartitions(*self.keys, *sort_cols)
         .write.mode("append").partitionBy(*self.keys).parquet(f"{self.rows_path}/version={version}"))
        new = (self.spark.read.schema(self._stored).parquet(self.rows_path).where(F.col("version") == version)
               .groupBy(*self.keys, "version").agg(*[a.alias(n) for n, a in self.summary.items()]))
        if touched is not None:
            new = new.unionByName(self.partitions().join(touched, self.keys, "left_anti"))
        no_partition = self.spark.createDataFrame([(None,) * len(new.columns)], new.schema)
        # One task writes one file, whose rename is the step that changes the table.
        (new.unionByName(no_partition).coalesce(1)
         .write.mode("append").parquet(f"{self.snapshots_path}/snapshot={before + 1}"))
