"""Readers for the raw file formats: keyed-log JSON exports and station CSV text files.

A keyed-log export is one JSON object mapping each key to its positional
record.  A JSON document cannot be split, so each export file is read by one
task; exports are sharded into many files, which Spark reads in parallel.
Station CSV files are text files, read as ``(file_name, line_no, line)`` rows, the
layout every CSV job works on; a long file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.operators.sequence import number_rows


def read_keyed_export(spark: SparkSession, path: str) -> DataFrame:
    """Flatten keyed-log export files into ``(nodo, payload, exported_at)`` rows.

    Each record keeps its JSON text, array or object form alike, so decoding
    stays the job of the payload functions.  An empty or null export gives no
    rows.  ``exported_at`` is the file's modification time.
    """
    files = (spark.read.text(path, wholetext=True)
             .select("value", F.col("_metadata.file_modification_time").alias("exported_at")))
    records = F.from_json("value", "map<string,string>")
    return (files.select(F.explode(records).alias("nodo", "payload"), "exported_at")
            .where(F.col("payload").isNotNull() | F.col("nodo").isNotNull()))


def source_name() -> Column:
    """Name of the file that a row comes from; Spark gives it escaped as in a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with their numbers: file_name, line_no, line.

    Only a line feed ends a line, so a carriage return stays on it and the bytes
    of a line are those of the file.  Large files are read in parallel: lines are
    numbered within each block and shifted by the lines of the blocks before it.
    """
    block = F.col("_metadata.file_block_start")
    raw = spark.read.option("lineSep", "\n").text(path).select(
        source_name().alias("file_name"), block.alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    numbered = number_rows(raw, ["file_name"], ["place"], F.col("block"), "line_no")
    return numbered.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")
