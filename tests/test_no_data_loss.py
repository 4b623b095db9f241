"""Writes and exports that must not lose rows or digits, with expected rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

from breathline.functions.values import csv_number
from breathline.operators.csv_lines import written_times
from breathline.sinks.tables import write_partitioned


def test_partition_write_keeps_others_in_a_default_session(spark, tmp_path):
    path, mode = str(tmp_path / "t"), "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "static")
    try:
        write_partitioned(spark.createDataFrame([(1, 10), (2, 20)], "v int, p int"), path, ["p"])
        write_partitioned(spark.createDataFrame([(3, 20)], "v int, p int"), path, ["p"])
    finally:
        spark.conf.set(mode, before)
    assert sorted(map(tuple, spark.read.parquet(path).select("v", "p").collect())) == [(1, 10), (3, 20)]


def test_csv_numbers_keep_every_digit(spark):
    cases = {12.0: "12", 12.5: "12.5", 0.0: "0", -0.25: "-0.25", 1.23456789012345: "1.23456789012345",
             0.000012345678901: "0.000012345678901", 123456789012.75: "123456789012.75", None: ""}
    rows = spark.createDataFrame([(k,) for k in cases], "v double").select(csv_number("v")).collect()
    assert [r[0] for r in rows] == list(cases.values())


def test_written_times_count_cut_off_lines(spark):
    lines = [("a", 3, "1,n,2025-01-01T00:00:09.000"), ("a", 10, "1,n,2025-01-01T00:00:00.000,,,5\r"),
             ("a", 11, '2,"n, m",2025-01-01T00:00:01.000'), ("a", 12, "3,n,2025-01-0"), ("a", 13, "4,n,,,,1")]
    found = written_times(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert {(r.ts_text, r.timestamp) for r in found.collect()} == {
        ("2025-01-01T00:00:00.000", datetime(2025, 1, 1)),
        ("2025-01-01T00:00:01.000", datetime(2025, 1, 1, 0, 0, 1)), ("2025-01-0", None)}
