"""Physical plans: what must not be shuffled or broadcast."""

from __future__ import annotations

import pytest

from breathline.plans import exports, history, quality
from breathline.sources.tables import read_table


def test_measurements_stay_where_they_are(spark, sf001):
    """With measurements above the broadcast bound, only the small stream dimension moves."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "50KB")
    try:
        plan = history.align_station_streams(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "hashpartitioning(stream_id" not in plan
    assert plan.count("BroadcastExchange") == 1
    broadcast = plan[plan.index("BroadcastExchange"):]
    assert "measurements.parquet" not in broadcast and "dimension-" in broadcast


def test_readings_are_shuffled_once(spark, sf001):
    """Copies, fetches and values of a reading are all grouped after the same shuffle."""
    plan = quality.refetch_conflicts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan


@pytest.mark.parametrize("query", [quality.measurement_validity_summary, quality.refetch_conflicts])
def test_tasks_group_a_bounded_number_of_arrivals(spark, sf001, monkeypatch, query):
    """Larger tables are grouped in more parts, which aren't merged again, and not before the shuffle."""
    monkeypatch.setattr(quality, "PART_ROWS", 10_000)
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    parts = read_table(spark, sf001, "measurements").count() // 10_000 + 1
    deepest = plan[plan.rindex("Exchange"):]
    assert parts > 4 and f", {parts}), REPARTITION_BY_NUM" in deepest and "Aggregate" not in deepest


def test_only_readings_with_different_values_are_grouped(spark, sf001):
    """Nearly all readings have one value; they leave before copies and fetches are grouped."""
    plan = quality.refetch_conflicts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    deepest = plan[plan.rindex("Aggregate"):]
    assert "Filter" in deepest and "Window" in deepest[deepest.index("Filter"):]


def test_export_lines_keep_the_order_of_their_rows(spark):
    """New lines go on from a file's last one by the place that their rows already have."""
    rows = spark.createDataFrame(
        [("a.csv", 8, "n", "2025-01-01T00:00:01.000", "", "", [1.5, None], 2),
         ("b.csv", 1, "n", "2025-01-01T00:00:00.000", "", "", [2.0, 3.0], 1)],
        "file_name string, object_id long, session_name string, timestamp string, latitude string, "
        "longitude string, values array<double>, place long")
    lines = exports._line_numbers(rows, spark.createDataFrame([("a.csv", 20)], "file_name string, last_line int"))
    assert "Window" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, lines.collect())) == [
        ("a.csv", 22, "8,n,2025-01-01T00:00:01.000,,,1.5,"), ("b.csv", 10, "1,n,2025-01-01T00:00:00.000,,,2,3")]
