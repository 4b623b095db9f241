"""Quality profiles of landed measurement responses.

Responses are delivered at least once: a replay repeats a ``(fetch_id, pos)``
row verbatim and a re-fetch lands the same stream range under a new
``fetch_id``, sometimes with changed values.  These jobs measure both.  Each
collapses copies on the full arrival key first, before it groups by a coarser
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.operators.common import arrival_order
from breathline.sources.tables import Tables

OVERFLOW_LIMIT = 1_000_000
# Rows that one task groups.  Up to MOST_PARTS, Spark writes a shuffled row straight to its part's
# file; above, each task holds its rows to sort them by part.
PART_ROWS = 500_000
MOST_PARTS = 200


def _dealt(m: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` before they are grouped, in parts whose number follows the table's.

    Nearly every arrival is a group of its own: grouping them before the shuffle, or in
    parts that adaptive execution merges by their small compressed size, holds
    millions of groups in one task.
    """
    return m.repartition(min(MOST_PARTS, m.count() // PART_ROWS + 1), *keys)


def _arrivals(m: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per distinct arrival (fetch_id, pos) with its copy count; copies are identical."""
    return (m.groupBy(*keys, "fetch_id", "pos")
            .agg(*[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")))


def measurement_validity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream: rows, distinct arrivals and fetches, and validity counts over arrivals."""
    m = Tables(spark, base_dir).measurements.select("stream_id", "fetch_id", "pos", "time", "value")
    a = _arrivals(_dealt(m, "stream_id", "fetch_id"), ["stream_id"], ["time", "value"])
    time_ok = F.col("time").isNotNull() & (F.col("time") != 0)
    valid = time_ok & F.col("value").isNotNull()
    return (a.groupBy("stream_id")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("arrivals"),
                 F.count_distinct("fetch_id").alias("fetches"),
                 F.count_if(~F.coalesce(time_ok, F.lit(False))).alias("bad_time"),
                 F.count_if(F.col("value").isNull()).alias("null_value"),
                 F.count_if(valid).alias("valid"),
                 F.count_if(valid & (F.col("value") == 0)).alias("zero"),
                 F.count_if(valid & (F.col("value") < 0)).alias("negative"),
                 F.count_if(valid & (F.abs("value") >= OVERFLOW_LIMIT)).alias("overflow"),
                 F.timestamp_millis(F.min(F.when(valid, F.col("time")))).alias("first_time"),
                 F.timestamp_millis(F.max(F.when(valid, F.col("time")))).alias("last_time")))


def refetch_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream readings fetched more than once with different values, and the value kept.

    Rows are shuffled once, by reading.  The few readings whose values differ are found
    where they are, and only their copies and fetches are grouped.
    """
    m = Tables(spark, base_dir).measurements.select("stream_id", "time", "fetch_id", "pos", "value", "landed_at")
    timed = _dealt(m.where(F.col("time").isNotNull() & (F.col("time") != 0)), "stream_id", "time")
    value = F.col("value") + F.lit(0.0)  # makes the two zeros one
    reading = Window.partitionBy("stream_id", "time")
    filled = F.count("value").over(reading)
    differs = ((F.min(value).over(reading) != F.max(value).over(reading))
               | ((filled > 0) & (filled < F.count(F.lit(1)).over(reading))))
    differing = timed.withColumn("differs", differs).where("differs").drop("differs")
    a = _arrivals(differing, ["stream_id", "time"], ["value", "landed_at"])
    order = arrival_order()
    g = (a.groupBy("stream_id", "time")
         .agg(F.count(F.lit(1)).alias("arrivals"),
              F.size(F.collect_set("fetch_id")).cast("long").alias("fetches"),
              (F.size(F.collect_set(value)) + F.max(F.col("value").isNull().cast("int")))
              .alias("states"),
              F.min_by("value", order).alias("first_value"),
              F.max_by("value", order).alias("last_value")))
    return (g.where(F.col("states") >= 2)
            .select("stream_id", F.timestamp_millis("time").alias("time"), "arrivals", "fetches",
                    "first_value", "last_value", F.col("last_value").isNull().alias("last_null")))


def replayed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses with at least one position landed more than once."""
    m = Tables(spark, base_dir).measurements
    per_pos = m.groupBy("fetch_id", "pos").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("stream_id").alias("stream_id"))
    return (per_pos.groupBy("fetch_id")
            .agg(F.min("stream_id").alias("stream_id"), F.count(F.lit(1)).alias("positions"),
                 F.sum("n").alias("rows"), F.max("n").alias("copies"))
            .where(F.col("copies") > 1))


def unregistered_device_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and polls of sensor ids missing from the registry."""
    t = Tables(spark, base_dir)
    registered = t.devices.select("sensor_id")
    meas = (t.measurements.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("measurement_rows"),
                 F.count_distinct("stream_id").alias("streams"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .join(registered, "sensor_id", "left_anti"))
    polls = (t.session_lists.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("polls"))
             .join(registered, "sensor_id", "left_anti"))
    return (meas.join(polls, "sensor_id", "full")
            .select("sensor_id",
                    F.coalesce("measurement_rows", F.lit(0)).alias("measurement_rows"),
                    F.coalesce("streams", F.lit(0)).alias("streams"),
                    F.coalesce("polls", F.lit(0)).alias("polls"),
                    "first_landed", "last_landed"))


MEASUREMENT_VALIDITY_SUMMARY_SQL = """
WITH a AS (SELECT stream_id, fetch_id, pos, any_value(time) AS time, any_value(value) AS value,
                  count(*) AS copies FROM measurements GROUP BY ALL)
SELECT stream_id, sum(copies) AS rows, count(*) AS arrivals, count(DISTINCT fetch_id) AS fetches,
  count(*) FILTER (WHERE time IS NULL OR time = 0) AS bad_time,
  count(*) FILTER (WHERE value IS NULL) AS null_value,
  count(*) FILTER (WHERE time <> 0 AND value IS NOT NULL) AS valid,
  count(*) FILTER (WHERE time <> 0 AND value = 0) AS zero,
  count(*) FILTER (WHERE time <> 0 AND value < 0) AS negative,
  count(*) FILTER (WHERE time <> 0 AND abs(value) >= 1000000) AS overflow,
  make_timestamp(min(time) FILTER (WHERE time <> 0 AND value IS NOT NULL) * 1000) AS first_time,
  make_timestamp(max(time) FILTER (WHERE time <> 0 AND value IS NOT NULL) * 1000) AS last_time
FROM a GROUP BY stream_id"""

REFETCH_CONFLICTS_SQL = """
WITH a AS (SELECT stream_id, time, fetch_id, pos, any_value(value) AS value,
                  any_value(landed_at) AS landed_at
           FROM measurements WHERE time IS NOT NULL AND time <> 0 GROUP BY ALL),
g AS (SELECT stream_id, time, count(*) AS arrivals, count(DISTINCT fetch_id) AS fetches,
             count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS states,
             arg_min({'v': value}, {'l': landed_at, 'f': fetch_id, 'p': pos}).v AS first_value,
             arg_max({'v': value}, {'l': landed_at, 'f': fetch_id, 'p': pos}).v AS last_value
      FROM a GROUP BY ALL)
SELECT stream_id, make_timestamp(time * 1000) AS time, arrivals, fetches, first_value,
       last_value, last_value IS NULL AS last_null
FROM g WHERE states >= 2"""

REPLAYED_FETCHES_SQL = """
WITH p AS (SELECT fetch_id, pos, count(*) AS n, min(stream_id) AS stream_id
           FROM measurements GROUP BY ALL)
SELECT fetch_id, min(stream_id) AS stream_id, count(*) AS positions, sum(n) AS rows,
       max(n) AS copies FROM p GROUP BY fetch_id HAVING max(n) > 1"""

UNREGISTERED_DEVICE_ROWS_SQL = """
WITH m AS (SELECT sensor_id, count(*) AS measurement_rows, count(DISTINCT stream_id) AS streams,
                  min(landed_at) AS first_landed, max(landed_at) AS last_landed
           FROM measurements WHERE sensor_id NOT IN (SELECT sensor_id FROM devices)
           GROUP BY sensor_id),
p AS (SELECT sensor_id, count(*) AS polls FROM session_lists
      WHERE sensor_id NOT IN (SELECT sensor_id FROM devices) GROUP BY sensor_id)
SELECT coalesce(m.sensor_id, p.sensor_id) AS sensor_id,
       coalesce(measurement_rows, 0) AS measurement_rows, coalesce(streams, 0) AS streams,
       coalesce(polls, 0) AS polls, first_landed, last_landed
FROM m FULL JOIN p ON m.sensor_id = p.sensor_id"""


def landing_delay_profile(spark: SparkSession, base_dir: str,
                          accuracy: int = 10_000) -> DataFrame:
    """How long after its own time each chosen stream's data lands.

    Per station and stream over distinct valid arrivals: the delay between a
    measurement's time and its landing, as median, 95th percentile and
    maximum minutes, and how many arrivals landed more than 12 hours late
    (after the next fetch window would already have started).  Long delays are
    what the resume rule turns into lost readings.
    """
    from breathline.plans.context import StationInputs
    m = StationInputs(spark, base_dir).measurements()
    arrivals = (m.groupBy("station", "stream_id", "fetch_id", "pos")
                .agg(F.any_value("time").alias("time"), F.any_value("landed_at").alias("landed_at")))
    delay = (F.unix_millis("landed_at") - F.col("time")) / F.lit(60_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (arrivals.groupBy("station", "stream_id")
            .agg(F.count(F.lit(1)).alias("arrivals"), q.alias("q"),
                 F.max(delay).alias("max_minutes"),
                 F.count_if(delay > 12 * 60).alias("over_12h"))
            .select("station", "stream_id", "arrivals", F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p95_minutes"), "max_minutes", "over_12h"))
