"""Analytics over the aligned measurement history of each station's chosen session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.operators import align
from breathline.operators.sequence import consecutive_pairs
from breathline.plans.context import StationInputs
from breathline.sources.tables import METRICS, read_table


def align_station_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows per station and exact millisecond, one column per slot, latest arrival wins."""
    a = StationInputs(spark, base_dir).aligned()
    return a.select("station", "time", *align.SLOT_COLUMNS)


def align_station_streams_by_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows per station and whole UTC second, as the CSV export keys them."""
    a = StationInputs(spark, base_dir).aligned(by_second=True)
    return a.select("station", "second", *align.SLOT_COLUMNS)


def _positive_series(inputs: StationInputs) -> DataFrame:
    """(station, time, metric, value) of the mapped series, strictly positive values only."""
    long = align.melt_metrics(inputs.mapped(), ["station", "time"])
    return long.where(F.col("value") > 0)


def station_hourly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly n, mean, minimum and maximum per station and metric over positive values."""
    s = _positive_series(StationInputs(spark, base_dir))
    return (s.groupBy("station", F.date_trunc("hour", "time").alias("hour"), "metric")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.min("value").alias("minimum"), F.max("value").alias("maximum")))


def slot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day: aligned rows, rows with all five metrics, rows per metric."""
    m = StationInputs(spark, base_dir).mapped()
    full = F.lit(True)
    for metric in METRICS:
        full = full & F.col(metric).isNotNull()
    return (m.groupBy("station", F.to_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(full).alias("full_rows"),
                 *[F.count(metric).alias(f"{metric}_rows")
                   for metric in ["pm1", "pm25", "pm10", "temperature", "humidity"]]))


def station_data_gaps(spark: SparkSession, base_dir: str, threshold_minutes: float = 5.0) -> DataFrame:
    """Consecutive aligned times of a station further apart than the threshold."""
    a = StationInputs(spark, base_dir).aligned().select("station", "time")
    pairs = consecutive_pairs(a, ["station"], "time", F.to_date("time"))
    minutes = (F.unix_micros("next") - F.unix_micros("prev")) / F.lit(60_000_000.0)
    return (pairs.select("station", F.col("prev").alias("gap_start"),
                         F.col("next").alias("gap_end"), minutes.alias("gap_minutes"))
            .where(F.col("gap_minutes") > F.lit(float(threshold_minutes))))


def approx_active_minutes(spark: SparkSession, base_dir: str, rsd: float = 0.007) -> DataFrame:
    """Distinct streams (exact) and distinct active UTC minutes (HyperLogLog++) per station.

    ``rsd`` 0.007 gives 2^15 registers: a standard error near 0.6%, so a 2%
    error is more than three standard errors away.  The sketch merges
    map-side, so no task ever sees all of a station's minutes.  The exact
    stream count is a separate small aggregation: mixing an exact distinct
    into the same aggregate would make Spark expand every row per distinct
    column.
    """
    m = StationInputs(spark, base_dir).measurements().select("station", "stream_id", "time")
    minute = F.floor(F.col("time") / 60_000)
    minutes = m.groupBy("station").agg(
        F.approx_count_distinct(minute, rsd).cast("double").alias("active_minutes"))
    streams = (m.groupBy("station", "stream_id").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("station").agg(F.count(F.lit(1)).alias("streams")))
    return streams.join(minutes, "station").select("station", "streams", "active_minutes")


def approx_metric_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile per station and metric from a mergeable quantile sketch.

    ``percentile_approx`` returns values of the data with rank error at most
    ``n / accuracy``.
    """
    s = _positive_series(StationInputs(spark, base_dir))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (s.groupBy("station", "metric")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("station", "metric", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


def station_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered station: latest stored, latest available and latest landed times."""
    inputs = StationInputs(spark, base_dir)
    stored = (read_table(spark, base_dir, "station_readings")
              .groupBy("station").agg(F.max("timestamp").alias("last_stored")))
    available = (inputs.measurements()
                 .groupBy("station")
                 .agg(F.timestamp_millis(F.max("time")).alias("last_available"),
                      F.max("landed_at").alias("last_landed")))
    lag = (F.unix_micros("last_available") - F.unix_micros("last_stored")) / F.lit(60_000_000.0)
    return (inputs.tables.devices.select("station")
            .join(stored, "station", "left")
            .join(available, "station", "left")
            .select("station", "last_stored", "last_available", "last_landed",
                    lag.alias("lag_minutes")))
