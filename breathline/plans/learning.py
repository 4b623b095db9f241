"""Distribution checks that find mislabelled streams and swapped stored columns.

Both jobs summarise each series by robust quantiles of its strictly positive
values on a log scale (raw values carry zeros, negatives and overflows in the
millions, so means and deviations are useless).  Summaries are computed with
mergeable quantile sketches per group; the reference profiles they are
compared with have one row per metric, so they are small by construction and
are applied as literal expressions rather than joined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.operators.sessions import latest_documents
from breathline.plans.sessions import stream_metric_from_name
from breathline.sources.tables import METRICS, read_table

QUANTILES = [0.25, 0.5, 0.75]
# relative_level: log median minus the mean log median of the session's streams,
# so a site that is dirtier overall keeps its PM1 < PM2.5 < PM10 ordering;
# spread: log interquartile ratio, which separates PM, humidity and temperature;
# level: half the log median, the absolute scale with less weight.
FEATURES = ["relative_level", "spread", "level"]
SKETCH_ACCURACY = 1_000


def stream_features(details: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per stream of the latest documents: label from its name and log-quantile features."""
    docs = latest_documents(details)
    streams = (docs.select("session_id", F.posexplode("streams").alias("p", "s"))
               .select("session_id", (F.col("p") + 1).alias("slot"),
                       F.col("s.stream_id").alias("stream_id"),
                       F.col("s.sensor_name").alias("sensor_name"))
               .where(F.col("stream_id").isNotNull())
               .withColumn("label", stream_metric_from_name(F.col("sensor_name"))))
    arrivals = (measurements.where(F.col("time").isNotNull() & (F.col("time") != 0)
                                   & (F.col("value") > 0))
                .groupBy("stream_id", "fetch_id", "pos")
                .agg(F.any_value("value").alias("value"), F.any_value("sensor_id").alias("sensor_id")))
    q = F.percentile_approx("value", QUANTILES, SKETCH_ACCURACY)
    stats = (arrivals.groupBy("stream_id")
             .agg(q.alias("q"), F.count(F.lit(1)).alias("n"),
                  F.any_value("sensor_id").alias("sensor_id")))
    feats = stats.select("stream_id", "n", "sensor_id",
                         F.log(F.col("q")[1]).alias("log_median"),
                         (F.log(F.col("q")[2]) - F.log(F.col("q")[0])).alias("spread"))
    per_session = Window.partitionBy("session_id")
    return (streams.join(feats, "stream_id")
            .withColumn("relative_level",
                        F.col("log_median") - F.avg("log_median").over(per_session))
            .withColumn("level", F.col("log_median") * 0.5))


def fit_centroids(labelled: DataFrame) -> dict[str, list[float]]:
    """Mean feature vector per metric over labelled streams (one small row per metric)."""
    rows = (labelled.where(F.col("label").isNotNull())
            .groupBy("label").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect())
    return {r["label"]: [float(r[f]) for f in FEATURES] for r in rows}


def _distance(centroid: list[float]) -> Column:
    return F.sqrt(sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, centroid)))


def predict(features: DataFrame, centroids: dict[str, list[float]]) -> DataFrame:
    """Nearest-centroid metric per stream, with its distance and the margin to the runner-up."""
    dists = F.array(*[F.struct(_distance(c).alias("d"), F.lit(m).alias("metric"))
                      for m, c in sorted(centroids.items())])
    ranked = F.array_sort(dists)
    return (features.withColumn("_r", ranked)
            .withColumn("predicted", F.col("_r")[0]["metric"])
            .withColumn("distance", F.col("_r")[0]["d"])
            .withColumn("margin", F.when(F.size("_r") > 1, F.col("_r")[1]["d"] - F.col("_r")[0]["d"]))
            .drop("_r"))


def infer_stream_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric each stream's values look like, against its name and its station's slot map."""
    details = read_table(spark, base_dir, "session_details")
    measurements = read_table(spark, base_dir, "measurements")
    feats = stream_features(details, measurements).cache()
    centroids = fit_centroids(feats)
    predicted = predict(feats, centroids)
    devices = read_table(spark, base_dir, "devices").select("sensor_id", "station")
    maps = (read_table(spark, base_dir, "slot_maps").dropDuplicates(["station", "slot"])
            .withColumnRenamed("metric", "configured"))
    return (predicted.join(devices, "sensor_id", "left")
            .join(maps, ["station", "slot"], "left")
            .select("stream_id", "session_id", "station", "slot", "sensor_name", "n",
                    F.col("label").alias("labelled"), "configured", "predicted", "distance",
                    "margin",
                    F.col("predicted").eqNullSafe(F.col("label")).alias("agrees_with_name"),
                    F.col("predicted").eqNullSafe(F.col("configured"))
                    .alias("agrees_with_slot_map")))


def column_profiles(stored: DataFrame) -> DataFrame:
    """Per station and stored metric column: count and log median of positive values."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("columna"),
                                           F.col(m).cast("double").alias("v")) for m in METRICS]))
    long = stored.select("station", stacked.alias("mv")).select("station", "mv.*")
    return (long.where(F.col("v") > 0).groupBy("station", "columna")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.log(F.percentile_approx("v", 0.5, SKETCH_ACCURACY)).alias("log_median")))


def fleet_profile(profiles: DataFrame) -> dict[str, float]:
    """Per metric, the median across stations of station log medians (robust to a few swaps)."""
    rows = (profiles.groupBy("columna")
            .agg(F.percentile_approx("log_median", 0.5, SKETCH_ACCURACY).alias("m")).collect())
    return {r["columna"]: float(r["m"]) for r in rows}


def detect_swapped_columns(spark: SparkSession, base_dir: str,
                           tolerance: float = math.log(1.5)) -> DataFrame:
    """Flag stored columns whose values look like another metric's, per station.

    A column is suspect when another metric's fleet median is closer (on a
    log scale) than its own and its own is further than ``tolerance``.  The
    station's pattern names the shape: a swap of two columns, a rotation of
    three, or mixed.
    """
    stored = read_table(spark, base_dir, "station_readings")
    profiles = column_profiles(stored).cache()
    fleet = fleet_profile(profiles)
    dists = F.array(*[F.struct(F.abs(F.col("log_median") - F.lit(v)).alias("d"),
                               F.lit(m).alias("metric")) for m, v in sorted(fleet.items())])
    own = F.abs(F.col("log_median") - F.create_map(
        *[x for m, v in sorted(fleet.items()) for x in (F.lit(m), F.lit(v))])[F.col("columna")])
    best = F.array_sort(dists)[0]
    flagged = (profiles.select("station", "columna", "n", F.exp("log_median").alias("median"),
                               best["metric"].alias("looks_like"), best["d"].alias("best_distance"),
                               own.alias("own_distance"))
               .withColumn("suspect", (F.col("looks_like") != F.col("columna"))
                           & (F.col("own_distance") > F.lit(tolerance))))
    per_station = (flagged.groupBy("station")
                   .agg(F.count_if("suspect").alias("k"),
                        F.collect_set(F.when(F.col("suspect"), F.col("columna"))).alias("moved"),
                        F.collect_set(F.when(F.col("suspect"), F.col("looks_like"))).alias("into")))
    pattern = (F.when(F.col("k") == 0, F.lit("ok"))
               .when((F.col("k") == 2) & (F.array_sort("moved") == F.array_sort("into")),
                     F.lit("swap"))
               .when((F.col("k") == 3) & (F.array_sort("moved") == F.array_sort("into")),
                     F.lit("rotation"))
               .otherwise(F.lit("mixed")))
    return (flagged.join(per_station.select("station", pattern.alias("pattern")), "station")
            .select("station", "columna", "n", "median", "looks_like", "own_distance",
                    "best_distance", "suspect", "pattern"))
