"""Station backfill: resume points, fetch windows, candidate rows and the table contract.

Stations, windows and rows are all DataFrame rows: one job plans the windows of
every station, aligns every station's pending measurements, and splits the
candidates into accepted and rejected rows.  Per-station values (resume point,
stop, session attributes) form a small dimension that is broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breathline.functions.values import lenient_number, normalized_title
from breathline.operators import align
from breathline.sources.tables import METRICS

RESUME_GAP_MS = 60_000
SERVICE_WINDOW_HOURS = 12
STANDALONE_WINDOW_HOURS = 24
METRIC_LIMIT = 1_000_000          # decimal(8,2) holds |x| < 10^6
LATITUDE_LIMIT = 100              # decimal(10,8) holds |x| < 10^2
LONGITUDE_LIMIT = 1000            # decimal(11,8) holds |x| < 10^3

# Coordinate rules: the service stores 0 for a missing or unparsable value; the
# standalone variant stores null, also for a value that parses to 0.
COORDINATES_ZERO = "zero"
COORDINATES_NULL = "null"


def has_stream_id(streams: Column) -> Column:
    return F.coalesce(F.exists(streams, lambda s: s.stream_id.isNotNull()), F.lit(False))


def last_stored(stored: DataFrame) -> DataFrame:
    """Latest stored timestamp per station of a station table."""
    return stored.groupBy("station").agg(F.max("timestamp").alias("last_stored"))


def resume_points(choice: DataFrame, marks: DataFrame, now: Column,
                  from_start: bool = False) -> DataFrame:
    """Per registered station whose chosen session has a stream id: where loading resumes.

    ``marks`` holds (station, last_stored).  resume = last stored timestamp +
    60 s, else the session start; stop = least(now, session end), a null end
    meaning now; pending = resume < stop.
    """
    stations = choice.where(F.col("session_id").isNotNull() & has_stream_id(F.col("streams")))
    last = marks.select("station", "last_stored")
    if from_start:
        last = last.limit(0)
    end = F.timestamp_millis("end_ms")
    resume = F.coalesce(F.col("last_stored") + F.expr("INTERVAL 60 SECONDS"),
                        F.timestamp_millis("start_ms"))
    stop = F.least(now, F.coalesce(end, now))
    return (stations.join(last, "station", "left")
            .select("station", "session_id", "sensor_id", "title", "latitude", "longitude",
                    "last_stored", resume.alias("resume"), stop.alias("stop"))
            .withColumn("pending", F.coalesce(F.col("resume") < F.col("stop"), F.lit(False))))


def plan_windows(points: DataFrame, hours: int = SERVICE_WINDOW_HOURS) -> DataFrame:
    """Fetch windows of pending stations, anchored at each station's own resume point.

    Window k covers [resume + (k-1)h, least(resume + kh, stop)); the last one
    is closed at stop.  The windows of a station tile [resume, stop].
    """
    width_us = hours * 3600 * 1_000_000
    span = F.unix_micros("stop") - F.unix_micros("resume")
    n = F.ceil(span / F.lit(width_us)).cast("int")
    start_us = F.unix_micros("resume") + (F.col("k") - 1) * F.lit(width_us)
    start = F.timestamp_micros(start_us)
    return (points.where("pending")
            .select("station", "resume", "stop", F.explode(F.sequence(F.lit(1), n)).alias("k"))
            .select("station", F.col("k").cast("int").alias("window_no"),
                    start.alias("window_start"),
                    F.least(F.timestamp_micros(start_us + F.lit(width_us)), F.col("stop"))
                    .alias("window_end"),
                    "resume", "stop"))


def range_requests(windows: DataFrame, slots: DataFrame) -> DataFrame:
    """One request per planned window and distinct stream id; bounds in epoch milliseconds."""
    streams = slots.where(F.col("stream_id").isNotNull()).select("station", "stream_id").distinct()
    return windows.join(streams, "station").select(
        "station", "window_no", "stream_id", F.unix_millis("window_start").alias("req_start"),
        F.unix_millis("window_end").alias("req_end"), (F.col("window_end") == F.col("stop")).alias("last"))


def window_of(time_ms: Column, resume: Column, stop: Column, hours: int) -> Column:
    """1-based window number of a time inside [resume, stop]; stop falls in the last window."""
    width_ms = hours * 3600 * 1000
    offset = time_ms - F.unix_millis(resume)
    last = F.ceil((F.unix_micros(stop) - F.unix_micros(resume)) / F.lit(width_ms * 1000))
    return F.least(F.floor(offset / F.lit(width_ms)) + 1, last).cast("int")


def pending_dimension(points: DataFrame) -> DataFrame:
    """Resume and stop of pending stations, for joining onto measurements."""
    return points.where("pending").select("station", "resume", "stop")


def in_range(resume: Column, stop: Column) -> Column:
    """resume <= time <= stop, both ends included (times are epoch milliseconds)."""
    t = F.col("time")
    return (t >= F.unix_millis(resume)) & (t <= F.unix_millis(stop))


def _rounded(number: Column, places: int) -> Column:
    """Half-up rounding of a double's decimal digits; 20 decimals hold them all near a tie."""
    return F.round(number.try_cast("decimal(38,20)"), places)


def rounded_metric(value: Column) -> Column:
    """Zero becomes null, then half-up rounding to 2 decimals by decimal digits."""
    return _rounded(F.nullif(value, F.lit(0.0)), 2)


def coordinate(text: Column, rule: str) -> Column:
    parsed = lenient_number(text)
    if rule == COORDINATES_NULL:
        return F.nullif(parsed, F.lit(0.0))
    return F.coalesce(parsed, F.lit(0.0))


def candidate_rows(measurements: DataFrame, points: DataFrame, slot_maps: DataFrame,
                   now: Column, coordinates: str = COORDINATES_ZERO,
                   hours: int = SERVICE_WINDOW_HOURS) -> DataFrame:
    """Aligned, mapped station rows of pending stations, before the table contract.

    ``measurements`` are valid chosen-stream measurements with station and
    slot.  Values are rounded to 2 decimals (``decimal(38,2)``) and
    coordinates to 8 (``decimal(38,8)``); the contract decides what fits.
    ``window_no`` is the row's window in ``plan_windows`` of the same hours.
    """
    pend = pending_dimension(points)
    m = measurements.join(pend, "station").where(in_range(F.col("resume"), F.col("stop")))
    mapped = align.align_metrics(m, slot_maps, F.timestamp_millis("time"), "timestamp")
    attrs = (points.where("pending").select(
        "station", "resume", "stop", normalized_title(F.col("title"), False).alias("session_name"),
        _rounded(coordinate(F.col("latitude"), coordinates), 8)
        .alias("latitude"),
        _rounded(coordinate(F.col("longitude"), coordinates), 8)
        .alias("longitude")))
    return (mapped.join(attrs, "station")
            .select("station", "session_name", "timestamp",
                    window_of(F.unix_millis("timestamp"), F.col("resume"), F.col("stop"), hours)
                    .alias("window_no"), "latitude", "longitude",
                    *[rounded_metric(F.col(m)).alias(m) for m in METRICS],
                    *[F.col(m).alias(f"_raw_{m}") for m in METRICS]))


def contract_check(candidates: DataFrame) -> DataFrame:
    """Tag each candidate with the first broken table rule (``reason``, ``detail``)."""
    def overflow(m: str) -> Column:
        rounded = F.col(m)
        raw = F.nullif(F.col(f"_raw_{m}"), F.lit(0.0))
        return (raw.isNotNull() & rounded.isNull()) | (F.abs(rounded) >= METRIC_LIMIT)

    first_metric = F.coalesce(*[F.when(overflow(m), F.lit(m)) for m in METRICS])
    lat_bad = F.abs(F.col("latitude")) >= LATITUDE_LIMIT
    lon_bad = F.abs(F.col("longitude")) >= LONGITUDE_LIMIT
    reason = (F.when(lat_bad, F.lit("latitude")).when(lon_bad, F.lit("longitude"))
              .when(first_metric.isNotNull(), F.lit("metric")))
    return (candidates.withColumn("reason", reason)
            .withColumn("detail", F.when(F.col("reason") == "metric", first_metric)))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Rows that fit the table, cast to the stored column types (no id yet)."""
    return (checked.where(F.col("reason").isNull())
            .select("station", "session_name", "timestamp",
                    F.col("latitude").cast("decimal(10,8)").alias("latitude"),
                    F.col("longitude").cast("decimal(11,8)").alias("longitude"),
                    *[F.col(m).cast("decimal(8,2)").alias(m) for m in METRICS]))


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("station", "timestamp", "reason",
                                                              "detail")
