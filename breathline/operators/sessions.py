"""Session discovery: latest polls, latest documents, ownership and the chosen session.

Every device, session and stream is a row; nothing loops on the driver.  Polls
and documents can repeat, so the latest one is picked with ``max_by`` per key,
which aggregates map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breathline.functions.values import session_time_ms

DEFAULT_OWNER = "station_ops"


def latest_polls(session_lists: DataFrame) -> DataFrame:
    """One row per sensor: the sessions array of its latest poll (null array: none)."""
    return (session_lists
            .groupBy("sensor_id")
            .agg(F.max_by("sessions", "polled_at").alias("sessions"),
                 F.count(F.lit(1)).alias("polls")))


def latest_documents(session_details: DataFrame, with_points: bool = False) -> DataFrame:
    """One row per session_id: its latest detail document.

    Streams keep their array order (the slot).  Embedded measurement points are
    left out unless asked for, so the shuffle carries only stream metadata.
    """
    s = F.col("streams")
    stream_fields = [s.stream_id.alias("stream_id"), s.sensor_name.alias("sensor_name"),
                     s.measurement_type.alias("measurement_type"),
                     s.sensor_unit.alias("sensor_unit")]
    if with_points:
        stream_fields.append(s.measurements.alias("measurements"))
    # Null test on an extracted field, not on ``streams`` itself, so the scan
    # can prune the embedded measurement arrays when they are not asked for.
    streams = F.when(s.stream_id.isNotNull(), F.arrays_zip(*stream_fields))
    doc = F.struct(F.col("username"), F.col("title"), F.col("latitude"), F.col("longitude"),
                   streams.alias("streams"))
    return (session_details
            .groupBy("session_id")
            .agg(F.max_by(doc, "fetched_at").alias("doc"),
                 F.max("fetched_at").alias("fetched_at"))
            .select("session_id", "doc.*", "fetched_at"))


def device_sessions(devices: DataFrame, session_lists: DataFrame) -> DataFrame:
    """One row per element of each registered device's latest session list.

    Columns: sensor_id, station, list_pos (0-based), session_id, title,
    start_ms, end_ms, list_streams (the list's stream summaries).
    """
    polls = latest_polls(session_lists).select("sensor_id", "sessions")
    return (devices.select("sensor_id", "station")
            .join(polls, "sensor_id")
            .select("sensor_id", "station", F.posexplode("sessions").alias("list_pos", "s"))
            .select("sensor_id", "station", "list_pos",
                    F.col("s.id").alias("session_id"),
                    F.col("s.title").alias("title"),
                    session_time_ms(F.col("s.start_datetime")).alias("start_ms"),
                    session_time_ms(F.col("s.end_datetime")).alias("end_ms"),
                    F.col("s.streams").alias("list_streams")))


def sessions_with_ownership(devices: DataFrame, session_lists: DataFrame,
                            session_details: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Device sessions joined to their latest document, with an exact-match ``owned`` flag."""
    docs = latest_documents(session_details)
    return (device_sessions(devices, session_lists)
            .join(docs.withColumnRenamed("title", "doc_title"), "session_id", "left")
            .withColumn("owned", F.coalesce(F.col("username") == F.lit(owner), F.lit(False))))


def owned_session_choice(devices: DataFrame, session_lists: DataFrame,
                         session_details: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Per registered device, the first owned session in list order, even without streams.

    Later owned sessions are counted but ignored.  Devices without an owned
    session get nulls and ``owned_sessions = 0``.
    """
    s = sessions_with_ownership(devices, session_lists, session_details, owner)
    pick = F.struct("session_id", "list_pos", "start_ms", "end_ms",
                    (F.coalesce(F.size("streams"), F.lit(0)) > 0).alias("has_streams"),
                    F.col("title").alias("title"), "doc_title", "latitude", "longitude",
                    "streams")
    chosen = (s.groupBy("sensor_id")
              .agg(F.min_by(F.when(F.col("owned"), pick), F.when(F.col("owned"), F.col("list_pos")))
                   .alias("c"),
                   F.count_if("owned").cast("int").alias("owned_sessions")))
    return (devices.select("sensor_id", "station")
            .join(chosen, "sensor_id", "left")
            .select("sensor_id", "station",
                    F.col("c.session_id").alias("session_id"),
                    F.col("c.list_pos").alias("list_pos"),
                    F.coalesce(F.col("owned_sessions"), F.lit(0)).alias("owned_sessions"),
                    F.col("c.has_streams").alias("has_streams"),
                    F.col("c.start_ms").alias("start_ms"),
                    F.col("c.end_ms").alias("end_ms"),
                    F.col("c.title").alias("title"),
                    F.col("c.doc_title").alias("doc_title"),
                    F.col("c.latitude").alias("latitude"),
                    F.col("c.longitude").alias("longitude"),
                    F.col("c.streams").alias("streams")))


def chosen_stream_slots(choice: DataFrame, slot_maps: DataFrame) -> DataFrame:
    """One row per stream of each chosen session's document, slot = 1-based position.

    Streams without an id keep their slot so later streams do not shift; the
    configured metric for (station, slot) is attached, null when unmapped.
    """
    maps = slot_maps.dropDuplicates(["station", "slot"])
    return (choice.where(F.col("session_id").isNotNull())
            .select("station", "session_id", "sensor_id", F.posexplode("streams").alias("p", "st"))
            .select("station", "session_id", "sensor_id",
                    (F.col("p") + 1).cast("int").alias("slot"),
                    F.col("st.stream_id").alias("stream_id"),
                    F.col("st.sensor_name").alias("sensor_name"),
                    F.col("st.measurement_type").alias("measurement_type"),
                    F.col("st.sensor_unit").alias("sensor_unit"))
            .join(maps, ["station", "slot"], "left"))
