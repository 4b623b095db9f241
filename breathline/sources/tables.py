"""Explicit schemas and readers for the raw ingestion tables.

Tables are read with a declared schema, never inferred, so a drifting file
fails loudly instead of silently changing types.  Readers return lazy
DataFrames; column pruning and filters reach the Parquet scan because every
job is a declarative plan on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STREAM_SUMMARY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("measurement_type", T.StringType()),
])

_SESSION_SUMMARY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("start_datetime", T.StringType()),
    T.StructField("end_datetime", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("streams", T.ArrayType(_STREAM_SUMMARY)),
])

EMBEDDED_POINT = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

_DOCUMENT_STREAM = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("measurement_type", T.StringType()),
    T.StructField("sensor_unit", T.StringType()),
    T.StructField("measurements", T.ArrayType(EMBEDDED_POINT)),
])

DEVICES = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("station", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

SESSION_LISTS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("sessions", T.ArrayType(_SESSION_SUMMARY)),
])

SESSION_DETAILS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("streams", T.ArrayType(_DOCUMENT_STREAM)),
    T.StructField("fetched_at", T.TimestampType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("req_start", T.LongType()),
    T.StructField("req_end", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

KEYED_LOG = T.StructType([
    T.StructField("nodo", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

SYNC_CURSOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ultimo_nodo", T.StringType()),
])

SLOT_MAPS = T.StructType([
    T.StructField("station", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("metric", T.StringType()),
])

STATION_READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station", T.LongType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DecimalType(10, 8)),
    T.StructField("longitude", T.DecimalType(11, 8)),
    T.StructField("pm1", T.DecimalType(8, 2)),
    T.StructField("temperature", T.DecimalType(8, 2)),
    T.StructField("pm25", T.DecimalType(8, 2)),
    T.StructField("pm10", T.DecimalType(8, 2)),
    T.StructField("humidity", T.DecimalType(8, 2)),
    T.StructField("created_at", T.TimestampType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("nodo", T.StringType()),
    T.StructField("fecha_hora", T.StringType()),
    T.StructField("temperatura", T.DoubleType()),
    T.StructField("humedad", T.DoubleType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("no2", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "devices": DEVICES,
    "session_lists": SESSION_LISTS,
    "session_details": SESSION_DETAILS,
    "measurements": MEASUREMENTS,
    "keyed_log": KEYED_LOG,
    "keyed_firmware_log": KEYED_LOG,
    "sync_cursor": SYNC_CURSOR,
    "slot_maps": SLOT_MAPS,
    "station_readings": STATION_READINGS,
    "export_lines": EXPORT_LINES,
}

STATION_COLUMNS = [f.name for f in STATION_READINGS.fields]
METRICS = ["pm1", "temperature", "pm25", "pm10", "humidity"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
