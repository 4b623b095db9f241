"""Jobs over the stored station table: column repairs, audits, reset and serving views.

Repairs rewrite only the (station, month) partitions of the stations they fix.  Audits are single-scan aggregations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.session import fresh_dir
from breathline.sinks.station_table import StationTable
from breathline.sources.tables import METRICS, STATION_COLUMNS, STATION_READINGS, read_table

# Relabelling that turns the standalone slot order into the service order:
# new column <- old column.
STANDALONE_TO_SERVICE = {"pm10": "pm1", "pm25": "temperature", "humidity": "pm25",
                         "temperature": "pm10", "pm1": "humidity"}
# Rotation of three mis-mapped columns: new column <- old column.
ROTATION = {"humidity": "pm1", "pm1": "temperature", "temperature": "humidity"}
# Swap of pm1 and temperature: new column <- old column.
SWAP = {"pm1": "temperature", "temperature": "pm1"}

DEFAULT_REPAIR_STATION = 5
DEFAULT_PROFILE_COLUMNS = ("temperature", "humidity", "pm1")


def _relabel(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """All columns at once: each target takes the old value of its source, nulls included."""
    return df.select(*[F.col(mapping.get(c, c)).alias(c) if c in mapping else F.col(c)
                       for c in df.columns])


def _managed_copy(spark: SparkSession, base_dir: str, target: str | None) -> StationTable:
    table = StationTable(spark, target or fresh_dir(spark, "station-table"))
    table.seed(read_table(spark, base_dir, "station_readings"))
    return table


def station_column_rename_repair(spark: SparkSession, base_dir: str,
                                 stations: list[int] | None = None,
                                 target: str | None = None) -> DataFrame:
    """Relabel the five metrics of some stations from the standalone to the service order."""
    table = _managed_copy(spark, base_dir, target)
    table.rewrite_stations(stations, lambda rows: _relabel(rows, STANDALONE_TO_SERVICE))
    return table.read()


def station_metric_rotation_repair(spark: SparkSession, base_dir: str,
                                   station: int = DEFAULT_REPAIR_STATION,
                                   target: str | None = None) -> DataFrame:
    """Rotate humidity <- pm1 <- temperature <- humidity for one station."""
    table = _managed_copy(spark, base_dir, target)
    table.rewrite_stations([station], lambda rows: _relabel(rows, ROTATION))
    return table.read()


def station_swap_repair(spark: SparkSession, base_dir: str,
                        station: int = DEFAULT_REPAIR_STATION,
                        target: str | None = None) -> DataFrame:
    """Swap pm1 and temperature for one station from a pre-repair copy, matched by id.

    The copy is written before the rewrite and kept afterwards, so the repair
    can be checked or undone.
    """
    table = _managed_copy(spark, base_dir, target)
    backup = fresh_dir(spark, "pre-repair-copy")
    (table.read().where(F.col("station") == station)
     .select("id", "pm1", "temperature").write.parquet(backup))
    copy = spark.read.parquet(backup).select(
        "id", F.col("temperature").alias("_copy_temperature"), F.col("pm1").alias("_copy_pm1"))

    def update(rows: DataFrame) -> DataFrame:
        joined = rows.join(copy, "id", "left")
        return joined.select(*[F.col("_copy_temperature").alias("pm1") if c == "pm1"
                               else F.col("_copy_pm1").alias("temperature")
                               if c == "temperature" else F.col(c) for c in STATION_COLUMNS])

    table.rewrite_stations([station], update)
    return table.read()


def _positive_stats(df: DataFrame, keys: list, metrics) -> DataFrame:
    """Long (keys..., columna, minimo, maximo, promedio) over strictly positive values."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("columna"),
                                           F.col(m).cast("double").alias("v")) for m in metrics]))
    long = df.select(*keys, stacked.alias("mv")).select(*keys, "mv.columna", "mv.v")
    pos = F.when(F.col("v") > 0, F.col("v"))
    return (long.groupBy(*keys, "columna")
            .agg(F.min(pos).alias("minimo"), F.max(pos).alias("maximo"),
                 F.avg(pos).alias("promedio")))


def metric_profile_audit(spark: SparkSession, base_dir: str,
                         cols=DEFAULT_PROFILE_COLUMNS) -> DataFrame:
    """Per station and metric: minimum, maximum and mean over strictly positive values."""
    stored = read_table(spark, base_dir, "station_readings")
    return _positive_stats(stored, ["station"], list(cols)) \
        .select("station", "columna", "minimo", "maximo", "promedio")


def station_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, UTC day and metric: stored rows and min/max/mean of positive values."""
    stored = read_table(spark, base_dir, "station_readings").withColumn("date",
                                                                        F.to_date("timestamp"))
    rows = stored.groupBy("station", "date").agg(F.count(F.lit(1)).alias("rows"))
    stats = _positive_stats(stored, ["station", "date"], METRICS)
    return (stats.join(rows, ["station", "date"])
            .select("station", "date", "columna", "rows", "minimo", "maximo", "promedio"))


def row_counts(devices: DataFrame, stored: DataFrame) -> DataFrame:
    counts = stored.groupBy("station").agg(F.count(F.lit(1)).alias("registros"))
    return (devices.select(F.col("table_name").alias("tabla"), "station")
            .join(counts, "station", "left")
            .select("tabla", "station", F.coalesce("registros", F.lit(0)).alias("registros")))


def row_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows per registered station table, including stations with none."""
    return row_counts(read_table(spark, base_dir, "devices"),
                      read_table(spark, base_dir, "station_readings"))


def latest_readings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each station's ``k`` newest stored rows, ranked from 1 (newest).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a station with a long history sends only ``k`` rows per task.
    """
    stored = read_table(spark, base_dir, "station_readings")
    w = Window.partitionBy("station").orderBy(F.col("timestamp").desc())
    return (stored.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*STATION_COLUMNS, "rank"))


def create_serving_views(spark: SparkSession, devices: DataFrame, table: StationTable,
                         drop_first: bool = False) -> str:
    """One view per registered station in the session's catalog, named by its table name.

    A view reads the table's newest state on every use, also after a reset, and
    lasts as long as the catalog: with a metastore, beyond this session.  Each one
    filters a common view of all stations, whose name is returned.

    Spark resolves a view's sources whenever it creates or drops one, which lists
    all files of the table.  So the common view is empty while the others are made,
    and only then reads the table: its files are listed once, not once per station.
    """
    common = "station_rows_" + hashlib.sha256(table.root.encode()).hexdigest()[:16]
    typed = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in STATION_READINGS.fields)
    stations = [(f"`{r.table_name.replace('`', '``')}`", int(r.station))
                for r in devices.select("table_name", "station").collect()]
    spark.sql(f"CREATE OR REPLACE VIEW {common} AS SELECT {typed} WHERE false")
    try:
        for name, station in stations:
            if drop_first:
                spark.sql(f"DROP VIEW IF EXISTS {name}")
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {common} WHERE station = {station}")
    finally:  # views made before a failure work too
        spark.sql(f"CREATE OR REPLACE VIEW {common} AS {table.table.view_text(STATION_COLUMNS)}")
    return common


def serving_views(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Create the per-station views and return what they show, labelled by view name.

    The rows come from the view that all of them filter, so one scan serves every station.
    """
    table = _managed_copy(spark, base_dir, target)
    devices = read_table(spark, base_dir, "devices")
    common = create_serving_views(spark, devices, table)
    return (spark.table(common).join(devices.select(F.col("table_name").alias("view_name"), "station"), "station")
            .select("view_name", *STATION_COLUMNS))


def reset_station_tables(spark: SparkSession, base_dir: str, rebuild: bool = False,
                         target: str | None = None) -> DataFrame:
    """Empty (or drop and recreate) the station table and its views, then count rows.

    Ids restart at 1 because new ids continue from the largest stored id.
    """
    table = _managed_copy(spark, base_dir, target)
    devices = read_table(spark, base_dir, "devices")
    table.replace_all(table.read().limit(0))
    create_serving_views(spark, devices, table, drop_first=rebuild)
    return row_counts(devices, table.read())


_COLS = ", ".join(STATION_COLUMNS)

STATION_COLUMN_RENAME_REPAIR_SQL = """
SELECT id, station, session_name, timestamp, latitude, longitude,
       humidity AS pm1, pm10 AS temperature, temperature AS pm25, pm1 AS pm10,
       pm25 AS humidity, created_at FROM station_readings"""

STATION_METRIC_ROTATION_REPAIR_SQL = """
SELECT id, station, session_name, timestamp, latitude, longitude,
       CASE WHEN station = 5 THEN temperature ELSE pm1 END AS pm1,
       CASE WHEN station = 5 THEN humidity ELSE temperature END AS temperature, pm25, pm10,
       CASE WHEN station = 5 THEN pm1 ELSE humidity END AS humidity, created_at
FROM station_readings"""

STATION_SWAP_REPAIR_SQL = """
SELECT id, station, session_name, timestamp, latitude, longitude,
       CASE WHEN station = 5 THEN temperature ELSE pm1 END AS pm1,
       CASE WHEN station = 5 THEN pm1 ELSE temperature END AS temperature, pm25, pm10,
       humidity, created_at
FROM station_readings"""

METRIC_PROFILE_AUDIT_SQL = """
SELECT station, columna, min(v) FILTER (WHERE v > 0) AS minimo,
       max(v) FILTER (WHERE v > 0) AS maximo, avg(v) FILTER (WHERE v > 0) AS promedio
FROM (SELECT station, columna, CAST(v AS DOUBLE) AS v FROM station_readings
      UNPIVOT INCLUDE NULLS (v FOR columna IN (temperature, humidity, pm1)))
GROUP BY ALL"""

STATION_DAILY_PROFILE_SQL = """
WITH s AS (SELECT *, CAST(timestamp AS DATE) AS date FROM station_readings),
r AS (SELECT station, date, count(*) AS rows FROM s GROUP BY ALL)
SELECT station, date, columna, rows, min(v) FILTER (WHERE v > 0) AS minimo,
       max(v) FILTER (WHERE v > 0) AS maximo, avg(v) FILTER (WHERE v > 0) AS promedio
FROM (SELECT station, date, columna, CAST(v AS DOUBLE) AS v FROM s
      UNPIVOT INCLUDE NULLS (v FOR columna IN (pm1, temperature, pm25, pm10, humidity)))
JOIN r USING (station, date) GROUP BY ALL"""

ROW_COUNT_AUDIT_SQL = """
SELECT d.table_name AS tabla, d.station, count(r.id) AS registros
FROM devices d LEFT JOIN station_readings r USING (station) GROUP BY ALL"""

RESET_STATION_TABLES_SQL = """
SELECT table_name AS tabla, station, CAST(0 AS BIGINT) AS registros FROM devices"""

LATEST_READINGS_SQL = """
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY station ORDER BY timestamp DESC)
                              AS INTEGER) AS rank FROM station_readings) WHERE rank <= 10"""

SERVING_VIEWS_SQL = """
SELECT d.table_name AS view_name, r.* FROM station_readings r JOIN devices d USING (station)"""
