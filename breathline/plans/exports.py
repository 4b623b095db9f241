"""Station CSV export jobs: readback, audits, headers, appends and snapshot files.

The jobs work on lines ``(file_name, line_no, line)``, read from the files or from
a table, and publish real text files through ``CsvFiles``, which only adds lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.functions.values import csv_second_text, export_file_name, normalized_title
from breathline.operators import csv_lines as C
from breathline.operators.align import align_slots
from breathline.operators.common import with_known_size
from breathline.operators.sessions import latest_documents
from breathline.operators.sequence import number_rows
from breathline.plans import station_sql
from breathline.plans.context import StationInputs, now_literal
from breathline.session import fresh_dir
from breathline.sinks.csv_files import CsvFiles
from breathline.sources.tables import read_table


def csv_export_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing export files read back into typed data rows."""
    rows = C.data_rows(read_table(spark, base_dir, "export_lines"))
    return rows.select("file_name", "line_no", "object_id", "session_name", "timestamp",
                       "latitude", "longitude", "values")


def high_water(lines: DataFrame) -> DataFrame:
    """Per file: latest data timestamp, data lines and distinct timestamp texts."""
    files = lines.select("file_name").distinct()
    d = (C.data_rows(lines).groupBy("file_name")
         .agg(F.max("timestamp").alias("last_ts"), F.count(F.lit(1)).alias("data_lines"),
              F.count_distinct("ts_text").alias("distinct_ts")))
    return (files.join(d, "file_name", "left")
            .select("file_name", "last_ts",
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("distinct_ts", F.lit(0)).alias("distinct_ts"),
                    (F.col("last_ts") + F.expr("INTERVAL 60 SECONDS")).alias("resume")))


def csv_export_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export file's latest timestamp and size, where the next append resumes."""
    return high_water(read_table(spark, base_dir, "export_lines"))


def csv_export_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defects of existing export files: repeated headers, short lines, blank or repeated times."""
    p = C.parsed_lines(read_table(spark, base_dir, "export_lines"))
    third = F.get(F.col("fields"), 2)
    first = F.get(F.col("fields"), 0)
    data = C.is_data_line()
    short = (third != "") & (third != "Timestamp") & (F.size("fields") < F.col("header_fields"))
    blank = (F.size("fields") >= 6) & (first != "") & (third == "")
    return (p.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("line").startswith(C.HEADER_PREFIX)).alias("header_lines"),
                 F.count_if(data).alias("data_lines"),
                 F.count_if(short).alias("short_lines"),
                 F.count_if(blank).alias("blank_ts"),
                 (F.count_if(data) - F.count_distinct(F.when(data, third))).alias("repeated_ts"),
                 F.bool_and(F.col("line").endswith("\r")).alias("crlf")))


def chosen_files(inputs: StationInputs) -> DataFrame:
    """Chosen sessions with their export file name, document streams and coordinates."""
    return (inputs.choice.where(F.col("session_id").isNotNull())
            .withColumn("file_name", export_file_name(F.col("sensor_id"), F.col("title"))))


def csv_export_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine header lines of each chosen session's export file that does not exist yet."""
    inputs = StationInputs(spark, base_dir)
    existing = read_table(spark, base_dir, "export_lines").select("file_name").distinct()
    files = (chosen_files(inputs).where("has_streams")
             .join(existing, "file_name", "left_anti"))
    return C.header_lines(files)


def most_streams(files: DataFrame) -> int:
    """Largest number of streams (n) of any chosen document."""
    return files.agg(F.max("n")).first()[0] or 1


def export_plan(inputs: StationInputs, written: DataFrame, now) -> DataFrame:
    """Per chosen session with a stream id: its file, and the times from which and up to which to export.

    ``written`` are the files' ``written_times``.
    """
    files = chosen_files(inputs).where(F.exists("streams", lambda s: s.stream_id.isNotNull()))
    last = written.groupBy("file_name").agg(F.max("timestamp").alias("last_ts"))
    now_col = now_literal(now)
    return files.join(last, "file_name", "left").select(
        "station", "file_name", "title", "latitude", "longitude", F.size("streams").alias("n"),
        F.coalesce(F.col("last_ts") + F.expr("INTERVAL 60 SECONDS"),
                   F.timestamp_millis("start_ms")).alias("resume"),
        F.least(now_col, F.coalesce(F.timestamp_millis("end_ms"), now_col)).alias("stop"))


def export_rows(measurements: DataFrame, plan: DataFrame, written: DataFrame) -> DataFrame:
    """Export rows of valid measurements: one per whole second that its file does not hold yet.

    ``plan`` is an ``export_plan``, ``written`` are the files' ``written_times`` as they stand.
    ``place`` numbers a file's new rows from 1 in time order.
    """
    m = measurements.join(plan.select("station", "resume", "stop"), "station").where(
        (F.col("time") >= F.unix_millis("resume")) & (F.col("time") <= F.unix_millis("stop")))
    most = most_streams(plan)
    aligned = align_slots(m, F.timestamp_seconds(F.floor(F.col("time") / 1000)), "second", most)
    seen = written.select("file_name", "ts_text")
    held = seen.groupBy("file_name").agg(F.count("*").alias("held"))
    fresh = (aligned.join(plan, "station").withColumn("ts_text", csv_second_text("second"))
             .join(seen, ["file_name", "ts_text"], "left_anti").join(held, "file_name", "left"))
    numbered = number_rows(fresh, ["file_name"], ["second"], F.to_date("second"), "place")
    slots = F.array(*[F.col(f"slot{i}") for i in range(1, most + 1)])
    values = F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.get(slots, i - 1))
    return numbered.select(
        "file_name", (F.coalesce("held", F.lit(0)) + F.col("place")).alias("object_id"),
        normalized_title(F.col("title"), True).alias("session_name"),
        F.col("ts_text").alias("timestamp"),
        F.coalesce("latitude", F.lit("")).alias("latitude"),
        F.coalesce("longitude", F.lit("")).alias("longitude"),
        values.alias("values"), "place")


def append_to_files(inputs: StationInputs, files: CsvFiles, rows: DataFrame, lines: DataFrame) -> None:
    """Add export rows to their files, after the header where a chosen session has no file yet."""
    last_lines = lines.groupBy("file_name").agg(F.max("line_no").alias("last_line"))
    headers = C.header_lines(chosen_files(inputs).where("has_streams")
                             .join(files.existing(), "file_name", "left_anti"))
    files.append(C.ended(headers.unionByName(_line_numbers(rows, last_lines))))


def export_to_files(spark: SparkSession, base_dir: str, now=None,
                    target: str | None = None) -> tuple[CsvFiles, DataFrame]:
    """Bring the CSV files of all chosen sessions up to date; returns the files and the new rows.

    Files start as the stored ones.  A file that does not exist yet begins with
    its nine header lines, even if no row follows; data lines go on with the
    file's line numbers and ObjectIDs in time order, and end in CRLF.  What is new
    is decided by the files' contents, so a rerun adds nothing.
    """
    inputs = StationInputs(spark, base_dir)
    files = CsvFiles(spark, target or fresh_dir(spark, "exports"))
    files.seed(read_table(spark, base_dir, "export_lines"))
    lines = files.lines()
    written = with_known_size(C.written_times(lines))
    plan = with_known_size(export_plan(inputs, written, now))
    rows = with_known_size(export_rows(inputs.measurements(), plan, written))
    append_to_files(inputs, files, rows, lines)
    return files, rows


def station_csv_export(spark: SparkSession, base_dir: str, now=None,
                       target: str | None = None) -> DataFrame:
    """Append each chosen session's new whole-second rows to its CSV file; returns those rows."""
    rows = export_to_files(spark, base_dir, now, target)[1]
    return rows.select("file_name", "object_id", "session_name", "timestamp", "latitude",
                       "longitude", "values")


def station_csv_files(spark: SparkSession, base_dir: str, now=None,
                      target: str | None = None) -> DataFrame:
    """Publish the station CSV files with all new rows; returns their lines as read back."""
    return export_to_files(spark, base_dir, now, target)[0].lines()


def _line_numbers(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Data lines numbered after each file's last line (or after a new file's header)."""
    return rows.join(existing, "file_name", "left").select(
        "file_name", (F.coalesce("last_line", F.lit(9)) + F.col("place")).cast("int").alias("line_no"),
        C.data_line(F.col("object_id"), F.col("session_name"), F.col("timestamp"),
                    F.col("latitude"), F.col("longitude"), F.col("values")).alias("line"))


def snapshot_rows(details: DataFrame) -> DataFrame:
    """Rows of the snapshot export from documents fetched with embedded points.

    Each point's time minus one hour, cut to the UTC second, is the row key;
    in stream-then-point order the first point of a second gives the
    coordinates and the last point of a slot gives its value, even null.
    """
    docs = (latest_documents(details, with_points=True)
            .where(F.exists("streams", lambda s: s.measurements.isNotNull())))
    points = (docs.select("session_id", "title", F.size("streams").alias("n"),
                          F.posexplode("streams").alias("sp", "s"))
              .select("session_id", "title", "n", (F.col("sp") + 1).alias("slot"),
                      F.col("s.sensor_name").alias("sensor_name"),
                      F.posexplode("s.measurements").alias("pp", "m"))
              .where(F.col("m.time").isNotNull() & (F.col("m.time") != 0))
              .select("session_id", "title", "n", "slot", "pp",
                      F.timestamp_seconds(F.floor((F.col("m.time") - 3_600_000) / 1000))
                      .alias("second"),
                      F.col("m.value").alias("value"), F.col("m.latitude").alias("lat"),
                      F.col("m.longitude").alias("lon")))
    per_slot = (points.groupBy("session_id", "second", "slot")
                .agg(F.max_by("value", "pp").alias("value"),
                     F.min_by(F.struct("lat", "lon"), "pp").alias("first_point"),
                     F.any_value("n").alias("n"), F.any_value("title").alias("title")))
    per_second = (per_slot.groupBy("session_id", "second")
                  .agg(F.min_by("first_point", "slot").alias("p"),
                       F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("v"),
                       F.any_value("n").alias("n"), F.any_value("title").alias("title")))
    numbered = number_rows(per_second, ["session_id"], ["second"], F.to_date("second"),
                           "object_id")
    values = F.transform(F.sequence(F.lit(1), F.col("n")),
                         lambda i: F.try_element_at(F.col("v"), i.cast("int")))
    return numbered.select("session_id", "object_id", csv_second_text("second").alias("timestamp"),
                           F.col("p.lat").alias("latitude"), F.col("p.lon").alias("longitude"),
                           values.alias("values"), "title", "second")


def snapshot_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Export sessions fetched with embedded measurements, one CSV file per session.

    The session's id is part of the file name, as sessions may share device and title.
    """
    details = read_table(spark, base_dir, "session_details")
    rows = snapshot_rows(details).checkpoint(eager=True)
    docs = latest_documents(details).where(F.size("streams") > 0)
    package = F.substring_index(F.get(F.col("streams"), 0).sensor_name, "-", 2)
    files = docs.select("session_id", package.alias("sensor_id"), "streams",
                        F.concat(F.col("session_id").cast("string"), F.lit("_"),
                                 export_file_name(package, F.col("title"))).alias("file_name"))
    files = files.join(rows.select("session_id").distinct(), "session_id")
    data = (rows.join(files.select("session_id", "file_name"), "session_id")
            .select("file_name", (F.col("object_id") + 9).cast("int").alias("line_no"),
                    C.data_line(F.col("object_id"), normalized_title(F.col("title"), True),
                                F.col("timestamp"), F.col("latitude").cast("string"),
                                F.col("longitude").cast("string"), F.col("values"))
                    .alias("line")))
    # Written once: a file that an earlier run left is complete.
    CsvFiles(spark, target or fresh_dir(spark, "snapshot-exports")).seed(
        C.ended(C.header_lines(files).unionByName(data)))
    return rows.select("session_id", "object_id", "timestamp", "latitude", "longitude", "values")


def _q(expr: str) -> str:
    """DuckDB: quote a CSV field only when it holds a comma, quote or line break."""
    v = f"coalesce({expr}, '')"
    return (f"(CASE WHEN regexp_matches({v}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END)")


_LINES_CTES = """
l AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
      FROM export_lines),
h AS (SELECT file_name, arg_min(len(f), line_no) AS hn FROM l
      WHERE starts_with(line, 'ObjectID,') GROUP BY file_name),
d AS (SELECT l.*, f[3] AS ts_text, try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%g') AS ts
      FROM l JOIN h USING (file_name)
      WHERE f[3] <> '' AND f[3] <> 'Timestamp' AND len(f) = hn)
"""

CSV_EXPORT_READBACK_SQL = f"""WITH {_LINES_CTES}
SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS object_id, f[2] AS session_name,
       ts AS timestamp, try_cast(nullif(f[4], '') AS DOUBLE) AS latitude,
       try_cast(nullif(f[5], '') AS DOUBLE) AS longitude,
       list_transform(f[6:], lambda x: try_cast(nullif(x, '') AS DOUBLE)) AS values
FROM d"""

CSV_EXPORT_HIGH_WATER_SQL = f"""WITH {_LINES_CTES},
g AS (SELECT file_name, max(ts) AS last_ts, count(*) AS data_lines,
             count(DISTINCT ts_text) AS distinct_ts FROM d GROUP BY file_name)
SELECT f.file_name, g.last_ts, coalesce(g.data_lines, 0) AS data_lines,
       coalesce(g.distinct_ts, 0) AS distinct_ts, g.last_ts + INTERVAL 60 SECOND AS resume
FROM (SELECT DISTINCT file_name FROM export_lines) f LEFT JOIN g USING (file_name)"""

CSV_EXPORT_QUALITY_SQL = f"""WITH {_LINES_CTES},
x AS (SELECT l.*, h.hn, f[3] <> '' AND f[3] <> 'Timestamp' AND len(f) = h.hn AS is_data
      FROM l LEFT JOIN h USING (file_name))
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE starts_with(line, 'ObjectID,')) AS header_lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE f[3] <> '' AND f[3] <> 'Timestamp' AND len(f) < hn) AS short_lines,
       count(*) FILTER (WHERE len(f) >= 6 AND f[1] <> '' AND f[3] = '') AS blank_ts,
       count(*) FILTER (WHERE is_data) - count(DISTINCT CASE WHEN is_data THEN f[3] END)
         AS repeated_ts,
       bool_and(ends_with(line, chr(13))) AS crlf
FROM x GROUP BY file_name"""


def _header_select(files: str) -> str:
    rows = []
    for i, (label, attr) in enumerate(C.METADATA_ROWS):
        rows.append(f"',,,,,' || array_to_string(list_transform(streams, lambda s: '{label}'), ',')")
        val = _q("sensor_id") if attr is None else _q(f"s.{attr}")
        rows.append(f"',,,,,' || array_to_string(list_transform(streams, lambda s: {val}), ',')")
    rows.append("'ObjectID,Session_Name,Timestamp,Latitude,Longitude' || "
                "array_to_string(list_transform(generate_series(1, len(streams)), "
                "lambda i: ',' || i || ':Measurement_Value'), '')")
    parts = [f"SELECT file_name, {n + 1} AS line_no, {r} AS line FROM {files}"
             for n, r in enumerate(rows)]
    return "\nUNION ALL ".join(parts)


CSV_EXPORT_HEADER_SQL = f"""WITH {station_sql.SESSION_CTES},
files AS (SELECT sensor_id, sensor_id || '_' || {station_sql.title('title', True)} || '.csv'
                   AS file_name, streams
          FROM choice WHERE has_streams),
newf AS (SELECT * FROM files WHERE file_name NOT IN (SELECT file_name FROM export_lines))
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line FROM ({_header_select('newf')})"""

STATION_CSV_EXPORT_SQL = f"""WITH {station_sql.SESSION_CTES}, {_LINES_CTES},
e AS (SELECT DISTINCT file_name, f[3] AS ts_text,
             CASE WHEN regexp_full_match(f[3], '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d\\.000')
                  THEN try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%g') END AS ts
      FROM l WHERE line_no > 9 AND f[3] <> '' AND f[3] <> 'Timestamp'),
hw AS (SELECT file_name, max(ts) AS last_ts, count(*) AS distinct_ts FROM e GROUP BY file_name),
files AS (
  SELECT c.station, c.sensor_id, c.sensor_id || '_' || {station_sql.title('c.title', True)}
           || '.csv' AS file_name,
         {station_sql.title('c.title', True)} AS session_name, c.latitude, c.longitude,
         len(c.streams) AS n, c.start_ms, c.end_ms
  FROM choice c WHERE c.session_id IS NOT NULL
    AND len(list_filter(c.streams, lambda s: s.stream_id IS NOT NULL)) > 0),
pl AS (
  SELECT f.*, coalesce(hw.last_ts + INTERVAL 60 SECOND, make_timestamp(f.start_ms * 1000))
           AS resume,
         least({station_sql.RUN_TIME}, coalesce(make_timestamp(f.end_ms * 1000),
                                                 {station_sql.RUN_TIME})) AS stop,
         coalesce(hw.distinct_ts, 0) AS distinct_ts
  FROM files f LEFT JOIN hw USING (file_name)),
vm2 AS (SELECT v.* FROM vm v JOIN pl USING (station)
        WHERE v.time BETWEEN epoch_ms(pl.resume) AND epoch_ms(pl.stop)),
al AS (SELECT station, time // 1000 AS sec,
{",".join(f"  arg_max(value, {{'l': landed_at, 'f': fetch_id, 'p': pos}}) FILTER (WHERE slot = {i}) AS slot{i}" for i in range(1, 7))}
       FROM vm2 GROUP BY ALL),
r AS (SELECT pl.file_name, pl.session_name, pl.latitude, pl.longitude, pl.n, pl.distinct_ts,
             al.*, strftime(make_timestamp(al.sec * 1000000), '%Y-%m-%dT%H:%M:%S.000') AS ts_text
      FROM al JOIN pl USING (station)),
fresh AS (SELECT * FROM r WHERE NOT EXISTS (
            SELECT 1 FROM e WHERE e.file_name = r.file_name AND e.ts_text = r.ts_text))
SELECT file_name,
       distinct_ts + row_number() OVER (PARTITION BY file_name ORDER BY sec) AS object_id,
       session_name, ts_text AS timestamp, coalesce(latitude, '') AS latitude,
       coalesce(longitude, '') AS longitude,
       [slot1, slot2, slot3, slot4, slot5, slot6][1:n] AS values
FROM fresh"""

STATION_CSV_FILES_SQL = f"""WITH added AS ({STATION_CSV_EXPORT_SQL}),
headers AS ({CSV_EXPORT_HEADER_SQL}),
last AS (SELECT file_name, max(line_no) AS n FROM export_lines GROUP BY file_name)
SELECT file_name, line_no, line FROM export_lines
UNION ALL SELECT file_name, line_no, line || chr(13) FROM headers
UNION ALL
SELECT file_name,
       CAST(coalesce(n, 9) + row_number() OVER (PARTITION BY file_name ORDER BY object_id) AS INTEGER),
       concat_ws(',', object_id, {_q('session_name')}, timestamp, {_q('latitude')}, {_q('longitude')},
                 array_to_string(list_transform(values, lambda v:
                   coalesce(regexp_replace(CAST(v AS VARCHAR), '\\.0$', ''), '')), ',')) || chr(13)
FROM added LEFT JOIN last USING (file_name)"""

SNAPSHOT_EXPORT_SQL = """
WITH doc AS (
  SELECT session_id, arg_max({'streams': streams}, fetched_at).streams AS streams
  FROM session_details GROUP BY session_id),
withpts AS (SELECT * FROM doc WHERE len(list_filter(streams, lambda s: s.measurements IS NOT NULL)) > 0),
st AS (SELECT session_id, len(streams) AS n, i AS slot, streams[i] AS s
       FROM (SELECT *, generate_subscripts(streams, 1) AS i FROM withpts)),
pt AS (SELECT session_id, n, slot, j AS pp, s.measurements[j] AS m
       FROM (SELECT *, generate_subscripts(s.measurements, 1) AS j FROM st)),
v AS (SELECT session_id, n, slot, pp, (m.time - 3600000) // 1000 AS sec, m.value AS value,
             m.latitude AS lat, m.longitude AS lon
      FROM pt WHERE m.time IS NOT NULL AND m.time <> 0),
ps AS (SELECT session_id, sec, slot, any_value(n) AS n,
              arg_max({'v': value}, pp).v AS value,
              arg_min({'lat': lat, 'lon': lon}, pp) AS fp
       FROM v GROUP BY ALL),
g AS (SELECT session_id, sec, any_value(n) AS n, arg_min(fp, slot) AS p,
             map_from_entries(list({'k': slot, 'v': value})) AS mv
      FROM ps GROUP BY ALL)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY sec) AS object_id,
       strftime(make_timestamp(sec * 1000000), '%Y-%m-%dT%H:%M:%S.000') AS timestamp,
       p.lat AS latitude, p.lon AS longitude,
       list_transform(generate_series(1, n), lambda i: mv[i]) AS values
FROM g"""
