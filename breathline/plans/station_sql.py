"""DuckDB SQL that states what the session and history jobs return.

Each constant is a standalone query over the raw tables registered as views
under their own names.  The test suite runs them in DuckDB and compares the
results with the Spark jobs.  ``RUN_TIME`` is the default run time of the jobs.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMP '2025-07-01 00:00:00'"


def session_ms(expr: str) -> str:
    """Session start/end text to epoch ms: all digits as ms, ISO (optional Z) as UTC."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) "
            f"WHEN regexp_matches({expr}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T') "
            f"THEN epoch_ms(try_cast(regexp_replace({expr}, 'Z$', '') AS TIMESTAMP)) END)")


def lenient(expr: str) -> str:
    """Longest leading decimal number of a text, null when none or infinite."""
    pat = r"'^\s*([+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))'"
    v = f"try_cast(nullif(regexp_extract({expr}, {pat}, 1), '') AS DOUBLE)"
    return f"(CASE WHEN isinf({v}) THEN NULL ELSE {v} END)"


def title(expr: str, every_space: bool) -> str:
    t = f"trim(coalesce(nullif({expr}, ''), 'SinTitulo'), ' ')"
    if every_space:
        return f"replace({t}, ' ', '_')"
    return f"regexp_replace({t}, ' ', '_')"


SESSION_CTES = f"""
latest_poll AS (
  SELECT sensor_id, arg_max({{'s': sessions}}, polled_at).s AS sessions, count(*) AS polls
  FROM session_lists GROUP BY sensor_id),
dev_sessions AS (
  SELECT d.sensor_id, d.station, p.i - 1 AS list_pos, p.sessions[p.i] AS s
  FROM devices d
  JOIN (SELECT sensor_id, sessions, generate_subscripts(sessions, 1) AS i FROM latest_poll) p
    USING (sensor_id)),
latest_doc AS (
  SELECT session_id,
         arg_max({{'username': username, 'title': title, 'latitude': latitude,
                  'longitude': longitude, 'streams': streams}}, fetched_at) AS d
  FROM session_details GROUP BY session_id),
sess AS (
  SELECT ds.sensor_id, ds.station, ds.list_pos, ds.s.id AS session_id, ds.s.title AS title,
         {session_ms('ds.s.start_datetime')} AS start_ms,
         {session_ms('ds.s.end_datetime')} AS end_ms,
         ds.s.streams AS list_streams,
         doc.d.username AS username, doc.d.latitude AS latitude, doc.d.longitude AS longitude,
         doc.d.streams AS streams,
         coalesce(doc.d.username = 'station_ops', false) AS owned
  FROM dev_sessions ds LEFT JOIN latest_doc doc ON doc.session_id = ds.s.id),
picked AS (
  SELECT sensor_id,
         arg_min({{'session_id': session_id, 'list_pos': list_pos, 'start_ms': start_ms,
                  'end_ms': end_ms, 'streams': streams, 'title': title,
                  'latitude': latitude, 'longitude': longitude}}, list_pos)
           FILTER (WHERE owned) AS c,
         count(*) FILTER (WHERE owned) AS owned_sessions
  FROM sess GROUP BY sensor_id),
choice AS (
  SELECT d.sensor_id, d.station, p.c.session_id AS session_id, p.c.list_pos AS list_pos,
         CAST(coalesce(p.owned_sessions, 0) AS INTEGER) AS owned_sessions,
         CASE WHEN p.c.session_id IS NOT NULL THEN coalesce(len(p.c.streams), 0) > 0 END
           AS has_streams,
         p.c.start_ms AS start_ms, p.c.end_ms AS end_ms, p.c.streams AS streams,
         p.c.title AS title, p.c.latitude AS latitude, p.c.longitude AS longitude
  FROM devices d LEFT JOIN picked p USING (sensor_id)),
slots AS (
  SELECT c.station, c.session_id, c.sensor_id, CAST(c.i AS INTEGER) AS slot,
         c.streams[c.i].stream_id AS stream_id, c.streams[c.i].sensor_name AS sensor_name,
         c.streams[c.i].measurement_type AS measurement_type,
         c.streams[c.i].sensor_unit AS sensor_unit, m.metric
  FROM (SELECT *, generate_subscripts(streams, 1) AS i FROM choice
        WHERE session_id IS NOT NULL) c
  LEFT JOIN (SELECT DISTINCT station, slot, metric FROM slot_maps) m
    ON m.station = c.station AND m.slot = c.i),
vm AS (
  SELECT m.stream_id, m.time, m.value, m.landed_at, m.fetch_id, m.pos, s.station, s.slot
  FROM measurements m JOIN slots s ON s.stream_id = m.stream_id
  WHERE m.time IS NOT NULL AND m.time <> 0 AND m.value IS NOT NULL)
"""


def aligned_cte(key: str, name: str) -> str:
    slots = ",\n".join(
        f"  arg_max(value, {{'l': landed_at, 'f': fetch_id, 'p': pos}}) FILTER (WHERE slot = {i})"
        f" AS slot{i}" for i in range(1, 7))
    return f"SELECT station, {key} AS {name},\n{slots}\nFROM vm GROUP BY ALL"


MAPPED_CTES = f"""
aligned AS ({aligned_cte('make_timestamp(time * 1000)', 'time')}),
metric_slot AS (
  SELECT station,
         min(slot) FILTER (WHERE metric = 'pm1') AS pm1_slot,
         min(slot) FILTER (WHERE metric = 'temperature') AS temperature_slot,
         min(slot) FILTER (WHERE metric = 'pm25') AS pm25_slot,
         min(slot) FILTER (WHERE metric = 'pm10') AS pm10_slot,
         min(slot) FILTER (WHERE metric = 'humidity') AS humidity_slot
  FROM (SELECT DISTINCT station, slot, metric FROM slot_maps) GROUP BY station),
mapped AS (
  SELECT a.station, a.time,
         [slot1, slot2, slot3, slot4, slot5, slot6][ms.pm1_slot] AS pm1,
         [slot1, slot2, slot3, slot4, slot5, slot6][ms.temperature_slot] AS temperature,
         [slot1, slot2, slot3, slot4, slot5, slot6][ms.pm25_slot] AS pm25,
         [slot1, slot2, slot3, slot4, slot5, slot6][ms.pm10_slot] AS pm10,
         [slot1, slot2, slot3, slot4, slot5, slot6][ms.humidity_slot] AS humidity
  FROM aligned a LEFT JOIN metric_slot ms USING (station)),
positive AS (
  SELECT station, time, metric, value FROM mapped
  UNPIVOT INCLUDE NULLS (value FOR metric IN (pm1, temperature, pm25, pm10, humidity))
  WHERE value > 0)
"""

OWNED_SESSION_CHOICE_SQL = f"""WITH {SESSION_CTES}
SELECT sensor_id, station, session_id, CAST(list_pos AS INTEGER) AS list_pos, owned_sessions,
       has_streams, start_ms, end_ms FROM choice"""

SESSION_STREAM_SLOTS_SQL = f"""WITH {SESSION_CTES}
SELECT station, session_id, slot, stream_id, sensor_name, measurement_type, sensor_unit, metric
FROM slots"""

SLOT_MAP_CHECK_SQL = f"""WITH {SESSION_CTES},
x AS (SELECT *, CASE WHEN contains(sensor_name, '-') THEN
        CASE split_part(sensor_name, '-', -1) WHEN 'PM1' THEN 'pm1' WHEN 'PM2.5' THEN 'pm25'
          WHEN 'PM10' THEN 'pm10' WHEN 'TempF' THEN 'temperature' WHEN 'RH' THEN 'humidity' END
        END AS actual FROM slots)
SELECT station, slot, sensor_name, metric AS configured, actual,
       metric IS NOT DISTINCT FROM actual AS ok FROM x"""

SESSION_DIMENSION_SQL = f"""WITH {SESSION_CTES}
SELECT sensor_id, session_id, CAST(list_pos AS INTEGER) AS list_pos, start_ms, end_ms,
       {title('title', False)} AS name_service, {title('title', True)} AS name_csv,
       coalesce({lenient('latitude')}, 0.0) AS latitude,
       coalesce({lenient('longitude')}, 0.0) AS longitude, owned,
       CAST(coalesce(len(streams), 0) AS INTEGER) AS streams
FROM sess"""

SESSION_YEAR_FILTER_SQL = f"""WITH {SESSION_CTES},
b AS (SELECT epoch_ms(make_timestamp(year({RUN_TIME}), 1, 1, 0, 0, 0)) AS lo,
             epoch_ms(make_timestamp(year({RUN_TIME}), 12, 31, 23, 59, 59)) AS hi)
SELECT sensor_id, session_id, CAST(list_pos AS INTEGER) AS list_pos, start_ms, end_ms
FROM sess, b WHERE start_ms IS NOT NULL AND start_ms <= hi AND (end_ms IS NULL OR end_ms >= lo)"""

EXPORT_FILE_ROUTING_SQL = f"""WITH {SESSION_CTES},
r AS (SELECT sensor_id, session_id, CAST(list_pos AS INTEGER) AS list_pos,
             sensor_id || '_' || {title('title', True)} || '.csv' AS file_name
      FROM sess WHERE owned AND coalesce(len(streams), 0) > 0)
SELECT sensor_id, session_id, list_pos, file_name,
       count(*) OVER (PARTITION BY sensor_id, file_name) > 1 AS shared FROM r"""

SENSOR_SESSION_INVENTORY_SQL = f"""WITH {SESSION_CTES},
g AS (SELECT sensor_id, count(*) AS sessions,
             count(*) FILTER (WHERE coalesce(len(list_streams), 0) > 0) AS with_streams,
             count(*) FILTER (WHERE owned) AS owned,
             sum(coalesce(len(streams), 0)) FILTER (WHERE owned) AS owned_streams,
             arg_min(session_id, list_pos) FILTER (WHERE owned) AS first_owned
      FROM sess GROUP BY sensor_id)
SELECT d.sensor_id, CAST(coalesce(sessions, 0) AS INTEGER) AS sessions,
       CAST(coalesce(with_streams, 0) AS INTEGER) AS with_streams,
       CAST(coalesce(owned, 0) AS INTEGER) AS owned,
       CAST(coalesce(owned_streams, 0) AS INTEGER) AS owned_streams, first_owned
FROM devices d LEFT JOIN g USING (sensor_id)"""

ALIGN_STATION_STREAMS_SQL = f"""WITH {SESSION_CTES}
{aligned_cte('make_timestamp(time * 1000)', 'time')}"""

ALIGN_STATION_STREAMS_BY_SECOND_SQL = f"""WITH {SESSION_CTES}
{aligned_cte('make_timestamp((time // 1000) * 1000000)', 'second')}"""

STATION_HOURLY_MEANS_SQL = f"""WITH {SESSION_CTES}, {MAPPED_CTES}
SELECT station, date_trunc('hour', time) AS hour, metric, count(*) AS n, avg(value) AS mean,
       min(value) AS minimum, max(value) AS maximum
FROM positive GROUP BY ALL"""

SLOT_COMPLETENESS_SQL = f"""WITH {SESSION_CTES}, {MAPPED_CTES}
SELECT station, CAST(time AS DATE) AS date, count(*) AS rows,
       count(*) FILTER (WHERE pm1 IS NOT NULL AND pm25 IS NOT NULL AND pm10 IS NOT NULL
                        AND temperature IS NOT NULL AND humidity IS NOT NULL) AS full_rows,
       count(pm1) AS pm1_rows, count(pm25) AS pm25_rows, count(pm10) AS pm10_rows,
       count(temperature) AS temperature_rows, count(humidity) AS humidity_rows
FROM mapped GROUP BY ALL"""

STATION_DATA_GAPS_SQL = f"""WITH {SESSION_CTES},
t AS (SELECT DISTINCT station, make_timestamp(time * 1000) AS time FROM vm),
p AS (SELECT station, lag(time) OVER (PARTITION BY station ORDER BY time) AS gap_start,
             time AS gap_end FROM t)
SELECT station, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL
  AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 5.0"""

STATION_FRESHNESS_SQL = f"""WITH {SESSION_CTES},
st AS (SELECT station, max(timestamp) AS last_stored FROM station_readings GROUP BY station),
av AS (SELECT station, make_timestamp(max(time) * 1000) AS last_available,
              max(landed_at) AS last_landed FROM vm GROUP BY station)
SELECT d.station, st.last_stored, av.last_available, av.last_landed,
       (epoch_us(av.last_available) - epoch_us(st.last_stored)) / 60000000.0 AS lag_minutes
FROM devices d LEFT JOIN st USING (station) LEFT JOIN av USING (station)"""
