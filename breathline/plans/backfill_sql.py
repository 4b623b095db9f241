"""DuckDB SQL that states what the station backfill jobs return, at the default run time."""

from __future__ import annotations

from breathline.plans.station_sql import (MAPPED_CTES, RUN_TIME, SESSION_CTES, lenient,
                                          title)

WIDTH_MS = 12 * 3600 * 1000


def _points(from_start: bool) -> str:
    stored = ("(SELECT station, CAST(NULL AS TIMESTAMP) AS last_stored FROM station_readings "
              "WHERE false)" if from_start else
              "(SELECT station, CAST(max(timestamp) AS TIMESTAMP) AS last_stored "
              "FROM station_readings GROUP BY station)")
    return f"""
pts0 AS (
  SELECT c.station, c.session_id, c.title, c.latitude, c.longitude, st.last_stored,
         coalesce(st.last_stored + INTERVAL 60 SECOND, make_timestamp(c.start_ms * 1000))
           AS resume,
         least({RUN_TIME}, coalesce(make_timestamp(c.end_ms * 1000), {RUN_TIME})) AS stop
  FROM choice c LEFT JOIN {stored} st USING (station)
  WHERE c.session_id IS NOT NULL
    AND len(list_filter(c.streams, lambda s: s.stream_id IS NOT NULL)) > 0),
pts AS (SELECT *, coalesce(resume < stop, false) AS pending FROM pts0),
wins AS (
  SELECT station, CAST(k AS INTEGER) AS window_no,
         make_timestamp(epoch_us(resume) + (k - 1) * {WIDTH_MS * 1000}) AS window_start,
         least(make_timestamp(epoch_us(resume) + k * {WIDTH_MS * 1000}), stop) AS window_end
  FROM pts, LATERAL (SELECT unnest(generate_series(1, CAST(ceil(
      (epoch_us(stop) - epoch_us(resume)) / {WIDTH_MS * 1000}.0) AS BIGINT))) AS k)
  WHERE pending)
"""


def _candidates(from_start: bool, null_coordinates: bool = False) -> str:
    def coord(c: str) -> str:
        v = lenient(f"p.{c}")
        return (f"nullif({v}, 0.0)" if null_coordinates else f"coalesce({v}, 0.0)")

    def rnd(expr: str, places: int) -> str:
        return f"round(try_cast(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {places})"

    metrics = ", ".join(f"{rnd(f'nullif(m.{x}, 0.0)', 2)} AS {x}, m.{x} AS raw_{x}"
                        for x in ["pm1", "temperature", "pm25", "pm10", "humidity"])
    return f"""{_points(from_start)},
vm AS (
  SELECT v.* FROM vm0 v JOIN pts p ON p.station = v.station AND p.pending
  WHERE v.time BETWEEN epoch_ms(p.resume) AND epoch_ms(p.stop)),
{MAPPED_CTES},
cand AS (
  SELECT m.station, {title('p.title', False)} AS session_name, m.time AS timestamp,
         {rnd(coord('latitude'), 8)} AS latitude, {rnd(coord('longitude'), 8)} AS longitude,
         {metrics}
  FROM mapped m JOIN pts p USING (station)),
checked AS (
  SELECT *,
    CASE WHEN abs(latitude) >= 100 THEN 'latitude' WHEN abs(longitude) >= 1000 THEN 'longitude'
         WHEN coalesce(abs(pm1) >= 1000000 OR (pm1 IS NULL AND nullif(raw_pm1, 0.0) IS NOT NULL), false)
           OR coalesce(abs(temperature) >= 1000000 OR (temperature IS NULL AND nullif(raw_temperature, 0.0) IS NOT NULL), false)
           OR coalesce(abs(pm25) >= 1000000 OR (pm25 IS NULL AND nullif(raw_pm25, 0.0) IS NOT NULL), false)
           OR coalesce(abs(pm10) >= 1000000 OR (pm10 IS NULL AND nullif(raw_pm10, 0.0) IS NOT NULL), false)
           OR coalesce(abs(humidity) >= 1000000 OR (humidity IS NULL AND nullif(raw_humidity, 0.0) IS NOT NULL), false)
         THEN 'metric' END AS reason,
    CASE WHEN abs(pm1) >= 1000000 THEN 'pm1' WHEN abs(temperature) >= 1000000 THEN 'temperature'
         WHEN abs(pm25) >= 1000000 THEN 'pm25' WHEN abs(pm10) >= 1000000 THEN 'pm10'
         WHEN abs(humidity) >= 1000000 THEN 'humidity' END AS first_metric
  FROM cand)
"""


def _with_vm0(body: str) -> str:
    # The session CTEs end with the valid-measurement CTE ``vm``; rename it so
    # the backfill can restrict it to each station's pending range.
    sess = SESSION_CTES.replace("\nvm AS (", "\nvm0 AS (")
    return f"WITH {sess}, {body}"


STATION_COLS = ("id, station, session_name, timestamp, latitude, longitude, pm1, temperature, "
                "pm25, pm10, humidity, created_at")

STATION_RESUME_POINTS_SQL = f"""WITH {SESSION_CTES}, {_points(False)}
SELECT station, session_id, last_stored, resume, stop, pending FROM pts"""

BACKFILL_WINDOW_PLAN_SQL = f"""WITH {SESSION_CTES}, {_points(False)}
SELECT station, window_no, window_start, window_end FROM wins"""

_ARRIVALS = f"""
arr AS (SELECT stream_id, fetch_id, pos, any_value(time) AS time, any_value(value) AS value
        FROM measurements WHERE time IS NOT NULL GROUP BY ALL),
wa AS (
  SELECT s.station, a.stream_id, a.time, a.value,
         CAST(least(floor((a.time - epoch_ms(p.resume)) / {WIDTH_MS}) + 1,
                    ceil((epoch_us(p.stop) - epoch_us(p.resume)) / {WIDTH_MS * 1000}.0)) AS INTEGER)
           AS window_no,
         a.time <> 0 AND a.value IS NOT NULL AS valid
  FROM arr a JOIN slots s ON s.stream_id = a.stream_id
  JOIN pts p ON p.station = s.station AND p.pending
  WHERE a.time BETWEEN epoch_ms(p.resume) AND epoch_ms(p.stop))
"""

WINDOW_COVERAGE_SQL = f"""WITH {SESSION_CTES}, {_points(False)}, {_ARRIVALS},
cnt AS (SELECT station, window_no, stream_id, count(*) AS raw,
               count(*) FILTER (WHERE valid) AS valid FROM wa GROUP BY ALL)
SELECT w.station, w.window_no, s.stream_id, s.slot, coalesce(c.raw, 0) AS raw,
       coalesce(c.valid, 0) AS valid, coalesce(c.valid, 0) = 0 AS empty
FROM wins w JOIN slots s ON s.station = w.station AND s.stream_id IS NOT NULL
LEFT JOIN cnt c ON c.station = w.station AND c.window_no = w.window_no
               AND c.stream_id = s.stream_id"""

STATION_BACKFILL_ROUNDS_SQL = f"""WITH {SESSION_CTES}, {_points(False)}, {_ARRIVALS},
cnt AS (SELECT station, window_no, count(*) AS valid, count(DISTINCT time) AS aligned_rows
        FROM wa WHERE valid GROUP BY ALL),
ns AS (SELECT station, CAST(count(*) AS INTEGER) AS streams FROM slots
       WHERE stream_id IS NOT NULL GROUP BY station)
SELECT w.station, w.window_no AS round, w.window_start, w.window_end,
       coalesce(ns.streams, 0) AS streams, coalesce(c.valid, 0) AS valid,
       coalesce(c.aligned_rows, 0) AS aligned_rows
FROM wins w LEFT JOIN ns USING (station)
LEFT JOIN cnt c ON c.station = w.station AND c.window_no = w.window_no"""

LATE_MEASUREMENTS_SQL = f"""WITH {SESSION_CTES},
marks AS (SELECT station, epoch_ms(max(timestamp)) + 60000 AS mark_ms FROM station_readings
          GROUP BY station),
c AS (SELECT v.*, row_number() OVER (PARTITION BY fetch_id, pos) AS rn
      FROM vm v JOIN marks USING (station) WHERE v.time < marks.mark_ms)
SELECT station, stream_id, slot, make_timestamp(time * 1000) AS time, value, fetch_id, pos,
       landed_at
FROM c WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM station_readings r WHERE r.station = c.station
    AND epoch_ms(r.timestamp) = c.time)"""

_NEW_ROWS = """
new_rows AS (
  SELECT (SELECT coalesce(max(id), 0) FROM station_readings)
           + row_number() OVER (ORDER BY station, timestamp) AS id,
         station, session_name, timestamp, CAST(latitude AS DECIMAL(10,8)) AS latitude,
         CAST(longitude AS DECIMAL(11,8)) AS longitude, CAST(pm1 AS DECIMAL(8,2)) AS pm1,
         CAST(temperature AS DECIMAL(8,2)) AS temperature, CAST(pm25 AS DECIMAL(8,2)) AS pm25,
         CAST(pm10 AS DECIMAL(8,2)) AS pm10, CAST(humidity AS DECIMAL(8,2)) AS humidity,
         {run} AS created_at
  FROM checked WHERE reason IS NULL)
"""

STATION_BACKFILL_SQL = _with_vm0(f"""{_candidates(False)}, {_NEW_ROWS.format(run=RUN_TIME)}
SELECT {STATION_COLS} FROM station_readings
UNION ALL SELECT {STATION_COLS} FROM new_rows""")

# The stream loads the same rows but numbers them by first arrival; rejected rows use up their number.
STATION_BACKFILL_STREAM_SQL = _with_vm0(f"""{_candidates(False)}, {_NEW_ROWS.format(run=RUN_TIME)},
numbered AS (
  SELECT station, make_timestamp(time * 1000) AS timestamp,
         (SELECT coalesce(max(id), 0) FROM station_readings)
           + row_number() OVER (ORDER BY min({{'l': landed_at, 'f': fetch_id, 'p': pos}}), station) AS id
  FROM vm GROUP BY station, time)
SELECT {STATION_COLS} FROM station_readings
UNION ALL SELECT {STATION_COLS} FROM (SELECT * EXCLUDE (id) FROM new_rows) JOIN numbered USING (station, timestamp)""")

STATION_BACKFILL_STANDALONE_SQL = _with_vm0(
    f"""{_candidates(False, True)}, {_NEW_ROWS.format(run=RUN_TIME)}
SELECT {STATION_COLS} FROM station_readings
UNION ALL SELECT {STATION_COLS} FROM new_rows""")

STATION_REBUILD_SQL = _with_vm0(
    f"""{_candidates(True)}, {_NEW_ROWS.format(run=RUN_TIME).replace(
        '(SELECT coalesce(max(id), 0) FROM station_readings)', '0')}
SELECT {STATION_COLS} FROM new_rows""")

BACKFILL_REJECTS_SQL = _with_vm0(f"""{_candidates(False)}
SELECT station, timestamp, reason, CASE WHEN reason = 'metric' THEN first_metric END AS detail
FROM checked WHERE reason IS NOT NULL""")

STORED_VS_SOURCE_RECONCILIATION_SQL = _with_vm0(f"""{_candidates(True)},
last AS (SELECT station, max(timestamp) AS last FROM station_readings GROUP BY station),
src AS (SELECT c.* FROM checked c JOIN last l USING (station) WHERE c.timestamp <= l.last),
j AS (
  SELECT coalesce(s.station, t.station) AS station, coalesce(s.timestamp, t.timestamp) AS timestamp,
         s.station IS NOT NULL AS in_src, t.station IS NOT NULL AS in_st,
         list_filter([CASE WHEN s.pm1 IS DISTINCT FROM t.pm1 THEN 'pm1' END,
                      CASE WHEN s.temperature IS DISTINCT FROM t.temperature THEN 'temperature' END,
                      CASE WHEN s.pm25 IS DISTINCT FROM t.pm25 THEN 'pm25' END,
                      CASE WHEN s.pm10 IS DISTINCT FROM t.pm10 THEN 'pm10' END,
                      CASE WHEN s.humidity IS DISTINCT FROM t.humidity THEN 'humidity' END],
                     lambda x: x IS NOT NULL) AS cols
  FROM src s FULL JOIN (SELECT station, CAST(timestamp AS TIMESTAMP) AS timestamp, pm1,
                               temperature, pm25, pm10, humidity FROM station_readings) t
    ON s.station = t.station AND s.timestamp = t.timestamp)
SELECT station, timestamp,
       CASE WHEN NOT in_st THEN 'missing' WHEN NOT in_src THEN 'extra' ELSE 'differs' END
         AS status,
       CASE WHEN in_st AND in_src THEN cols ELSE [] END AS columns
FROM j WHERE NOT (in_st AND in_src) OR len(cols) > 0""")
