"""DuckDB SQL that states what the keyed-log jobs return (DuckDB JSON functions)."""

from __future__ import annotations

from breathline.plans.station_sql import RUN_TIME, lenient

READINGS = ["temperatura", "humedad", "pm25", "pm10", "co", "no2"]
NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'HUGEINT')"


def _slot(i: int) -> str:
    return (f"CASE WHEN kind = 'ARRAY' THEN json_extract(payload, '$[{i}]') "
            f"WHEN kind = 'OBJECT' THEN json_extract(payload, '$.\"{i}\"') END")


def _decoded_select() -> str:
    cols = [f"{_slot(i)} AS s{i}" for i in range(7)]
    return (f"SELECT nodo, payload, {', '.join(cols)} FROM "
            f"(SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind "
            f"FROM rec)")


def _text(i: int) -> str:
    return f"(CASE WHEN json_type(s{i}) NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN json_extract_string(s{i}, '$') END)"


def _number(i: int) -> str:
    return (f"(CASE WHEN json_type(s{i}) IN {NUMERIC_JSON} THEN try_cast(json_extract_string(s{i}, '$') AS DOUBLE) "
            f"WHEN json_type(s{i}) = 'VARCHAR' THEN {lenient(f'json_extract_string(s{i}, {chr(39)}${chr(39)})')} END)")


DATED = (f"(s6 IS NOT NULL AND json_type(s6) <> 'NULL' "
         f"AND NOT (json_type(s6) = 'VARCHAR' AND json_extract_string(s6, '$') = '') "
         f"AND NOT (json_type(s6) IN {NUMERIC_JSON} AND try_cast(json_extract_string(s6, '$') AS DOUBLE) = 0) "
         f"AND NOT (json_type(s6) = 'BOOLEAN' AND json_extract_string(s6, '$') = 'false'))")

CURSOR = "(SELECT nullif(ultimo_nodo, '') FROM sync_cursor WHERE id = 1)"

DECODED_CTES = f"""
rec AS (SELECT nodo, arg_max(payload, exported_at) AS payload FROM keyed_log GROUP BY nodo),
raw AS ({_decoded_select()}),
dec AS (SELECT nodo, {_text(6)} AS fecha_hora, {DATED} AS has_date,
        {', '.join(f'{_number(i)} AS {n}' for i, n in enumerate(READINGS))}
        FROM raw)
"""

AFTER_CURSOR = f"({CURSOR} IS NULL OR nodo > {CURSOR})"
READING_COLS = ", ".join(READINGS)

KEYED_DECODE_ALL_SQL = f"""WITH {DECODED_CTES}
SELECT nodo, fecha_hora, has_date, {READING_COLS} FROM dec"""

KEYED_SYNC_SQL = f"""WITH {DECODED_CTES}
SELECT nodo, fecha_hora, {READING_COLS} FROM dec WHERE has_date AND {AFTER_CURSOR}"""

KEYED_BOOTSTRAP_SQL = f"""WITH {DECODED_CTES}
SELECT nodo, fecha_hora, {READING_COLS}, nodo AS cursor FROM dec
WHERE nodo = (SELECT min(nodo) FROM dec WHERE has_date)"""

KEYED_SINGLE_UPLOAD_SQL = f"""WITH {DECODED_CTES}
SELECT nodo, CASE WHEN has_date THEN fecha_hora END AS fecha_hora, {READING_COLS},
       true AS accepted
FROM dec WHERE nodo = {CURSOR}"""

KEYED_SYNC_ROUNDS_SQL = f"""WITH {DECODED_CTES},
p AS (SELECT nodo, has_date, CAST((row_number() OVER (ORDER BY nodo) - 1) // 300 + 1 AS INTEGER)
             AS round FROM dec WHERE {AFTER_CURSOR})
SELECT round, min(nodo) AS first_key, max(nodo) AS last_key, count(*) AS records,
       count(*) FILTER (WHERE has_date) AS dated FROM p GROUP BY round"""

KEYED_BACKLOG_SQL = f"""WITH {DECODED_CTES}
SELECT count(*) AS records, count(*) FILTER (WHERE has_date) AS dated,
       count(*) FILTER (WHERE NOT has_date) AS undated, min(nodo) AS first_key,
       max(nodo) AS last_key, CAST(ceil(count(*) / 300.0) AS BIGINT) AS pages
FROM dec WHERE {AFTER_CURSOR}"""

KEYED_PREVIEW_SQL = f"""WITH {DECODED_CTES},
pg AS (SELECT * FROM raw WHERE {AFTER_CURSOR} ORDER BY nodo LIMIT 5)
SELECT nodo, {', '.join(f'{_text(i)} AS slot{i}' for i in range(6))},
       CASE WHEN s6 IS NULL OR json_type(s6) = 'NULL'
            THEN strftime({RUN_TIME}, '%Y-%m-%dT%H:%M:%S.%gZ') ELSE {_text(6)} END AS fecha_hora,
       {DATED} AS tiene_fecha, nodo = (SELECT max(nodo) FROM pg) AS is_last
FROM pg"""

_PARSED = f"""
parsed AS (
  SELECT nodo, fecha_hora, {READING_COLS},
    CASE WHEN json_type(s6) IN {NUMERIC_JSON}
           THEN make_timestamp(CAST(try_cast(json_extract_string(s6, '$') AS DOUBLE) * 1000000 AS BIGINT))
         WHEN regexp_full_match(fecha_hora, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           THEN try_strptime(fecha_hora, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(fecha_hora, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z?')
           THEN try_cast(regexp_replace(fecha_hora, 'Z$', '') AS TIMESTAMP)
         WHEN regexp_full_match(fecha_hora, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           THEN try_strptime(fecha_hora, '%d/%m/%Y %H:%M:%S') END AS event_time,
    CASE WHEN json_type(s6) IN {NUMERIC_JSON} THEN 'epoch'
         WHEN regexp_full_match(fecha_hora, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN 'space'
         WHEN regexp_full_match(fecha_hora, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z?') THEN 'iso'
         WHEN regexp_full_match(fecha_hora, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN 'dmy'
    END AS fmt
  FROM (SELECT d.*, r.s6 FROM dec d JOIN raw r USING (nodo)) WHERE has_date)
"""

KEYED_DATE_PARSE_SQL = f"""WITH {DECODED_CTES}, {_PARSED}
SELECT nodo, fecha_hora, CASE WHEN event_time IS NULL THEN 'other' ELSE fmt END AS format,
       event_time FROM parsed"""

KEYED_DAILY_MEANS_SQL = f"""WITH {DECODED_CTES}, {_PARSED}
SELECT CAST(event_time AS DATE) AS date, count(*) AS records,
       {', '.join(f'avg({n}) AS {n}' for n in READINGS)}
FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL"""

KEYED_BATCH_SUMMARY_SQL = f"""WITH
pk AS (SELECT exported_at, nodo, count(*) AS n, any_value(payload) AS payload
       FROM keyed_log GROUP BY ALL),
rec AS (SELECT nodo, payload, exported_at, n FROM pk),
raw AS (SELECT nodo, exported_at, n, {', '.join(f'{_slot(i)} AS s{i}' for i in range(7))}
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind FROM rec)),
fs AS (SELECT nodo, min(exported_at) AS first_export FROM keyed_log GROUP BY nodo)
SELECT exported_at, sum(n) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE {DATED}) AS dated, count(*) FILTER (WHERE NOT {DATED}) AS undated,
       max(nodo) AS last_key, count(*) FILTER (WHERE first_export < exported_at) AS reexported
FROM raw JOIN fs USING (nodo) GROUP BY exported_at"""

KEYED_REEXPORT_CONFLICTS_SQL = """
WITH r AS (SELECT nodo, exported_at, any_value(payload) AS payload FROM keyed_log GROUP BY ALL)
SELECT nodo, count(*) AS exports, count(DISTINCT payload) AS payloads,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       count(DISTINCT payload) > 1 AS changed, arg_max(payload, exported_at) AS last_payload
FROM r GROUP BY nodo HAVING count(*) >= 2"""


# Readings kept by the continuous sync: per key, its latest export among the
# dated ones (an undated export never overwrites).
_ROWS_WITH_DATE_SLOT = f"""
k AS (SELECT nodo, payload, exported_at,
             CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind FROM keyed_log),
ks AS (SELECT nodo, payload, exported_at, {_slot(6)} AS s6 FROM k)
"""

KEYED_SYNC_STREAM_SQL = f"""WITH {_ROWS_WITH_DATE_SLOT},
rec AS (SELECT nodo, arg_max(payload, exported_at) AS payload FROM ks WHERE {DATED}
        GROUP BY nodo),
raw AS ({_decoded_select()}),
dec AS (SELECT nodo, {_text(6)} AS fecha_hora,
        {', '.join(f'{_number(i)} AS {n}' for i, n in enumerate(READINGS))}
        FROM raw)
SELECT nodo, fecha_hora, {READING_COLS} FROM dec"""
