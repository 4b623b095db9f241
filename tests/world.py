"""A small made-up set of raw tables with known answers, written to a folder.

All devices, sessions, users and readings here are invented for the tests.

Station 1 (dev-1): its latest poll lists sessions 101 (owned by someone else),
102 (owned, no streams) and 103 (owned, with streams); 102 must be chosen and
nothing loaded.  An earlier poll of dev-1 lists only 100.
Station 2 (dev-2): registered, never polled.
Station 3 (dev-3): session 301 with streams 3011 (PM1), an id-less TempF
stream, and 3013 (RH).  Its first document names the owner with a trailing
space; the later document names it exactly, and the later one counts.
dev-9 is not registered.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from breathline.sources import tables as S

UTC = dt.timezone.utc
OWNER = "station_ops"


def ms(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=UTC).timestamp() * 1000)


DAY = dt.datetime(2025, 1, 1)
START = DAY.replace(hour=10)
STORED = DAY.replace(hour=10, minute=30)                       # last stored row of station 3
T0 = DAY.replace(hour=10, minute=30, second=30)                 # before the resume point: late
T1 = DAY.replace(hour=10, minute=31)                            # = resume point
T2 = DAY.replace(hour=10, minute=32)
T3A = DAY.replace(hour=10, minute=33, microsecond=500_000)
T3B = DAY.replace(hour=10, minute=33, microsecond=900_000)
L1 = dt.datetime(2025, 1, 2, 0, 0)
L2 = dt.datetime(2025, 1, 5, 0, 0)
L3 = dt.datetime(2025, 1, 6, 0, 0)
RUN = dt.datetime(2025, 1, 3, 0, 0)


def _stream(sid, name, unit="u"):
    return (sid, name, "type", unit, None)


def write_world(spark: SparkSession, base: str) -> str:
    def save(name, rows):
        spark.createDataFrame(rows, S.SCHEMAS[name]).coalesce(1).write.parquet(
            f"{base}/{name}.parquet")

    reg = dt.datetime(2024, 1, 1)
    save("devices", [("dev-1", 1, "station_1", reg), ("dev-2", 2, "station_2", reg),
                     ("dev-3", 3, "station_3", reg)])
    summary = [(1, "dev-3-PM1", "PM")]
    save("session_lists", [
        ("dev-1", dt.datetime(2025, 6, 1), 2025,
         [(100, "old", "2025-01-01T00:00:00Z", None, "Fixed", summary)]),
        ("dev-1", dt.datetime(2025, 6, 2), 2025,
         [(101, "theirs", "2025-01-01T00:00:00Z", None, "Fixed", summary),
          (102, "empty", "2025-01-01T00:00:00Z", None, "Fixed", []),
          (103, "full", "2025-01-01T00:00:00Z", None, "Fixed", summary)]),
        ("dev-3", dt.datetime(2025, 6, 2), 2025,
         [(301, " a b c ", "2025-01-01T10:00:00Z", None, "Fixed", summary)]),
        ("dev-9", dt.datetime(2025, 6, 2), 2025, None),
    ])
    save("session_details", [
        (101, "someone", "theirs", "1", "1", [_stream(1011, "dev-1-PM1")], dt.datetime(2025, 6, 3)),
        (102, OWNER, "empty", "1", "1", [], dt.datetime(2025, 6, 3)),
        (103, OWNER, "full", "1", "1", [_stream(1031, "dev-1-PM1")], dt.datetime(2025, 6, 3)),
        (301, OWNER + " ", " a b c ", " 40.5", "n/a",
         [_stream(3011, "dev-3-PM1"), _stream(None, "dev-3-TempF"), _stream(3013, "dev-3-RH")],
         dt.datetime(2025, 6, 3)),
        (301, OWNER, " a b c ", " 40.5", "n/a",
         [_stream(3011, "dev-3-PM1"), _stream(None, "dev-3-TempF"), _stream(3013, "dev-3-RH")],
         dt.datetime(2025, 6, 4)),
    ])

    def m(stream, fetch, pos, t, value, landed, sensor="dev-3", session=301):
        return (stream, session, sensor, fetch, pos, None if t is None else ms(t) if t else 0,
                value, ms(START), ms(RUN), landed)

    save("measurements", [
        m(3011, 1, 0, T0, 5.0, L1),
        m(3011, 1, 1, T1, 1.0, L1),
        m(3011, 1, 1, T1, 1.0, L2),          # verbatim replay of fetch 1, pos 1
        m(3011, 2, 0, T1, 2.0, L2),          # re-fetch with a changed value: latest wins
        m(3013, 3, 0, T1, 0.0, L1),          # zero: kept when aligning, null when stored
        m(3011, 1, 2, T2, None, L1),         # null value: not valid
        m(3013, 3, 1, T2, 70.0, L1),
        m(3011, 1, 3, False, 9.0, L1),       # time 0: not valid
        m(3011, 4, 0, T3B, 8.0, L3),         # same second as T3A, arrives later
        m(3011, 5, 0, T3A, 7.0, L2),
        m(9991, 6, 0, T1, 3.0, L1, sensor="dev-9", session=999),
    ])
    save("slot_maps", [(3, 1, "pm1"), (3, 2, "temperature"), (3, 3, "humidity"),
                       (3, 4, "pm25"), (3, 5, "pm10")])
    d = Decimal
    save("station_readings", [
        (7, 3, "a_b c", STORED, d("40.50000000"), d("0E-8"), d("5.00"), None, None, None,
         d("60.00"), dt.datetime(2025, 1, 1, 12)),
        (8, 9, "x", STORED, None, None, d("1.00"), None, None, None, None,
         dt.datetime(2025, 1, 1, 12)),
    ])
    save("keyed_log", [("k1", '[1,2,3,4,5,6,"2025-01-01 00:00:00"]', L1)])
    save("sync_cursor", [(1, "")])
    save("export_lines", [("other.csv", 1, "ObjectID,Session_Name,Timestamp,Latitude,Longitude")])
    return base
