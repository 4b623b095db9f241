"""Distribution checks: held-out accuracy of the stream classifier, swap detection."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from breathline.plans import learning
from breathline.sources.tables import STATION_READINGS, read_table


def test_stream_classifier_held_out_accuracy(spark, sf001):
    feats = learning.stream_features(read_table(spark, sf001, "session_details"),
                                     read_table(spark, sf001, "measurements"))
    labelled = feats.where(F.col("label").isNotNull()).cache()
    # Hold out whole sessions: every metric of a training session is seen, none of a test one.
    train = labelled.where(F.col("session_id") % 2 == 0)
    test = labelled.where(F.col("session_id") % 2 == 1)
    centroids = learning.fit_centroids(train)
    assert len(centroids) == 5
    scored = learning.predict(test, centroids)
    total = scored.count()
    right = scored.where(F.col("predicted") == F.col("label")).count()
    assert total >= 10
    assert right / total >= 0.85


def _made_up_station_rows(spark, swapped_station: int):
    """Made-up stored rows for the test: six stations, one with pm1 and temperature swapped."""
    rng = random.Random(7)
    rows = []
    base = dt.datetime(2025, 3, 1)
    rid = 0
    for station in range(1, 7):
        for k in range(200):
            rid += 1
            vals = {"pm1": rng.uniform(2, 6), "temperature": rng.uniform(60, 80),
                    "pm25": rng.uniform(5, 9), "pm10": rng.uniform(9, 15),
                    "humidity": rng.uniform(40, 70)}
            if station == swapped_station:
                vals["pm1"], vals["temperature"] = vals["temperature"], vals["pm1"]
            if k % 17 == 0:
                vals["pm25"] = 0.0          # zeros and nulls appear in real tables too
            if k % 23 == 0:
                vals["humidity"] = None
            d = {m: None if v is None else decimal.Decimal(f"{v:.2f}") for m, v in vals.items()}
            rows.append((rid, station, "made_up", base + dt.timedelta(minutes=k),
                         decimal.Decimal("40.1"), decimal.Decimal("-3.7"), d["pm1"],
                         d["temperature"], d["pm25"], d["pm10"], d["humidity"], base))
    return spark.createDataFrame(rows, STATION_READINGS)


def test_swapped_columns_are_flagged(spark, tmp_path):
    rows = _made_up_station_rows(spark, swapped_station=4)
    base = str(tmp_path)
    rows.write.parquet(base + "/station_readings.parquet")
    out = learning.detect_swapped_columns(spark, base)
    patterns = {r["station"]: r["pattern"] for r in out.select("station", "pattern").distinct().collect()}
    assert patterns[4] == "swap"
    assert all(p == "ok" for s, p in patterns.items() if s != 4)
    suspects = {(r["columna"], r["looks_like"]) for r in out.where("suspect").collect()}
    assert suspects == {("pm1", "temperature"), ("temperature", "pm1")}
