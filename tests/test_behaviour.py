"""Behaviour on a small made-up world whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from breathline.operators import align
from breathline.operators import backfill as B
from breathline.plans import history, stored
from tests import world as W


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return W.write_world(spark, str(tmp_path_factory.mktemp("world")))


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_alignment_latest_arrival_wins_and_invalid_rows_drop(spark, base):
    got = rows(history.align_station_streams(spark, base), "time")
    by_time = {r["time"]: (r["slot1"], r["slot3"]) for r in got}
    assert by_time == {W.T0: (5.0, None), W.T1: (2.0, 0.0), W.T2: (None, 70.0),
                       W.T3A: (7.0, None), W.T3B: (8.0, None)}
    by_second = {r["second"]: r["slot1"]
                 for r in rows(history.align_station_streams_by_second(spark, base), "second")}
    # Both readings of 10:33:00 fall in one second; the later arrival (8.0) wins.
    assert by_second[W.T3A.replace(microsecond=0)] == 8.0
    assert len(by_second) == 4


def test_contract_rejects_each_row_with_first_reason(spark):
    cand = spark.createDataFrame(
        [(1, 200.0, 10.0, 1e6, 1e6), (2, 1.0, 2000.0, 1.0, 1.0), (3, 1.0, 1.0, 5.0, 2e6),
         (4, 1.0, 1.0, 5.0, 6.0)], "k int, latitude double, longitude double, a double, b double")
    cols = [F.col("k").alias("station"), F.lit("s").alias("session_name"),
            F.current_timestamp().alias("timestamp"),
            F.col("latitude").cast("decimal(38,8)").alias("latitude"),
            F.col("longitude").cast("decimal(38,8)").alias("longitude")]
    metrics = {"pm1": "a", "temperature": "b", "pm25": "a", "pm10": "a", "humidity": "a"}
    cols += [B.rounded_metric(F.col(v)).alias(m) for m, v in metrics.items()]
    cols += [F.col(v).alias(f"_raw_{m}") for m, v in metrics.items()]
    checked = {r["station"]: (r["reason"], r["detail"])
               for r in B.contract_check(cand.select(*cols)).collect()}
    assert checked == {1: ("latitude", None), 2: ("longitude", None),
                       3: ("metric", "temperature"), 4: (None, None)}


def test_rounding_is_half_up_by_decimal_digits(spark):
    df = spark.createDataFrame([(12.345,), (1.005,), (-2.675,), (0.0,)], "v double")
    got = [r[0] for r in df.select(B.rounded_metric(F.col("v"))).collect()]
    assert got == [Decimal("12.35"), Decimal("1.01"), Decimal("-2.68"), None]


def test_metric_profile_ignores_non_positive_values(spark, tmp_path):
    vals = [Decimal("-1"), Decimal("0"), None, Decimal("2"), Decimal("4")]
    made_up = [(i, 1, "s", dt.datetime(2025, 1, 1, 0, i), None, None, v, v, v, v, v,
                dt.datetime(2025, 1, 1)) for i, v in enumerate(vals)]
    from breathline.sources.tables import STATION_READINGS
    spark.createDataFrame(made_up, STATION_READINGS).write.parquet(
        str(tmp_path / "station_readings.parquet"))
    got = rows(stored.metric_profile_audit(spark, str(tmp_path)), "columna")
    assert {(r["minimo"], r["maximo"], r["promedio"]) for r in got} == {(2.0, 4.0, 3.0)}


def test_landing_delay_profile(spark, base):
    from breathline.plans import quality
    got = {r["stream_id"]: r for r in quality.landing_delay_profile(spark, base).collect()}
    # Stream 3011: valid arrivals T0, T1 (fetch 1), T1 (fetch 2), T3A, T3B; the replay counts once.
    assert got[3011]["arrivals"] == 5
    assert got[3011]["over_12h"] == 5
    assert got[3013]["arrivals"] == 2
    expected_max = (W.ms(W.L3) - W.ms(W.T3B)) / 60_000
    assert abs(got[3011]["max_minutes"] - expected_max) < 1e-9


def test_metrics_are_found_in_slots_of_any_number(spark):
    arrived = [(3, 7, 1_000, 5.0, W.L1, 1, 0), (3, 7, 1_000, 6.0, W.L2, 2, 0), (3, 12, 1_000, 40.0, W.L1, 3, 0),
               (3, 2, 2_000, 9.0, W.L1, 4, 0), (4, 7, 1_000, 1.0, W.L1, 5, 0)]
    tagged = spark.createDataFrame(
        arrived, "station int, slot int, time long, value double, landed_at timestamp, fetch_id long, pos int")
    maps = spark.createDataFrame([(3, 7, "pm1"), (3, 12, "humidity")], "station int, slot int, metric string")
    got = align.align_metrics(tagged, maps, F.col("time"), "time").select("station", "time", "pm1", "pm25", "humidity")
    # slot 2 has no metric, and neither has station 4: their rows stay, without values
    assert sorted(map(tuple, got.collect())) == [
        (3, 1_000, 6.0, None, 40.0), (3, 2_000, None, None, None), (4, 1_000, None, None, None)]
