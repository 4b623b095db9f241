"""Station backfill jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from breathline.operators import backfill as B
from breathline.plans.context import StationInputs, now_literal


def test_candidate_rows_carry_their_planned_window(spark, sf001):
    inputs, now = StationInputs(spark, sf001), now_literal(None)
    points = B.resume_points(inputs.choice, B.last_stored(inputs.tables.station_readings), now)
    rows = B.candidate_rows(inputs.measurements(), points, inputs.tables.slot_maps, now)
    inside = ((F.col("timestamp") >= F.col("window_start"))
              & ((F.col("timestamp") < F.col("window_end")) | (F.col("timestamp") == F.col("stop"))))
    found = (rows.join(B.plan_windows(points), ["station", "window_no"], "left")
             .agg(F.count("*"), F.count_if(inside)).first())
    assert found[0] == found[1] > 0
