"""Stored-table repairs and audits against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from breathline.plans import stored
from tests.compare import assert_same

CASES = [
    ("station_column_rename_repair", stored.station_column_rename_repair,
     stored.STATION_COLUMN_RENAME_REPAIR_SQL, ["id"]),
    ("station_metric_rotation_repair", stored.station_metric_rotation_repair,
     stored.STATION_METRIC_ROTATION_REPAIR_SQL, ["id"]),
    ("station_swap_repair", stored.station_swap_repair, stored.STATION_SWAP_REPAIR_SQL, ["id"]),
    ("metric_profile_audit", stored.metric_profile_audit, stored.METRIC_PROFILE_AUDIT_SQL,
     ["station", "columna"]),
    ("station_daily_profile", stored.station_daily_profile, stored.STATION_DAILY_PROFILE_SQL,
     ["station", "date", "columna"]),
    ("row_count_audit", stored.row_count_audit, stored.ROW_COUNT_AUDIT_SQL, ["station"]),
    ("latest_readings", stored.latest_readings, stored.LATEST_READINGS_SQL,
     ["station", "timestamp"]),
    ("reset_station_tables", stored.reset_station_tables, stored.RESET_STATION_TABLES_SQL,
     ["station"]),
    ("serving_views", stored.serving_views, stored.SERVING_VIEWS_SQL, ["station", "timestamp"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, name, fn, sql, key, scale, sf001, odd_dir):
    base = sf001 if scale == "sf0.01" else odd_dir
    assert_same(fn(spark, base), sql, base, key)
