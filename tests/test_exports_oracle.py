"""CSV export jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from breathline.plans import exports
from tests.compare import assert_same

CASES = [
    ("csv_export_readback", exports.csv_export_readback, exports.CSV_EXPORT_READBACK_SQL,
     ["file_name", "line_no"]),
    ("csv_export_high_water", exports.csv_export_high_water, exports.CSV_EXPORT_HIGH_WATER_SQL,
     ["file_name"]),
    ("csv_export_quality", exports.csv_export_quality, exports.CSV_EXPORT_QUALITY_SQL,
     ["file_name"]),
    ("csv_export_header", exports.csv_export_header, exports.CSV_EXPORT_HEADER_SQL,
     ["file_name", "line_no"]),
    ("station_csv_export", exports.station_csv_export, exports.STATION_CSV_EXPORT_SQL,
     ["file_name", "timestamp"]),
    ("station_csv_files", exports.station_csv_files, exports.STATION_CSV_FILES_SQL,
     ["file_name", "line_no"]),
    ("snapshot_export", exports.snapshot_export, exports.SNAPSHOT_EXPORT_SQL,
     ["session_id", "timestamp"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, name, fn, sql, key, scale, sf001, odd_dir):
    base = sf001 if scale == "sf0.01" else odd_dir
    assert_same(fn(spark, base), sql, base, key)
