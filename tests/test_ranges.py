"""Range requests: bounds, repeated attempts, and failure instead of a gap, on made-up requests."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException

from breathline.sources.ranges import ArchivedRanges, fetch_ranges, write_archive

REQUESTS = "station long, window_no int, stream_id long, req_start long, req_end long, last boolean"


@pytest.fixture
def archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([(7, t, t / 2) for t in (30, 10, 20, 40)] + [(8, 20, 1.0)],
                                        "stream_id long, time long, value double"), path)
    return path


def test_each_time_is_in_one_range(spark, archive):
    asked = [(1, 1, 7, 10, 20, False), (1, 2, 7, 20, 40, True), (1, 1, 9, 10, 20, False), (1, 2, 8, 20, 40, True)]
    rows = fetch_ranges(spark.createDataFrame(asked, REQUESTS), ArchivedRanges(archive)).collect()
    assert sorted((r.stream_id, r.window_no, r.pos, r.time, r.value) for r in rows) == [
        (7, 1, 0, 10, 5.0), (7, 2, 0, 20, 10.0), (7, 2, 1, 30, 15.0), (7, 2, 2, 40, 20.0), (8, 2, 0, 20, 1.0)]


def test_a_failing_request_fails_the_job(spark, tmp_path):
    asked = spark.createDataFrame([(1, 1, 7, 10, 20, True)], REQUESTS)

    def second_time(stream_id, start, end):
        """Fails once per folder, as a busy service might."""
        if not (tmp_path / "asked").exists():
            (tmp_path / "asked").mkdir()
            raise ConnectionError("busy")
        return [(start, 1.0)]

    assert fetch_ranges(asked, second_time, wait_seconds=0).count() == 1
    with pytest.raises(PythonException, match="no answer for stream 7 from 10 to 20"):
        fetch_ranges(asked, ArchivedRanges(str(tmp_path / "none")), wait_seconds=0).count()
