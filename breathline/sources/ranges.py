"""Measurements asked for by stream and time range, many requests at once.

A measurement service answers one stream and one time range per request.  The
requests are rows here: Spark deals them out, each task asks for its share, and
the answers are a table ready to be landed.  ``fetch`` is any callable that takes
(stream_id, start_ms, end_ms), both ends included, and gives (time_ms, value)
pairs; it is sent to the executors, so it opens its connections when called.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame

Fetch = Callable[[int, int, int], Iterable[tuple[int, float]]]
REQUESTS_PER_TASK = 64
ANSWER = ("station long, window_no int, stream_id long, req_start long, req_end long, pos int, "
          "time long, value double")


def fetch_ranges(requests: DataFrame, fetch: Fetch, attempts: int = 3, wait_seconds: float = 1.0) -> DataFrame:
    """Answers to all requests, one row per measurement, with its position in the answer.

    ``requests`` has station, window_no, stream_id, req_start, req_end and
    ``last``; a time at the end of a range belongs to the next one unless the range
    is the last.  A request that fails is repeated, and when no attempt succeeds the
    job fails: no range is skipped.
    """
    def answer(stream_id: int, start: int, end: int) -> list[tuple[int, float]]:
        for attempt in range(1, attempts + 1):
            try:
                return sorted(fetch(stream_id, start, end))
            except Exception as error:
                if attempt == attempts:
                    raise RuntimeError(f"no answer for stream {stream_id} from {start} to {end}") from error
                time.sleep(wait_seconds * 2 ** (attempt - 1))
        return []

    def ask(frames):
        for frame in frames:
            for r in frame.itertuples(index=False):
                rows = [(t, v) for t, v in answer(r.stream_id, r.req_start, r.req_end) if t < r.req_end or r.last]
                yield pd.DataFrame([(r.station, r.window_no, r.stream_id, r.req_start, r.req_end, i, t, v)
                                    for i, (t, v) in enumerate(rows)],
                                   columns=[c.split()[0] for c in ANSWER.split(", ")])

    tasks = max(1, -(-requests.count() // REQUESTS_PER_TASK))
    return requests.repartition(tasks, "stream_id", "req_start").mapInPandas(ask, ANSWER)


def write_archive(measurements: DataFrame, path: str) -> None:
    """Write valid measurements (stream_id, time, value) so that ``ArchivedRanges`` can serve them."""
    (measurements.select("stream_id", "time", "value").hint("rebalance", "stream_id")
     .sortWithinPartitions("stream_id", "time").write.partitionBy("stream_id").parquet(path))


class ArchivedRanges:
    """Answers requests from an archive in shared storage: one folder per stream, sorted by time."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, stream_id: int, start_ms: int, end_ms: int) -> list[tuple[int, float]]:
        from pyarrow import dataset, fs
        if "://" in self.path:
            system, root = fs.FileSystem.from_uri(self.path)
        else:
            system, root = fs.LocalFileSystem(), self.path.removeprefix("file:")
        if system.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(self.path)
        folder = f"{root}/stream_id={stream_id}"
        if system.get_file_info(folder).type == fs.FileType.NotFound:
            return []  # the stream has no measurements
        moment = dataset.field("time")
        found = dataset.dataset(folder, filesystem=system, format="parquet").to_table(
            columns=["time", "value"], filter=(moment >= start_ms) & (moment <= end_ms))
        return list(zip(found["time"].to_pylist(), found["value"].to_pylist()))
