"""Shared inputs of the station jobs, built lazily from the raw tables.

A job creates one ``StationInputs`` and asks for the pieces it needs; each is a
lazy DataFrame, so unused pieces cost nothing; only the small stream dimension is
written before it meets the measurements.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.operators import align, sessions
from breathline.operators.common import with_known_size
from breathline.sources.tables import Tables

# Run time used when a caller passes none, so reruns are reproducible.  Jobs
# scheduled in production pass their own run time.
DEFAULT_NOW = dt.datetime(2025, 7, 1, 0, 0, 0)


def resolve_now(now) -> dt.datetime:
    """Run time as a naive UTC datetime (ISO text, datetime, or None for the default)."""
    if now is None:
        return DEFAULT_NOW
    if isinstance(now, str):
        parsed = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    else:
        parsed = now
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def now_literal(now) -> F.Column:
    """The run time as a timestamp literal (session time zone is UTC)."""
    return F.lit(resolve_now(now).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


class StationInputs:
    """Lazily built building blocks of the station jobs for one folder of tables."""

    def __init__(self, spark: SparkSession, base_dir: str, owner: str = sessions.DEFAULT_OWNER):
        self.spark = spark
        self.base_dir = base_dir
        self.owner = owner
        self.tables = Tables(spark, base_dir)

    @cached_property
    def choice(self) -> DataFrame:
        t = self.tables
        return sessions.owned_session_choice(t.devices, t.session_lists, t.session_details,
                                             self.owner)

    @cached_property
    def slots(self) -> DataFrame:
        return sessions.chosen_stream_slots(self.choice, self.tables.slot_maps)

    @cached_property
    def streams(self) -> DataFrame:
        """(stream_id, station, slot) of chosen streams, written once so that measurements need no shuffle."""
        return with_known_size(align.stream_dimension(self.slots))

    def measurements(self, extra: list[str] | None = None) -> DataFrame:
        """Valid measurements of chosen streams with station and slot."""
        return align.chosen_measurements(self.tables.measurements, self.streams, extra)

    def aligned(self, by_second: bool = False) -> DataFrame:
        """Wide rows per station and millisecond (or whole second), time as timestamp."""
        m = self.measurements()
        if by_second:
            key = F.timestamp_seconds(F.floor(F.col("time") / 1000))
            return align.align_slots(m, key, "second")
        return align.align_slots(m, F.timestamp_millis("time"), "time")

    def mapped(self) -> DataFrame:
        """Wide rows per station and millisecond, one column per metric (unmapped slots dropped)."""
        return align.align_metrics(self.measurements(), self.tables.slot_maps, F.timestamp_millis("time"), "time")
