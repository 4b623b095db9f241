"""Long-to-wide alignment of measurement streams.

Measurements are long rows ``(stream_id, time, value, arrival)``.  A station's
wide row for one instant holds, per slot, the value of the latest-arriving
valid measurement of that slot's stream.  That is a single ``groupBy`` on
``(station, time)`` with one conditional ``max_by`` per slot: one shuffle,
partial aggregation on the map side (so a hot stream or instant is combined
before it is shuffled), and no pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breathline.operators.common import arrival_order
from breathline.sources.tables import METRICS

SLOTS = 6
SLOT_COLUMNS = [f"slot{i}" for i in range(1, SLOTS + 1)]


def is_valid_measurement() -> Column:
    """A measurement counts when its time is neither null nor 0 and its value is not null."""
    return F.col("time").isNotNull() & (F.col("time") != 0) & F.col("value").isNotNull()


def stream_dimension(slots: DataFrame) -> DataFrame:
    """(stream_id, station, slot) for chosen streams that have an id."""
    return slots.where(F.col("stream_id").isNotNull()).select("stream_id", "station", "slot")


def chosen_measurements(measurements: DataFrame, slots: DataFrame,
                        extra: list[str] | None = None) -> DataFrame:
    """Valid measurements of chosen-session streams, tagged with station and slot.

    The validity filter is pushed to the Parquet scan; only the needed columns
    are read.
    """
    cols = ["stream_id", "time", "value", "landed_at", "fetch_id", "pos"] + list(extra or [])
    valid = measurements.where(is_valid_measurement()).select(*cols)
    return valid.join(stream_dimension(slots), "stream_id")


def align_slots(tagged: DataFrame, key: Column | str = "time", key_name: str = "time",
                slots: int = SLOTS) -> DataFrame:
    """Wide rows: one per (station, key), slot1..slot<slots> = latest-arriving value per slot.

    ``tagged`` has station, slot, value and the arrival columns.
    """
    k = F.col(key) if isinstance(key, str) else key
    order = arrival_order()
    aggs = [F.max_by(F.col("value"), F.when(F.col("slot") == i, order)).alias(f"slot{i}")
            for i in range(1, slots + 1)]
    return tagged.groupBy(F.col("station"), k.alias(key_name)).agg(*aggs)


def metric_slots(slot_maps: DataFrame) -> DataFrame:
    """Per station, the configured slot of each metric (``pm1_slot`` ...)."""
    maps = slot_maps.dropDuplicates(["station", "slot"])
    per_station = maps.groupBy("station").agg(
        *[F.min(F.when(F.col("metric") == m, F.col("slot"))).alias(f"{m}_slot") for m in METRICS])
    return per_station


def align_metrics(tagged: DataFrame, slot_maps: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Wide rows: one per (station, key), each metric = latest-arriving value of its configured slot.

    A slot may have any number.  Measurements of unmapped slots begin a row but
    have no column in it.
    """
    order = arrival_order()
    named = tagged.join(metric_slots(slot_maps), "station", "left")
    aggs = [F.max_by(F.col("value"), F.when(F.col("slot") == F.col(f"{m}_slot"), order)).alias(m)
            for m in METRICS]
    return named.groupBy(F.col("station"), key.alias(key_name)).agg(*aggs)


def melt_metrics(mapped: DataFrame, keys: list[str]) -> DataFrame:
    """Wide metric columns to long ``(keys..., metric, value)`` rows, one per metric."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                  for m in METRICS]))
    return mapped.select(*keys, stacked.alias("mv")).select(*keys, "mv.metric", "mv.value")
