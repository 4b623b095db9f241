"""The station table changes in one step: stops, resync of stored rows, and views that follow it."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from breathline.plans import stored
from breathline.sources.tables import STATION_READINGS, read_table

NOW = "2025-07-01"


class Stop(Exception):
    """Stands for a lost driver."""


def stopped_at(monkeypatch, step: int, run) -> bool:
    """Run with the given write failing, counted from 1; tells whether the run got that far."""
    write, count = DataFrameWriter.parquet, [0]

    def failing(self, *args, **kwargs):
        count[0] += 1
        if count[0] == step:
            raise Stop
        return write(self, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", failing)
        try:
            run()
        except Stop:
            return True
    return False


def batch(spark, *minutes):
    row = {f.name: None for f in STATION_READINGS.fields} | {"station": 1, "session_name": "s"}
    return spark.createDataFrame([tuple((row | {"timestamp": datetime(2025, 1 + m % 2, 1, 0, m)}).values())
                                  for m in minutes], STATION_READINGS).drop("id", "created_at")


def test_views_show_their_station_and_list_the_files_once(spark, sf001, tmp_path, monkeypatch):
    """The table's files are resolved for one view, however many stations are registered."""
    texts, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: texts.append(text) or run(self, text, *a, **k))
    shown = stored.serving_views(spark, sf001, target=str(tmp_path))
    monkeypatch.undo()
    devices = read_table(spark, sf001, "devices").collect()
    assert len(texts) > len(devices) > 1 and sum("parquet." in text for text in texts) == 1
    rows = lambda df: sorted(map(tuple, df.select(*STATION_READINGS.fieldNames()).collect()), key=str)
    for device in devices:
        assert rows(spark.table(device.table_name)) == rows(shown.where(F.col("view_name") == device.table_name))


@pytest.mark.parametrize("value,rounded", [(12.34499999999999, "12.34"), (0.00499999999999, "0.00"),
                                           (12.345, "12.35"), (999999.995, "1000000.00")])
def test_metrics_are_rounded_once(spark, value, rounded):
    from breathline.operators.backfill import rounded_metric
    assert str(spark.range(1).select(rounded_metric(F.lit(value))).first()[0]) == rounded
