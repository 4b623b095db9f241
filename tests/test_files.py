"""Raw file formats: published CSV files byte for byte, keyed JSON exports."""

from __future__ import annotations

from pathlib import Path

import pytest

from breathline.plans import exports
from breathline.sinks.csv_files import CsvFiles
from breathline.sources.files import read_text_lines
from breathline.sources.tables import EXPORT_LINES


# Made-up file names: accents, a tab, a slash, a percent sign, a leading dot, and one too long for a disk.
NAMES = ["dev_Balcón.csv", "dev_a\tb/c%20+d [e]*.csv", ".hidden", "dev_" + "ñ" * 150 + ".csv"]


def contents(files: CsvFiles) -> dict[str, bytes]:
    """Bytes of every published file by its full name."""
    names = {r.disk_name: r.file_name for r in files.names().collect()}
    return {names[p.name]: p.read_bytes() for p in Path(files.folder).iterdir() if not p.name.endswith(".crc")}


def test_an_append_keeps_all_old_bytes(spark, tmp_path):
    files = CsvFiles(spark, str(tmp_path))
    lines = lambda rows: spark.createDataFrame(rows, EXPORT_LINES)
    files.seed(lines([(n, i + 1, text) for n in NAMES for i, text in enumerate(["old", "", "crlf\r", " µ,"])]))
    before = contents(files)
    assert before == {n: "old\n\ncrlf\r\n µ,\n".encode() for n in NAMES}
    files.seed(lines([(NAMES[0], 1, "ignored"), ("new.csv", 1, "first")]))
    files.append(lines([*[(n, 6, "six\r") for n in NAMES], *[(n, 5, "five\r") for n in NAMES]]))
    assert contents(files) == {n: b + b"five\r\nsix\r\n" for n, b in before.items()} | {"new.csv": b"first\n"}
    back = {(r.file_name, r.line_no): r.line for r in files.lines().collect()}
    assert len(back) == 25 and back[NAMES[1], 6] == "six\r" and back[NAMES[3], 2] == ""


def test_long_files_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"line {i + 1}\n" for i in range(20_000)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        rows = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(key, before)
    assert len(rows) == 20_000 and all(r.line == f"line {r.line_no}" for r in rows)


def test_station_files_are_complete_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    """The first run stops once one file is published; the second ends with the same files as an undisturbed one."""
    class Stop(Exception):
        pass

    publish = CsvFiles._publish

    def first_only(self, versions):
        publish(self, dict(sorted(versions.items())[:1]))
        raise Stop

    with monkeypatch.context() as stopped:
        stopped.setattr(CsvFiles, "_publish", first_only)
        with pytest.raises(Stop):
            exports.station_csv_files(spark, sf001, target=str(tmp_path / "a"))
    for name in ("a", "b"):
        exports.station_csv_files(spark, sf001, target=str(tmp_path / name))
    finished = contents(CsvFiles(spark, str(tmp_path / "b")))
    assert contents(CsvFiles(spark, str(tmp_path / "a"))) == finished
    exports.station_csv_files(spark, sf001, target=str(tmp_path / "b"))
    assert contents(CsvFiles(spark, str(tmp_path / "b"))) == finished
