"""Column expressions on edge cases: lenient numbers, payload slots, titles, times."""

from __future__ import annotations
from breathline.functions.values import (csv_field, csv_number, lenient_number,
                                         normalized_title, session_time_ms)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_lenient_numbers(spark):
    got = one_col(spark, ["12.5abc", " 7", "1e3x", ".5", "1,5", "0x10", "-.5", "+3.", "",
                          "abc", "NaN", "Infinity", "-Infinity", "true", None],
                  lenient_number)
    assert got == [12.5, 7.0, 1000.0, 0.5, 1.0, 0.0, -0.5, 3.0, None, None, None, None, None,
                   None, None]


def test_titles(spark):
    got = one_col(spark, [" a b c ", None, "", "Patio  escuela", "\tx y"],
                  lambda c: normalized_title(c, False))
    assert got == ["a_b c", "SinTitulo", "SinTitulo", "Patio_ escuela", "\tx_y"]
    got = one_col(spark, [" a b c ", "Patio  escuela"], lambda c: normalized_title(c, True))
    assert got == ["a_b_c", "Patio__escuela"]


def test_session_times(spark):
    got = one_col(spark, ["2025-06-03T19:26:35.000Z", "2025-06-06T12:19:25", "1749028862000",
                          "junk", None, "2025-02-30T00:00:00Z"], session_time_ms)
    assert got == [1748978795000, 1749212365000, 1749028862000, None, None, None]


def test_csv_text(spark):
    assert one_col(spark, ["a,b", 'say "hi"', "plain", None], csv_field) == [
        '"a,b"', '"say ""hi"""', "plain", ""]
    assert one_col(spark, [12.0, 12.5, 1e7, None, -3.25], csv_number, "double") == [
        "12", "12.5", "10000000", "", "-3.25"]
