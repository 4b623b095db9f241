"""Column expressions for lenient numbers, titles, file names and times.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breathline.functions.numbers import plain_number

# Longest leading decimal number after leading white space, the way a
# JavaScript parseFloat reads text: optional sign, digits with an optional
# point (or a point and digits), optional exponent; "Infinity" is matched so it
# can be turned into null afterwards.
LENIENT_NUMBER_PATTERN = r"^\s*([+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))"

# Title used when a session has no title.
DEFAULT_TITLE = "SinTitulo"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(text: Column | str) -> Column:
    """Text to double by its longest numeric prefix; no prefix, NaN or infinity gives null.

    ``"12.5abc"`` is 12.5, ``"1,5"`` is 1, ``".5"`` is 0.5, ``"0x10"`` is 0.
    """
    prefix = F.regexp_extract(_col(text), LENIENT_NUMBER_PATTERN, 1)
    number = F.when(prefix != "", prefix).try_cast("double")
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def normalized_title(title: Column | str, every_space: bool) -> Column:
    """Session name: default for a null or empty title, trimmed of spaces, spaces to '_'.

    The service rule replaces only the first space; the CSV rule replaces every space.
    Other white space and accents are kept.
    """
    t = F.trim(F.coalesce(F.nullif(_col(title), F.lit("")), F.lit(DEFAULT_TITLE)))
    if every_space:
        return F.replace(t, F.lit(" "), F.lit("_"))
    return F.regexp_replace(t, r"^([^ ]*) ", "$1_")


def export_file_name(sensor_id: Column | str, title: Column | str) -> Column:
    """Station CSV file: ``{sensor_id}_{title}.csv`` with the every-space title rule."""
    return F.concat(_col(sensor_id), F.lit("_"), normalized_title(title, True), F.lit(".csv"))


def session_time_ms(text: Column | str) -> Column:
    """Session start/end text to epoch milliseconds.

    ISO text with or without a trailing ``Z`` is read as UTC; all-digit text is
    already milliseconds; anything else is null.
    """
    t = _col(text)
    iso = F.try_to_timestamp(F.regexp_replace(t, "Z$", ""))
    return (F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}T"), F.unix_millis(iso)))


def millis_to_ts(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def csv_second_text(ts: Column | str) -> Column:
    """Whole-second UTC text with a literal ``.000``, as the CSV export writes it."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'.000'")


def iso_millis_text(ts: Column | str) -> Column:
    """UTC ISO-8601 text with milliseconds and ``Z``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def to_timestamp_literal(value) -> Column:
    """A run time (timestamp, ISO text or Column) as a timestamp column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def csv_field(value: Column | str) -> Column:
    """Quote a CSV field only when it holds a comma, quote or line break; double quotes."""
    v = F.coalesce(_col(value), F.lit(""))
    return F.when(v.rlike('[,"\r\n]'),
                  F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(v)


def csv_number(value: Column | str) -> Column:
    """A double as CSV text in plain decimal notation, empty when null.

    The fewest digits that read back as the same double, whole numbers without
    a point (``12``), never in scientific notation.
    """
    return F.coalesce(plain_number(_col(value)), F.lit(""))
