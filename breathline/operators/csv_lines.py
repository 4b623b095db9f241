"""Station CSV files as tables of lines: parsing, rendering and data-line rules.

An export file is stored as rows ``(file_name, line_no, line)``.  Parsing and
rendering are column expressions, so reading back or writing millions of
lines is an ordinary distributed projection.

File layout: eight metadata lines (label and value rows for package, sensor
name, measurement type and unit, each after five empty fields), a header line
``ObjectID,Session_Name,Timestamp,Latitude,Longitude,1:Measurement_Value,...``
and then one data line per whole second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breathline.functions.values import csv_field, csv_number

# A comma outside double quotes (an even number of quotes follows it).
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
HEADER_PREFIX = "ObjectID,"
HEADER_COLUMNS = ["ObjectID", "Session_Name", "Timestamp", "Latitude", "Longitude"]
# Label of each metadata row pair and the stream attribute printed below it.
METADATA_ROWS = [("Sensor_Package_Name", None), ("Sensor_Name", "sensor_name"),
                 ("Measurement_Type", "measurement_type"), ("Measurement_Units", "sensor_unit")]
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def unquote(field: Column) -> Column:
    """Strip surrounding quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_line(line: Column) -> Column:
    """Fields of a line after stripping one trailing carriage return; quotes honoured."""
    body = F.regexp_replace(line, "\r$", "")
    return F.transform(F.split(body, FIELD_SEPARATOR), unquote)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and the field count of their file's first header line."""
    with_fields = lines.withColumn("fields", split_line(F.col("line")))
    headers = (with_fields.where(F.col("line").startswith(HEADER_PREFIX))
               .groupBy("file_name")
               .agg(F.min_by(F.size("fields"), F.col("line_no")).alias("header_fields")))
    return with_fields.join(headers, "file_name", "left")


def is_data_line() -> Column:
    third = F.get(F.col("fields"), 2)
    return ((third != "") & (third != "Timestamp")
            & (F.size("fields") == F.col("header_fields")))


def written_times(lines: DataFrame) -> DataFrame:
    """Times that a file already holds, as an append must see them: file_name, ts_text, timestamp.

    Every line after the nine header lines counts, cut-off ones too; timestamp is
    null where the text is incomplete.
    """
    # Few lines hold quotes; the others need no search for the commas outside them.
    third = F.when(F.col("line").contains('"'), F.get(split_line(F.col("line")), 2)).otherwise(
        F.get(F.split(F.regexp_replace("line", "\r$", ""), ",", 4), 2))
    complete = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.000$"
    return (lines.where(F.col("line_no") > 9).select("file_name", third.alias("ts_text"))
            .where(~F.col("ts_text").isin("", "Timestamp")).distinct()
            .withColumn("timestamp", F.when(F.col("ts_text").rlike(complete), F.try_to_timestamp(
                F.col("ts_text"), F.lit(CSV_TIME_FORMAT)))))


def data_rows(lines: DataFrame) -> DataFrame:
    """Typed data lines: ObjectID, session name, UTC timestamp, coordinates and values."""
    p = parsed_lines(lines).where(is_data_line())
    f = F.col("fields")
    return p.select(
        "file_name", "line_no",
        F.get(f, 0).try_cast("long").alias("object_id"),
        F.get(f, 1).alias("session_name"),
        F.get(f, 2).alias("ts_text"),
        F.try_to_timestamp(F.get(f, 2), F.lit(CSV_TIME_FORMAT)).alias("timestamp"),
        F.nullif(F.get(f, 3), F.lit("")).try_cast("double").alias("latitude"),
        F.nullif(F.get(f, 4), F.lit("")).try_cast("double").alias("longitude"),
        F.transform(F.slice(f, 6, F.size(f)), lambda x: F.nullif(x, F.lit("")).try_cast("double"))
        .alias("values"))


def header_lines(files: DataFrame) -> DataFrame:
    """The nine header lines of each file.

    ``files`` has file_name, sensor_id and ``streams`` (array of structs with
    sensor_name, measurement_type, sensor_unit) in slot order.
    """
    s = F.col("streams")
    blanks = F.lit(",,,,,")

    def constant(text: str):
        return lambda _x: F.lit(text)

    def attribute(name: str):
        return lambda x: csv_field(x[name])

    rows = []
    for label, attr in METADATA_ROWS:
        rows.append(F.concat(blanks, F.array_join(F.transform(s, constant(label)), ",")))
        if attr is None:
            value = F.transform(s, lambda _x: csv_field(F.col("sensor_id")))
        else:
            value = F.transform(s, attribute(attr))
        rows.append(F.concat(blanks, F.array_join(value, ",", "")))
    columns = F.concat(F.lit(",".join(HEADER_COLUMNS)),
                       F.array_join(F.transform(s, lambda _x, i: F.format_string(
                           ",%d:Measurement_Value", i + 1)), ""))
    rows.append(columns)
    return (files.select("file_name", F.posexplode(F.array(*rows)).alias("p", "line"))
            .select("file_name", (F.col("p") + 1).cast("int").alias("line_no"), "line"))


def data_line(object_id: Column, session_name: Column, ts_text: Column, latitude: Column,
              longitude: Column, values: Column) -> Column:
    """One data line: ObjectID, name, time text, coordinates, then one field per slot."""
    vals = F.array_join(F.transform(values, lambda v: csv_number(v)), ",", "")
    return F.concat_ws(",", object_id.cast("string"), csv_field(session_name), ts_text,
                       csv_field(latitude), csv_field(longitude), vals)


def ended(lines: DataFrame) -> DataFrame:
    """New lines with the carriage return of their CRLF end; the file adds the line feed."""
    return lines.withColumn("line", F.concat("line", F.lit("\r")))
