"""Header CSV as a source and sink; versioned outputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from applens.plans.builds import roundtrip_mismatches
from applens.sources.csv import read_csv_table, write_csv_table
from applens.sources.output import latest_version, read_output, write_output

# Made-up text values that are awkward for CSV: separators, quotes, padding.
AWKWARD = [
    ("00000000001", "1,5", " 7", "a;b;c", dt.datetime(2026, 3, 1, 12, 0, 0, 123456)),
    ("00000000002", None, "7 ", 'say "hi"', dt.datetime(2025, 9, 1, 0, 0, 0)),
    ("00000000003", "NaN", "\u00a07", "x, y", dt.datetime(2026, 6, 30, 23, 59, 59)),
    ("01234567890", "-9999", "line", None, dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
]
SCHEMA = "HS_CPF string, A string, B string, C string, LOAD_TS_BASIC timestamp"


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.columns, timestamp_columns=["LOAD_TS_BASIC"])
    result = roundtrip_mismatches(back, df).first()
    assert result["rows_read"] == 4
    assert result["mismatches"] == 0
    assert back.where("HS_CPF = '01234567890'").count() == 1


def test_empty_csv_fields_read_as_null(spark, scratch):
    df = spark.createDataFrame([("00000000001", "", None, "a", None)], SCHEMA)
    path = os.path.join(scratch, "empty")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.columns, timestamp_columns=["LOAD_TS_BASIC"]).first()
    assert (back["A"], back["B"], back["C"]) == (None, None, "a")


def test_csv_binds_columns_by_header_name(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(scratch, "reordered")
    write_csv_table(df.select("C", "LOAD_TS_BASIC", "A", "HS_CPF", "B", F.lit("x").alias("EXTRA")), path)
    back = read_csv_table(spark, path, df.columns, timestamp_columns=["LOAD_TS_BASIC"])
    assert back.columns == df.columns
    assert roundtrip_mismatches(back, df).first()["mismatches"] == 0


def test_versioned_outputs(spark, scratch):
    path = os.path.join(scratch, "out")
    assert latest_version(spark, path) is None
    write_output(spark.range(3), path)
    second = write_output(spark.range(5), path)
    os.makedirs(os.path.join(path, "vzzz-unfinished"))  # a stopped write: no _SUCCESS
    assert latest_version(spark, path) == second
    assert read_output(spark, path).count() == 5
