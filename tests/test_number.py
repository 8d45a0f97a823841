"""Reading measure text as numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from applens.functions.number import PLAIN_PATTERN, number

CASES = [
    ("1", 1.0),
    ("1.0", 1.0),
    ("-9999", -9999.0),
    ("+5", 5.0),
    ("0.75", 0.75),
    ("1e3", 1000.0),
    ("2.5E-1", 0.25),
    (" 7", 7.0),
    ("7 ", 7.0),
    (" 7", 7.0),
    ("\t12\n", 12.0),
    ("12\u2028", 12.0),
    ("3000000000", 3e9),
    ("1,5", None),
    ("12,75", None),
    ("0x1A", None),
    ("NaN", None),
    ("nan", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("1e400", None),
    ("N/A", None),
    ("#VALUE!", None),
    ("-", None),
    ("?", None),
    ("", None),
    ("5.", None),
    (".5", None),
    ("1d", None),
    ("1;2;3", None),
    (None, None),
]


def test_number_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "v string")
    got = [r[0] for r in df.select(number("v")).collect()]
    assert got == [want for _, want in CASES]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_never_raises(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("abc",), ("9" * 400,), ("1e-400",)], "v string")
        got = [r[0] for r in df.select(number(F.col("v"))).collect()]
        assert got == [None, None, 0.0]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_plain_numbers_are_told_first(spark):
    """Texts of digits alone must not pay for the search of a number among white space."""
    plan = spark.createDataFrame([("12.5",)], "v string").select(number("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find(PLAIN_PATTERN) < plan.find("regexp_extract")
