"""Joining the five source tables on the key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from applens.operators.join import join_on_key
from applens.operators.skew import HotKey, add_salt, find_hot_keys
from applens.plans.applicants import applicant_rows
from applens.schema import KEY, LOAD_TS, TABLE_TEXT_COLUMNS, TABLES


def _table(spark, table, keys, extra=None):
    cols = [KEY] + list(TABLE_TEXT_COLUMNS[table]) + [LOAD_TS[table]]
    rows = [tuple([k] + ["1"] * len(TABLE_TEXT_COLUMNS[table]) + [None]) for k in keys]
    schema = ", ".join([f"{c} string" for c in cols[:-1]] + [f"{cols[-1]} timestamp"])
    df = spark.createDataFrame(rows, schema)
    return df


def _frames(spark, keys_by_table):
    return {t: _table(spark, t, keys_by_table.get(t, ["00000000001"])) for t in TABLES}


def test_missing_and_repeated_keys(spark):
    keys = {
        "applicant_basic": ["00000000001", "00000000001", "00000000002", "00000000003"],
        "applicant_income": ["00000000001", "00000000001", "00000000001", "00000000003"],
        "applicant_employment": ["00000000001", "00000000003"],
        "applicant_household": ["00000000001", "00000000003"],
        "applicant_regional": ["00000000001"],
    }
    raw = applicant_rows(_frames(spark, keys), hot_keys=None)
    assert sorted(r[0] for r in raw.select(KEY).collect()) == ["00000000001"] * 6


def test_keys_compare_as_exact_text(spark):
    keys = {t: ["007"] for t in TABLES}
    keys["applicant_regional"] = ["7"]
    assert applicant_rows(_frames(spark, keys), hot_keys=None).count() == 0
    keys["applicant_regional"] = ["007 "]
    assert applicant_rows(_frames(spark, keys), hot_keys=None).count() == 0


def test_clashing_column_names_fail(spark):
    frames = _frames(spark, {})
    frames["applicant_income"] = frames["applicant_income"].withColumn("qtdemail", F.lit("1"))
    with pytest.raises(ValueError, match="QTDEMAIL"):
        applicant_rows(frames, hot_keys=None)


def test_columns_bind_by_name(spark):
    frames = _frames(spark, {})
    basic = frames["applicant_basic"]
    frames["applicant_basic"] = basic.select(*reversed(basic.columns)).withColumn("EXTRA", F.lit("x"))
    raw = applicant_rows(frames, hot_keys=None)
    assert raw.count() == 1 and raw.first()["QTDEMAIL"] == 1.0


def test_salted_join_gives_the_same_rows(spark):
    hot = "00000000000"
    keys = {
        "applicant_basic": [hot] * 40 + ["00000000001", "00000000002"],
        "applicant_income": [hot, hot, "00000000001", "00000000002"],
        "applicant_employment": [hot, "00000000001", "00000000002"],
        "applicant_household": [hot, "00000000001"],
        "applicant_regional": [hot, hot, hot, "00000000001"],
    }
    frames = _frames(spark, keys)
    plain = applicant_rows(frames, hot_keys=None)
    salted = applicant_rows(frames, hot_keys=[HotKey(hot, 0, 5)])
    assert plain.count() == 40 * 2 * 1 * 1 * 3 + 1
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_hot_keys_are_found_and_bounded(spark):
    hot = "00000000000"
    big = spark.createDataFrame([(hot,)] * 3000 + [(f"{i:011d}",) for i in range(1, 7001)], f"{KEY} string")
    small = spark.createDataFrame([(f"{i:011d}",) for i in range(0, 7001)], f"{KEY} string")
    found = find_hot_keys([big, small], KEY, sample_rows=2000, min_share=0.01, parallelism=8)
    assert [(h.key, h.side) for h in found] == [(hot, 0)]
    assert found[0].buckets >= 2


def test_salt_spreads_one_side_and_copies_the_other(spark):
    hot = [HotKey("k", 0, 4)]
    spread = add_salt(spark.createDataFrame([("k",)] * 400, "HS_CPF string"), KEY, 0, hot)
    copied = add_salt(spark.createDataFrame([("k",), ("j",)], "HS_CPF string"), KEY, 1, hot)
    assert sorted(r[0] for r in spread.select("_salt").distinct().collect()) == [0, 1, 2, 3]
    assert sorted((r[0], r[1]) for r in copied.collect()) == [("j", 0), ("k", 0), ("k", 1), ("k", 2), ("k", 3)]


def test_join_on_key_plain(spark):
    a = spark.createDataFrame([("1", "a")], "HS_CPF string, x string")
    b = spark.createDataFrame([("1", "b"), ("1", "c")], "HS_CPF string, y string")
    assert join_on_key([a, b], KEY, hot_keys=None).count() == 2


def test_salting_changes_no_raw_row_on_real_data(spark, odd_dir):
    from applens.operators.skew import find_hot_keys
    from applens.sources.tables import read_source_tables

    frames = read_source_tables(spark, odd_dir)
    hot = find_hot_keys([frames[t].select(KEY) for t in TABLES], KEY, parallelism=8)
    assert "00000000000" in [h.key for h in hot]
    salted = applicant_rows(frames, hot_keys=hot).groupBy(KEY).count()
    plain = applicant_rows(frames, hot_keys=None).groupBy(KEY).count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
