"""Merges, keyed tables and source profiles against direct computation on a small delivery."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

from pyspark.sql import functions as F
from applens.plans.keyed_tables import keyed_source_tables_build
from applens.plans.source_history import source_profile_history
from applens.schema import BASIC, KEY, LOAD_TS, TABLE_TEXT_COLUMNS, TABLES
from applens.sources.tables import read_source_tables
from tests.compare import same_rows


def _number(text):
    found = re.fullmatch(r"\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*", text or "")
    return float(found[1]) if found and math.isfinite(float(found[1])) else None


def _month(time):
    return dt.date(time.year, time.month, 1)


def test_keyed_tables_join_without_exchange(spark, small_dir):
    frames = {t: df.collect() for t, df in read_source_tables(spark, small_dir).items()}
    newest = {t: {} for t in TABLES}
    for t, rows in frames.items():
        for r in rows:
            newest[t][r[KEY]] = max(newest[t].get(r[KEY], r[LOAD_TS[t]]), r[LOAD_TS[t]])
    want = []
    for key, time in newest[BASIC].items():
        missing = sorted(t for t in TABLES if key not in newest[t])
        outdated = sorted(t for t in TABLES if key in newest[t] and time - newest[t][key] > dt.timedelta(days=90))
        if missing or outdated:
            want.append((key, time, missing, outdated))
    for _ in range(2):  # a rerun replaces the tables
        listed = keyed_source_tables_build(spark, small_dir)
        assert same_rows(listed.collect(), want) is None
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("keyed_applicant_basic").join(spark.table("keyed_applicant_income"), KEY).groupBy(KEY).count()
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        joined.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert all(spark.table(f"keyed_{t}").count() == len(frames[t]) for t in TABLES)


def test_source_profiles_merge_monthly_summaries(spark, small_dir, scratch):
    frames = read_source_tables(spark, small_dir)
    for n in range(2):  # the second folder delivers the last months again, and whole
        for t in TABLES:
            rows = frames[t] if n == 0 else frames[t].where(F.col(LOAD_TS[t]) >= "2026-05-01")
            rows = rows.where(F.col(LOAD_TS[t]) < "2026-06-10") if n == 0 else rows
            rows.write.parquet(f"{scratch}/{n}/{t}.parquet")
        got = source_profile_history(spark, f"{scratch}/{n}", f"{scratch}/state").collect()
    cells = {t: df.collect() for t, df in frames.items()}
    months = {(t, _month(r[LOAD_TS[t]])) for t in TABLES for r in cells[t]}
    assert {(r.table_name, r.delivery_month, r.column_name) for r in got} == {(t, m, c) for t, m in months for c in TABLE_TEXT_COLUMNS[t]}
    for r in got:
        texts = [x[r.column_name] for x in cells[r.table_name] if _month(x[LOAD_TS[r.table_name]]) <= r.delivery_month]
        values = [v for v in map(_number, texts) if v is not None]
        assert (r["rows"], r.nulls, r.numbers) == (len(texts), texts.count(None), len(values))
        distinct = len(set(texts) - {None})
        assert abs(r.distinct_est - distinct) <= max(2, 0.05 * distinct)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (v is None) == (not values)
            if values:
                assert v in values
                assert sum(x <= v for x in values) >= (q - 0.01) * len(values) and sum(x < v for x in values) <= (q + 0.01) * len(values)
