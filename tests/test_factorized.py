"""Factorised counts equal counting the rows of the materialised join."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from applens.operators.factorized import Side, factorized_counts, factorized_total


def _tables(seed=3):
    rng = random.Random(seed)
    keys = [f"k{i}" for i in range(12)] + ["hot"] * 60  # one key with many rows
    a = [(k, rng.choice(["x", "y", None]), rng.randint(0, 9)) for k in keys]
    b = [(f"k{rng.randint(0, 14)}", rng.choice([0.0, 1.0, None]), rng.randint(0, 9)) for _ in range(30)] + [("hot", 1.0, 5), ("hot", 0.0, 2)]
    c = [(f"k{rng.randint(0, 14)}", rng.randint(0, 9)) for _ in range(25)] + [("hot", 7)]
    return a, b, c


def _brute(a, b, c):
    out = {}
    for (ka, g1, va), (kb, g2, vb), (kc, vc) in itertools.product(a, b, c):
        if ka == kb == kc and va > 2 and vc < 8:
            rows, n_a, n_b = out.get((g1, g2), (0, 0, 0))
            out[(g1, g2)] = (rows + 1, n_a + (g1 is not None), n_b + (vb >= 3))
    return out


def test_factorized_counts_match_join(spark):
    a, b, c = _tables()
    da = spark.createDataFrame(a, "k string, g1 string, va int")
    db = spark.createDataFrame(b, "k string, g2 double, vb int")
    dc = spark.createDataFrame(c, "k string, vc int")
    sides = [
        Side(da, F.col("va") > 2, ["g1"], {"n_a": F.col("g1").isNotNull()}),
        Side(db, None, ["g2"], {"n_b": F.col("vb") >= 3}),
        Side(dc, F.col("vc") < 8),
    ]
    got = {(r["g1"], r["g2"]): (r["rows"], r["n_a"], r["n_b"]) for r in factorized_counts(sides, "k").collect()}
    want = _brute(a, b, c)
    assert got == want
    total = factorized_total(sides, "k").first()
    assert total["rows"] == sum(v[0] for v in want.values())


def test_factorized_total_on_no_match(spark):
    da = spark.createDataFrame([("a", 1)], "k string, v int")
    db = spark.createDataFrame([("b", 1)], "k string, v int")
    total = factorized_total([Side(da), Side(db)], "k").first()
    assert total["rows"] == 0


def test_factorized_means_equal_joined_means(spark, odd_dir):
    from applens.plans.applicants import clean_rows, raw_rows
    from applens.plans.profiles import column_means_of, factorized_means
    from applens.sources.tables import read_source_tables

    frames = read_source_tables(spark, odd_dir)
    for rules, rows in ((None, raw_rows(spark, odd_dir)), ("default", clean_rows(spark, odd_dir))):
        kwargs = {"rules": None} if rules is None else {}
        got = {r[0]: r[1] for r in factorized_means(frames, **kwargs).collect()}
        want = {r[0]: r[1] for r in column_means_of(rows).collect()}
        assert got.keys() == want.keys()
        for name, value in want.items():
            assert (got[name] is None) == (value is None)
            if value is not None:
                assert abs(got[name] - value) <= 1e-9 * max(1.0, abs(value)), name
