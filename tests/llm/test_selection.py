"""Whitening, target-like sampling and exact search against direct computation on small rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from applens.llm import importance, inner_product, whitening

VECTORS = "vec_id long, embedding array<float>, score string, length int"
NAN = float("nan")


def _vectors(spark, rows):
    """Rows with extra columns named like those that the operators make."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of unequal lengths with copies, zeros, a short one and ones that take no part."""
    draw = np.random.default_rng(5)
    data = (draw.standard_normal((300, 12)) * draw.random((300, 1)) * np.linspace(3, 0.2, 12)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)] + [rows[3], rows[3]]
    rows += [(2000, [0.0] * 12), (2001, [1.5, 2.5]), (2002, None), (2003, [NAN] * 12), (2004, [1.0] * 11 + [None]), (2006, [float("inf")] * 12)]
    return rows


def _usable(rows, scale):
    """Whole-number vectors by id, filled up with zeros, repeated rows once."""
    good = {(i, tuple(v)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    return [(i, np.floor(scale * np.array(v + (0.0,) * (12 - len(v)))).astype(int)) for i, v in sorted(good)]


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 20, "query_rows": 7, "head": 3}])
def test_largest_products(spark, vectors, sizes):
    df = _vectors(spark, vectors)
    found = inner_product.largest_products(df, df.where("vec_id % 10 = 0"), top=5, **sizes).collect()
    points = _usable(vectors, 256)
    expected = []
    for q, v in points:
        if q % 10 == 0:
            best = sorted((-int(v @ w), i) for i, w in points if i != q)[:5]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_largest_products_few_rows(spark):
    df = _vectors(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (None, [1.0, 1.0]), (5, None)])
    assert [tuple(r) for r in inner_product.largest_products(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 256)]
    assert inner_product.largest_products(df.limit(0), df).count() == 0
    assert inner_product.largest_products(df, df.limit(0)).count() == 0


def test_whitening(spark, vectors):
    found = {r.vec_id: r for r in whitening.whiten(_vectors(spark, vectors), components=6).distinct().collect()}
    points = [(i, x + 1_000_000) for i, x in _usable(vectors, 64)]
    fit = np.unique([x for _, x in points], axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(found) == {i for i, _ in points}
    for i, x in points:
        row = found[i]
        assert (row.n, row.deviation) == (n, int(((n * x - total) ** 2).sum()))
        expected = (x - total / n) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
        assert np.allclose(np.abs(row.whitened), np.abs(expected), atol=1e-8)
        assert np.allclose(row.explained, values[::-1][:6] / values.sum(), rtol=1e-9)
        assert row.identity_error < 1e-9


def test_whitening_without_variance(spark):
    rows = whitening.whiten(_vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)])).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened, r.identity_error) for r in sorted(rows)] == [(1, 1, 0, [None] * 2, None), (2, 1, 0, [None] * 2, None)]
    assert whitening.whiten(_vectors(spark, []).limit(0)).count() == 0
    line = whitening.whiten(_vectors(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])])).collect()
    assert all(abs(abs(r.whitened[0]) - 1) < 1e-9 and r.whitened[1] is None for r in line)


def test_rank_one_updates_of_equal_values():
    draw = np.random.default_rng(2)
    values, basis, matrix = np.zeros(9), np.eye(9), np.zeros((9, 9))
    for direction in [*draw.integers(-3, 4, (5, 9)).astype(float)] * 3:
        values, basis = whitening.add_direction(values, basis, direction)
        matrix += np.outer(direction, direction)
    assert np.allclose(basis.T @ basis, np.eye(9), atol=1e-12)
    assert np.allclose(basis @ np.diag(values) @ basis.T, matrix, atol=1e-2 * values[-1])


DOCS = "doc_id long, text string, rank string, weight string"


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("runs", [1, 2])
def test_resampling(spark, runs):
    """Made-up texts, some worded like the target; nulls, repeated ids and a long text among them."""
    draw = np.random.default_rng(4)
    common, wanted = [f"w{i}" for i in range(50)], ["Straße", "Ärger", "T9", "x1"]
    texts = [" ".join(draw.choice(common + wanted * (n % 5), 30)) for n in range(200)]
    texts += [None, "", "!?", "one-two_three\x00four", "long " * 50_000]
    rows = [(n, t, "r", "w") for n, t in enumerate(texts)] + [(None, texts[0], "r", "w"), (3, texts[3], "r", "w")]
    target = [" ".join(wanted * 5), None, "w1"]
    found = importance.resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), percent=25, runs=runs)

    def features(text):
        words = _words(text)
        return [" ".join(words[i : i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]

    def buckets(text):
        return [zlib.crc32(f.encode()) % 10_000 for f in features(text)]

    s, t = Counter(b for r in rows for b in buckets(r[1])), Counter(b for text in target for b in buckets(text))
    size, aim = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    expected = []
    for doc_id, text, *_ in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in buckets(text)]
        weight, score = sum(gains) // len(gains) if gains else 0, None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([doc_id, len(_words(text)), len(gains), weight, score, None])
    able = sorted((r for r in expected if r[4] is not None and r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(able[: len(able) * 25 // 100], 1):
        row[5] = place
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected))


def test_resampling_without_rows(spark):
    empty, texts = spark.createDataFrame([], DOCS), spark.createDataFrame([("a b",)], "text string")
    assert importance.resample(empty, texts).count() == 0
    few = spark.createDataFrame([(1, "a b", None, None)], DOCS)
    assert [r["rank"] for r in importance.resample(few, texts.limit(0)).collect()] == [None]


def test_place_among_many_ties(spark):
    keys = spark.range(500).select((F.col("id") % 3).alias("score"), (F.col("id") % 100).alias("doc_id"))
    order = sorted(((r.score, r.doc_id) for r in keys.collect()), key=lambda k: (-k[0], k[1]))
    assert [importance.select_place(keys, place, pivots=3) for place in (1, 250, 500)] == [order[0], order[249], order[499]]
