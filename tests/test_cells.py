"""Cells, nearest points and anonymous groups against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from applens.plans.release import RECOGNISED_BY, anonymous_groups


def _points(seed: int, count: int, equal: int) -> np.ndarray:
    """Made-up points: ``equal`` of them the same, the others with many ties in the first column."""
    draw = np.random.default_rng(seed)
    points = np.column_stack([draw.integers(0, 4, count) / 4, draw.random(count), draw.exponential(1, count)])
    points[:equal] = 0.25
    return points


@pytest.mark.parametrize("count, equal, most", [(1500, 500, 100), (300, 290, 100), (60, 0, 8192), (9, 0, 100), (0, 0, 100)])
def test_anonymous_groups(spark, count, equal, most):
    draw = np.random.default_rng(count)
    data = np.column_stack([draw.lognormal(8, 1, count).round(2), draw.integers(40, 90, count), draw.integers(1, 30, count), draw.integers(1, 5, count)]).astype(float)
    data[:equal] = (3000, 70, 5, 2)
    target = draw.choice([0.0, 1.0, 9.0], count)
    schema = ", ".join(f"{c} double" for c in (*RECOGNISED_BY, "TARGET"))
    rows = spark.createDataFrame([(*map(float, v), float(t)) for v, t in zip(data, target)], schema)
    groups = anonymous_groups(rows.withColumn("TARGET", F.when(F.col("TARGET") < 9, F.col("TARGET"))), most=most).toPandas()
    if count < 10:
        assert groups.empty
        return
    low, high = (groups[[f"{n}_{end}" for n in RECOGNISED_BY.values()]].to_numpy() for end in ("min", "max"))
    inside = ((low <= data[:, None]) & (data[:, None] <= high)).all(2)
    assert (inside.sum(1) == 1).all()
    for g, row in enumerate(groups.itertuples()):
        members = inside[:, g]
        assert (row.applicants, row.paid, row.unpaid) == (members.sum(), (target[members] == 0).sum(), (target[members] == 1).sum())
        assert row.applicants >= 10
        for column in data[members].T:
            below = [(column <= v).sum() for v in np.unique(column)]
            assert not any(10 <= b <= row.applicants - 10 for b in below)
