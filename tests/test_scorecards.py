"""Value bands, weight of evidence and stability index against a small pandas version."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from applens.plans.scorecards import BASELINE_UNTIL, scorecard_bins_of, stability_index_of
from tests.compare import same_rows

SCHEMA = "TARGET double, QTDEMAIL double, QTDCELULAR double, TEMPOCPF double, LOAD_TS_BASIC timestamp"
COLUMNS = ("QTDEMAIL", "QTDCELULAR", "TEMPOCPF")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Made-up clean rows: many ties, nulls, a column without values and outcomes other than 0 and 1."""
    draw = np.random.default_rng(8)
    size = 470
    emails = np.where(draw.random(size) < 0.1, np.nan, draw.integers(0, 12, size))
    days = [dt.datetime(2026, 3, 1) + dt.timedelta(days=int(d)) for d in draw.integers(0, 60, size)]
    return pd.DataFrame({
        "TARGET": draw.choice([0.0, 0.0, 1.0, 7.0, np.nan], size), "QTDEMAIL": emails, "QTDCELULAR": draw.standard_normal(size).round(2),
        "TEMPOCPF": np.nan, "LOAD_TS_BASIC": days,
    })


def _frame(spark, rows: pd.DataFrame):
    def cell(v):
        return v.to_pydatetime() if isinstance(v, pd.Timestamp) else None if math.isnan(v) else v

    cells = [tuple(map(cell, r)) for r in rows.itertuples(index=False)]
    return spark.createDataFrame(cells, SCHEMA)


def _bands(values: pd.Series, learned: pd.Series) -> pd.Series:
    known = sorted(learned.dropna())
    cuts = sorted({known[-(-len(known) * k // 10) - 1] for k in range(1, 10)}) if known else []
    return values.map(lambda v: 0 if math.isnan(v) else 1 + sum(v > c for c in cuts))


def test_scorecard_bins(spark, rows):
    labelled = rows[rows.TARGET.isin([0, 1])]
    want = []
    for column in COLUMNS:
        bands, found = _bands(labelled[column], labelled[column]), []
        for band, part in labelled.groupby(bands):
            paid, unpaid = int((part.TARGET == 0).sum()), int((part.TARGET == 1).sum())
            p, u = paid / (labelled.TARGET == 0).sum(), unpaid / (labelled.TARGET == 1).sum()
            low, high = (None, None) if band == 0 else (part[column].min(), part[column].max())
            found.append([column, band, low, high, paid, unpaid, math.log(p / u) if p and u else None, p - u])
        ivs = [r[7] * r[6] for r in found if r[6] is not None]
        want += [(*r[:7], sum(ivs) if ivs else None) for r in found]
    got = scorecard_bins_of(_frame(spark, rows), COLUMNS).collect()
    assert same_rows(got, want) is None
    assert scorecard_bins_of(_frame(spark, rows[:0]), COLUMNS).count() == 0


@pytest.mark.parametrize("months", [(3, 4), (3,), (4,)])
def test_stability_index(spark, rows, months):
    used = rows[rows.LOAD_TS_BASIC.dt.month.isin(months)]
    early = used.LOAD_TS_BASIC < BASELINE_UNTIL.replace(tzinfo=None)
    want = []
    for column in COLUMNS:
        bands, psi = _bands(used[column], used[column][early]), None
        if early.any() and not early.all():
            shares = [((bands[early] == n).mean() or 0.0001, (bands[~early] == n).mean() or 0.0001) for n in set(bands)]
            psi = sum((c - b) * math.log(c / b) for b, c in shares)
        want.append((column, int(early.sum()), int((~early).sum()), psi))
    assert same_rows(stability_index_of(_frame(spark, used), measures=COLUMNS).collect(), want) is None
