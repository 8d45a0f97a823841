"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import bisect

from applens.plans import audits, profiles
from applens.plans.applicants import clean_rows, raw_rows
from applens.schema import MEASURES


def test_approx_quantiles_rank_error(spark, odd_dir):
    clean = clean_rows(spark, odd_dir)
    approx = {r["column_name"]: r for r in profiles.approx_quantiles_of(clean).collect()}
    columns = clean.select(*MEASURES).collect()
    for i, m in enumerate(MEASURES):
        values = sorted(r[i] for r in columns if r[i] is not None)
        n = len(values)
        assert approx[m]["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = approx[m][name]
            if n == 0:
                assert v is None
                continue
            assert v in values
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            # Some rank held by v lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (m, name)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    raw = raw_rows(spark, odd_dir)
    exact = audits.distinct_counts_of(raw).first()
    est = audits.approx_distinct_of(raw).first()
    assert abs(est["raw_keys_est"] - exact["raw_keys"]) <= 0.05 * exact["raw_keys"]
    assert abs(est["clean_keys_est"] - exact["clean_keys"]) <= 0.05 * exact["clean_keys"]
    empty = audits.approx_distinct_of(raw.where("1 = 0")).first()
    assert (empty["raw_keys_est"], empty["clean_keys_est"]) == (0.0, 0.0)
