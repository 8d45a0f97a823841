"""Rules and reports on rows sitting exactly on every edge."""

from __future__ import annotations

from applens.operators.rules import filter_in_domain, filter_positive, filter_range, keep_passing
from applens.plans import audits, profiles, reports
from tests.edge_rows import edge_rows


def _keys(df):
    return sorted(r[0] for r in df.select("HS_CPF").collect())


def test_filters(spark):
    raw = edge_rows(spark)
    assert filter_positive(raw).count() == 11
    assert filter_in_domain(raw).count() == 15
    assert filter_range(raw).count() == 15
    assert _keys(keep_passing(raw)) == [f"e{i:02d}" for i in range(1, 10)]


def test_cleaning_is_idempotent(spark):
    clean = keep_passing(edge_rows(spark))
    assert _keys(keep_passing(clean)) == _keys(clean)


def test_single_value_reports(spark):
    clean = keep_passing(edge_rows(spark))
    assert sorted(tuple(r) for r in reports.orientation_counts_of(clean).collect() if r[0]) == [
        ("BI", 1), ("HETERO", 5), ("HOMO", 1), ("PAN", 1)
    ]
    assert [tuple(r) for r in reports.orientation_counts_of(clean).collect() if r[0] is None] == [(None, 0)]
    assert tuple(reports.email_count_range_of(clean).first()) == (2.0, 10.0)
    assert reports.high_income_count_of(clean).first()["n"] == 1
    assert reports.welfare_count_of(clean).first()["n"] == 2
    assert reports.near_risk_high_income_count_of(clean).first()["n"] == 1
    share = reports.public_servant_household_share_of(clean).first()
    assert (share["n"], share["total"]) == (1, 9)


def test_band_shares(spark):
    clean = keep_passing(edge_rows(spark))
    bands = {r["band_lo"]: r["n"] for r in reports.band_shares_of(clean).collect()}
    assert bands == {0: 2, 10: 1, 20: 0, 30: 0, 40: 0, 50: 0, 60: 0, 70: 6, 80: 0, 90: 0}
    rows = reports.band_shares_of(clean).collect()
    assert sum(r["n"] for r in rows) == rows[0]["total"] == 9
    union = sorted((r["band_lo"], r["n"]) for r in reports.idh_low_band_union_of(clean).collect())
    assert union == [(0, 2), (10, 1), (20, 0)]


def test_union_keeps_equal_counts_and_drops_repeated_bands(spark):
    clean = keep_passing(edge_rows(spark))
    stacked = reports.idh_low_band_union_of(clean, bands=((20, 30), (30, 40), (20, 30)))
    assert sorted((r["band_lo"], r["n"]) for r in stacked.collect()) == [(20, 0), (30, 0)]


def test_flagship(spark):
    clean = keep_passing(edge_rows(spark))
    got = {(r[0], r[1]): r[2] for r in reports.partner_outcome_counts_of(clean).collect()}
    assert got == {(0.0, 0.0): 6, (1.0, 1.0): 1, (0.0, None): 0}


def test_raw_means(spark):
    means = {r[0]: r[1] for r in profiles.column_means_of(edge_rows(spark)).collect()}
    assert means["QTDEMAIL"] == -622.125
    assert abs(means["TARGET"] - 1 / 15) < 1e-15
    assert means["TEMPOCPF"] is None


def test_rule_failures_add_up(spark):
    raw = edge_rows(spark)
    failures = {r["rule"]: (r["failed"], r["total"]) for r in audits.rule_failures_of(raw).collect()}
    assert failures["any"] == (7, 16)
    hist = {r["rules_broken"]: r["rows"] for r in audits.rules_broken_histogram_of(raw).collect()}
    assert len(hist) == 14 and hist[0] == 9 and sum(hist.values()) == 16


def test_empty_input(spark):
    empty = keep_passing(edge_rows(spark)).where("1 = 0")
    assert reports.orientation_counts_of(empty).count() == 0
    assert tuple(reports.email_count_range_of(empty).first()) == (None, None)
    assert reports.high_income_count_of(empty).first()["n"] == 0
    assert tuple(reports.public_servant_household_share_of(empty).first()) == (0, 0, None)
    assert all(r["pct"] is None for r in reports.band_shares_of(empty).collect())
    summary = reports.report_scalars_summary_of(empty).first()
    assert summary["clean_rows"] == 0 and summary["public_servant_pct"] is None
