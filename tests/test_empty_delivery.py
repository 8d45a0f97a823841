"""A delivery whose five tables hold a header but no rows."""

from __future__ import annotations

import os

import pytest

from applens.plans import  profiles, reports
from applens.schema import TABLES
from applens.sources.tables import read_source_table


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-delivery"))
    for t in TABLES:
        read_source_table(spark, small_dir, t).where("1 = 0").coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


def test_reports_on_no_rows(spark, empty_dir):
    assert reports.partner_outcome_report(spark, empty_dir).count() == 0
    assert reports.orientation_counts(spark, empty_dir).count() == 0
    assert reports.high_income_count(spark, empty_dir).first()["n"] == 0
    assert tuple(reports.email_count_range(spark, empty_dir).first()) == (None, None)
    rollup = reports.outcome_partner_rollup(spark, empty_dir).collect()
    assert [(r["level"], r["n"]) for r in rollup] == [("all", 0)]
    assert [r["n"] for r in reports.idh_band_shares(spark, empty_dir).collect()] == [0] * 10


def test_profiles_keep_every_measure(spark, empty_dir):
    means = profiles.raw_column_means_profile(spark, empty_dir).collect()
    assert len(means) == 66 and all(r["mean"] is None for r in means)
    stats = profiles.measure_summary_stats(spark, empty_dir).collect()
    assert len(stats) == 66 and all(r["n"] == 0 for r in stats)
    assert profiles.measure_quantiles(spark, empty_dir).where("p50 IS NOT NULL").count() == 0
    assert profiles.measure_means_by_outcome(spark, empty_dir).count() == 132
