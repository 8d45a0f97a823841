"""Physical plans: one scan per source table, pruned columns, no Python rows,
no Cartesian products, rule filters below the joins."""

from __future__ import annotations

import pytest

from applens.plans import profiles, reports
from applens.plans.applicants import clean_rows, raw_rows

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: reports.public_servant_household_share_of(clean_rows(spark, d)),
        lambda spark, d: reports.band_shares_of(clean_rows(spark, d)),
        lambda spark, d: profiles.column_means_of(raw_rows(spark, d)),
        lambda spark, d: reports.partner_outcome_counts_of(clean_rows(spark, d)),
    ],
)
def test_five_scans_and_no_slow_operators(spark, small_dir, build):
    plan = _plan(build(spark, small_dir))
    assert plan.count("FileScan parquet") == 5
    for op in FORBIDDEN:
        assert op not in plan


def test_unused_columns_are_not_read(spark, small_dir):
    plan = _plan(reports.orientation_counts_of(clean_rows(spark, small_dir)))
    assert "PIBMUNICIPIO" not in plan and "TEMPOCPF" not in plan
    assert "ORIENTACAO_SEXUAL" in plan


def test_rule_filters_sit_below_the_joins(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.partner_outcome_counts_of(clean_rows(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    first_join = plan.index("SortMergeJoin")
    # Nothing is filtered above the joins: every rule runs on its own table first.
    assert "Filter" not in plan[:first_join]
    below = plan[first_join:]
    for column in ("QTDEMAIL", "ESTIMATIVARENDA", "FUNCIONARIOPUBLICOCASA", "IDHMUNICIPIO"):
        assert column in below
    assert "Exchange hashpartitioning(HS_CPF" in plan
