"""Credit proposals with the facts known at the time, for audits of past decisions.

Every basic record is a proposal. The other four tables describe the applicant
and keep changing afterwards; a decision can only be judged by what they said then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators.asof import join_as_of
from applens.operators.join import check_no_clashes
from applens.operators.typing import typed_table
from applens.operators.versions import one_per_load_time
from applens.plans.applicants import with_measure_array
from applens.schema import BASIC, KEY, LOAD_TS, TABLE_TEXT_COLUMNS, TABLES
from applens.sources.tables import read_source_tables


def facts_when_recorded(frames: dict[str, DataFrame]) -> DataFrame:
    """Every row of the basic table with the latest record of each other table loaded by then.

    Facts that were not known yet are null; the proposal stays.
    """
    check_no_clashes(frames, KEY)
    known = {}
    for t in TABLES[1:]:
        versions = one_per_load_time(frames[t], KEY, LOAD_TS[t], TABLE_TEXT_COLUMNS[t])
        known[t] = typed_table(versions, t), LOAD_TS[t]
    joined = join_as_of(typed_table(frames[BASIC], BASIC), KEY, LOAD_TS[BASIC], known)
    facts = [F.col(f"{t}.{c}").alias(c) for t in TABLES[1:] for c in (*TABLE_TEXT_COLUMNS[t], LOAD_TS[t])]
    return with_measure_array(joined.select("*", *facts))


def proposal_facts_when_recorded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every credit proposal with the applicant facts already loaded when it was recorded."""
    return facts_when_recorded(read_source_tables(spark, source_dir))
