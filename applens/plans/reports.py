"""Portfolio reports over the clean applicant rows.

The eight classic reports (counts by orientation, e-mail range, high income,
welfare, public-servant share, development-index bands, near-risk high income
and the flagship partner/outcome counts) plus outcome breakdowns built on
them. Each ``*_of`` function takes the wide rows as a DataFrame; the function
of the same name without the suffix reads a delivery folder.

Thresholds are parameters whose defaults are the report definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applens.functions.time import utc_month
from applens.operators.aggregates import in_band
from applens.operators.aggregates import (
    band_edges,
    band_rows,
    count_by,
    count_non_null,
    count_where,
    flag_share,
    min_max,
    pct,
    stack_results,
)
from applens.operators.factorized import factorized_counts, factorized_total
from applens.plans.applicants import (
    CLEAN_VIEW,
    applicant_rows,
    count_sides,
    clean_rows,
    clean_rows_of,
    raw_rows,
    register_views,
)
from applens.schema import BASIC, CATEGORY, EMPLOYMENT, HOUSEHOLD, INCOME as INCOME_TABLE, KEY, LOAD_TS, REGIONAL, TABLES, TARGET
from applens.sources.tables import read_source_tables
from applens.sources.output import output_root, write_output, written_once

# Report thresholds.
HIGH_INCOME = 10000.0
PARTNER_REPORT_INCOME = 5000.0
NEAR_RISK_DISTANCE = 5.0
NEAR_RISK_INCOME = 7000.0
IDH_BANDS = band_edges(0, 100, 10)
INCOME_BANDS = ((0.0, 1000.0), (1000.0, 2000.0), (2000.0, 5000.0), (5000.0, 7000.0), (7000.0, 10000.0), (10000.0, None))

PARTNER = "SOCIOEMPRESA"
INCOME = "ESTIMATIVARENDA"
EMAILS = "QTDEMAIL"
WELFARE = "BOLSAFAMILIA"
PUBLIC_SERVANT_HOUSEHOLD = "FUNCIONARIOPUBLICOCASA"
IDH = "IDHMUNICIPIO"
RISK_DISTANCE = "DISTZONARISCO"


def _band_index(column: str, bands) -> Column:
    """Index of the half-open band holding ``column`` (null outside every band)."""
    c = F.col(column)
    expr = F.lit(None).cast("int")
    for i, (lo, hi) in reversed(list(enumerate(bands))):
        expr = F.when(in_band(c, lo, hi), F.lit(i)).otherwise(expr)
    return expr


def _per_band(spark: SparkSession, counted: DataFrame, bands, names: list[str], edge_type: str) -> DataFrame:
    """One row per band (empty bands included) from counts grouped by ``_band``.

    The band grid has one row per band, fixed by the report definition.
    """
    rows = [(i, float(lo), None if hi is None else float(hi)) for i, (lo, hi) in enumerate(bands)]
    grid = spark.createDataFrame(rows, "_band int, band_lo double, band_hi double")
    joined = grid.join(F.broadcast(counted.where(F.col("_band").isNotNull())), "_band", "left")
    return joined.select(
        F.col("band_lo").cast(edge_type).alias("band_lo"),
        F.col("band_hi").cast(edge_type).alias("band_hi"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
        "_band",
    ).orderBy("_band").drop("_band")


def _is(column: str, value: float) -> Column:
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


# Report 1 ---------------------------------------------------------------


def orientation_counts_of(clean: DataFrame) -> DataFrame:
    """Clean rows per orientation text as stored; the null group counts 0."""
    return count_by(clean, [CATEGORY], CATEGORY)


def orientation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 1: clean applicant rows per declared orientation category.

    Counted without building the join: per-key counts of each table's clean
    rows are multiplied (see :mod:`applens.operators.factorized`).
    """
    sides = count_sides(
        read_source_tables(spark, source_dir),
        group_by={BASIC: [CATEGORY]},
        counts={BASIC: {"n": F.col(CATEGORY).isNotNull()}},
    )
    return factorized_counts(sides, KEY).select(CATEGORY, "n")


# Report 2 ---------------------------------------------------------------


def email_count_range_of(clean: DataFrame) -> DataFrame:
    return min_max(clean, EMAILS)


def email_count_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 2: least and greatest number of e-mail addresses (numeric order)."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        mins={BASIC: {"min_value": F.col(EMAILS)}},
        maxs={BASIC: {"max_value": F.col(EMAILS)}},
    )
    return factorized_total(sides, KEY).select("min_value", "max_value")


# Report 3 ---------------------------------------------------------------


def high_income_count_of(clean: DataFrame, threshold: float = HIGH_INCOME) -> DataFrame:
    return count_where(clean, F.col(INCOME) > F.lit(threshold))


def high_income_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 3: clean rows with estimated income strictly above 10000."""
    sides = count_sides(read_source_tables(spark, source_dir), conditions={INCOME_TABLE: F.col(INCOME) > F.lit(HIGH_INCOME)})
    return factorized_total(sides, KEY).select(F.col("rows").alias("n"))


# Report 4 ---------------------------------------------------------------


def welfare_count_of(clean: DataFrame) -> DataFrame:
    return count_where(clean, F.col(WELFARE) == F.lit(1.0))


def welfare_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 4: clean rows receiving the family welfare benefit."""
    sides = count_sides(read_source_tables(spark, source_dir), conditions={INCOME_TABLE: F.col(WELFARE) == F.lit(1.0)})
    return factorized_total(sides, KEY).select(F.col("rows").alias("n"))


# Denominators of reports 5 and 6 -----------------------------------------


def non_null_counts_of(raw: DataFrame, columns: tuple[str, ...] = (IDH, PUBLIC_SERVANT_HOUSEHOLD)) -> DataFrame:
    return count_non_null(raw, columns)


def non_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a usable value in the development index and the public-servant flag."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        rules=None,
        counts={REGIONAL: {IDH: F.col(IDH).isNotNull()}, HOUSEHOLD: {PUBLIC_SERVANT_HOUSEHOLD: F.col(PUBLIC_SERVANT_HOUSEHOLD).isNotNull()}},
    )
    total = factorized_total(sides, KEY)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in (IDH, PUBLIC_SERVANT_HOUSEHOLD)]
    return total.select(F.inline(F.array(*rows)))


# Report 5 ---------------------------------------------------------------


def public_servant_household_share_of(clean: DataFrame) -> DataFrame:
    return flag_share(clean, PUBLIC_SERVANT_HOUSEHOLD, 1.0)


def public_servant_household_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 5: percentage of clean rows with a public servant in the household."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        counts={HOUSEHOLD: {"n": F.col(PUBLIC_SERVANT_HOUSEHOLD) == F.lit(1.0), "total": F.col(PUBLIC_SERVANT_HOUSEHOLD).isNotNull()}},
    )
    total = factorized_total(sides, KEY)
    return total.select("n", "total", pct(F.col("n"), F.col("total")).alias("pct"))


def public_servant_share_by_outcome_of(clean: DataFrame) -> DataFrame:
    return clean.groupBy(TARGET).agg(
        F.count_if(_is(PUBLIC_SERVANT_HOUSEHOLD, 1.0)).alias("n"),
        F.count(F.col(PUBLIC_SERVANT_HOUSEHOLD)).alias("total"),
    ).select(TARGET, "n", "total", pct(F.col("n"), F.col("total")).alias("pct"))


def public_servant_share_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 5 per repayment outcome."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        group_by={BASIC: [TARGET]},
        counts={HOUSEHOLD: {"n": F.col(PUBLIC_SERVANT_HOUSEHOLD) == F.lit(1.0), "total": F.col(PUBLIC_SERVANT_HOUSEHOLD).isNotNull()}},
    )
    counted = factorized_counts(sides, KEY)
    return counted.select(TARGET, "n", "total", pct(F.col("n"), F.col("total")).alias("pct"))


# Report 6 ---------------------------------------------------------------


def band_shares_of(
    df: DataFrame, column: str = IDH, bands: list[tuple[float, float]] | tuple = tuple(IDH_BANDS)
) -> DataFrame:
    """Count and percentage per half-open band; ``total`` counts all non-null values."""
    out = band_rows(
        df,
        column,
        bands,
        {"n": F.lit(True)},
        totals={"total": F.count(F.col(column))},
    )
    return out.select("band_lo", "band_hi", "n", "total", pct(F.col("n"), F.col("total")).alias("pct"))


def idh_band_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 6: clean rows per development-index band of width ten, with shares."""
    return _idh_band_shares(spark, read_source_tables(spark, source_dir), IDH_BANDS)


def _idh_band_shares(spark: SparkSession, frames, bands) -> DataFrame:
    sides = count_sides(
        frames,
        derive={REGIONAL: {"_band": _band_index(IDH, bands)}},
        group_by={REGIONAL: ["_band"]},
        counts={REGIONAL: {"nonnull": F.col(IDH).isNotNull()}},
    )
    counted = factorized_counts(sides, KEY)
    # The band grid and the counted groups (one per band plus one for values
    # outside every band) are a handful of rows: the total is a window over
    # all of them, taken before the outside group is dropped.
    rows = [(i, float(lo), float(hi)) for i, (lo, hi) in enumerate(bands)]
    grid = spark.createDataFrame(rows, "_band int, band_lo double, band_hi double")
    everything = Window.partitionBy()
    joined = grid.join(counted, "_band", "full").select(
        "_band",
        "band_lo",
        "band_hi",
        F.coalesce(F.col("rows"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("nonnull").over(everything), F.lit(0)).cast("long").alias("total"),
    )
    per_band = joined.where(F.col("band_lo").isNotNull()).orderBy("_band")
    return per_band.select(
        F.col("band_lo").cast("int").alias("band_lo"),
        F.col("band_hi").cast("int").alias("band_hi"),
        F.col("n").cast("long").alias("n"),
        "total",
        pct(F.col("n"), F.col("total")).alias("pct"),
    )


def idh_low_band_union_of(clean: DataFrame, bands: tuple = ((0, 10), (10, 20), (20, 30))) -> DataFrame:
    """Each band computed on its own, results stacked without duplicate rows."""
    return stack_results([band_shares_of(clean, IDH, [band]) for band in bands])


def idh_low_band_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of the three lowest development bands, stacked as a union."""
    frames = read_source_tables(spark, source_dir)
    return stack_results([_idh_band_shares(spark, frames, [band]) for band in ((0, 10), (10, 20), (20, 30))])


def welfare_share_by_idh_band_of(clean: DataFrame) -> DataFrame:
    out = band_rows(clean, IDH, IDH_BANDS, {"rows": F.lit(True), "welfare": F.col(WELFARE) == F.lit(1.0)})
    return out.select("band_lo", "band_hi", "rows", "welfare", pct(F.col("welfare"), F.col("rows")).alias("pct"))


def welfare_share_by_idh_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean rows receiving family welfare per development band."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        derive={REGIONAL: {"_band": _band_index(IDH, IDH_BANDS)}},
        group_by={REGIONAL: ["_band"]},
        counts={INCOME_TABLE: {"welfare": F.col(WELFARE) == F.lit(1.0)}},
    )
    per_band = _per_band(spark, factorized_counts(sides, KEY), IDH_BANDS, ["rows", "welfare"], "int")
    return per_band.withColumn("pct", pct(F.col("welfare"), F.col("rows")))


# Report 7 ---------------------------------------------------------------


def near_risk_high_income_count_of(
    clean: DataFrame, distance: float = NEAR_RISK_DISTANCE, income: float = NEAR_RISK_INCOME
) -> DataFrame:
    return count_where(clean, (F.col(RISK_DISTANCE) < F.lit(distance)) & (F.col(INCOME) > F.lit(income)))


def near_risk_high_income_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 7: clean rows near a risk zone (< 5) with income above 7000."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        conditions={
            BASIC: F.col(RISK_DISTANCE) < F.lit(NEAR_RISK_DISTANCE),
            INCOME_TABLE: F.col(INCOME) > F.lit(NEAR_RISK_INCOME),
        },
    )
    return factorized_total(sides, KEY).select(F.col("rows").alias("n"))


# Report 8, the flagship ---------------------------------------------------


def partner_outcome_counts_of(clean: DataFrame, income: float = PARTNER_REPORT_INCOME) -> DataFrame:
    """Clean rows with income above ``income``, counted per partner flag and outcome.

    ``n`` counts rows with a non-null outcome, so a null-outcome group shows 0.
    """
    return count_by(clean.where(F.col(INCOME) > F.lit(income)), [PARTNER, TARGET], TARGET)


def partner_outcome_counts(frames: dict[str, DataFrame], income: float = PARTNER_REPORT_INCOME) -> DataFrame:
    """The flagship counts straight from the source tables, without building the join.

    Each table keeps its clean rows (and income above ``income``), counted per
    key and per outcome (basic) or partner flag (employment); joined per key
    and multiplied, these give the same numbers as counting the joined rows.
    """
    sides = count_sides(
        frames,
        conditions={INCOME_TABLE: F.col(INCOME) > F.lit(income)},
        group_by={BASIC: [TARGET], EMPLOYMENT: [PARTNER]},
        counts={BASIC: {"n": F.col(TARGET).isNotNull()}},
    )
    return factorized_counts(sides, KEY).select(PARTNER, TARGET, "n")


PARTNER_OUTCOME_SQL = f"""
SELECT {PARTNER}, {TARGET}, count({TARGET}) AS n
FROM {CLEAN_VIEW}
WHERE {INCOME} > {PARTNER_REPORT_INCOME}
GROUP BY {PARTNER}, {TARGET}
"""


def partner_outcome_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagship report, from the source tables to a written result.

    Builds raw and clean rows, registers them for SQL, counts clean rows with
    income above 5000 per partner flag and outcome, and writes the result as
    a new version of ``output_dir``; the returned DataFrame reads it back.
    """
    frames = read_source_tables(spark, source_dir)
    raw = applicant_rows(frames)
    register_views(raw, clean_rows_of(raw))
    target = write_output(
        partner_outcome_counts(frames).coalesce(1),
        output_dir or output_root(spark, "partner_outcome_report", source_dir),
    )
    return spark.read.parquet(target)


def sql_over_applicant_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register raw and clean rows as SQL views and answer the flagship through SQL."""
    raw = raw_rows(spark, source_dir)
    register_views(raw, clean_rows_of(raw))
    return spark.sql(PARTNER_OUTCOME_SQL)


def outcome_partner_rollup_of(clean: DataFrame, income: float = PARTNER_REPORT_INCOME) -> DataFrame:
    """Flagship counts with subtotals per partner flag and a grand total.

    One ``rollup`` aggregation; ``grouping_id`` tells the levels apart, so a
    genuine null partner flag is not mistaken for a subtotal. The grand total
    is summed from the pair rows so that it exists (as 0) even on empty input;
    both branches share the rollup's shuffle.
    """
    rolled = (
        clean.where(F.col(INCOME) > F.lit(income))
        .rollup(PARTNER, TARGET)
        .agg(F.count(F.col(TARGET)).alias("n"), F.grouping_id().alias("_level"))
    )
    levels = rolled.where(F.col("_level") < 3).select(
        F.when(F.col("_level") == 0, F.lit("pair")).otherwise(F.lit("partner")).alias("level"), PARTNER, TARGET, "n"
    )
    total = rolled.where(F.col("_level") == 0).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
    return levels.unionByName(
        total.select(
            F.lit("all").alias("level"),
            F.lit(None).cast("double").alias(PARTNER),
            F.lit(None).cast("double").alias(TARGET),
            "n",
        )
    )


def outcome_partner_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship counts with per-partner subtotals and a grand total."""
    pairs = partner_outcome_counts(read_source_tables(spark, source_dir))
    partners = pairs.groupBy(PARTNER).agg(F.sum("n").cast("long").alias("n"))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
    none = F.lit(None).cast("double")
    return (
        pairs.select(F.lit("pair").alias("level"), PARTNER, TARGET, "n")
        .unionByName(partners.select(F.lit("partner").alias("level"), PARTNER, none.alias(TARGET), "n"))
        .unionByName(total.select(F.lit("all").alias("level"), none.alias(PARTNER), none.alias(TARGET), "n"))
    )


def outcome_partner_crosstab_of(clean: DataFrame, income: float = PARTNER_REPORT_INCOME) -> DataFrame:
    """One row per partner flag; paid, unpaid and other outcomes as columns."""
    t = F.col(TARGET)
    return (
        clean.where(F.col(INCOME) > F.lit(income))
        .groupBy(PARTNER)
        .agg(
            F.count_if(_is(TARGET, 0.0)).alias("paid"),
            F.count_if(_is(TARGET, 1.0)).alias("unpaid"),
            F.count_if(t.isNull() | ~t.isin(0.0, 1.0)).alias("other"),
        )
    )


def outcome_partner_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship counts as a table: partner flag by repayment outcome."""
    t = F.col(TARGET)
    sides = count_sides(
        read_source_tables(spark, source_dir),
        conditions={INCOME_TABLE: F.col(INCOME) > F.lit(PARTNER_REPORT_INCOME)},
        group_by={EMPLOYMENT: [PARTNER]},
        counts={BASIC: {"paid": t == F.lit(0.0), "unpaid": t == F.lit(1.0), "other": t.isNull() | ~t.isin(0.0, 1.0)}},
    )
    return factorized_counts(sides, KEY).select(PARTNER, "paid", "unpaid", "other")


# Single-value reports in one pass ----------------------------------------


def report_scalars_summary_of(clean: DataFrame) -> DataFrame:
    """Reports 2, 3, 4, 5 and 7 plus the clean row count, from one aggregation."""
    agg = clean.agg(
        F.min(EMAILS).alias("min_emails"),
        F.max(EMAILS).alias("max_emails"),
        F.count_if(F.coalesce(F.col(INCOME) > F.lit(HIGH_INCOME), F.lit(False))).alias("high_income_n"),
        F.count_if(_is(WELFARE, 1.0)).alias("welfare_n"),
        F.count_if(_is(PUBLIC_SERVANT_HOUSEHOLD, 1.0)).alias("_ps_n"),
        F.count(F.col(PUBLIC_SERVANT_HOUSEHOLD)).alias("_ps_total"),
        F.count_if(
            F.coalesce(
                (F.col(RISK_DISTANCE) < F.lit(NEAR_RISK_DISTANCE)) & (F.col(INCOME) > F.lit(NEAR_RISK_INCOME)),
                F.lit(False),
            )
        ).alias("near_risk_high_income_n"),
        F.count(F.lit(1)).alias("clean_rows"),
    )
    return agg.select(
        "min_emails",
        "max_emails",
        "high_income_n",
        "welfare_n",
        pct(F.col("_ps_n"), F.col("_ps_total")).alias("public_servant_pct"),
        "near_risk_high_income_n",
        "clean_rows",
    )


def report_scalars_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row portfolio summary carrying every single-value report.

    One factorised pass: every count is a product of per-key counts, the
    e-mail range a minimum and maximum of per-key extremes.
    """
    sides = count_sides(
        read_source_tables(spark, source_dir),
        counts={
            BASIC: {"_near": F.col(RISK_DISTANCE) < F.lit(NEAR_RISK_DISTANCE)},
            INCOME_TABLE: {
                "high_income_n": F.col(INCOME) > F.lit(HIGH_INCOME),
                "welfare_n": F.col(WELFARE) == F.lit(1.0),
                "_rich": F.col(INCOME) > F.lit(NEAR_RISK_INCOME),
            },
            HOUSEHOLD: {
                "_ps_n": F.col(PUBLIC_SERVANT_HOUSEHOLD) == F.lit(1.0),
                "_ps_total": F.col(PUBLIC_SERVANT_HOUSEHOLD).isNotNull(),
            },
        },
        mins={BASIC: {"min_emails": F.col(EMAILS)}},
        maxs={BASIC: {"max_emails": F.col(EMAILS)}},
    )
    basic, income = TABLES.index(BASIC), TABLES.index(INCOME_TABLE)
    totals = factorized_total(sides, KEY, products={"near_risk_high_income_n": {basic: "_near", income: "_rich"}})
    return totals.select(
        "min_emails",
        "max_emails",
        "high_income_n",
        "welfare_n",
        pct(F.col("_ps_n"), F.col("_ps_total")).alias("public_servant_pct"),
        "near_risk_high_income_n",
        F.col("rows").alias("clean_rows"),
    )


# Outcome breakdowns -------------------------------------------------------


def _outcome_rates(frame: DataFrame) -> DataFrame:
    return frame.withColumn("unpaid_pct", pct(F.col("unpaid"), F.col("paid") + F.col("unpaid")))


def _outcome_counts() -> dict[str, Column]:
    return {"rows": F.lit(True), "paid": F.col(TARGET) == F.lit(0.0), "unpaid": F.col(TARGET) == F.lit(1.0)}


def _outcome_rate_by_band(spark: SparkSession, frames, table: str, column: str, bands) -> DataFrame:
    """Rows, paid, unpaid and unpaid share per band, counted without building the join."""
    sides = count_sides(
        frames,
        derive={table: {"_band": _band_index(column, bands)}},
        group_by={table: ["_band"]},
        counts={BASIC: {"paid": F.col(TARGET) == F.lit(0.0), "unpaid": F.col(TARGET) == F.lit(1.0)}},
    )
    per_band = _per_band(spark, factorized_counts(sides, KEY), bands, ["rows", "paid", "unpaid"], "double")
    return _outcome_rates(per_band)


def outcome_rate_by_band_of(clean: DataFrame, column: str, bands) -> DataFrame:
    """Rows, paid, unpaid and unpaid share per band of ``column`` (edges as doubles)."""
    return _outcome_rates(band_rows(clean, column, bands, _outcome_counts(), edge_type="double"))


def outcome_rate_by_income_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment outcome per estimated-income band (report thresholds as edges)."""
    return _outcome_rate_by_band(spark, read_source_tables(spark, source_dir), INCOME_TABLE, INCOME, INCOME_BANDS)


def outcome_rate_by_idh_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment outcome per development-index band of width ten."""
    return _outcome_rate_by_band(spark, read_source_tables(spark, source_dir), REGIONAL, IDH, IDH_BANDS)


def orientation_outcome_rates_of(clean: DataFrame) -> DataFrame:
    return _outcome_rates(
        clean.groupBy(CATEGORY).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_is(TARGET, 0.0)).alias("paid"),
            F.count_if(_is(TARGET, 1.0)).alias("unpaid"),
        )
    )


def orientation_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fairness audit: repayment outcome per declared orientation as stored."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        group_by={BASIC: [CATEGORY]},
        counts={BASIC: {"paid": F.col(TARGET) == F.lit(0.0), "unpaid": F.col(TARGET) == F.lit(1.0)}},
    )
    return _outcome_rates(factorized_counts(sides, KEY).select(CATEGORY, "rows", "paid", "unpaid"))


def outcome_rate_drift_by_load_month_of(clean: DataFrame) -> DataFrame:
    return _outcome_rates(
        clean.groupBy(utc_month(LOAD_TS[BASIC]).alias("load_month")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_is(TARGET, 0.0)).alias("paid"),
            F.count_if(_is(TARGET, 1.0)).alias("unpaid"),
        )
    )


def outcome_rate_drift_by_load_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid share per UTC month of the basic record's load time."""
    sides = count_sides(
        read_source_tables(spark, source_dir),
        derive={BASIC: {"load_month": utc_month(LOAD_TS[BASIC])}},
        group_by={BASIC: ["load_month"]},
        counts={BASIC: {"paid": F.col(TARGET) == F.lit(0.0), "unpaid": F.col(TARGET) == F.lit(1.0)}},
    )
    return _outcome_rates(factorized_counts(sides, KEY).select("load_month", "rows", "paid", "unpaid"))


def top_income_applicants_of(clean: DataFrame, k: int = 100) -> DataFrame:
    """Clean rows whose income rank (1 + rows with strictly greater income) is at most ``k``.

    No step sorts all rows in one task. A global top-``k`` of incomes (a
    per-partition top-k merged from at most ``k`` rows per partition) gives
    the income at place ``k`` as a scalar subquery; rows at or above it are
    kept. Ranks depend only on the income, so they are computed over the
    distinct kept incomes (at most ``k`` values) and joined back by income:
    a boundary tie shared by millions of rows still yields a ``k``-row table.
    """
    incomes = clean.where(F.col(INCOME).isNotNull()).select(INCOME)
    cutoff = incomes.orderBy(F.col(INCOME).desc()).limit(k).agg(F.min(INCOME)).scalar()
    kept = clean.where(F.col(INCOME) >= cutoff)
    above = Window.orderBy(F.col(INCOME).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        kept.groupBy(INCOME)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(INCOME, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).alias("rank"))
    )
    ranked = kept.join(F.broadcast(ranks), INCOME, "inner")
    return ranked.select(KEY, INCOME, TARGET, PARTNER, F.col("rank").cast("long").alias("rank")).where(
        F.col("rank") <= k
    )


def top_income_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 clean rows with the highest estimated income, ties at the boundary kept."""
    clean = clean_rows(spark, source_dir).select(KEY, INCOME, TARGET, PARTNER)
    return top_income_applicants_of(written_once(clean, "top_income_applicants"))
