"""Data-quality audits of the source tables and of the joined rows.

Key audits count each key's rows in every table with one aggregation over the
union of the five key columns (partial counts are combined on the map side,
so a key holding a large share of a table costs no more than any other).
Per-table audits run one wide aggregation per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.functions.keys import key_is_short, key_is_spaced, key_is_well_formed, key_is_zero
from applens.functions.number import number
from applens.functions.time import utc_date
from applens.operators.aggregates import unpivot_row
from applens.operators.join import column_clash_frame
from applens.operators.typing import coerce_numeric
from applens.operators.rules import (
    DEFAULT_RULES,
    Rule,
    broken_rules,
    filter_in_domain,
    filter_positive,
    filter_range,
    passes_all,
    rules_broken_count,
)
from applens.operators.factorized import factorized_total
from applens.plans.applicants import count_sides, raw_rows, with_measure_array
from applens.schema import (
    BASIC,
    CATEGORY,
    CODE_COLUMNS,
    EDUCATION_SHARES,
    GENDER_SHARES,
    HOUSEHOLD,
    HOUSEHOLD_AGE_ORDER,
    HOUSEHOLD_INCOME_ORDER,
    KEY,
    LOAD_TS,
    MEASURE_TABLE,
    REGIONAL,
    TABLE_MEASURES,
    TABLES,
    TARGET,
)
from applens.sources.tables import read_source_table, read_source_tables

# Short names of the tables in per-key audit columns.
TABLE_SHORT = {t: t.replace("applicant_", "") for t in TABLES}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Raw-row filters -------------------------------------------------------------


def positive_rule_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose nine count, income and year columns are all above zero."""
    return with_measure_array(filter_positive(raw_rows(spark, source_dir)))


def domain_flag_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose welfare and household public-servant flags are 0 or 1."""
    return with_measure_array(filter_in_domain(raw_rows(spark, source_dir)))


def idh_range_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose development index lies strictly between 0 and 100."""
    return with_measure_array(filter_range(raw_rows(spark, source_dir)))


# Rule reports ----------------------------------------------------------------


def rule_failures_of(raw: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Per rule, raw rows breaking it; plus ``any``; ``total`` is the raw row count."""
    aggs = [F.count_if(~r.condition()).alias(f"f{i}") for i, r in enumerate(rules)]
    aggs += [F.count_if(~passes_all(rules)).alias("f_any"), F.count(F.lit(1)).alias("total")]
    wide = raw.agg(*aggs)
    names = [r.name for r in rules] + ["any"]
    source = {r.name: f"f{i}" for i, r in enumerate(rules)} | {"any": "f_any"}
    return unpivot_row(wide, names, {"failed": lambda n: F.col(source[n]), "total": lambda n: F.col("total")}, "rule")


def rule_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation report: raw rows breaking each cleaning rule, and any rule.

    Each rule lives on one table, so its failures are counted per key on that
    table and multiplied by the other tables' row counts; rows breaking any
    rule are the raw rows minus the rows clean in every table. One pass, and
    no joined row is built.
    """
    sides, failed = _rule_sides(read_source_tables(spark, source_dir))
    clean_everywhere = {i: "_clean" for i in range(len(sides))}
    totals = factorized_total(sides, KEY, products={"clean": clean_everywhere})
    names = list(failed) + ["any"]
    failed_cols = {n: F.col(c) for n, c in failed.items()} | {"any": F.col("rows") - F.col("clean")}
    rows = [F.struct(F.lit(n).alias("rule"), failed_cols[n].alias("failed"), F.col("rows").alias("total")) for n in names]
    return totals.select(F.inline(F.array(*rows)))


def _rule_sides(frames: dict[str, DataFrame], rules: tuple[Rule, ...] = DEFAULT_RULES):
    """Raw-row sides counting, per table, each rule's failures and the rows
    passing all of that table's rules (``_clean``)."""
    counts: dict[str, dict] = {t: {} for t in TABLES}
    failed = {}
    for i, r in enumerate(rules):
        counts[MEASURE_TABLE[r.column]][f"f{i}"] = ~r.condition()
        failed[r.name] = f"f{i}"
    for t in TABLES:
        own = [r for r in rules if MEASURE_TABLE[r.column] == t]
        counts[t]["_clean"] = passes_all(own)
    return count_sides(frames, rules=None, counts=counts), failed


def rules_broken_histogram_of(raw: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Raw rows breaking exactly k rules, for every k from 0 to the number of rules."""
    k = rules_broken_count(rules)
    wide = raw.agg(*[F.count_if(k == F.lit(i)).alias(f"k{i}") for i in range(len(rules) + 1)])
    rows = [F.struct(F.lit(i).alias("rules_broken"), F.col(f"k{i}").alias("rows")) for i in range(len(rules) + 1)]
    return wide.select(F.inline(F.array(*rows)))


def rules_broken_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw rows break exactly k of the 13 cleaning rules."""
    return rules_broken_histogram_of(raw_rows(spark, source_dir))


def distinct_counts_of(raw: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Raw and clean row counts and their distinct keys, in one aggregation."""
    ok = passes_all(rules)
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("clean_rows"),
        F.count_distinct(F.col(KEY)).alias("raw_keys"),
        F.count_distinct(F.when(ok, F.col(KEY))).alias("clean_keys"),
    )


def distinct_applicant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined rows and distinct applicants before and after cleaning.

    Counted in one pass from per-key row counts of each table: a key reaches
    the join when it has rows (clean rows, after cleaning) in all five tables.
    """
    sides, _ = _rule_sides(read_source_tables(spark, source_dir))
    clean_everywhere = {i: "_clean" for i in range(len(sides))}
    totals = factorized_total(sides, KEY, products={"clean": clean_everywhere}, keys_for=("rows", "clean"))
    return totals.select(
        F.col("rows").alias("raw_rows"),
        F.col("clean").alias("clean_rows"),
        F.col("keys_rows").alias("raw_keys"),
        F.col("keys_clean").alias("clean_keys"),
    )


def approx_distinct_of(raw: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct raw and clean keys (about 1 % error)."""
    ok = passes_all(rules)
    return raw.agg(
        F.approx_count_distinct(F.col(KEY), rsd).cast("double").alias("raw_keys_est"),
        F.approx_count_distinct(F.when(ok, F.col(KEY)), rsd).cast("double").alias("clean_keys_est"),
    )


def approx_distinct_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct applicants before and after cleaning."""
    return approx_distinct_of(raw_rows(spark, source_dir))


def code_value_counts_of(raw: DataFrame, columns: tuple[str, ...] = CODE_COLUMNS) -> DataFrame:
    """Raw rows per (code column, value as a number); null is a value of its own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return raw.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def code_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of every flag and segment code over raw rows."""
    return code_value_counts_of(raw_rows(spark, source_dir))


# Source tables on their own -----------------------------------------------------


def raw_category_counts_of(basic: DataFrame, columns: tuple[str, ...] = (TARGET, CATEGORY)) -> DataFrame:
    """Rows per stored spelling (text as stored, null included) of each column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return basic.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def raw_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored spelling of the outcome and orientation fields in the basic table."""
    return raw_category_counts_of(read_source_table(spark, source_dir, BASIC))


def household_order_violations_of(household: DataFrame) -> DataFrame:
    """Household rows whose least/mean/greatest income or age are out of order."""
    cols = HOUSEHOLD_INCOME_ORDER + HOUSEHOLD_AGE_ORDER
    typed = household.select(KEY, *[number(c).alias(c) for c in cols], LOAD_TS[HOUSEHOLD])

    def out_of_order(trio: tuple[str, str, str]) -> Column:
        least, mean, greatest = (F.col(c) for c in trio)
        return F.coalesce(least > mean, F.lit(False)) | F.coalesce(mean > greatest, F.lit(False))

    bad = out_of_order(HOUSEHOLD_INCOME_ORDER) | out_of_order(HOUSEHOLD_AGE_ORDER)
    return typed.where(bad).select(
        KEY,
        "MENORRENDACASA", "MEDIARENDACASA", "MAIORRENDACASA",
        "MENORIDADECASA", "MEDIAIDADECASA", "MAIORIDADECASA",
        LOAD_TS[HOUSEHOLD],
    )


def household_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Household rows whose income or age summaries are out of order."""
    return household_order_violations_of(read_source_table(spark, source_dir, HOUSEHOLD))


def regional_share_sum_check_of(regional: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Postcode rows whose gender or education shares do not add up to 100."""
    gender = reduce(lambda a, b: a + b, [number(c) for c in GENDER_SHARES])
    education = reduce(lambda a, b: a + b, [number(c) for c in EDUCATION_SHARES])
    typed = regional.select(KEY, gender.alias("gender_sum"), education.alias("education_sum"), LOAD_TS[REGIONAL])

    def off(c: str) -> Column:
        return F.coalesce(F.abs(F.col(c) - F.lit(100.0)) > F.lit(tolerance), F.lit(False))

    return typed.where(off("gender_sum") | off("education_sum"))


def regional_share_sum_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postcode rows whose percentages do not add up to 100."""
    return regional_share_sum_check_of(read_source_table(spark, source_dir, REGIONAL))


def value_quality_of(df: DataFrame, table: str) -> DataFrame:
    """Per measure of one table: rows, nulls, unparseable, negative and zero values."""
    measures = [m for m in TABLE_MEASURES[table] if m in df.columns]
    typed = coerce_numeric(df.select(*[F.col(m).alias(f"_t_{m}") for m in measures], *measures), measures)
    pairs = F.array(
        *[F.struct(F.lit(m).alias("column_name"), F.col(f"_t_{m}").alias("text"), F.col(m).alias("value")) for m in measures]
    )
    text, value = F.col("text"), F.col("value")
    found = typed.select(F.inline(pairs)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.isNull()).alias("nulls"),
        F.count_if(text.isNotNull() & value.isNull()).alias("unparseable"),
        F.count_if(F.coalesce(value < 0, F.lit(False))).alias("negatives"),
        F.count_if(F.coalesce(value == 0, F.lit(False))).alias("zeros"),
    )
    grid = df.sparkSession.createDataFrame([(m,) for m in measures], "column_name string")
    return grid.join(F.broadcast(found), "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "unparseable", "negatives", "zeros")],
    )


def source_value_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unparseable, negative and zero values per source column, before joining."""
    frames = read_source_tables(spark, source_dir)
    return _union_all([value_quality_of(frames[t], t) for t in TABLES])


def column_clash_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-key column names (case-insensitive) occurring in two or more tables."""
    return column_clash_frame(spark, read_source_tables(spark, source_dir), KEY)


def key_format_of(df: DataFrame, table: str) -> DataFrame:
    k = F.col(KEY)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~key_is_well_formed(k)).alias("bad_keys"),
        F.count_if(key_is_short(k)).alias("short_keys"),
        F.count_if(key_is_spaced(k)).alias("spaced_keys"),
        F.count_if(key_is_zero(k)).alias("zero_keys"),
    ).select(F.lit(table).alias("table_name"), "*")


def key_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed taxpayer keys per source table."""
    frames = read_source_tables(spark, source_dir)
    return _union_all([key_format_of(frames[t], t) for t in TABLES])


def duplicates_of(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows, repeated rows, distinct keys and keys with several versions."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(KEY).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_versions") >= 2).alias("versioned_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_keys",
        "versioned_keys",
    )


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and keys with several versions, per source table."""
    frames = read_source_tables(spark, source_dir)
    return _union_all([duplicates_of(frames[t], t) for t in TABLES])


def daily_loads_of(df: DataFrame, table: str) -> DataFrame:
    return (
        df.groupBy(utc_date(LOAD_TS[table]).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(KEY)).alias("distinct_keys"))
        .select(F.lit(table).alias("table_name"), "load_date", "rows", "distinct_keys")
    )


def daily_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct applicants loaded per UTC day in each source table."""
    frames = read_source_tables(spark, source_dir)
    return _union_all([daily_loads_of(frames[t], t) for t in TABLES])


# Per-key presence across the five tables -------------------------------------------


def key_table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per key text: its row count in each table (0 when absent)."""
    tagged = _union_all([frames[t].select(KEY, F.lit(i).alias("_t")) for i, t in enumerate(TABLES)])
    return tagged.groupBy(KEY).agg(
        *[F.count_if(F.col("_t") == F.lit(i)).alias(f"in_{TABLE_SHORT[t]}") for i, t in enumerate(TABLES)]
    )


_IN = [f"in_{TABLE_SHORT[t]}" for t in TABLES]


def key_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that the five-way join loses: present in some table but not all."""
    counts = key_table_counts(read_source_tables(spark, source_dir))
    missing = reduce(lambda a, b: a | b, [F.col(c) == 0 for c in _IN])
    return counts.where(missing).select(KEY, *_IN)


def join_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys present in all five tables and repeated in some, with the rows they yield."""
    counts = key_table_counts(read_source_tables(spark, source_dir))
    everywhere = reduce(lambda a, b: a & b, [F.col(c) > 0 for c in _IN])
    repeated = reduce(lambda a, b: a | b, [F.col(c) > 1 for c in _IN])
    product = reduce(lambda a, b: a * b, [F.col(c) for c in _IN])
    return counts.where(everywhere & repeated).select(KEY, *_IN, product.alias("joined_rows"))


def key_presence_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys per pattern of presence in the five tables (``'11111'`` joins)."""
    counts = key_table_counts(read_source_tables(spark, source_dir))
    pattern = F.concat(*[F.when(F.col(c) > 0, F.lit("1")).otherwise(F.lit("0")) for c in _IN])
    return counts.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("keys"))


# Added audits ----------------------------------------------------------------------


def quarantine_rule_sets_of(raw: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rejected raw rows per combination of broken rules (names in rule order)."""
    broken = raw.select(broken_rules(rules).alias("broken_rules")).where(F.size("broken_rules") > 0)
    return broken.groupBy("broken_rules").agg(F.count(F.lit(1)).alias("rows")).select(
        "broken_rules", F.size("broken_rules").alias("rules_broken"), "rows"
    )


def quarantine_rule_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which cleaning rules fail together: rejected raw rows per set of broken rules."""
    return quarantine_rule_sets_of(raw_rows(spark, source_dir))


def repaired_key(key: Column) -> Column:
    """A key trimmed of white space and left-padded with zeros to eleven digits;
    null unless the trimmed text is one to eleven ASCII digits."""
    trimmed = F.regexp_replace(key, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]{1,11}$"), F.lpad(trimmed, 11, "0"))


def key_repair_candidates_of(frames: dict[str, DataFrame]) -> DataFrame:
    """Per side table: malformed keys, and those whose repaired form is a basic key.

    A key is malformed when it is not eleven ASCII digits. Repair trims white
    space and restores leading zeros; it is a candidate only when the result
    occurs exactly in the basic table. One row per side table: distinct
    malformed keys, repairable keys and the rows those keys hold.
    """
    basic_keys = frames[BASIC].select(F.col(KEY).alias("_repaired")).distinct()
    parts = []
    for t in TABLES[1:]:
        bad = (
            frames[t]
            .where(~key_is_well_formed(F.col(KEY)))
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_repaired", repaired_key(F.col(KEY)))
        )
        matched = bad.join(basic_keys.withColumn("_found", F.lit(True)), "_repaired", "left")
        parts.append(
            matched.agg(
                F.count(F.lit(1)).alias("malformed_keys"),
                F.count_if(F.col("_found").isNotNull()).alias("repairable_keys"),
                F.coalesce(F.sum(F.when(F.col("_found").isNotNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("repairable_rows"),
            ).select(F.lit(t).alias("table_name"), "*")
        )
    return _union_all(parts)


def key_repair_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Side-table keys that miss the join only through white space or lost zeros."""
    return key_repair_candidates_of(read_source_tables(spark, source_dir))
