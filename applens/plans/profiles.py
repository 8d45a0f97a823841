"""Per-measure profiles of the applicant rows.

Single-pass profiles turn each row into one row per measure and aggregate by
measure name: the five-way join runs once however many measures are
described, and the aggregation stays inside whole-stage code generation
(one wide aggregate of hundreds of statistics would not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators.stats import exact_quantiles, iterative_trim, long_values, pairwise_correlations
from applens.operators.factorized import factorized_total
from applens.operators.rules import DEFAULT_RULES
from applens.plans.applicants import clean_rows, count_sides, raw_rows
from applens.schema import KEY, MEASURE_TABLE, MEASURES, TARGET
from applens.sources.tables import read_source_tables

QUARTILES = (0.25, 0.5, 0.75)


def measures_long(df: DataFrame, measures: tuple[str, ...] = MEASURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (input row, measure): ``column_name``, ``v`` (null kept) and ``keep`` columns.

    Grouping this by ``column_name`` keeps a whole profile in one
    code-generated hash aggregation whatever the number of measures.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).cast("double").alias("v")) for m in measures])
    return df.select(*keep, F.inline(pairs))


def every_measure(found: DataFrame, measures: tuple[str, ...], by: tuple = ()) -> DataFrame:
    """``found`` with a row for every measure (and every ``by`` value), even absent ones.

    The grid has one row per measure name (times the ``by`` values): its size
    is fixed by the schema, so it is broadcast.
    """
    spark = found.sparkSession
    if by:
        name, values = by
        rows = [(m, v) for m in measures for v in values]
        grid = spark.createDataFrame(rows, f"column_name string, {name} double")
        keys = ["column_name", name]
    else:
        grid = spark.createDataFrame([(m,) for m in measures], "column_name string")
        keys = ["column_name"]
    return grid.join(F.broadcast(found), keys, "left")


def column_means_of(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per measure: ``column_name`` and the mean of its non-null values."""
    found = measures_long(df, measures).groupBy("column_name").agg(F.avg("v").alias("mean"))
    return every_measure(found, measures).select("column_name", "mean")


def factorized_means(frames: dict[str, DataFrame], rules=DEFAULT_RULES, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Mean of each measure over joined rows, without building the join.

    Each table sums and counts its own measures per key; joined per key and
    weighted by the other tables' row counts these give the sums and counts
    over the joined rows. ``rules=None`` profiles raw rows. It shuffles a sum
    and a count per measure and key, about twice what the joined profile
    shuffles when keys rarely repeat, so the profile jobs use the join; this
    form pays off when keys repeat heavily and the join would fan out.
    """
    sums: dict[str, dict] = {}
    counts: dict[str, dict] = {}
    for i, m in enumerate(measures):
        t = MEASURE_TABLE[m]
        sums.setdefault(t, {})[f"s{i}"] = F.col(m)
        counts.setdefault(t, {})[f"n{i}"] = F.col(m).isNotNull()
    totals = factorized_total(count_sides(frames, rules=rules, counts=counts, sums=sums), KEY)
    rows = [
        F.struct(
            F.lit(m).alias("column_name"),
            F.try_divide(F.col(f"s{i}"), F.nullif(F.col(f"n{i}"), F.lit(0)).cast("double")).alias("mean"),
        )
        for i, m in enumerate(measures)
    ]
    return totals.select(F.inline(F.array(*rows)))


def raw_column_means_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each measure over raw rows, sentinels and zeros included."""
    return column_means_of(raw_rows(spark, source_dir))


def clean_column_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each measure over clean rows, to compare with the raw profile."""
    return column_means_of(clean_rows(spark, source_dir))


def summary_stats_of(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Count, nulls, mean, sample deviation, least and greatest value per measure."""
    found = measures_long(df, measures).groupBy("column_name").agg(
        F.count("v").alias("n"),
        (F.count(F.lit(1)) - F.count("v")).alias("nulls"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    out = every_measure(found, measures)
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("nulls"), F.lit(0)).alias("nulls"),
        "mean",
        F.when((F.col("n") >= 2) & ~F.isnan("stddev"), F.col("stddev")).alias("stddev"),
        "min_value",
        "max_value",
    )


def measure_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe every measure over raw rows."""
    return summary_stats_of(raw_rows(spark, source_dir))


def quantiles_of(df: DataFrame, measures: tuple[str, ...] = MEASURES, probabilities=QUARTILES) -> DataFrame:
    """Exact lower nearest-rank quartiles (always observed values) per measure."""
    found = exact_quantiles(long_values(df, measures), probabilities)
    names = ["p25", "p50", "p75"]
    pivoted = found.groupBy("column_name").agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("q") == F.lit(q), F.col("value"))).alias(nm) for q, nm in zip(probabilities, names)]
    )
    return every_measure(pivoted, measures).select("column_name", F.coalesce(F.col("n"), F.lit(0)).alias("n"), *names)


def measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of every measure over clean rows."""
    return quantiles_of(clean_rows(spark, source_dir))


def approx_quantiles_of(df: DataFrame, measures: tuple[str, ...] = MEASURES, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n / ``accuracy``) and exact counts.

    Mergeable quantile sketches per measure: constant memory per measure,
    whatever the row count.
    """
    found = measures_long(df, measures).groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("q"),
    )
    out = every_measure(found, measures)
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def approx_measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of every measure over clean rows, for dashboards."""
    return approx_quantiles_of(clean_rows(spark, source_dir))


def outlier_counts_of(df: DataFrame, measures: tuple[str, ...] = MEASURES, k: float = 3.0) -> DataFrame:
    """Values more than ``k`` sample deviations from the mean, per measure.

    Two passes: the first finds each measure's count, mean and deviation (66
    small rows brought to the driver), the second counts values beyond them.
    """
    stats = {
        r["column_name"]: r
        for r in measures_long(df, measures)
        .groupBy("column_name")
        .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .collect()
    }
    usable = {m: r for m, r in stats.items() if r["n"] >= 2 and r["sd"] is not None and r["sd"] == r["sd"]}
    # A rounded mean can differ from a constant column's value; such a column has no outliers.
    varied = {m: r for m, r in usable.items() if r["lo"] < r["hi"]}
    if varied:
        means = F.create_map(*[x for m, r in varied.items() for x in (F.lit(m), F.lit(r["mean"]))])
        limits = F.create_map(*[x for m, r in varied.items() for x in (F.lit(m), F.lit(k * r["sd"]))])
        beyond = F.abs(F.col("v") - F.element_at(means, F.col("column_name"))) > F.element_at(limits, F.col("column_name"))
        counted = measures_long(df, list(varied)).groupBy("column_name").agg(F.count_if(F.coalesce(beyond, F.lit(False))).alias("outliers"))
    else:
        counted = df.sparkSession.createDataFrame([], "column_name string, outliers long")
    spark = df.sparkSession
    stat_rows = [
        (m, int(stats[m]["n"]) if m in stats else 0, stats[m]["mean"] if m in stats else None,
         stats[m]["sd"] if m in usable else None)
        for m in measures
    ]
    base = spark.createDataFrame(stat_rows, "column_name string, n long, mean double, stddev double")
    return base.join(F.broadcast(counted), "column_name", "left").select(
        "column_name", "n", "mean", "stddev", F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers")
    )


def measure_outlier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-sigma outliers per measure among clean rows."""
    return outlier_counts_of(clean_rows(spark, source_dir))


def means_by_outcome_of(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Count and mean of every measure for TARGET 0 and 1 (both always present)."""
    labelled = df.where(F.col(TARGET).isin(0.0, 1.0))
    found = (
        measures_long(labelled, measures, keep=(F.col(TARGET).alias("target"),))
        .groupBy("column_name", "target")
        .agg(F.count("v").alias("n"), F.avg("v").alias("mean"))
    )
    out = every_measure(found, measures, by=("target", (0.0, 1.0)))
    return out.select("column_name", "target", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean")


def measure_means_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of every measure for paid and for unpaid applicants among clean rows."""
    return means_by_outcome_of(clean_rows(spark, source_dir))


def outcome_correlations_of(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Pearson correlation of each other measure with TARGET, over rows with TARGET 0 or 1."""
    labelled = df.where(F.col(TARGET).isin(0.0, 1.0))
    others = tuple(m for m in measures if m != TARGET)
    pairs = measures_long(labelled, others, keep=(F.col(TARGET).alias("_t"),)).where("v is not null")
    varied = (F.min("v") < F.max("v")) & (F.min("_t") < F.max("_t"))
    r = F.try_divide(F.covar_pop("v", "_t"), F.stddev_pop("v") * F.stddev_pop("_t"))
    found = pairs.groupBy("column_name").agg(F.count("v").alias("n"), F.when(varied, r).alias("r"))
    out = every_measure(found, others)
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.when((F.col("n") >= 2) & ~F.isnan("r"), F.col("r")).alias("r"),
    )


def outcome_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of every measure with the repayment outcome among clean rows."""
    return outcome_correlations_of(clean_rows(spark, source_dir))


def measure_correlation_matrix_of(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Pearson correlation of every pair of measures over rows where both are present."""
    return pairwise_correlations(df, measures)


def measure_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation between every pair of measures among clean rows."""
    return measure_correlation_matrix_of(clean_rows(spark, source_dir))


def trimmed_means_of(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    return iterative_trim(df, measures, 3.0)


def trimmed_means_iterative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust mean of every measure by repeated three-sigma trimming among clean rows."""
    return trimmed_means_of(clean_rows(spark, source_dir))
