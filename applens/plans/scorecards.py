"""Tables for developing and monitoring credit scorecards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applens.functions.time import instant
from applens.operators.bands import cut_points, with_band
from applens.plans.applicants import clean_rows
from applens.plans.profiles import every_measure, measures_long
from applens.schema import BASIC, LOAD_TS, MEASURES, TARGET
from applens.sources.output import written_once

FEATURES = tuple(m for m in MEASURES if m != TARGET)

# Clean rows loaded before this instant are the baseline that later ones are compared with.
BASELINE_UNTIL = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)
# Share that stands for an empty band, whose logarithm would not exist.
EMPTY_SHARE = 0.0001


def scorecard_bins_of(clean: DataFrame, measures: tuple[str, ...] = FEATURES, bands: int = 10) -> DataFrame:
    """Paid and unpaid rows per value band of each measure, with weight of evidence and information value.

    The weight is the log ratio of the band's shares of all paid and of all
    unpaid rows, null if it has none of either; nulls are a band of their own.
    """
    labelled = clean.where(F.col(TARGET).isin(0.0, 1.0)).select(TARGET, *measures)
    long = measures_long(written_once(labelled, "scorecard_rows"), measures, keep=(F.col(TARGET).alias("target"),))
    counted = with_band(long, cut_points(long, bands)).groupBy("column_name", "bin").agg(
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.count_if(F.col("target") == 0).alias("paid"),
        F.count_if(F.col("target") == 1).alias("unpaid"),
    )
    measure = Window.partitionBy("column_name")  # at most one row per band
    paid, unpaid = (F.try_divide(F.col(c), F.sum(c).over(measure)) for c in ("paid", "unpaid"))
    woe = F.when((F.col("paid") > 0) & (F.col("unpaid") > 0), F.log(F.col("_p") / F.col("_u")))
    weighed = counted.withColumns({"_p": paid, "_u": unpaid}).withColumn("woe", woe)
    iv = F.sum((F.col("_p") - F.col("_u")) * F.col("woe")).over(measure)
    return weighed.withColumn("iv", iv).drop("_p", "_u")


def scorecard_bin_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of evidence per value band and information value of every measure among clean rows."""
    return scorecard_bins_of(clean_rows(spark, source_dir))


def stability_index_of(clean: DataFrame, moment: _dt.datetime = BASELINE_UNTIL, measures: tuple[str, ...] = MEASURES, bands: int = 10) -> DataFrame:
    """Population stability index of each measure between clean rows loaded before ``moment`` and later ones.

    Bands are cut from the earlier rows and applied to both; nulls are a band.
    The index is null if one of the two periods has no rows.
    """
    rows = clean.select(*measures, (F.col(LOAD_TS[BASIC]) < instant(moment)).alias("earlier"))
    long = measures_long(written_once(rows, "stability_rows"), measures, keep=("earlier",))
    cuts = cut_points(long.where("earlier"), bands)
    counted = with_band(long, cuts).groupBy("column_name", "bin").agg(
        F.count_if("earlier").alias("baseline"), F.count_if(~F.col("earlier")).alias("current")
    )
    measure = Window.partitionBy("column_name")
    shares = {}
    for period in ("baseline", "current"):
        share = F.try_divide(F.col(period), F.sum(period).over(measure))
        shares[f"{period}_share"] = F.when(share == 0, F.lit(EMPTY_SHARE)).otherwise(share)
    baseline, current = F.col("baseline_share"), F.col("current_share")
    found = counted.withColumns(shares).groupBy("column_name").agg(
        F.sum("baseline").alias("baseline_rows"),
        F.sum("current").alias("current_rows"),
        F.sum((current - baseline) * F.log(current / baseline)).alias("psi"),
    )
    rows_of = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("baseline_rows", "current_rows")]
    return every_measure(found, measures).select("column_name", *rows_of, "psi")


def measure_stability_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population stability index of every measure between clean rows loaded before and after April 2026."""
    return stability_index_of(clean_rows(spark, source_dir))
