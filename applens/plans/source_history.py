"""Profiles of the source columns over time, from stored summaries of each delivery.

A summary holds a month's exact counts and two mergeable sketches per column, a few
kilobytes whatever the number of rows. The profile of all rows loaded so far merges
the summaries up to a month, so old deliveries are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applens.functions.number import number
from applens.functions.time import utc_month
from applens.schema import LOAD_TS, TABLE_TEXT_COLUMNS, TABLES
from applens.sources.output import output_root
from applens.sources.parts import read_parts, write_parts
from applens.sources.tables import read_source_tables

# Sizes of the sketches: distinct counts are off by about 0.8 %, quantile ranks by about 0.3 %.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarise_months(df: DataFrame, table: str) -> DataFrame:
    """One row per load month and column of a source table: counts and sketches of its texts and numbers."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in TABLE_TEXT_COLUMNS[table]])
    long = df.select(utc_month(LOAD_TS[table]).alias("delivery_month"), F.inline(cells)).withColumn("v", number("text"))
    return long.groupBy("delivery_month", "column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.count("v").alias("numbers"),
        F.hll_sketch_agg("text", DISTINCT_BITS).alias("texts"),
        F.kll_sketch_agg_double("v", QUANTILE_SIZE).alias("values"),
    ).select(F.lit(table).alias("table_name"), "*")


def profiles_of(summaries: DataFrame) -> DataFrame:
    """Profile of every column after each delivery, from the summaries up to it."""
    so_far = Window.partitionBy("table_name", "column_name").orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [F.sum(c).over(so_far).alias(c) for c in ("rows", "nulls", "numbers")]
    merged = summaries.select(
        "table_name", "delivery_month", "column_name", *counts,
        F.hll_union_agg("texts").over(so_far).alias("texts"),
        F.kll_merge_agg_double("values").over(so_far).alias("values"),
    )
    return merged.select(
        "table_name", "delivery_month", "column_name", "rows", "nulls", "numbers",
        F.hll_sketch_estimate("texts").alias("distinct_est"),
        *[F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )


def source_profile_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the profiles of all source columns up to date with the months found in ``source_dir``.

    Summaries are kept under ``output_dir``, one per table and month; a month that
    is delivered again, whole, replaces its summary. Returns one row per table, month
    and column, describing all rows loaded by that month's end.
    """
    root = output_dir or output_root(spark, "source_profile_history", source_dir)
    frames = read_source_tables(spark, source_dir)
    months = reduce(DataFrame.unionByName, [summarise_months(frames[t], t) for t in TABLES])
    part = F.concat_ws("_", "table_name", "delivery_month")
    write_parts(months.withColumn("part", part).repartition("part"), f"{root}/summaries", "part")
    return profiles_of(read_parts(spark, f"{root}/summaries"))
