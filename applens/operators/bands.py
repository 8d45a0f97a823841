"""Value bands cut from the data, for many columns at once.

Columns are given in long form, one row per value with its column's name, so the
cut points of all of them are found in one pass and stay one small table.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.operators.stats import exact_quantiles


def cut_points(long: DataFrame, bands: int = 10, name: str = "column_name", value: str = "v") -> DataFrame:
    """Per column, the values that part it into ``bands`` bands of about equal size.

    ``cut_k`` is the least value with at least k / ``bands`` of all values at or
    below it, null where it equals the cut before. Null values do not count.
    """
    shares = [k / bands for k in range(1, bands)]
    found = exact_quantiles(long.where(F.col(value).isNotNull()), shares, name, value)
    cuts = found.groupBy(name).agg(*[F.max(F.when(F.col("q") == q, F.col(value))).alias(f"cut_{k}") for k, q in enumerate(shares, 1)])
    later = [F.when(F.col(f"cut_{k}") > F.col(f"cut_{k - 1}"), F.col(f"cut_{k}")).alias(f"cut_{k}") for k in range(2, bands)]
    return cuts.select(name, "cut_1", *later)


def with_band(long: DataFrame, cuts: DataFrame, name: str = "column_name", value: str = "v") -> DataFrame:
    """``long`` with ``bin``: 0 for nulls, else 1 for values up to the first cut point, 2 up to the next and so on.

    ``cuts`` holds one row per column, so it is broadcast. A column without cut
    points is one band.
    """
    points = [c for c in cuts.columns if c != name]
    above = reduce(add, [F.coalesce((F.col(value) > F.col(c)).cast("int"), F.lit(0)) for c in points])
    number = F.when(F.col(value).isNull(), 0).otherwise(above + 1)
    return long.join(F.broadcast(cuts), name, "left").withColumn("bin", number).drop(*points)
