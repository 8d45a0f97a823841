"""Generic aggregate operators behind the reports.

Each is one Spark aggregation (partial aggregation on the map side, one small
shuffle) returning a lazy DataFrame. Several results that would otherwise
need separate passes, such as a count and its denominator, are fused into a
single ``agg``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), F.nullif(whole, F.lit(0)).cast("double"))


def count_by(df: DataFrame, keys: Sequence[str], counted: str) -> DataFrame:
    """Per group of ``keys``, the number of rows whose ``counted`` is not null.

    A group whose ``counted`` value is always null therefore appears with 0.
    """
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias("n"))


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """One row: ``n``, the number of rows where ``condition`` is true (0 on empty input)."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("n"))


def min_max(df: DataFrame, column: str) -> DataFrame:
    """One row: least and greatest value (nulls on empty input)."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def count_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``n``, its non-null values."""
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    return unpivot_row(wide, columns, {"n": lambda c: F.col(c)})


def flag_share(df: DataFrame, column: str, value: float = 1.0) -> DataFrame:
    """One row: ``n`` rows with ``column == value``, ``total`` non-null, ``pct`` = 100 n / total."""
    agg = df.agg(
        F.count_if(F.coalesce(F.col(column) == F.lit(value), F.lit(False))).alias("n"),
        F.count(F.col(column)).alias("total"),
    )
    return agg.select("n", "total", pct(F.col("n"), F.col("total")).alias("pct"))


def band_edges(lo: float, hi: float, width: float) -> list[tuple[float, float]]:
    """Consecutive half-open bands ``[lo, lo + width), ...`` up to ``hi``."""
    edges = []
    start = lo
    while start < hi:
        edges.append((start, min(start + width, hi)))
        start += width
    return edges


def in_band(column: Column, lo: float | None, hi: float | None) -> Column:
    """``lo <= column < hi``; a None edge is open; null is in no band."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (column >= F.lit(lo))
    if hi is not None:
        cond = cond & (column < F.lit(hi))
    return F.coalesce(cond & column.isNotNull(), F.lit(False))


def band_rows(
    df: DataFrame,
    column: str,
    bands: Sequence[tuple[float | None, float | None]],
    measures: dict[str, Column],
    totals: dict[str, Column] | None = None,
    edge_type: str = "int",
) -> DataFrame:
    """One row per band, empty bands included, from a single aggregation.

    For each band and each ``name -> condition`` in ``measures`` counts the
    rows in the band where the condition holds. ``totals`` are aggregate
    expressions over all rows, repeated on every band row.
    """
    c = F.col(column)
    aggs = []
    for i, (lo, hi) in enumerate(bands):
        inside = in_band(c, lo, hi)
        for name, cond in measures.items():
            aggs.append(F.count_if(inside & F.coalesce(cond, F.lit(False))).alias(f"{name}_{i}"))
    totals = totals or {}
    aggs += [expr.alias(f"total__{name}") for name, expr in totals.items()]
    wide = df.agg(*aggs)
    rows = []
    for i, (lo, hi) in enumerate(bands):
        fields = [
            F.lit(lo).cast(edge_type).alias("band_lo"),
            F.lit(hi).cast(edge_type).alias("band_hi"),
        ]
        fields += [F.col(f"{name}_{i}").alias(name) for name in measures]
        fields += [F.col(f"total__{name}").alias(name) for name in totals]
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def unpivot_row(
    wide: DataFrame,
    names: Sequence[str],
    fields: dict[str, object],
    name_column: str = "column_name",
) -> DataFrame:
    """Turn a one-row aggregate into one row per name.

    ``fields`` maps each output column to a function of the name giving the
    wide column that holds its value.
    """
    structs = [
        F.struct(
            F.lit(n).alias(name_column),
            *[fn(n).alias(out) for out, fn in fields.items()],
        )
        for n in names
    ]
    return wide.select(F.inline(F.array(*structs)))


def stack_results(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack results with the same columns, removing duplicate rows (SQL UNION)."""
    return reduce(DataFrame.unionByName, frames).distinct()
