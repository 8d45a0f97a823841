"""Counting rows of the five-way join without building it.

A count over the inner join of tables on a key, with a condition per table,
factorises: a key contributes the product of its per-table row counts. Each
table is therefore filtered and counted per key (and per grouping value it
holds) with a map-side combined aggregation, the small per-key tables are
joined, and the counts are multiplied and summed. Repeated keys never
multiply rows, and a key holding a third of a table becomes a handful of
rows before any shuffle, so no salting is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Side:
    """One table of the join: its rows, the condition its rows must meet, the
    grouping columns it contributes, the conditional counts it holds, the
    sums of its columns (over joined rows, so weighted by the other sides)
    and the least and greatest values of its columns over joined rows."""

    rows: DataFrame
    keep: Column | None = None
    group_by: list[str] = field(default_factory=list)
    counts: dict[str, Column] = field(default_factory=dict)
    sums: dict[str, Column] = field(default_factory=dict)
    mins: dict[str, Column] = field(default_factory=dict)
    maxs: dict[str, Column] = field(default_factory=dict)


def factorized_counts(
    sides: list[Side],
    key: str,
    products: dict[str, dict[int, str]] | None = None,
    keys_for: tuple[str, ...] = (),
) -> DataFrame:
    """Per group of the sides' grouping columns, counts of joined rows.

    ``rows`` counts all joined rows; each conditional count ``name`` of a side
    counts joined rows whose row of that side meets its condition. A
    ``products`` entry ``{out: {side index: count name}}`` counts joined rows
    meeting all the named conditions at once (other sides unrestricted). For
    each name in ``keys_for`` a ``keys_<name>`` column counts the keys behind
    at least one such row. Groups are those with at least one joined row.
    """
    per_side = []
    for i, side in enumerate(sides):
        df = side.rows if side.keep is None else side.rows.where(side.keep)
        aggs = [F.count(F.lit(1)).alias(f"_rows{i}")]
        aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}_{name}") for name, cond in side.counts.items()]
        aggs += [F.sum(expr.cast("double")).alias(f"_c{i}_{name}") for name, expr in side.sums.items()]
        aggs += [F.min(expr).alias(f"_min_{name}") for name, expr in side.mins.items()]
        aggs += [F.max(expr).alias(f"_max_{name}") for name, expr in side.maxs.items()]
        per_side.append(df.groupBy(key, *side.group_by).agg(*aggs))
    joined = reduce(lambda a, b: a.join(b, key, "inner"), per_side)

    def product(chosen: dict[int, str]) -> Column:
        return reduce(mul, [F.col(f"_c{i}_{chosen[i]}") if i in chosen else F.col(f"_rows{i}") for i in range(len(sides))])

    totals = {"rows": product({})}
    summed = set()
    for i, side in enumerate(sides):
        for name in side.counts:
            totals[name] = product({i: name})
        for name in side.sums:
            totals[name] = product({i: name})
            summed.add(name)
    for name, chosen in (products or {}).items():
        totals[name] = product(chosen)
    aggs = [F.sum(expr).cast("double" if name in summed else "long").alias(name) for name, expr in totals.items()]
    aggs += [F.min(f"_min_{name}").alias(name) for side in sides for name in side.mins]
    aggs += [F.max(f"_max_{name}").alias(name) for side in sides for name in side.maxs]
    aggs += [F.count_distinct(F.when(totals[name] > 0, F.col(key))).alias(f"keys_{name}") for name in keys_for]
    groups = [g for side in sides for g in side.group_by]
    return joined.groupBy(*groups).agg(*aggs)


def factorized_total(
    sides: list[Side], key: str, products: dict[str, dict[int, str]] | None = None, keys_for: tuple[str, ...] = ()
) -> DataFrame:
    """One row: the counts of :func:`factorized_counts` over all joined rows (0 when none)."""
    grouped = factorized_counts(sides, key, products, keys_for)
    counted = ["rows"] + [name for side in sides for name in side.counts] + list(products or {}) + [f"keys_{n}" for n in keys_for]
    summed = [name for side in sides for name in side.sums]
    return grouped.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in counted],
        *[F.sum(n).alias(n) for n in summed],
        *[F.min(n).alias(n) for side in sides for n in side.mins],
        *[F.max(n).alias(n) for side in sides for n in side.maxs],
    )
