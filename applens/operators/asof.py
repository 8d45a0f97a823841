"""As-of joins: for every row, what was known when it was recorded.

An equality join would pair each row with every version of its key and then
throw most pairs away. Here the rows and all versions are put in one order, by key
and time, and the newest version so far is carried forward, so nothing
multiplies. The order is dealt to tasks in ranges: a key or an instant with very
many rows spreads over several of them, and the version known at the end of one
range is handed on to the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applens.sources.output import written_once


def join_as_of(rows: DataFrame, key: str, time: str, versions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``rows`` with one struct column per entry of ``versions``: the key's newest version at ``time``.

    ``versions`` maps the name of the new column to a DataFrame with the column
    ``key`` and one row per key and time, and to the name of its time column. A
    version recorded exactly at ``time`` counts. The struct holds all columns but
    the key and is null if nothing was known yet. Repeated rows are all kept; a row
    without a key or time knows nothing.
    """
    place = ["_key", "_at", "_later", "_spread"]

    def dated(df: DataFrame, at: str, later: int, spread, name: str, columns: list[str]) -> DataFrame:
        packed = F.struct(*columns).alias(name)
        return df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(later).alias("_later"), spread.alias("_spread"), packed)

    sides = [dated(rows, time, 1, F.rand(5), "_row", rows.columns)]
    for name, (df, at) in versions.items():
        known = df.where(F.col(key).isNotNull() & F.col(at).isNotNull())
        sides.append(dated(known, at, 0, F.lit(0.0), name, [c for c in df.columns if c != key]))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written_once(events.repartitionByRange(tasks, *place).withColumn("_range", F.spark_partition_id()), "as_of_events")

    so_far = Window.partitionBy("_range", "_key").orderBy("_at", "_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = placed.select("_range", "_key", "_at", "_later", "_row", *(F.last(n, ignorenulls=True).over(so_far).alias(n) for n in versions))

    # One row per range: its first key, and the last version of any key before it.
    last = [F.max(F.when(F.col(n).isNotNull(), F.struct("_key", "_at", n))).alias(n) for n in versions]
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.groupBy("_range").agg(F.min("_key").alias("_key"), *last)
    handed = ends.select("_range", "_key", *(F.max(n).over(before).alias(f"_before_{n}") for n in versions))
    joined = inside.where("_later = 1").join(F.broadcast(handed), ["_range", "_key"], "left")

    def known(name: str):
        earlier = F.col(f"_before_{name}")
        same = (earlier["_key"] == F.col("_key")) & F.col("_at").isNotNull()
        return F.coalesce(F.col(name), F.when(same, earlier[name])).alias(name)

    return joined.select("_row.*", *map(known, versions))
