"""Finding and salting hot join keys.

A single key may hold a large share of a table (a placeholder taxpayer number,
say). A plain equi-join sends all of its rows to one task. Here such keys are
found from a small sample of the key columns, and the join is run on
``(key, salt)``: the side holding most rows of a hot key spreads them over
several salt buckets, and the other sides copy their few rows of that key into
every bucket. Each combination of matching rows still meets exactly once.

The hot-key list is bounded: a key is hot only if it holds at least
``min_share`` of a side's sampled rows, so there are at most
``sides / min_share`` of them, small enough to inline into the plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


@dataclass(frozen=True)
class HotKey:
    key: str
    side: int  # index of the side whose rows are spread over buckets
    buckets: int


def find_hot_keys(
    sides: list[DataFrame],
    key: str,
    *,
    sample_rows: int = 2_000_000,
    max_fraction: float = 0.05,
    min_share: float = 0.01,
    parallelism: int | None = None,
    seed: int = 7,
) -> list[HotKey]:
    """Keys holding at least ``min_share`` of some side, from a sample.

    Each side is sampled at a rate giving about ``sample_rows`` rows (at most
    ``max_fraction``), so the cost of detection does not grow with the data;
    a key with ``min_share`` of a side still shows up in thousands of sampled
    rows. ``parallelism`` (default: ``spark.sql.shuffle.partitions``) sets how
    many buckets a key gets: enough that each is no larger than an average
    task.
    """
    spark = sides[0].sparkSession
    if parallelism is None:
        parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = reduce(DataFrame.unionByName, [df.select(F.lit(i).alias("side")) for i, df in enumerate(sides)])
    sizes = {r["side"]: r["count"] for r in tagged.groupBy("side").count().collect()}
    if not sizes:
        return []
    fractions = {i: min(max_fraction, sample_rows / n) for i, n in sizes.items()}
    sampled = reduce(
        DataFrame.unionByName,
        [
            df.select(F.col(key).alias("k"))
            .sample(fraction=fractions[i], seed=seed)
            .withColumn("side", F.lit(i))
            for i, df in enumerate(sides)
            if i in fractions
        ],
    )
    # Expected sampled rows of a key holding min_share of its side.
    floor_by_side = F.create_map(
        *[x for i, n in sizes.items() for x in (F.lit(i), F.lit(max(2.0, min_share * n * fractions[i])))]
    )
    heavy = (
        sampled.groupBy("side", "k")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.element_at(floor_by_side, F.col("side")))
        .collect()
    )
    best: dict[str, tuple[float, int]] = {}
    for row in heavy:
        share = row["n"] / (sizes[row["side"]] * fractions[row["side"]])
        if row["k"] not in best or share > best[row["k"]][0]:
            best[row["k"]] = (share, row["side"])
    return [
        HotKey(k, side, max(2, math.ceil(share * parallelism)))
        for k, (share, side) in sorted(best.items())
    ]


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    pairs = [x for k, b in sorted(mapping.items()) for x in (F.lit(k), F.lit(b))]
    return F.element_at(F.create_map(*pairs), key)


def add_salt(df: DataFrame, key: str, side: int, hot: list[HotKey], seed: int = 11) -> DataFrame:
    """Add the salt column for one join side.

    Rows of keys this side spreads get a random bucket; rows of hot keys
    spread by another side are copied into every bucket; all others get 0.
    """
    spread = {h.key: h.buckets for h in hot if h.side == side}
    copied = {h.key: h.buckets for h in hot if h.side != side}
    k = F.col(key)
    salt: Column = F.lit(0)
    if spread:
        b = _lookup(spread, k)
        salt = F.when(b.isNotNull(), F.floor(F.rand(seed + side) * b).cast("int")).otherwise(0)
    if not copied:
        return df.withColumn(SALT, salt)
    c = _lookup(copied, k)
    salts = F.when(c.isNotNull(), F.sequence(F.lit(0), c - 1)).otherwise(F.array(salt))
    return df.withColumn(SALT, F.explode(salts))
