"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key, divided by its quality weight, so that
better documents tend to come first (Efraimidis-Spirakis sampling). A source
whose target is more than its size is taken whole as often as it fits; the
rest of the target is filled in key order until the word budget is reached.

The running word totals are built in two steps, over ranges of keys and within
each range, so one large source spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applens.llm.common import WORD


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: str = "text") -> Column:
    """Quality weight from 0.1 to 1: the share of a text's characters that are neither digits nor symbols."""
    symbols = "0123456789|#$%&*!<>{}[]()=+/_~^@"
    plain = F.length(F.translate(F.col(text), symbols, ""))
    return F.coalesce(F.greatest(F.lit(0.1), plain / F.nullif(F.length(text), F.lit(0))), F.lit(0.1))


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], total_share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. Targets stop at ``most`` times a source's
    size; the excess is shared by weight among the others until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    left, total, target = dict(ordered), total_share * sum(n for _, n in ordered), {}
    while left:
        unit = total / sum(weight[name] for name in left)
        over = [name for name, size in left.items() if unit * weight[name] > most * size]
        if not over:
            return target | {name: unit * weight[name] for name in left}
        for name in over:
            target[name] = most * left.pop(name)
            total -= target[name]
    return target


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, source and others) with size, source_size, target, copies and taken.

    ``copies`` says how often the mix takes a document, ``taken`` how many words
    that is. A source's taken words differ from its target by less than one
    document. Null sources form a source; null or empty texts have size 0 and
    are taken with their source's complete rounds only. Repeated rows are drawn
    one by one. The draw depends on doc_id, size, source and ``seed``, so reruns agree.
    """
    names = ("size", "source_size", "target", "copies", "taken")
    sized = docs.drop(*names).withColumn("size", size)
    # One row per source comes to the driver.
    sizes = [(r.source, r.n) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    targets = source_targets(sizes, weights, total_share, most)
    table = docs.sparkSession.createDataFrame(
        [(name, n, float(targets[name])) for name, n in sizes], "_source string, source_size long, target double"
    )
    chance = (F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(chance) / quality
    ranges_each = max(1, min(1024, (1 << 18) // max(len(sizes), 1)))  # bounds the broadcast table of ranges
    spread = F.least(F.floor((1 - F.exp(-key)) * ranges_each), F.lit(ranges_each - 1)).cast("int")
    drawn = (
        sized.withColumn("_key", key).withColumn("_range", spread)
        .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    )
    ranges = drawn.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("source").alias("_source"), F.col("_range").alias("_of"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rounds = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    budget = F.col("target") - F.coalesce(rounds, F.lit(0)) * F.col("source_size")
    running = F.col("_before") + F.sum("size").over(inside)
    picked = (F.col("size") > 0) & (running - F.col("size") / 2 <= budget) & (budget > 0)
    placed = drawn.join(F.broadcast(ranges), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
    copies = (F.coalesce(rounds, F.lit(0)) + picked.cast("int")).cast("int")
    return placed.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).select(
        *(c for c in docs.columns if c not in names), *names
    )
