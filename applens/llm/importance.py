"""Draw the documents that most resemble a target collection of texts.

Every word (or run of words) falls into one of a fixed number of buckets. How
much more often the target uses a bucket than the corpus does is the bucket's
gain; a document's weight is the mean gain of its words. Adding random noise of
Gumbel's distribution and taking the highest sums draws documents without
replacement in proportion to their weights.

The cut is found by quickselect over all rows at once: counts around some random
pivots say between which two of them the last drawn document lies, until a pivot
hits it. Only documents drawn are sorted.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.llm.common import ranked, stage

#: Lower-cases A-Z and blanks out every other ASCII character that is neither letter nor digit.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


def buckets_of(words: list[bytes], runs: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of one to ``runs`` words."""
    longer = [b" ".join(run) for size in range(2, runs + 1) for run in zip(*(words[i:] for i in range(size)))]
    return np.fromiter(map(zlib.crc32, words + longer), np.int64, len(words) + len(longer)) % buckets


def bucket_counts(texts: DataFrame, runs: int, buckets: int) -> np.ndarray:
    """How often all ``texts`` use each bucket."""

    def count(frames):
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(buckets_of(words_of(text), runs, buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of a bucket's share in the target to its share in the corpus, each count raised by one."""
    of_target, of_corpus = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    ratios = ((int(t) + 1) * of_corpus / ((int(s) + 1) * of_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _ahead(score: int, doc_id: int) -> Column:
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def _equal(score: int, doc_id: int) -> Column:
    return (F.col("score") == score) & (F.col("doc_id") == doc_id)


def select_place(keys: DataFrame, place: int, pivots: int = 16) -> tuple[int, int]:
    """The (score, doc_id) at ``place`` (from 1) when scores fall and ids rise.

    ``keys`` must be written rows, at least ``place`` of them.
    """
    left = keys.select("score", "doc_id")
    inner = left
    while True:
        marks = sorted({tuple(r) for r in inner.orderBy(F.rand()).limit(pivots).collect()}, key=lambda m: (-m[0], m[1]))
        counts = inner.agg(*(F.count_if(test(*m)) for m in marks for test in (_ahead, _equal))).first()
        passed, bounds = 0, F.lit(True)
        for mark, ahead, equal in zip(marks, counts[::2], counts[1::2]):
            if place <= ahead:
                bounds &= _ahead(*mark)
                break
            if place <= ahead + equal:
                return mark
            passed, lower = ahead + equal, mark
        if passed:
            bounds &= ~_ahead(*lower) & ~_equal(*lower)
        place, inner = place - passed, inner.where(bounds)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, runs: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, those like ``target`` first.

    Returns doc_id, n_words, n_features, weight, score and rank for every row of
    ``docs`` (doc_id, text); rank is null for rows not drawn, and ties go to the
    smaller doc_id. Words are runs of letters, digits and characters beyond ASCII.
    Null and empty texts have no words and weight 0. Rows without a doc_id count
    as corpus text but have no score and are never drawn. Rows that repeat a
    doc_id are drawn one by one. An empty ``target`` only favours rare words.
    """
    gains = bucket_gains(bucket_counts(docs, runs, buckets), bucket_counts(target, runs, buckets))

    def weigh(frames):
        for frame in frames:
            words = [words_of(text) for text in frame["text"]]
            found = [buckets_of(w, runs, buckets) for w in words]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_words": [len(w) for w in words], "n_features": [len(f) for f in found],
                "weight": [int(gains[f].sum()) // max(len(f), 1) for f in found],
            })

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = numbered.mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / float(1 << 32)
    scored = stage(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weights")

    eligible = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = scored.where(eligible).count() * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = select_place(scored.where(eligible), drawn)
    chosen = F.coalesce(eligible & (_ahead(*last) | _equal(*last)), F.lit(False))
    first = ranked(scored.where(chosen), F.desc("score"), F.asc("doc_id"))
    place = F.when(F.col("rank") <= drawn, F.col("rank"))  # repeated rows may share the last place
    return first.withColumn("rank", place).unionByName(scored.where(~chosen).withColumn("rank", F.lit(None).cast("long")))
