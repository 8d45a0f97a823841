"""Nearest neighbours by inner product with an adaptive dimension scan.

Vectors lie in lists around centres learned from a bounded sample. A query
visits its nearest lists; how many is set so that the sample's own neighbours
are found. Within a list, vectors are rotated at random and compared in blocks
of columns: the distance over the first columns estimates the whole, and a
vector is abandoned as soon as a hypothesis test says it cannot be among the
nearest any more. Survivors are scored on the original vectors. What the closest
list yields bounds what a query still wants from the others.

Largest inner product becomes smallest distance by one added column that brings
all candidates to the same length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applens.llm.common import stage
from applens.llm.near_vectors import usable


def rotation(width: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def centres_of(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:count]].copy()
    for _ in range(rounds):
        owner = list_distances(sample, centres).argmin(1)
        for number in np.unique(owner):
            centres[number] = sample[owner == number].mean(0)
    return centres


def list_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the vectors' own squared length."""
    return (centres * centres).sum(1) - 2 * vectors @ centres.T


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    missing = np.sqrt(np.maximum(longest**2 - (vectors * vectors).sum(1), 0))
    return np.column_stack([vectors, missing])


def probes_needed(sample: np.ndarray, queries: np.ndarray, centres: np.ndarray, top: int, recall: float) -> int:
    """Lists to visit so that ``recall`` of the sample's nearest ``top`` lie in them."""
    near = np.argsort(-(queries[:, :-1] @ sample[:, :-1].T), 1)[:, 1 : top + 1]
    place = np.argsort(np.argsort(list_distances(queries, centres), 1), 1)
    owner = list_distances(sample, centres).argmin(1)
    return int(np.quantile(np.take_along_axis(place, owner[near], 1), recall, method="higher")) + 1


def scan(queries: np.ndarray, rotated: np.ndarray, limits: np.ndarray, top: int, block: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row of ``rotated`` (both rotated alike) that may be among the ``top`` nearest.

    ``limits`` holds the squared distance beyond which nothing is wanted, infinite
    if unknown. ``doubt`` sets the test's significance: a true neighbour is
    abandoned with a chance of the order of exp(-doubt**2). While many pairs are
    left, one matrix product compares a block of columns for all of them.
    """
    width = rotated.shape[1]
    rounding = 1e-12 * ((queries * queries).sum(1) + (rotated * rotated).sum(1).max())
    partial, pairs = np.zeros((len(queries), len(rotated))), None
    unbounded = len(rotated) > top and np.isinf(limits).any()
    for low in range(0, width, block):
        high = min(low + block, width)
        asked, held = queries[:, low:high], rotated[:, low:high]
        slack = 1 + 1e-9 if high == width else (1 + doubt / np.sqrt(high)) ** 2 * high / width
        if pairs is not None:
            query, row = pairs
            partial = partial + ((asked[query] - held[row]) ** 2).sum(1)
            near = partial <= limits[query] * slack + rounding[query]
            partial, pairs = partial[near], (query[near], row[near])
            continue
        partial += (asked * asked).sum(1)[:, None] + (held * held).sum(1) - 2 * asked @ held.T
        if unbounded:  # the nearest so far bound the distance of the nearest in the end
            ahead = np.argpartition(partial, top - 1, 1)[:, :top]
            limits = np.minimum(limits, [((rotated[rows] - query) ** 2).sum(1).max() for query, rows in zip(queries, ahead)])
        near = partial <= (limits * slack + rounding)[:, None]
        if high == width or near.mean() < 0.05:
            pairs = np.nonzero(near)
            partial = partial[pairs]
    return pairs


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20, list_size: int = 2048, sample_size: int = 16_384, recall: float = 0.97) -> DataFrame:
    """The ``top`` nearest rows of ``vectors`` to each row of ``queries`` (both vec_id, embedding), other than itself.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. Vectors that are null, zero
    or hold null or non-finite components, and rows without an id, take no part.
    Rows that repeat a vec_id with an equal vector count once. All vectors need
    the same length. Centres and the number of lists visited come from about
    ``sample_size`` vectors chosen by hash; every vector is indexed.
    """
    def clean(df: DataFrame) -> DataFrame:
        wide = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return wide.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())

    result = "query_id long, rank int, vec_id long, score double"
    points = clean(stage(vectors.select("vec_id", "embedding").distinct(), "vectors"))
    asked = clean(queries).distinct()
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    count, longest = points.agg(F.count("*"), F.max(F.sqrt(square))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], result)
    share = min(1.0, sample_size / count)
    rows = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toPandas()
    lists = max(1, count // list_size)
    if lists > 1 and len(rows) >= 2 * lists:
        sample = lengthened(np.array(rows["embedding"].tolist()), longest)
        centres = centres_of(sample, min(lists, len(sample) // 8))
        probing = np.column_stack([sample[:500, :-1], np.zeros(min(len(sample), 500))])
        probes = probes_needed(sample, probing, centres, top, recall)
    else:
        centres, probes = np.zeros((1, len(rows["embedding"].iloc[0]) + 1 if len(rows) else 1)), 1

    def place(visits: int | None):
        def run(frames):
            for frame in frames:
                if not len(frame):
                    continue
                data = np.array(frame["embedding"].tolist())
                if len(centres) == 1:
                    near = np.zeros((len(data), 1), int)
                elif visits is None:
                    near = list_distances(lengthened(data, longest), centres).argmin(1)[:, None]
                else:
                    near = np.argsort(list_distances(np.column_stack([data, np.zeros(len(data))]), centres), 1)[:, :visits]
                yield frame.assign(list=list(near))
        return run

    placed = "vec_id long, embedding array<double>, list array<int>"
    parts = 8 * list_size
    indexed = points.mapInPandas(place(None), placed).select("vec_id", "embedding", F.col("list")[0].alias("list"))
    sizes = indexed.groupBy("list").agg(F.ceil(F.count("*") / parts).cast("int").alias("parts"))
    stored = stage(
        indexed.join(F.broadcast(sizes), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")), "lists"
    )
    held_parts = stored.select("list", "part").distinct()
    visiting = stage(asked.mapInPandas(place(probes), placed), "queries").withColumnRenamed("vec_id", "query_id")

    def search(own: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if not len(own) or not len(held):
            return results[0]
        data, ids = np.array(held["embedding"].tolist()), held["vec_id"].to_numpy()
        turn = rotation(data.shape[1] + 1)
        rotated = lengthened(data, longest) @ turn
        step = max(1, 4_000_000 // len(held))
        for start in range(0, len(own), step):
            some = own.iloc[start : start + step]
            whole, names, bound = np.array(some["embedding"].tolist()), some["query_id"].to_numpy(), some["bound"].to_numpy(float)
            limits = longest**2 + (whole * whole).sum(1) - 2 * bound
            query, row = scan(np.column_stack([whole, np.zeros(len(some))]) @ turn, rotated, limits, top + 1)
            score = (data[row] * whole[query]).sum(1)
            wanted = (ids[row] != names[query]) & (score >= bound[query])
            query, row, score = query[wanted], row[wanted], score[wanted]
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < top
            results.append(pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
        return pd.concat(results[1:])

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best_of(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)

    found = None
    for first, last in ((0, 1), (1, 5), (5, probes)):  # the lists closest to a query come first and spare it most of the others
        if first >= probes:
            break
        if found is None:
            bounded = visiting.withColumn("bound", F.lit(float("-inf")))
        else:
            worst = found.where(F.col("rank") == top).select("query_id", F.col("score").alias("bound"))
            bounded = visiting.join(worst, "query_id", "left").fillna(float("-inf"), "bound")
        visits = bounded.select("query_id", "embedding", "bound", F.explode(F.slice("list", first + 1, last - first)).alias("list"))
        # Lists that very many queries visit are searched in several tasks.
        shares = stage(visits.groupBy("list").agg(F.ceil(F.count("*") / parts).cast("int").alias("shares")).join(held_parts, "list"), "shares")
        asking = visits.join(F.broadcast(shares), "list").withColumn("share", F.pmod(F.xxhash64("query_id"), F.col("shares")).cast("int"))
        copies = stored.join(F.broadcast(shares.select("list", "part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))), ["list", "part"])
        keys = ["list", "part", "share"]
        pairs = asking.drop("shares").groupBy(*keys).cogroup(copies.drop("parts").groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
        known = pairs if found is None else found.drop("rank").unionByName(pairs)
        found = stage(best_of(known), "nearest")
    return found.select("query_id", "rank", "vec_id", "score")
