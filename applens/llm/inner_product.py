"""Exact search for the largest inner products.

Candidates are sorted by length into blocks. The longest ones give every query a
first limit: its score at the last place. A block whose longest vector times the
query's length stays below that limit cannot hold a better one, nor can any block
after it, so the query skips them all.

Inside a block vectors are rotated to the candidates' singular directions, which
gathers most of their length in the first numbers. The product over these, plus
the lengths of what is left (Cauchy-Schwarz), bounds the whole product from above;
pairs below the limit are dropped, and only the rest are multiplied out in whole
numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applens.llm.common import outer_sums, parallelism, stage, whole_vectors


def best_of(query: np.ndarray, ids: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each query, smaller ids first where equal, and their places from 0."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    near = place < top
    return query[near], ids[near], score[near], place[near]


def reachable(asked: np.ndarray, held: np.ndarray, limit: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``held``) whose product may reach the query's limit, by growing partial sums."""
    def rest(side: np.ndarray, done: int) -> np.ndarray:
        return np.linalg.norm(side[:, done:], axis=1)

    partial = asked[:, :step] @ held[:, :step].T
    query, row = np.nonzero(partial + np.outer(rest(asked, step), rest(held, step)) >= limit[:, None])
    partial = partial[query, row]
    for low in range(step, asked.shape[1], step):
        done = low + step
        partial = partial + np.einsum("ij,ij->i", asked[query, low:done], held[row, low:done])
        near = partial + rest(asked, done)[query] * rest(held, done)[row] >= limit[query]
        query, row, partial = query[near], row[near], partial[near]
    return query, row


def search_block(asked: np.ndarray, own_ids: np.ndarray, limit: np.ndarray, held: np.ndarray, ids: np.ndarray, turn: np.ndarray, top: int, rows: int = 512):
    """Best candidates of one block (longest first) for some queries, as (query, id, score), none below ``limit``."""
    if len(asked) > rows:  # bounds the number of pairs held at once
        slices = [slice(low, low + rows) for low in range(0, len(asked), rows)]
        found = [search_block(asked[h], own_ids[h], limit[h], held, ids, turn, top, rows) for h in slices]
        return [np.concatenate([part.start + f[0] if n == 0 else f[n] for part, f in zip(slices, found)]) for n in range(3)]
    turned, spun = asked @ turn, held @ turn
    reach, length = np.linalg.norm(turned, axis=1), np.linalg.norm(spun, axis=1)
    step = max(1, held.shape[1] // 4)
    found = (np.zeros(0, np.int64),) * 3
    limit = limit.copy()
    for low in range(0, len(held), rows):
        part = slice(low, low + rows)
        slack = 1e-9 * (1 + reach * length[low])  # rounding of the partial sums
        open_ = np.flatnonzero(reach * length[low] >= limit - slack)
        if not len(open_):
            break  # all later candidates are shorter
        query, row = reachable(turned[open_], spun[part], (limit - slack)[open_], step)
        query, row = open_[query], row + low
        other = own_ids[query] != ids[row]
        query, row = query[other], row[other]
        score = np.einsum("ij,ij->i", asked[query], held[row])
        *found, place = best_of(*(np.concatenate(pair) for pair in zip(found, (query, ids[row], score))), top)
        last = place == top - 1
        limit[found[0][last]] = np.maximum(limit[found[0][last]], found[2][last])
    enough = found[2] >= limit[found[0]]
    return [column[enough] for column in found]


def largest_products(vectors: DataFrame, queries: DataFrame, top: int = 5, scale: int = 256, block_rows: int = 16_384, query_rows: int = 4096, head: int = 512) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the largest inner product to each row of ``queries``, other than itself.

    Both have vec_id and embedding; every component c counts as floor(scale * c).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer candidates gets all of them. Vectors that are
    null or hold null or non-finite components, and rows without an id, take no
    part; zero vectors do. Shorter vectors count as ending in zeros. Rows that
    repeat both id and vector count once. Scores are exact as long as they fit a long.
    """
    def clean(df: DataFrame) -> DataFrame:
        return whole_vectors(df.where("vec_id is not null"), scale).distinct()

    result = "query_id long, rank int, vec_id long, score long"
    square = F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    points = stage(clean(vectors).withColumn("length", F.sqrt(square)), "vectors")
    asked = stage(clean(queries), "queries")
    count, n_queries, width = points.count(), asked.count(), points.agg(F.max(F.size("x"))).first()[0]
    if not count or not n_queries:
        return vectors.sparkSession.createDataFrame([], result)

    blocks = max(parallelism(vectors.sparkSession), -(-count // block_rows))
    placed = points.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id())
    stored = stage(placed, "blocks")
    lengths = sorted(stored.groupBy("block").agg(F.max("length")).collect())  # one row per block, longest first
    numbers, longest = np.array([n for n, _ in lengths], np.int32), np.array([size for _, size in lengths])
    energy, axes = np.linalg.eigh(outer_sums(points, lambda x: x.astype(float), width))
    turn = axes[:, np.argsort(-energy)]
    ahead = points.orderBy(F.desc("length"), "vec_id").limit(head).toPandas()
    head_ids, head_data = ahead["vec_id"].to_numpy(), np.stack(ahead["x"])

    def visit(frames):
        for frame in frames:
            if not len(frame):
                continue
            data, ids = np.stack(frame["x"]), frame["vec_id"].to_numpy()
            limit = np.full(len(data), -np.inf)
            query, _, score = search_block(data, ids, limit, head_data, head_ids, turn, top)
            full = np.flatnonzero(np.bincount(query, minlength=len(data)) >= top)
            lowest = np.full(len(data), np.iinfo(np.int64).max)
            np.minimum.at(lowest, query, score)
            limit[full] = lowest[full]
            bound = np.linalg.norm(data.astype(float), axis=1)[:, None] * longest * (1 + 1e-9) + 1e-9
            yield frame.assign(limit=limit, block=[numbers[row] for row in bound >= limit[:, None]])

    pieces = -(-n_queries // query_rows)
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(pieces)).cast("int").alias("piece")
    visiting = asked.mapInPandas(visit, "vec_id long, x array<long>, limit double, block array<int>").select(
        "vec_id", "x", "limit", F.explode("block").alias("block"), piece
    )
    copied = stored.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))

    def search(own: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held, own_ids = held.sort_values("length", ascending=False), own["vec_id"].to_numpy()
        query, ids, score = search_block(
            np.stack(own["x"]), own_ids, own["limit"].to_numpy(), np.stack(held["x"]), held["vec_id"].to_numpy(), turn, top
        )
        return pd.DataFrame({"query_id": own_ids[query], "vec_id": ids, "score": score})

    keys = ["block", "piece"]
    found = visiting.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
