"""Near-duplicate vectors through small-world graphs, one per shard.

Equal vectors collapse first. The rest are dealt by label and hash to shards of
bounded size; each shard gets its graph, and every shard of the label is
searched for every vector of the label, in blocks. Beams widen until an audit
against brute force finds nearly all neighbours, and further for queries whose
whole beam is links. Cosines are then verified in double precision, and links
become connected components.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import components, stage
from applens.llm.small_world import SmallWorld

_SLACK = 1e-4  # graph similarities are single precision


def usable(embedding: F.Column) -> F.Column:
    """True for vectors without null or non-finite components that are not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(embedding, bad) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def search_shard(world: SmallWorld, queries: np.ndarray, cosine: float, recall: float = 0.99, audit: int = 200, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(query row, member row) of nearly all pairs at ``cosine`` or more.

    The audit compares the links and the nearest member of ``audit`` queries with
    brute force, and doubles the beam until ``recall`` of them are found.
    """
    n, beam = len(world.vectors), 48
    sample = np.random.default_rng(seed).permutation(len(queries))[:audit]
    exact = queries[sample].astype(np.float32) @ world.vectors.T
    wanted = (exact >= cosine - _SLACK) | (exact >= exact.max(1, keepdims=True) - _SLACK)
    found_rows, found_ids, left = [], [], np.arange(len(queries))
    while beam < n:
        ids, sims = world.search(queries[sample], beam)
        hit = np.zeros(wanted.shape, bool)
        row, column = np.nonzero(ids >= 0)
        hit[row, ids[row, column]] = True
        full = sims[:, -1] >= cosine - _SLACK  # those are widened one by one
        if full.all() or (hit & wanted)[~full].sum() >= recall * wanted[~full].sum():
            break
        beam *= 2
    while len(left):
        ids, sims = world.search(queries[left], min(beam, n))
        near = (sims >= cosine - _SLACK) & (ids >= 0)
        wider = near.all(1) & (beam < n)
        row, column = np.nonzero(near & ~wider[:, None])
        found_rows.append(left[row])
        found_ids.append(ids[row, column])
        left, beam = left[wider], beam * 4
    return np.concatenate(found_rows or [left]), np.concatenate(found_ids or [left])


def link_near_vectors(vectors: DataFrame, cosine: float = 0.98, shard_size: int = 8192) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding, label) with equal labels and a cosine of ``cosine`` or more.

    Returns, per row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links reach) and kept (vec_id is that
    one). Vectors that are null, zero or hold null or non-finite components, and
    rows without a label or vec_id, link with nothing. A repeated vec_id with an
    equal vector counts once. Vectors of different lengths never link.
    """
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    able = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keyed = wide.withColumn("vector_key", F.when(able, F.xxhash64("label", "embedding")))
    held = keyed.where("vector_key is not null")
    groups = stage(
        held.groupBy("vector_key", "vec_id").agg(F.first("embedding").alias("embedding"), F.first("label").alias("label"))
        .groupBy("vector_key").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label"))
        .withColumn("kind", F.xxhash64("label", F.size("embedding"))), "vectors"
    )
    parts = groups.groupBy("kind").agg(F.ceil(F.count("*") / shard_size).cast("int").alias("parts"))
    dealt = groups.join(parts, "kind").withColumn("part", F.pmod("vector_key", F.col("parts")).cast("int"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        data = np.array(part["embedding"].tolist(), float)
        world = SmallWorld(_unit(data))
        return pd.DataFrame({"kind": part["kind"].iloc[:1], "shard": part["part"].iloc[:1], "parts": part["parts"].iloc[:1],
                             "world": [pickle.dumps((world, part["vector_key"].to_numpy(), data))]})

    worlds = stage(dealt.groupBy("kind", "part").applyInPandas(build, "kind long, shard int, parts int, world binary"), "worlds")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(name)
    queries = dealt.select("kind", "part", "vector_key", "embedding", every("shard"))
    shards = worlds.select("kind", every("part"), "shard", "world")

    def search(rows: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        world, keys, data = pickle.loads(shard["world"].iloc[0])
        own = np.array(rows["embedding"].tolist(), float)
        row, member = search_shard(world, _unit(own), cosine)
        a, b = rows["vector_key"].to_numpy()[row], keys[member]
        sure = np.empty(len(row), bool)
        for low in range(0, len(row), 100_000):
            at = slice(low, low + 100_000)
            x, y = own[row[at]], data[member[at]]
            sure[at] = (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1))) >= cosine
        sure &= a != b
        return pd.DataFrame({"a": np.minimum(a, b)[sure], "b": np.maximum(a, b)[sure]}).drop_duplicates()

    keys = ["kind", "part", "shard"]
    links = stage(queries.groupBy(*keys).cogroup(shards.groupBy(*keys)).applyInPandas(search, "a long, b long").distinct(), "links")
    both = links.union(links.select("b", "a"))
    size = groups.select("vector_key", "copies")
    others = both.join(size, both.b == size.vector_key).groupBy(F.col("a").alias("vector_key")).agg(F.sum("copies").alias("others"))
    joined = components(links).withColumnRenamed("node", "vector_key")
    classes = size.join(others, "vector_key", "left").join(joined, "vector_key", "left").select(
        "vector_key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("root", "vector_key").alias("class")
    )
    placed = keyed.select("vec_id", "vector_key").join(classes, "vector_key", "left")
    first = placed.where("class is not null").groupBy("class").agg(F.min("vec_id").alias("first"))
    found = placed.join(first, "class", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("first", "vec_id").alias("component_id")
    )
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
