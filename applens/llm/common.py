"""Helpers the corpus operators share: written stages, word keys, components."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applens.sources.output import new_version_path, shared_dir

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor never makes later steps start again from
    the source tables, and several readers share one computation.
    """
    spark = df.sparkSession
    path = new_version_path(f"{shared_dir(spark)}/applens/stages/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(column: str, folds: int, fold: int) -> F.Column:
    """True where crc32 of the id's text leaves ``fold``; rows without an id are never held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (an invertible finaliser of shifts and multiplications)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def split_words(texts) -> list[list[bytes]]:
    """Words of each text as UTF-8 with A-Z lower-cased; null texts have none."""
    return [text.encode().lower().split() if text else [] for text in texts]


def word_keys(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of all words one after the other, and where each text starts (with the end)."""
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    flat = np.empty(starts[-1], object)
    flat[:] = list(itertools.chain.from_iterable(words))
    return pd.util.hash_array(flat, categorize=False), starts


def text_batches(frames, column: str = "text", most_chars: int = 4_000_000):
    """Cut Arrow-backed frames so that one piece holds few characters (or a single row)."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).to_numpy(np.int64)
        piece = (np.cumsum(sizes) - sizes) // most_chars
        for _, part in frame.groupby(piece, sort=False):
            yield part


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Edges from every node to the smallest node of its component among these edges."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[one], label[two])
        apart = label[one] != label[two]
        if not apart.any():
            break
        np.minimum.at(label, label[one][apart], low[apart])
        np.minimum.at(label, label[two][apart], low[apart])
        while not np.array_equal(label[label], label):
            label = label[label]
    inner = label != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[label[inner]], "b": nodes[inner]})


def forests(frames, most_edges: int = 500_000):
    """Replace edges, some at a time, by as few that connect the same nodes."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= most_edges:
            yield _forest(*(np.concatenate([f[c].to_numpy() for f in held]) for c in "ab"))
            held, size = [], 0
    if size:
        yield _forest(*(np.concatenate([f[c].to_numpy() for f in held]) for c in "ab"))


def components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Connected components of ``edges`` (a, b: long), a written table: one row (node, root) per node, root the smallest node.

    Tasks thin out ``task_edges`` edges each, again and again while that leaves
    far fewer. What one task can hold is then finished. Otherwise every step gives
    each node the smallest label around it and then follows that label once more,
    so paths shorten quickly. Only counts reach the driver.
    """
    thin = edges.select("a", "b").where("a <> b")
    left = thin.count()
    while True:
        tasks = max(1, -(-left // task_edges))
        thin = stage(thin.coalesce(tasks).mapInPandas(lambda frames: forests(frames, 2 * task_edges), "a long, b long"), "edges")
        if tasks == 1:
            roots = thin.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            return thin.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots)
        before, left = left, thin.count()
        if left > before / 2:
            break
    both = thin.union(thin.select("b", "a"))
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                   .select("node", F.least("node", "m").alias("root")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("root").alias("ahead"))
        moved = stage(
            lower.join(ahead, "next", "left").select("node", F.col("root").alias("old"), F.least("next", "ahead").alias("root")),
            "labels",
        )
        labels = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return labels


def whole_vectors(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """Ids and vectors (vec_id, x) with every component c as the whole number floor(scale * c) + shift.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors shorter than the longest one count as ending in zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    kept = vectors.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    return kept.select("vec_id", F.transform(filled, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long")).alias("x"))


def outer_sums(df: DataFrame, rows_of, width: int) -> np.ndarray:
    """Sum of the outer products of all rows that ``rows_of`` makes of matrices of ``df.x``, ``width`` numbers each."""

    def add(frames):
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                rows = rows_of(np.stack(frame["x"]))
                total += rows.T @ rows
        yield pd.DataFrame({"place": np.arange(width * width), "part": total.ravel()})

    parts = df.select("x").mapInPandas(add, "place int, part double")
    total = np.zeros(width * width)
    for row in parts.groupBy("place").agg(F.sum("part").alias("part")).collect():  # width * width rows
        total[row.place] = row.part
    return total.reshape(width, width)


def ranked(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``rank``, 1, 2, 3 and so on in the given order.

    Rows are dealt to tasks in ranges and numbered there, so none gets them all.
    """
    placed = stage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"))  # one row per task
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.join(F.broadcast(starts), "_range").withColumn("rank", place + F.col("_start")).drop("_range", "_start")


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, a written table of narrow rows, marked for broadcast while it has at most ``most_rows`` rows.

    Joins then leave the large side where it is; beyond that size both sides are shuffled.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
