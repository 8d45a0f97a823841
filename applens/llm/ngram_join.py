"""Join of near-equal texts by the Jaccard similarity of their word shingles.

1. Texts with the same shingle set collapse to one set.
2. Sets are dealt to neighbourhoods. Each set is cut into cells by shingle key,
   one more than linked sets can differ in, so two linked sets agree on a whole
   cell (:func:`marks_of`). Sets that do, and those they reach so, are neighbours.
   Other texts hardly ever agree on a cell, however many there are, so
   neighbourhoods hold near copies and do not grow into each other.
3. In a neighbourhood, a T-occurrence search over inverted lists finds the
   links (:func:`divide_skip`). Large neighbourhoods are cut into blocks, and
   every two blocks are searched together.
4. Links become connected components.

Shingles are compared by 64-bit keys; with 10**9 different texts the chance of
one false match among sets is about 3 %.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import components, forests, mix, parallelism, small_side, split_words, stage, text_batches, word_keys


def shingle_sets(texts, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle keys of each text; a shorter text is one shingle, an empty one has none."""
    keys, starts = word_keys(split_words(texts))
    running = np.full(max(len(keys) - words + 1, 0), np.uint64(words))
    for shift in range(words):
        running = mix(running + keys[shift : len(keys) - words + 1 + shift])
    sets = []
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start >= words:
            keys_here = np.sort(running[start : end - words + 1])
            sets.append(keys_here[np.append(True, keys_here[1:] != keys_here[:-1])])
        else:
            short = np.full(min(end - start, 1), np.uint64(end - start))
            for key in keys[start:end]:
                short = mix(short + key)
            sets.append(short)
    return sets


def most_different(size, percent: int):
    """By how many shingles in all a set of ``size`` and another one linked to it can differ."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def _equal_cells(flat: np.ndarray, owner: np.ndarray, bits: np.ndarray, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks and owners of the first ``wanted`` cells with ``least`` shingles or more, of 2 ** ``bits`` cells for each owner."""
    cell = (flat >> np.uint64(1)) >> (63 - bits[owner]).astype(np.uint64)
    begin = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])))
    full = np.diff(np.append(begin, len(flat))) >= least
    marks, own = mix(np.add.reduceat(flat, begin))[full], owner[begin][full]
    first = np.searchsorted(own, own)
    kept = np.arange(len(own)) - first < wanted[own]
    return marks[kept], own[kept]


def marks_of(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of sorted sets, and the place of each mark's set: sets linked at ``percent`` have a mark in common.

    Shingles are dealt to cells by their keys, and a mark stands for all that a set
    has in one cell. Every shingle in which two sets differ spoils one cell, so of
    one cell more than they can differ in, some are equal. Only cells with several
    shingles count, which texts that are not near equal hardly ever share. A set
    with too few such cells is also marked by single shingles. The number of cells
    doubles with the size; sets that may link to larger ones with more cells use both.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    differ = most_different(sizes, percent)
    places = np.flatnonzero(differ > 0)
    if not len(places):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    room = 0.38 * percent / (100 - percent)
    own_bits, upper_bits = (np.log2(np.maximum(n / room, 1)).astype(np.int64) for n in (sizes, sizes * 100 // percent))
    found = []
    for bits, chosen in ((own_bits, places), (upper_bits, places[own_bits[places] < upper_bits[places]])):
        if not len(chosen):
            continue
        flat, owner = np.concatenate([sets[i] for i in chosen]), np.repeat(chosen, sizes[chosen])
        marks, own = _equal_cells(flat, owner, bits, differ + 1, max(1, round(room)))
        few = np.bincount(own, minlength=len(sets)) <= differ
        single = few[owner]
        found.append((marks, own))
        if single.any():
            found.append(_equal_cells(flat[single], owner[single], np.full(len(sets), 63), differ + 1, 1))
    return tuple(np.concatenate(part) for part in zip(*found))


def _set_key(keys: np.ndarray) -> int:
    return int(mix(mix(keys ^ np.uint64(0x5BD1E995)).sum(keepdims=True) + np.uint64(len(keys)))[0].astype(np.int64))


def divide_skip(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the first set of each set's component, where links join sets.

    T-occurrence search in order of size: a set of n shingles can only link to
    one before it that occurs on T = n * percent / 100 of its inverted lists.
    The longest T - 1 or fewer lists are set aside; the short ones are merged,
    and only sets found there often enough are looked up in the long ones by
    binary search. Sets already connected are not looked up again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order]) if len(sets) else np.empty(0, np.uint64)
    _, shingle = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    postings = np.sort(shingle * len(sets) + owner)
    holders = postings % max(len(sets), 1)
    begin = np.searchsorted(postings, np.arange(shingle.max(initial=-1) + 2) * len(sets))
    starts = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    for query in range(1, len(sets)):
        own = shingle[starts[query] : starts[query] + sizes[query]]
        length = begin[own + 1] - begin[own]
        shared = own[length > 1]
        need = -(-sizes[query] * percent // 100)
        if len(shared) < need:
            continue
        by_length = shared[np.argsort(begin[shared + 1] - begin[shared], kind="stable")]
        aside = int(need / (0.01 * np.log2(len(sets)) + 1)) if len(shared) > 1 else 0
        aside = min(aside, need - 1)
        short, long = by_length[: len(by_length) - aside], by_length[len(by_length) - aside :]
        seen = np.bincount(np.concatenate([holders[begin[s] : begin[s + 1]] for s in short]), minlength=query)[:query]
        found = np.flatnonzero((seen >= need - aside) & (root[:query] != root[query]))
        if not len(found):
            continue
        if aside:
            wanted = long[:, None] * len(sets) + found
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            both = seen[found] + (postings[at] == wanted).sum(0)
        else:
            both = seen[found]
        linked = found[100 * both >= percent * (sizes[found] + sizes[query] - both)]
        if len(linked):
            joined = np.unique(np.append(root[linked], root[query]))
            root[np.isin(root, joined)] = joined[0]
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def _neighbours(frames):
    """Link the sets under each mark to the smallest of them, in rows sorted by mark and set.

    Near copies share many marks and so mostly the same smallest set, which leaves few different links.
    """
    last_mark = last_key = None
    for frame in frames:
        if len(frame):
            mark, key = frame["mark"].to_numpy(), frame["set_key"].to_numpy()
            new = np.append(True, mark[1:] != mark[:-1])
            first = key[np.maximum.accumulate(np.where(new, np.arange(len(mark)), 0))]
            if mark[0] == last_mark:
                first[mark == last_mark] = last_key
            last_mark, last_key = mark[-1], first[-1]
            linked = first != key
            yield pd.DataFrame({"a": first[linked], "b": key[linked]})


def join_near_equal(docs: DataFrame, words: int = 3, percent: int = 90, block_shingles: int = 1_500_000) -> DataFrame:
    """Classes of ``docs`` (doc_id, text) whose shingle sets overlap by ``percent`` of their union.

    Returns, per row: doc_id, n_shingles, component_id (smallest doc_id that
    links reach). Null and empty texts have no shingles and link with nothing,
    nor do rows without a doc_id. Repeated rows are returned each.
    """
    def digest(frames):
        for part in text_batches(frames):
            sets = shingle_sets(part["text"], words)
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets], "set_key": [_set_key(s) for s in sets]})

    def mark(frames):
        for part in text_batches(frames):
            sets = {_set_key(s): s for s in shingle_sets(part["text"], words)}
            marks, place = marks_of(list(sets.values()), percent)
            yield pd.DataFrame({"mark": marks.view(np.int64), "set_key": np.array(list(sets), np.int64)[place]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stage(texts.mapInPandas(digest, "doc_id long, n_shingles long, set_key long"), "sets")
    usable = sets.where("doc_id is not null and n_shingles > 0")
    marked = texts.where("doc_id is not null").select("text").mapInPandas(mark, "mark long, set_key long")
    spread = marked.repartition(parallelism(docs.sparkSession), "mark").sortWithinPartitions("mark", "set_key")
    near = spread.mapInPandas(lambda frames: forests(_neighbours(frames)), "a long, b long")
    near = small_side(components(stage(near, "neighbours")))

    members = usable.join(near, usable.set_key == near.node).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("root").alias("area")
    )
    members = stage(members, "members")
    blocks = members.groupBy("area").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    placed = members.join(blocks, "area").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    # Small areas are searched one after the other in tasks that hold about half a block of them.
    packs = max(parallelism(docs.sparkSession), 2 * (members.agg(F.sum("n")).first()[0] or 0) // block_shingles)
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("area"), F.lit(packs))).otherwise(F.col("area"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).where("blocks = 1 or other <> block").select(
        "doc_id", "set_key", "area", pack.alias("pack"), F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def shingle(frames):
        for part in text_batches(frames):
            found = shingle_sets(part["text"], words)
            right = np.array([_set_key(s) for s in found]) == part["set_key"].to_numpy()
            yield part.drop(columns="text").assign(shingles=[s.view(np.int64) for s in found])[right]

    placed = stage(placed, "blocks")
    shingled = texts.join(small_side(placed), "doc_id").select("text", "set_key", "area", "pack", "one", "two").mapInPandas(
        shingle, "set_key long, area long, pack long, one int, two int, shingles array<long>"
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("set_key")
        keys, sets = part["set_key"].to_numpy(), part["shingles"].to_numpy()
        first = keys.copy()
        for places in part.groupby("area").indices.values():
            first[places] = keys[places][divide_skip([np.asarray(s).view(np.uint64) for s in sets[places]], percent)]
        return pd.DataFrame({"a": keys, "b": first})

    links = shingled.groupBy("pack", "one", "two").applyInPandas(search, "a long, b long")
    joined = components(stage(links, "links"))
    classed = sets.join(joined, sets.set_key == joined.node, "left").withColumn("class", F.coalesce("root", "set_key"))
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    first = classed.where(linked).groupBy("class").agg(F.min("doc_id").alias("first"))
    return classed.join(first, "class", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")
    )
