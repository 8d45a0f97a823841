"""Language-model scores by prediction by partial matching.

The code length of a text is summed over its words and one end mark. A word is
predicted from the longest context that knows it:

1. what the same word was followed by earlier in this text,
2. the words this text has used so far (both adapt while the text is read),
3. the training texts: half by how often they have the word, half by its bytes,
   one by one, in a byte-context tree (:mod:`applens.llm.byte_model`).

The first levels leave an estimated escape chance to the next. Byte contexts
run across word borders, so the tree knows what follows what.

Words and byte contexts are counted per batch of texts and dealt into shares by
word and by context ending. A share sums up the counts of all batches and sends
each batch the figures of what it holds: no task and not the driver ever needs
the whole vocabulary or tree. Keys and figures travel packed, a batch's part of a
share in one row.
"""

from __future__ import annotations

import secrets
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.byte_model import ContextTree, grams, pair_counts, positions
from applens.llm.common import mix, parallelism, split_words, stage, text_batches

_BATCH = (
    "batch long, ids array<long>, held_out array<boolean>, lengths array<int>, codes binary,"
    " words binary, trained array<long>"
)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte; small ones leave most bytes zero."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), 1)


def _unpacked(data: bytes, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _count_batches(most_chars: int):
    def run(frames):
        for part in text_batches(frames, most_chars=most_chars):
            words = [w + [b""] for w in split_words(part["text"])]
            lengths = np.array([len(w) for w in words])
            flat = np.empty(lengths.sum(), object)
            flat[:] = [x for w in words for x in w]
            codes, known = pd.factorize(flat)
            learned = np.repeat(~part["held_out"].to_numpy(bool), lengths)
            ids = part["id"].astype(object).where(part["id"].notna(), None)
            yield pd.DataFrame({
                "batch": [secrets.randbits(63)], "ids": [list(ids)], "held_out": [part["held_out"].to_numpy(bool)],
                "lengths": [lengths.astype(np.int32)], "codes": [_packed(codes.astype("<i4"))],
                "words": [zlib.compress(b" ".join(known), 1)], "trained": [np.bincount(codes[learned], minlength=len(known))],
            })
    return run


def _spelling(row, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams of a batch's texts, their words each closed by a space, and where each word begins."""
    letters, codes = np.frombuffer(zlib.decompress(row.words) + b" ", np.uint8), _unpacked(row.codes)
    ends = np.flatnonzero(letters == ord(" ")) + 1
    begins = np.concatenate([[0], ends[:-1]])
    sizes = (ends - begins)[codes]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    spelled = letters[np.repeat(begins[codes] - starts[:-1], sizes) + np.arange(starts[-1])]
    texts = starts[np.concatenate([[0], np.cumsum(np.asarray(row.lengths, np.int64))])]
    return grams(spelled, positions(texts), order), starts


def _words(data: bytes) -> np.ndarray:
    return np.array(zlib.decompress(data).split(b" "), object)


def _word_shares(words: np.ndarray, shares: int) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False) % np.uint64(shares)


def _gram_shares(keys: np.ndarray, shares: int) -> np.ndarray:
    """Grams whose contexts end in the same two bytes share a tree."""
    return (mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64)) % np.uint64(shares))[keys >> 8 & 0xFFFF]


def _dealt(share: np.ndarray):
    """Every share with the places of its items."""
    order = np.argsort(share, kind="stable")
    names, begins = np.unique(share[order], return_index=True)
    return zip(names.tolist(), np.split(order, begins[1:]))


def _gathered(share: np.ndarray, figures: pd.DataFrame, kind: str) -> np.ndarray:
    """The figures that the shares sent, in the order of the items."""
    sent, out = dict(zip(figures["share"], figures["figures"])), np.empty(len(share), kind)
    for name, places in _dealt(share):
        out[places] = _unpacked(sent[name], kind)
    return out


def _word_counts(batches: DataFrame, shares: int) -> DataFrame:
    """How often the training texts have the words of each batch; ``total`` and ``kinds`` add up to all and distinct ones."""

    def deal(frames):
        for frame in frames:
            for row in frame.itertuples():
                words, n = _words(row.words), np.asarray(row.trained, "<i8")
                parts = [(row.batch, s, zlib.compress(b" ".join(words[at]), 1), _packed(n[at])) for s, at in _dealt(_word_shares(words, shares))]
                yield pd.DataFrame(parts, columns=["batch", "share", "words", "n"])

    def count(part: pd.DataFrame) -> pd.DataFrame:
        words = [_words(w) for w in part["words"]]
        which, _ = pd.factorize(np.concatenate(words))
        n = np.bincount(which, np.concatenate([_unpacked(n, "<i8") for n in part["n"]])).astype("<i8")
        found = np.split(n[which], np.cumsum([len(w) for w in words])[:-1])
        first = np.arange(len(part)) == 0
        return pd.DataFrame({
            "batch": part["batch"], "share": part["share"], "figures": [_packed(f) for f in found],
            "total": first * n.sum(), "kinds": first * np.count_nonzero(n),
        })

    dealt = batches.select("batch", "words", "trained").mapInPandas(deal, "batch long, share long, words binary, n binary")
    return stage(dealt.groupBy("share").applyInPandas(count, "batch long, share long, figures binary, total long, kinds long"), "words")


def _gram_prices(batches: DataFrame, order: int, shares: int) -> DataFrame:
    """log10 probability (cost) of every gram of each batch, learned from texts that are not held out."""

    def deal(frames):
        for frame in frames:
            for row in frame.itertuples():
                found, starts = _spelling(row, order)
                learned = np.repeat(np.repeat(~np.asarray(row.held_out, bool), row.lengths), np.diff(starts))
                found = np.sort(found << 1 | learned)
                begins = np.flatnonzero(np.diff(found >> 1, prepend=-1))
                keys, n = found[begins] >> 1, np.add.reduceat(found & 1, begins)
                parts = [(row.batch, s, _packed(np.diff(keys[at], prepend=0)), _packed(n[at])) for s, at in _dealt(_gram_shares(keys, shares))]
                yield pd.DataFrame(parts, columns=["batch", "share", "grams", "n"])

    def opened(part: pd.DataFrame):
        for steps, n in zip(part["grams"], part["n"]):
            yield np.cumsum(_unpacked(steps, "<i8")), _unpacked(n, "<i8")

    def summed(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Distinct grams of a share, ascending, and their counts over all batches."""
        total, held = pd.Series(dtype="int64", index=pd.Index([], dtype="int64")), []
        for place, (keys, n) in enumerate(opened(part), 1):
            held.append(pd.Series(n, keys))
            if place == len(part) or sum(map(len, held)) > max(len(total), 1_000_000):
                total, held = pd.concat([total, *held]).groupby(level=0).sum(), []
        return total.index.to_numpy(), total.to_numpy()

    wanted = stage(batches.drop("trained", "ids").mapInPandas(deal, "batch long, share long, grams binary, n binary"), "grams")

    def pair(frames):
        counts = np.zeros(1 << 16)
        for frame in frames:
            for keys, n in opened(frame):
                counts += pair_counts(keys, n)
        yield pd.DataFrame({"place": np.arange(1 << 16), "n": counts}).query("n > 0")

    def tally(part: pd.DataFrame) -> pd.DataFrame:
        found = ContextTree(*summed(part), order, pairs).tallies
        found[:2] = 0  # contexts of up to one byte are the same in every share
        return pd.DataFrame({"place": np.arange(found.size), "n": found.ravel()}).query("n > 0")

    def added(parts: DataFrame, size: int) -> np.ndarray:
        rows, total = parts.groupBy("place").agg(F.sum("n").alias("n")).toPandas(), np.zeros(size)  # at most ``size`` rows
        total[rows["place"]] = rows["n"]
        return total

    def price(part: pd.DataFrame) -> pd.DataFrame:
        keys, n = summed(part)
        cost = ContextTree(keys, n, order, pairs, tallies).log10(keys)
        return pd.DataFrame({
            "batch": part["batch"], "share": part["share"], "figures": [_packed(cost[np.searchsorted(keys, own)]) for own, _ in opened(part)],
        })

    pairs = added(wanted.select("grams", "n").mapInPandas(pair, "place long, n double"), 1 << 16)
    short = ContextTree(np.zeros(0, np.int64), np.zeros(0), order, pairs).tallies
    tallies = short + added(wanted.groupBy("share").applyInPandas(tally, "place long, n double"), short.size).reshape(short.shape)
    return wanted.groupBy("share").applyInPandas(price, "batch long, share long, figures binary")


def read_along(codes: np.ndarray, lengths: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """log10 probability of every word while its text is read; ``chance`` is what the training texts give it."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = positions(np.concatenate([[0], np.cumsum(lengths)]))
    order = np.lexsort((codes, text))  # stable: same words of a text in reading order
    word, owner = codes[order], text[order]
    again = np.concatenate([[False], (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    used = np.empty(len(order), np.int64)
    used[order] = np.arange(len(order)) - first
    fresh = np.cumsum(used == 0)
    begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
    kinds = fresh - (used == 0) - (fresh[begins] - 1)
    held = 5.0 * np.maximum(kinds, 1)  # weight of the training texts against what the text has used
    chance = np.where(place > 0, (chance * held + used) / (held + place), chance)

    # What followed the latest earlier use of the word before this one, and how reliable that has been.
    follower = np.append(codes, -1)[order + 1]
    same = np.concatenate([[False], again[1:] & (follower[1:] == follower[:-1])])
    index = np.arange(len(order))
    changed = np.maximum.accumulate(np.where(same, 0, index))
    misses = np.cumsum(~same)
    earlier = np.flatnonzero(again)
    hits = (earlier - 1) - changed[earlier - 1]
    missed = misses[earlier - 1] - misses[first[earlier]] + 1
    trust = (hits + 0.5) / (hits + missed + 2)
    target = order[earlier] + 1
    inside = target < len(codes)
    inside[inside] = text[target[inside]] == text[order[earlier[inside]]]
    target, trust, right = target[inside], trust[inside], same[earlier[inside]]
    chance[target] = trust * right + (1 - trust) * chance[target]
    return np.log10(chance)


def score(docs: DataFrame, order: int = 5, batch_chars: int = 6_000_000) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out), learning from rows that are not held out.

    Returns, per row: doc_id, held_out, n_tokens (words and the end mark),
    n_known (tokens the training texts have), train_tokens, base_score (add-one
    word frequencies) and score, both log10 probabilities. Null texts count as
    empty: an end mark alone. Repeated rows are scored each. With nothing to
    learn from, every token is unknown and all bytes are equally likely.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    batches = stage(source.mapInPandas(_count_batches(batch_chars), _BATCH), "batches")
    count = batches.count()
    if not count:
        return source.select(
            F.col("id").alias("doc_id"), "held_out", *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")),
            F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"),
        )
    shares = max(parallelism(docs.sparkSession), count // 8)  # a share holds about as much as eight batches at most
    counted = _word_counts(batches, shares)
    size, distinct = counted.agg(F.sum("total"), F.sum("kinds")).first()
    figures = counted.select("batch", "share", "figures", F.lit(True).alias("of_words")).union(
        _gram_prices(batches, order, shares).withColumn("of_words", F.lit(False))
    )

    def run(texts: pd.DataFrame, figures: pd.DataFrame) -> pd.DataFrame:
        row, of_words = next(texts.itertuples()), figures["of_words"].to_numpy(bool)
        codes, lengths = _unpacked(row.codes), np.asarray(row.lengths, np.int64)
        n = _gathered(_word_shares(_words(row.words), shares), figures[of_words], "<i8").astype(float)
        found, starts = _spelling(row, order)
        which, keys = pd.factorize(found)
        ascending, cost = np.argsort(keys), np.empty(len(keys))
        cost[ascending] = _gathered(_gram_shares(keys[ascending], shares), figures[~of_words], "<f8")
        spelled = np.add.reduceat(cost[which], starts[:-1])
        chance = (10.0 ** np.maximum(spelled, -290) + (n / max(size, 1))[codes]) / 2
        total = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        return pd.DataFrame({
            "doc_id": pd.array(list(row.ids), "Int64"), "held_out": np.asarray(row.held_out, bool),
            "n_tokens": lengths, "n_known": total((n > 0).astype(np.int64)[codes]), "train_tokens": size,
            "base_score": total(np.log10((n + 1) / (size + distinct + 1))[codes]),
            "score": total(read_along(codes, lengths, chance)),
        })

    return batches.drop("trained").groupBy("batch").cogroup(figures.groupBy("batch")).applyInPandas(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
