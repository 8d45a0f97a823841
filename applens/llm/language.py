"""Language identification by prediction by partial matching.

One byte-context tree per language gives the exact code length of a text under
that language's frozen counts; the language that codes the text shortest wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.byte_model import ContextTree, distinct_grams, grams, positions
from applens.llm.common import text_batches

#: Result of a text that is null or holds no letter.
UNDETERMINED = "und"


def _encoded(texts) -> tuple[np.ndarray, np.ndarray]:
    units = [b" " + (text or "").lower().encode() for text in texts]
    starts = np.zeros(len(units) + 1, np.int64)
    np.cumsum([len(u) for u in units], out=starts[1:])
    return np.frombuffer(b"".join(units), np.uint8), starts


def train(labelled: DataFrame, order: int = 4, documents_per_language: int = 1500, most_chars: int = 20_000) -> dict[str, ContextTree]:
    """Byte-context trees from ``labelled`` (text, lang), by language.

    Learns from about ``documents_per_language`` documents of each language,
    chosen by a hash of the text; texts longer than ``most_chars`` count as
    several, cut at that length, and copies of a text as one. The bound keeps
    the trees small enough to send to every task; scoring has no such bound.
    Rows with a null text or language are not used.
    """
    usable = labelled.where("lang is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("text").alias("key"), F.ceil(F.length("text") / most_chars).cast("int").alias("pieces")
    )
    distinct = usable.groupBy("lang", "key").agg(F.max("pieces").alias("pieces"))
    sizes = {r.lang: r.n for r in distinct.groupBy("lang").agg(F.sum("pieces").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents_per_language / n))))
    chosen = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1),
                      lambda i: F.pmod(F.xxhash64("key", i), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    cut = F.transform(chosen, lambda i: F.struct(i.alias("piece"), F.col("text").substr(i * most_chars + 1, F.lit(most_chars)).alias("text")))
    sample = usable.select("lang", "key", F.inline(cut)).dropDuplicates(["lang", "key", "piece"])

    def count(frames):
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                data, starts = _encoded(part["text"])
                keys, n = np.unique(grams(data, positions(starts), order), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": keys, "n": n})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {
        lang: ContextTree(part["gram"].to_numpy(np.int64), part["n"].to_numpy(), order)
        for lang, part in table.groupby("lang")
    }


def code_lengths(texts, trees: dict[str, ContextTree]) -> np.ndarray:
    """log10 probability of every text under every language, one column per language."""
    data, starts = _encoded(texts)
    order = next(iter(trees.values())).order
    which, distinct = distinct_grams(data, starts, order)
    return np.column_stack([np.add.reduceat(tree.log10(distinct)[which], starts[:-1]) for tree in trees.values()])


def predict(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, from the text alone.

    ``lang_pred`` is the language whose tree gives the whole text the highest
    probability (ties: first in code-point order), ``score`` its share among
    all languages when they are equally likely beforehand. Texts that are null
    or hold no letter, and all texts when no language was learned, give
    ``und`` and 0. Other columns pass through; columns of ``docs`` that carry a
    result's name are replaced.
    """
    trees = dict(sorted(trees.items()))
    names = np.array(list(trees), object)
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        pieces = text_batches([texts.to_frame("text")], most_chars=300_000)  # each character takes some 100 bytes
        logs = [code_lengths(part["text"], shared.value) for part in pieces]
        logs = np.concatenate(logs) if logs else np.empty((0, len(names)))
        share = 1 / np.power(10.0, logs - logs.max(1, keepdims=True)).sum(1)
        return pd.DataFrame({"lang_pred": names[logs.argmax(1)], "score": share})

    if not trees:
        return kept.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    scored = kept.withColumn("_guess", guess("text"))
    return scored.select(
        *(scored[c] for c in kept.columns),
        F.when(lettered, F.col("_guess.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(lettered, F.col("_guess.score")).otherwise(0.0).alias("score"),
    )
