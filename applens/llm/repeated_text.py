"""Remove text that repeats across documents, by line and sentence hashing.

Units are lines, cut further at sentence ends. Their normalised text (lower
case, no ASCII punctuation, single spaces) is hashed in overlapping stretches of
neighbouring units; the first occurrence by document and place is kept. Repeated
stretches that touch form one passage, with its offsets in the original text.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applens.llm.common import stage, text_batches

_UNIT = re.compile(r"[^\n.!?]*(?:[.!?](?!\s)[^\n.!?]*)*[.!?]?")
_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def units(text: str, least_words: int = 3) -> list[tuple[int, int, list[bytes]]]:
    """(start, end, words) of every unit that has a word.

    Neighbouring sentences of fewer than ``least_words`` words on one line are taken together.
    """
    found, held, start, end = [], [], 0, 0
    for match in _UNIT.finditer(text):
        words = match[0].lower().encode("utf-8", "replace").translate(_BLANKS).split()
        if held and len(words) >= least_words:
            found.append((start, end, held))
            held = []
        if not held:
            start = match.start()
        held, end = held + words, match.end()
        if held and (len(held) >= least_words or end == len(text) or text[end] == "\n"):
            found.append((start, end, held))
            held = []
    return found


def stretches(text: str, least_words: int) -> list[tuple[int, int, int, int, bytes, bool]]:
    """(start, end, first word, next word, digest, seen before in this text) of the shortest stretches of ``least_words`` words.

    A stretch is made of whole units. One begins and one ends at every unit, so
    the stretches inside a longer passage cover all of it, whatever precedes it.
    """
    parts = units(text)
    words = [word for *_, own in parts for word in own]
    at = np.cumsum([0, *(len(own) for *_, own in parts)])
    last = np.searchsorted(at, at[:-1] + least_words)
    first = np.searchsorted(at, at[1:] - least_words, "right") - 1
    spans = {(i, j) for i, j in enumerate(last.tolist()) if j < len(at)} | {(i, j + 1) for j, i in enumerate(first.tolist()) if i >= 0}
    found, seen, at = [], {}, at.tolist()
    for i, j in sorted(spans):
        digest = xxhash.xxh3_128_digest(b" ".join(words[at[i] : at[j]]))
        found.append((parts[i][0], parts[j - 1][1], at[i], at[j], digest, seen.setdefault(digest, at[j]) <= at[i]))
    return found


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that occur earlier, in this or another document.

    Returns doc_id, start, end (code points, end exclusive), n_words and
    first_doc_id, the smallest id of a document that keeps a part of the
    passage. A passage holds ``least_words`` words or more that follow each
    other in one earlier place as well: common phrases repeat by chance. Null
    and empty texts and rows without a doc_id have none. Rows that repeat a
    doc_id rank equal, so none of them loses text to another.
    """
    def cut(frames):
        for part in text_batches(frames):
            rows = [(i, *stretch) for i, text in zip(part["doc_id"], part["text"]) for stretch in stretches(text, least_words)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "word", "next", "digest", "again"])

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stage(texts.mapInPandas(cut, "doc_id long, start int, end int, word int, next int, digest binary, again boolean"), "stretches")
    # Written, so that the join deals both sides anew and adaptive execution can split a frequent stretch over tasks.
    first = stage(found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "first-stretches")
    repeats = found.join(first, "digest").where("again or doc_id > first")
    by_place = Window.partitionBy("doc_id").orderBy("word", "next")
    reached = F.max("next").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = repeats.withColumn("apart", F.coalesce(F.col("word") > reached, F.lit(False)).cast("int"))
    passages = apart.withColumn("run", F.sum("apart").over(by_place)).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("next") - F.min("word")).cast("long").alias("n_words"),
        F.min("first").alias("first_doc_id"),
    )
    return passages.select("doc_id", "start", "end", "n_words", "first_doc_id")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with ``passages`` (doc_id, start, end) cut out of ``text``."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))

    @F.pandas_udf("string")
    def keep(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for value, low, high in zip(text, starts, ends):
            if value is not None and low is not None:
                edges = [0, *np.column_stack([low, high]).ravel().tolist(), len(value)]
                value = "".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(value)
        return pd.Series(out, dtype=object)

    return docs.join(spans, "doc_id", "left").withColumn("text", keep("text", "_spans.start", "_spans.end")).select(*docs.columns)
