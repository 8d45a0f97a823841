"""Byte-pair encoding of whole texts, long unsplit ones by tree concatenation.

Long texts are cut into pieces that are encoded in parallel. Neighbouring
pieces are then joined two by two: tokens around the seam are encoded again in
a growing window, until its first and last tokens agree with both sides. A
byte-pair encoding is settled by its neighbouring tokens, so from there on both
sides are already what an encoding of the whole would give.

Vocabulary and ids come from a ``tokenizers`` JSON file of a byte-level BPE.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from applens.llm.common import stage

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """Encodes and decodes with the vocabulary in ``definition``, the text of a tokenizer file."""

    _ready: dict[int, Codec] = {}

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in parsed["model"]["vocab"].items() if word not in special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @classmethod
    def of(cls, definition: str) -> Codec:
        """One codec per vocabulary and process."""
        key = hash(definition)
        if key not in cls._ready:
            cls._ready[key] = cls(definition)
        return cls._ready[key]

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def _starts_inside(self, token: int) -> bool:
        """True if the token begins with a later byte of a character."""
        return 0x80 <= self._encoding.decode_single_token_bytes(token)[0] < 0xC0

    def join(self, left: np.ndarray, right: np.ndarray, reach: int = 16) -> np.ndarray:
        """Encoding of the texts of ``left`` and ``right`` written together."""
        while True:
            low, high = max(len(left) - reach, 0), min(reach, len(right))
            while low > 0 and self._starts_inside(int(left[low])):
                low -= 1
            while high < len(right) and self._starts_inside(int(right[high])):
                high += 1
            window = self.encode(self.decode(np.concatenate([left[low:], right[:high]])))
            settled = min(3, len(window))
            if (low == 0 or np.array_equal(window[:settled], left[low : low + settled])) and (
                high == len(right) or np.array_equal(window[len(window) - settled :], right[max(high - settled, 0) : high])
            ):
                return np.concatenate([left[:low], window, right[high:]])
            reach *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Join neighbours two by two until one encoding is left."""
        while len(pieces) > 1:
            pairs = [self.join(*pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[2 * len(pairs) :]
        return pieces[0]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_path: str, piece_chars: int = 65_536) -> DataFrame:
    """``docs`` (text and others) with ``token_ids``: ids as little-endian unsigned 32-bit integers.

    The text of a special token becomes that token. Null texts count as empty
    and give no ids. Texts over ``piece_chars`` characters are cut into pieces
    of that size, which spread over all tasks. A column ``token_ids`` in
    ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    docs = docs.drop("token_ids")

    @F.pandas_udf(BinaryType())
    def ids_of(texts: pd.Series) -> pd.Series:
        codec = Codec.of(shared.value)
        return pd.Series([codec.encode(text).tobytes() if text else b"" for text in texts], dtype=object)

    long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    short = docs.where(~long).withColumn("token_ids", ids_of("text"))

    named = stage(docs.where(long).withColumn("_name", F.uuid()), "long-texts")

    def cut(frames):
        for frame in frames:
            for name, text in zip(frame["_name"], frame["text"]):
                starts = range(0, len(text), piece_chars)
                yield pd.DataFrame({
                    "_name": name, "piece": np.arange(len(starts), dtype=np.int32),
                    "text": [text[at : at + piece_chars] for at in starts],
                })

    pieces = named.select("_name", "text").mapInPandas(cut, "_name string, piece int, text string")
    encoded = pieces.repartition("_name", "piece").select("_name", "piece", ids_of("text").alias("ids"))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(x, "<u4") for x in part.sort_values("piece")["ids"]]
        return pd.DataFrame({"_name": part["_name"].iloc[:1], "token_ids": [Codec.of(shared.value).join_all(ids).tobytes()]})

    joined = encoded.groupBy("_name").applyInPandas(join, "_name string, token_ids binary")
    return short.unionByName(named.join(joined, "_name").drop("_name"))


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text its ``token_ids`` stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf(StringType())
    def text_of(ids: pd.Series) -> pd.Series:
        codec = Codec.of(shared.value)
        return pd.Series([codec.decode(np.frombuffer(x, "<u4")) for x in ids], dtype=object)

    return encoded.withColumn("decoded", text_of("token_ids"))
