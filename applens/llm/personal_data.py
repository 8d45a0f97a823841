"""Find personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the regular cases. A character-level BiLSTM-CRF, trained on spans
labelled by the same patterns, adds irregular ones, such as a card number with
odd spacing. It reads every stretch of text around a digit or an at sign (each
kind contains one) in overlapping windows; where windows overlap, the one whose
edge is farther away decides.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from applens.llm.sequence_tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9+][0-9+().\x20-]*")
_NUMBERS = {
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SPANS = "array<struct<start:int,end:int,kind:string,by_pattern:boolean>>"

WINDOW, OVERLAP, MARGIN = 96, 32, 16


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _holds(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match.split("."))
    count = len(digits := _digits(match))
    return 12 <= count <= 19 and passes_luhn(digits) if kind == "card" else 9 <= count <= 15


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the regular cases, leftmost and non-overlapping per kind, in order."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            spans.append((start, free, "email"))
        at = text.find("@", max(free, at + 1))
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() >= 7:
            for kind, pattern in _NUMBERS.items():
                spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text, *run.span()) if _holds(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def character_classes(text: str) -> np.ndarray:
    """Printable ASCII as itself (letters in lower case), everything else in three classes."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where(codes < 128, codes, 1)
    classes = np.where(codes < 32, 2, classes)
    return np.where((codes >= 65) & (codes <= 90), classes + 32, classes).astype(np.uint8)


def window_starts(classes: np.ndarray) -> np.ndarray:
    """Starts of overlapping windows that cover every digit and at sign with ``MARGIN`` around."""
    marks = np.flatnonzero(((classes >= 48) & (classes <= 57)) | (classes == 64))
    if not len(marks):
        return marks
    breaks = np.flatnonzero(np.diff(marks) > 2 * MARGIN)
    first = np.maximum(marks[np.concatenate([[0], breaks + 1])] - MARGIN, 0)
    last = marks[np.concatenate([breaks, [len(marks) - 1]])] + MARGIN
    return np.concatenate([np.arange(a, max(b - OVERLAP, a + 1), WINDOW - OVERLAP) for a, b in zip(first, last)])


def _cut(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.concatenate([classes, np.zeros(WINDOW, np.uint8)])
    return padded[starts[:, None] + np.arange(WINDOW)]


def train(texts: DataFrame, documents: int = 3000, windows: int = 6000, most_chars: int = 50_000) -> Tagger:
    """A tagger fitted to pattern spans of at most ``documents`` texts (chosen by hash) and ``windows`` windows."""
    usable = texts.where(F.length("text") <= most_chars).where(F.col("text").rlike("[0-9@]")).select("text")
    count = max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < min(1.0, documents / count) * (1 << 20))

    def label(frames):
        for frame in frames:
            for text in frame["text"]:
                classes = character_classes(text)
                tags = np.zeros(len(classes), np.uint8)
                for start, end, kind in pattern_spans(text):
                    tags[start:end] = 1 + KINDS.index(kind)
                starts = window_starts(classes)
                yield pd.DataFrame({"x": [x.tobytes() for x in _cut(classes, starts)], "y": [y.tobytes() for y in _cut(tags, starts)]})

    rows = chosen.mapInPandas(label, "x binary, y binary").orderBy(F.xxhash64("x")).limit(windows).toPandas()
    tagger = Tagger(128, 1 + len(KINDS))
    if len(rows):
        stack = lambda column: np.frombuffer(b"".join(bytes(v) for v in column), np.uint8).reshape(-1, WINDOW)
        tagger.train(stack(rows["x"]), stack(rows["y"]))
    return tagger


def _plausible(kind: str, match: str) -> bool:
    """What an added span must at least look like: numbers keep their checks, only their punctuation is free."""
    if kind == "email":
        return re.fullmatch(r"\S+ ?(@|\(at\)|\[at\]) ?\S+\.\S+", match) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", match)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return _holds(kind, match) and (kind == "card" or re.search(r"[\x20()./-]", match) is not None)


def find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, str, bool]]]:
    """(start, end, kind, found by pattern) of every text, by start and kind."""
    base = [pattern_spans(text) for text in texts]
    coded = [character_classes(text) for text in texts]
    starts = [window_starts(classes) for classes in coded]
    cut = [_cut(c, s) for c, s in zip(coded, starts) if len(s)]
    results = [[(*span, True) for span in spans] for spans in base]
    if not cut:
        return results
    cut = np.concatenate(cut)
    tagged = np.concatenate([tagger.decode(cut[low : low + 2048]) for low in range(0, len(cut), 2048)])
    inner = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    done = 0
    for text, classes, own, spans in zip(texts, coded, starts, results):
        part, done = tagged[done : done + len(own)], done + len(own)
        if not part.any():
            continue
        tags, sure = np.zeros(len(classes) + WINDOW, np.int8), np.full(len(classes) + WINDOW, -1)
        for start, window in zip(own, part):
            at = slice(start, start + WINDOW)
            better = inner > sure[at]
            tags[at][better], sure[at][better] = window[better], inner[better]
        taken = np.zeros(len(tags), bool)
        for start, end, _, _ in spans:
            taken[start:end] = True
        edges = np.flatnonzero(np.diff(tags[: len(classes)], prepend=0, append=0))
        for start, end in zip(edges[:-1], edges[1:]):
            tag = tags[start]
            while 0 < start < end and text[start - 1].isalnum() and text[start].isalnum():
                start -= 1
            while start < end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
                end += 1
            while start < end and text[start] in " ,;:|\n":
                start += 1
            while end > start and text[end - 1] in " .,;:|\n":
                end -= 1
            if tag and start < end and not taken[start:end].any():
                kind = KINDS[tag - 1]
                if _plausible(kind, text[start:end]):
                    spans.append((int(start), int(end), kind, False))
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return results


def _pieces(texts: pd.Series, most_chars: int = 2_000_000):
    """Lists of texts with few characters in all; null texts count as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``personal_data``: spans (start, end, kind, by_pattern) in code points, end exclusive.

    Null and empty texts have none. A column of that name in ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        found = [spans for part in _pieces(texts) for spans in find_spans(part, shared.value)]
        return pd.Series([[dict(zip(("start", "end", "kind", "by_pattern"), s)) for s in spans] for spans in found], dtype=object)

    return docs.withColumn("personal_data", find("text"))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[email]``."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for part in _pieces(texts):
            for text, spans in zip(part, find_spans(part, shared.value)):
                pieces, done = [], 0
                for start, end, kind, _ in spans:
                    if start >= done:
                        pieces += [text[done:start], f"[{kind}]"]
                    done = max(done, end)
                out.append("".join(pieces) + text[done:])
        return pd.Series(out, dtype=object).where(texts.notna().to_numpy(), None)

    return docs.withColumn("text", clean("text"))
