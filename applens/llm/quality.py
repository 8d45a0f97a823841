"""Document quality and toxicity by co-training two views.

One classifier sees the words of a text, the other only its metadata (source,
language, length, line and symbol shares). Both start from the labelled
documents. In every round each labels the unlabelled documents it is sure of
and hands them to the other. Their probabilities are then calibrated on
labelled documents kept aside, and combined to score every document. Quality
and toxicity are learned apart: a well-written text can be toxic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import split_words, text_batches, word_keys

WIDTH = 1 << 16
TARGETS = ("quality", "toxic")
Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  # feature numbers, values, starts (with the end)


def text_view(texts) -> Rows:
    """Hashed words and word beginnings of each text; values make every text the same length."""
    words = [[b"", *w, *(b"5" + x[:5] for x in w if len(x) > 5), *(b"7" + x[:7] for x in w if len(x) > 7)] for w in split_words(texts)]
    keys, starts = word_keys(words)
    owner = np.repeat(np.arange(len(words)), np.diff(starts))
    cells, count = np.unique(owner * WIDTH + (keys % np.uint64(WIDTH)).astype(np.int64), return_counts=True)
    rows = cells // WIDTH
    value = np.sqrt(count)
    value /= np.sqrt(np.bincount(rows, value**2))[rows]
    return cells % WIDTH, value, np.searchsorted(rows, np.arange(len(words) + 1))


def metadata_view(frame: pd.DataFrame) -> Rows:
    """Hashed metadata of each row: source, language, size, mean word length and symbol share."""
    text = frame["text"].fillna("")
    size = text.str.len().to_numpy()
    gaps = text.str.count(r"\s").to_numpy() + 1
    symbols = text.str.count(r"[^\w\s.,]").to_numpy() / np.maximum(size, 1)
    facts = np.column_stack([
        np.full(len(frame), "all", object), "source " + frame["source"].fillna("").astype(str), "lang " + frame["lang"].fillna("").astype(str),
        [f"size {int(np.log2(s + 1))}" for s in size], [f"word {min(int(w), 20)}" for w in size / gaps],
        [f"symbols {min(int(s * 50), 20)}" for s in symbols],
    ]).ravel()
    keys = pd.util.hash_array(facts.astype(object)) % np.uint64(WIDTH)
    return keys.astype(np.int64), np.full(len(keys), 0.4), np.arange(len(frame) + 1) * 6


def margins(rows: Rows, weights: np.ndarray) -> np.ndarray:
    which, value, starts = rows
    return np.add.reduceat(weights[which] * value, starts[:-1]) if len(starts) > 1 else np.empty(0)


def _take(rows: Rows, keep: np.ndarray) -> Rows:
    which, value, starts = rows
    size = np.diff(starts)
    part = np.repeat(keep, size)
    return which[part], value[part], np.concatenate([[0], np.cumsum(size[keep])])


def fit(rows: Rows, target: np.ndarray, weight: np.ndarray, rounds: int = 120, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by full-batch Adagrad; both classes weigh the same.

    A feature counts by how far its share of positive rows is from chance, so a
    few telling words stand out in a long text.
    """
    which, value, starts = rows
    owner = np.repeat(np.arange(len(target), dtype=np.int32), np.diff(starts))
    seen, share = np.bincount(which, minlength=WIDTH), (target > 0.5).mean()
    surplus = np.bincount(which, target[owner] > 0.5, WIDTH) - share * seen
    telling = np.clip(np.abs(surplus) / np.sqrt(share * (1 - share) * seen + 1) - 2, 0, 10)
    telling[seen == len(target)] = 1  # the constant
    used = telling[which] > 0
    which, value, owner = which[used], value[used], owner[used]
    value = value * telling[which]
    rows = which, value, np.searchsorted(owner, np.arange(len(target) + 1))
    weight = weight / np.where(target > 0.5, (weight * (target > 0.5)).sum(), (weight * (target <= 0.5)).sum()) / 2
    weights, square = np.zeros(WIDTH), np.full(WIDTH, 1e-12)
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-margins(rows, weights))) - target) * weight
        slope = np.bincount(which, value * error[owner], WIDTH) + decay * weights / len(target)
        square += slope**2
        weights -= 0.5 * slope / np.sqrt(square)
    return weights * telling


def _calibrate(margin: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log-odds (Newton steps on two parameters)."""
    x, fit_ = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit_, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        fit_ = fit_ - np.linalg.solve(bend, x.T @ (p - target) + 1e-2 * (fit_ - [1, 0]))
    return float(fit_[0]), float(fit_[1])


def co_train(views: list[Rows], target: np.ndarray, rounds: int = 3, sure: float = 0.95) -> list[tuple[np.ndarray, float, float]]:
    """(weights, slope, offset) for each view; ``target`` is NaN where a document has no label."""
    labelled = ~np.isnan(target)
    aside = labelled & (np.arange(len(target)) % 4 == 0)
    known = [np.where(labelled & ~aside, target, np.nan) for _ in views]
    models = []
    for step in range(rounds + 1):
        models = []
        for view, labels in zip(views, known):
            use = ~np.isnan(labels)
            trust = np.where(labelled, 1.0, 0.3)[use]
            models.append(fit(_take(view, use), labels[use], trust))
        if step < rounds:
            chances = [1 / (1 + np.exp(-margins(view, m))) for view, m in zip(views, models)]
            for own, other in ((0, 1), (1, 0)):
                confident = ~labelled & ((chances[own] > sure) | (chances[own] < 1 - sure)) & np.isnan(known[other])
                known[other] = np.where(confident, chances[own] > 0.5, known[other])
    return [(m, *_calibrate(margins(_take(view, aside), m), target[aside])) for view, m in zip(views, models)]


def train(docs: DataFrame, labels: DataFrame, labelled: int = 6000, unlabelled: int = 6000):
    """Calibrated classifiers from at most about ``labelled`` + ``unlabelled`` documents, chosen by hash.

    Documents of all lengths take part, whole. Ids are chosen first, so the texts stay where they are.

    ``labels`` holds doc_id, quality and, if known, toxic (0 or 1, or null).
    Returns the prior log-odds and both views' classifiers for each of
    ``TARGETS``, without those whose labels have a single class; None if none is left.
    """
    given = [F.max(name if name in labels.columns else F.lit(None)).cast("double").alias(name) for name in TARGETS]
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*given).withColumn("labelled", F.coalesce(*TARGETS).isNotNull())
    usable = docs.where(F.length("text") > 0).select("doc_id", "text", "source", "lang")
    joined = usable.select("doc_id").distinct().join(marks, "doc_id", "left")
    marked = F.coalesce("labelled", F.lit(False))
    with_label, without = joined.agg(F.count_if(marked), F.count_if(~marked)).first()
    share = F.when(marked, labelled / max(with_label, 1)).otherwise(unlabelled / max(without, 1))
    chosen = joined.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = usable.join(F.broadcast(chosen), "doc_id")  # about labelled + unlabelled ids

    def view(frames):
        for frame in frames:
            pairs = [text_view(frame["text"]), metadata_view(frame)]
            cut = [
                [part[s:e].tobytes() for s, e in zip(starts[:-1], starts[1:])]
                for which, value, starts in pairs for part in (which.astype("<i4"), value.astype("<f4"))
            ]
            yield pd.DataFrame(dict(zip(("w0", "v0", "w1", "v1"), cut))).assign(
                doc_id=frame["doc_id"].to_numpy(), **{name: frame[name].to_numpy(float) for name in TARGETS})

    rows = sample.mapInPandas(view, "w0 binary, v0 binary, w1 binary, v1 binary, doc_id long, quality double, toxic double").toPandas()
    rows = rows.sort_values("doc_id").reset_index(drop=True)
    targets = {name: rows[name].to_numpy(float) for name in TARGETS if rows[name].nunique() > 1}
    if not targets:
        return None
    views = []
    for i in (0, 1):
        which, value = rows.pop(f"w{i}"), rows.pop(f"v{i}")
        starts = np.concatenate([[0], np.cumsum([len(w) // 4 for w in which])])
        views.append((np.frombuffer(b"".join(which), "<i4"), np.frombuffer(b"".join(value), "<f4"), starts))
    means = {name: np.nanmean(target) for name, target in targets.items()}
    return {name: (float(np.log(means[name] / (1 - means[name]))), co_train(views, target)) for name, target in targets.items()}


def score(docs: DataFrame, models) -> DataFrame:
    """``docs`` with text_score, metadata_score, quality_score, toxicity_score (0 to 1) and keep.

    Documents of a quality_score of 0.5 or more and a toxicity_score below 0.5
    are kept. Both add up the two views' log-odds and take off the prior, which
    each view holds; text_score and metadata_score are the views' own for
    quality. Null and empty texts score 0 and are not kept. Where nothing was
    learned, all other documents have a quality of 0.5 and a toxicity of 0.
    """
    names = ("text_score", "metadata_score", "quality_score", "toxicity_score")
    kept = docs.drop(*names, "keep")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("text_score double, metadata_score double, quality_score double, toxicity_score double")
    def rate(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        frame, out = pd.DataFrame({"text": text, "source": source, "lang": lang}), []
        for part in text_batches([frame]):
            views, unknown = (text_view(part["text"]), metadata_view(part)), np.zeros(len(part))
            odds = {"quality": [unknown] * 3, "toxic": [unknown - np.inf] * 3}
            for name, (prior, pair) in shared.value.items():
                own = [slope * margins(view, weights) + offset for view, (weights, slope, offset) in zip(views, pair)]
                odds[name] = [np.clip(x, -30, 30) for x in (*own, sum(own) - prior)]
            out.append(pd.DataFrame({name: 1 / (1 + np.exp(-x)) for name, x in zip(names, (*odds["quality"], odds["toxic"][2]))}))
        return pd.concat(out) if out else pd.DataFrame({name: [] for name in names}, dtype=float)

    if models is None:
        rated = F.struct(*(F.lit(value).alias(name) for name, value in zip(names, (0.5, 0.5, 0.5, 0.0))))
    else:
        rated = rate("text", F.col("source").cast("string"), F.col("lang").cast("string"))
    filled = F.coalesce(F.length("text") > 0, F.lit(False))
    scored = kept.withColumn("_rated", rated)
    scored = scored.select(*(scored[c] for c in kept.columns), *(F.when(filled, F.col("_rated")[n]).otherwise(0.0).alias(n) for n in names))
    return scored.withColumn("keep", (F.col("quality_score") >= 0.5) & (F.col("toxicity_score") < 0.5))
