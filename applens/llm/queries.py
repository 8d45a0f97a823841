"""The corpus operators applied to the tables of a corpus folder.

Every function takes a session and the folder and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.llm import (
    bpe, importance, inner_product, language, lm_score, mixing, near_vectors, nearest, ngram_join, personal_data, quality,
    repeated_text, whitening,
)
from applens.llm.common import held_out


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return near_vectors.link_near_vectors(_table(spark, corpus_dir, "embeddings"))


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, vocabulary()).drop("text"), vocabulary())
    return coded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    docs = _table(spark, corpus_dir, "documents")
    models = quality.train(docs, _table(spark, corpus_dir, "labels"))
    return quality.score(docs, models).select("doc_id", "text_score", "metadata_score", "quality_score", "toxicity_score", "keep")


def repeated_text_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repeated_text.repeated_passages(_table(spark, corpus_dir, "documents"))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by checksum of the id, is held out of training."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return lm_score.score(docs)


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Counts of personal data by kind, all spans, and a digest of those that patterns find."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).select("doc_id", "personal_data")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    regular = F.filter("personal_data", lambda s: s["by_pattern"])
    def counted(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(F.encode(listed(regular), "UTF-8"), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1 in turn and share 150 % of all words."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    measured = docs.select("doc_id", "source", mixing.word_count().alias("words"), mixing.letter_share().alias("quality"))
    mixed = mixing.mix_sources(measured, F.col("words"), F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Language of every document; a third, by checksum of the id, is held out of training."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    trees = language.train(docs.where("not held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score")


def near_equal_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return ngram_join.join_near_equal(_table(spark, corpus_dir, "documents"))


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = _table(spark, corpus_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def whitened_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every vector on its 16 first principal components, one row per vector and component."""
    white = whitening.whiten(_table(spark, corpus_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    rows = white.select("vec_id", "n", "deviation", "identity_error", parts)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def target_like_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words or more, those worded like the benchmark first."""
    drawn = importance.resample(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def largest_inner_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 5 largest inner products of every vector whose id is divisible by 50."""
    vectors = _table(spark, corpus_dir, "embeddings")
    return inner_product.largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
