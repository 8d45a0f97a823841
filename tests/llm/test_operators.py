"""Corpus operators on small rows: ties, repeats, nulls, empty tables and extra columns."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from applens.llm import bpe, common, language, lm_score, mixing, near_vectors, nearest, ngram_join, personal_data, quality, repeated_text
from applens.sources.output import shared_dir

DOCS = "doc_id long, text string, lang string, source string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: a pair of near copies, repeated and null rows, and texts without words."""
    rows = [
        (1, LONG, "en", "a"), (2, LONG + " more", "en", "a"), (3, LONG.upper(), "en", "b"), (4, None, None, None),
        (5, "", "en", "b"), (6, " \n ", None, "b"), (7, "one two", "en", "a"), (7, "one two", "en", "a"), (None, LONG, "en", "a"),
        (8, "die katze und der hund sind heute nicht zu hause", "de", "b"), (9, "12 34 !", "de", "b"),
    ]
    return spark.createDataFrame(rows, DOCS)


def _by_id(df, *columns):
    return sorted(tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect() if r.doc_id is not None)


def test_near_equal_documents(docs):
    found = ngram_join.join_near_equal(docs)
    assert found.count() == docs.count()
    assert _by_id(found, "component_id") == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (7, 7), (8, 8), (9, 9)]
    small_blocks = ngram_join.join_near_equal(docs, block_shingles=30)
    assert _by_id(small_blocks, "component_id") == _by_id(found, "component_id")


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_equal_documents_by_brute_force(spark, words, percent):
    """Invented word lists: edited copies of a few texts that also share a passage."""
    draw = np.random.default_rng(words)
    texts = [[f"w{n}" for n in draw.integers(0, 900, 60)] for _ in range(12)]
    rows = []
    for number in range(90):
        text = texts[number % 12] + texts[0][:20]
        for place in draw.integers(0, 80, draw.integers(0, 4)):
            text[place] = f"edit{draw.integers(0, 5)}"
        rows.append((number, " ".join(text), "en", "a"))
    grams = [{tuple(t.split()[i : i + words]) for i in range(81 - words)} for _, t, *_ in rows]
    root = list(range(90))
    for a in range(90):
        for b in range(a):
            if 100 * len(grams[a] & grams[b]) >= percent * len(grams[a] | grams[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = ngram_join.join_near_equal(spark.createDataFrame(rows, DOCS), words, percent)
    assert _by_id(found, "component_id") == list(enumerate(root))
    assert 12 <= len(set(root)) < 90


def test_tokens_round_trip(docs):
    clashing = docs.withColumn("token_ids", F.lit(1)).withColumn("piece", F.lit("x"))
    direct = bpe.decode(bpe.encode(clashing, VOCABULARY), VOCABULARY)
    in_pieces = bpe.decode(bpe.encode(clashing, VOCABULARY, piece_chars=50), VOCABULARY)
    for coded in (direct, in_pieces):
        assert all(r.decoded == (r.text or "") and r.piece == "x" for r in coded.collect())
    assert _by_id(direct, "token_ids") == _by_id(in_pieces, "token_ids")


def test_language_model_scores(docs):
    scored = lm_score.score(docs.withColumn("held_out", F.col("doc_id") == 8)).collect()
    assert len(scored) == docs.count()
    by_id = {r.doc_id: r for r in scored}
    assert by_id[4].n_tokens == by_id[5].n_tokens == by_id[6].n_tokens == 1
    assert by_id[8].held_out and by_id[8].n_known == 1 and by_id[8].n_tokens == 11
    assert all(r.score < 0 for r in scored)


def test_language_model_learns_from_the_text_itself(docs, spark):
    repeated = spark.createDataFrame([(30, (LONG + "\n") * 5, "en", "a")], DOCS)
    row = lm_score.score(docs.union(repeated).withColumn("held_out", F.col("doc_id") == 30)).where("doc_id = 30").first()
    assert row.score > row.base_score / 2


def test_language_model_knows_the_order_of_words(spark):
    """Invented texts of short words in a fixed order: the same words shuffled are less likely."""
    words = [a + b for a in "abcdefgh" for b in "klmnopq"]
    rows = [(i, " ".join(words[i:] + words[:i]), False) for i in range(40)]
    rows += [(50, " ".join(words), True), (51, " ".join(np.random.default_rng(9).permutation(words)), True)]
    scored = {r.doc_id: r for r in lm_score.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert scored[50].base_score == pytest.approx(scored[51].base_score)
    assert scored[50].score > scored[51].score + 10


def test_language_model_writes_figures_packed(spark):
    """Invented words: nearly every one brings byte contexts that no other text has."""
    draw = np.random.default_rng(3).integers(0, 26**6, (300, 400))
    texts = [" ".join(np.base_repr(n, 26) for n in text) for text in draw.tolist()]
    before = _written(spark)
    scored = lm_score.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("held_out", F.lit(False)))
    assert scored.count() == 300
    assert _written(spark) - before < 5 * sum(map(len, texts))


def _written(spark) -> int:
    return sum(f.stat().st_size for f in Path(shared_dir(spark), "applens", "stages").rglob("*.parquet"))


def test_languages(docs):
    trees = language.train(docs)
    assert set(trees) == {"de", "en"}
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, trees).collect()}
    assert (found[1], found[8], found[4], found[5], found[9]) == ("en", "de", "und", "und", "und")
    assert {r.lang_pred for r in language.predict(docs, {}).collect()} == {"und"}


def test_languages_of_long_or_copied_texts_are_learned(spark):
    """Invented texts: one language has a single long text, the other only copies of one text."""
    long, copied = "der hund und die katze " * 2000, "the dog and the cat"
    frame = spark.createDataFrame([(long, "de")] + [(copied, "en")] * 300, "text string, lang string")
    for bound in (3, 1500):
        trees = language.train(frame, documents_per_language=bound)
        assert set(trees) == {"de", "en"}
    asked = spark.createDataFrame([("die katze",), ("the cat",)], "text string")
    assert [r.lang_pred for r in language.predict(asked, trees).collect()] == ["de", "en"]


def test_source_mix(docs):
    mixed = mixing.mix_sources(docs, mixing.word_count(), mixing.letter_share())
    rows = mixed.collect()
    assert len(rows) == docs.count() and {r.source for r in rows} == {"a", "b", None}
    assert all(r.taken == r.copies * r.size <= 2 * r.size for r in rows)
    again = mixing.mix_sources(docs.repartition(3), mixing.word_count(), mixing.letter_share())
    assert _by_id(again, "taken") == _by_id(mixed, "taken")


def test_personal_data(docs, spark):
    # Invented address.
    rows = docs.union(spark.createDataFrame([(20, "write to jo@example.org now", "en", "a")], DOCS))
    tagger = personal_data.train(rows)
    found = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(rows, tagger).collect()}
    assert [(s.start, s.end, s.kind) for s in found[20]] == [(9, 23, "email")] and found[4] == [] == found[5]
    clean = {r.doc_id: r.text for r in personal_data.redact(rows, tagger).collect()}
    assert clean[20] == "write to [email] now" and clean[4] is None and clean[1] == LONG


def test_repeated_passages(docs, spark):
    lines = [(1, f"unique start here.\n{LONG}\nend of one"), (2, f"{LONG}!\nanother end"), (3, "end of one"), (4, None)]
    frame = spark.createDataFrame(lines, "doc_id long, text string")
    passages = repeated_text.repeated_passages(frame)
    assert [(r.doc_id, r.start, r.end, r.first_doc_id) for r in passages.collect()] == [(2, 0, len(LONG) + 1, 1)]
    left = {r.doc_id: r.text for r in repeated_text.without_passages(frame, passages).collect()}
    assert left[2] == "\nanother end" and left[1] == lines[0][1] and left[4] is None


def test_common_words_are_no_passage(spark):
    # Invented shouting: every word is a sentence, and all of them occur elsewhere.
    rows = [(i, "! ".join(LONG.split()[i:] + LONG.split()[:i])) for i in range(3)]
    assert repeated_text.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("size", "end"), [(3, "\n"), (4, ". ")])
def test_passage_of_short_units(spark, size, end):
    """Invented lists of short lines or sentences, after different beginnings."""
    words = LONG.split()
    body = end.join(" ".join(words[i : i + size]) for i in range(0, 60, size))
    rows = [(1, f"Something else{end}{body}"), (2, f"Now{end}{body}")]
    passages = repeated_text.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, rows[1][1][r.start : r.end].strip(), r.n_words) for r in passages] == [(2, body, 60)]


def test_passage_repeated_in_one_text(spark):
    passages = repeated_text.repeated_passages(spark.createDataFrame([(1, f"{LONG}\nsomething else\n{LONG}")], "doc_id long, text string"))
    assert [(r.start, r.end, r.first_doc_id) for r in passages.collect()] == [(len(LONG) + 16, 2 * len(LONG) + 16, 1)]


def test_quality(spark):
    rows = [(i, ("good plain words here " if i % 2 else "## $$ bad || junk ") * (3 + i % 4) + str(i), "en", "a") for i in range(80)]
    frame = spark.createDataFrame(rows, DOCS)
    labels = frame.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = quality.score(frame, quality.train(frame, labels))
    assert all(r.keep == bool(r.doc_id % 2) for r in scored.where("doc_id >= 40").collect())
    assert quality.train(frame, labels.where("quality = 1")) is None


def test_toxic_documents_are_not_kept(spark):
    """Invented texts of good quality; a fifth of them holds one insult among many words."""
    draw = np.random.default_rng(8)
    rows = []
    for i in range(600):
        words = [f"word{n}" for n in draw.integers(0, 300, 80)]
        if i % 5 == 0:
            words[draw.integers(0, 80)] = "scoundrel"
        rows.append((i, " ".join(words) if i % 7 else "## $$ || " * 20, "en", "a"))
    frame = spark.createDataFrame(rows, DOCS)
    labels = frame.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 7 > 0) quality", "int(text like '%scoundrel%') toxic")
    scored = quality.score(frame, quality.train(frame, labels)).where("doc_id >= 400").collect()
    assert all(r.keep == (r.doc_id % 7 > 0 and r.doc_id % 5 > 0) for r in scored)


def test_near_vectors_and_nearest(spark):
    draw = np.random.default_rng(5)
    data = draw.standard_normal((300, 8))
    data[100:110] = data[0] + draw.standard_normal((10, 8)) * 0.01
    data[110:115] = data[0]
    rows = [(i, v.tolist(), i % 100 // 50) for i, v in enumerate(data)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, data[0].tolist(), None), (304, [None] * 8, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    label = np.arange(300) % 100 // 50
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    for size in (8192, 40):  # one shard per label, and several
        found = {r.vec_id: r for r in near_vectors.link_near_vectors(frame, shard_size=size).collect()}
        assert [found[i].n_links for i in range(300)] == links.sum(1).tolist()
        assert all(found[i].component_id == 0 for i in (0, 105, 114)) and found[303].n_links == 0 and len(found) == 305
    near = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), top=5, list_size=60).collect()
    hits = 0
    for query in range(0, 300, 20):
        score = data @ data[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(300), -score))[:5]
        hits += len(set(best) & {r.vec_id for r in near if r.query_id == query})
    assert hits >= 0.9 * 5 * 15 and {r.query_id for r in near} == set(range(0, 300, 20))


def test_repeated_vectors_push_out_no_neighbour(spark):
    data = np.random.default_rng(6).standard_normal((200, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    repeated = frame.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("copy")
    queries = frame.where("vec_id % 20 = 0")
    once, often = ({tuple(r) for r in nearest.nearest(rows, queries, top=5).collect()} for rows in (frame, repeated))
    assert len(once) == 50 and often == once


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    tagger = personal_data.Tagger(128, 5)
    for empty in (
        ngram_join.join_near_equal(none), bpe.encode(none, VOCABULARY), language.predict(none, language.train(none)),
        lm_score.score(none.withColumn("held_out", F.lit(False))), personal_data.find_personal_data(none, tagger),
        mixing.mix_sources(none, mixing.word_count(), mixing.letter_share()), repeated_text.repeated_passages(none),
        near_vectors.link_near_vectors(vectors), nearest.nearest(vectors, vectors),
    ):
        assert empty.count() == 0


@pytest.mark.parametrize("task_edges", [60, 500_000])
def test_components_of_near_copies_come_from_few_edges(spark, monkeypatch, task_edges):
    """A large group whose members are linked in many ways, and a long path, by one task or by many."""
    rows_written = []
    stage = common.stage

    def counted(df, name):
        written = stage(df, name)
        rows_written.append(written.count())
        return written

    monkeypatch.setattr(common, "stage", counted)
    group = [(a, b) for b in range(1, 200) for a in range(max(0, b - 8), b)]
    path = [(1000 + i, 1001 + i) for i in range(50)]
    edges = stage(spark.createDataFrame(group + path, "a long, b long").repartition(30), "test-edges")
    found = {r.node: r.root for r in common.components(edges, task_edges).collect()}
    assert found == {n: 0 for n in range(200)} | {n: 1000 for n in range(1000, 1051)}
    if task_edges > len(group):
        assert rows_written == [199 + 50]
