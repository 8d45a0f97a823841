"""The numpy models behind the corpus operators, without Spark."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from applens.llm.bpe import Codec, read_vocabulary
from applens.llm.byte_model import ContextTree, distinct_grams, grams, positions
from applens.llm.lm_score import read_along
from applens.llm.mixing import source_targets
from applens.llm.nearest import scan
from applens.llm.ngram_join import divide_skip, marks_of, most_different, shingle_sets
from applens.llm.personal_data import pattern_spans
from applens.llm.sequence_tagger import Tagger
from applens.llm.small_world import SmallWorld

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _units(*texts: bytes):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def test_byte_probabilities_sum_to_one():
    data, starts = _units(b"the cat and the hat", b"that", b"a")
    keys, counts = np.unique(grams(data, positions(starts), 4), return_counts=True)
    tree = ContextTree(keys, counts, 4)
    for context in (b"the ", b"\0\0\0t", b"zzzz", b" tha", b"q\0at"):
        every = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.isclose((10 ** tree.log10(every)).sum(), 1)


def test_numbered_grams_are_the_grams():
    data, starts = _units(b"abcabc", b"", b"x", b"\x00ab")
    which, keys = distinct_grams(data, starts, 3)
    assert np.array_equal(keys[which], grams(data, positions(starts), 3))
    assert len(set(keys)) == len(keys)


def test_reading_along_learns_repeats():
    codes, lengths = np.array([0, 1, 2] * 20 + [0, 1, 2]), np.array([60, 3])
    logs = read_along(codes, lengths, np.full(63, 1e-3))
    assert logs[:3].mean() < -2 and logs[30:60].mean() > -0.2
    assert logs[60] == pytest.approx(-3)  # the next text starts afresh


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", " ", "  ", "\n", "'s", "!", "9", "é", "日", "the ", "<|endoftext|>"]), max_size=80), st.integers(15, 60))
def test_joined_pieces_equal_the_whole_encoding(parts, size):
    from tokenizers import Tokenizer

    text, codec = "".join(parts), Codec.of(read_vocabulary(VOCABULARY))
    whole = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids if text else []
    pieces = [codec.encode(text[i : i + size]) for i in range(0, len(text), size)]
    joined = codec.join_all(pieces) if pieces else np.empty(0, "<u4")
    assert joined.tolist() == whole and codec.decode(joined) == text


def test_occurrence_search_equals_brute_force():
    draw = np.random.default_rng(1)
    base = [set(draw.integers(0, 2000, 60).tolist()) for _ in range(12)]
    sets = []
    for number in range(150):
        own = list(base[number % 12])
        changed = set(own[: len(own) - int(draw.integers(0, 8))]) | set(draw.integers(0, 2000, int(draw.integers(0, 5))).tolist())
        sets.append(np.array(sorted(changed), np.uint64))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common):
                label = [label[j] if x == label[i] else x for x in label]
    found = divide_skip(sets, 90)
    pairs = lambda labels: {(i, j) for i in range(len(labels)) for j in range(i) if labels[i] == labels[j]}
    assert pairs(list(found)) == pairs(label) != set()


def test_small_world_finds_neighbours():
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, _ = SmallWorld(vectors).search(vectors[:200], 64)
    exact = np.argsort(-(vectors[:200] @ vectors.T), 1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(ids, exact)]) > 0.95


def test_dimension_scan_keeps_the_nearest():
    draw = np.random.default_rng(3)
    data = draw.standard_normal((3000, 64))

    def near(query, limit=np.inf):
        return set(scan(query[None], data, np.array([limit]), 10)[1])

    kept = [near(q) >= set(np.argsort(((data - q) ** 2).sum(1))[:10]) for q in draw.standard_normal((30, 64))]
    assert np.mean(kept) > 0.9
    assert len(near(data[0])) < 300
    assert near(data[0], 1e-9) == {0}


def test_tagger_learns_from_labelled_spans():
    draw = np.random.default_rng(4)
    windows = draw.integers(97, 103, (300, 24)).astype(np.uint8)
    tags = np.zeros_like(windows)
    for row, start in enumerate(draw.integers(0, 18, 300)):
        windows[row, start : start + 5], tags[row, start : start + 5] = 49, 1
    tagger = Tagger(128, 2, hidden=6)
    losses = tagger.train(windows[:250], tags[:250], steps=150)
    assert losses[-1] < losses[0] / 4
    assert (tagger.decode(windows[250:]) == tags[250:]).mean() > 0.98


def test_pattern_spans():
    # Invented addresses and numbers.
    text = "a.b@c.de, 1.2.3.4 or 1.2.3.400; 4111 1111 1111 1111 and +49 30 123456-7, x@y"
    found = [(text[s:e], kind) for s, e, kind in pattern_spans(text)]
    assert found == [("a.b@c.de", "email"), ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"), ("+49 30 123456-7", "phone")]


def test_targets_share_out_the_excess():
    targets = source_targets([("a", 10), ("b", 1000), (None, 1000)], (5, 2, 1), 1.5, 2.0)
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(3015)
    assert targets["b"] == pytest.approx(2 * targets[None])
    assert source_targets([], (1,), 1.5, 2.0) == {}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_mark(percent):
    """Random shingle keys: sets that differ as much as a link allows."""
    draw = np.random.default_rng(percent)
    linked = 0
    for size in draw.integers(2, 300, 1500):
        one = np.unique(draw.integers(0, 2**64, size, np.uint64))
        spare = int(most_different(len(one), percent))
        gone = int(draw.integers(0, spare + 1))
        other = np.unique(np.append(draw.permutation(one)[gone:], draw.integers(0, 2**64, spare - gone, np.uint64)))
        both = len(np.intersect1d(one, other))
        if both < len(one) + len(other) - both and 100 * both >= percent * (len(one) + len(other) - both):
            linked += 1
            marks, place = marks_of([one, other], percent)
            assert len(np.intersect1d(marks[place == 0], marks[place == 1]))
    assert linked > 100


def test_texts_with_common_phrases_are_no_neighbours():
    """Made-up texts over 40 words, so that each shares some of its phrases with many others."""
    draw = np.random.default_rng(5)
    sets = shingle_sets([" ".join(f"w{n}" for n in draw.integers(0, 40, 250)) for _ in range(600)], 3)
    assert np.mean([len(np.intersect1d(sets[0], s)) > 0 for s in sets]) > 0.5
    marks, place = marks_of(sets, 90)
    order = np.argsort(marks, kind="stable")
    again = marks[order][1:] == marks[order][:-1]
    assert len(np.unique(place[order][1:][again])) < 30
