"""number() agrees with a plain-Python statement of the rule on random text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from applens.functions.number import number

# Digits, signs, points, exponents, separators and several kinds of space.
ALPHABET = "0123456789+-.eE,; xaN \t I"
PLAIN = re.compile(r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")


def expected(text: str | None) -> float | None:
    if text is None:
        return None
    stripped = text.strip()
    if not PLAIN.fullmatch(stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=50, max_size=200))
def test_number_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(number("v")).collect()]
    assert got == [expected(t) for t in texts]
