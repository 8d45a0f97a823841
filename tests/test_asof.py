"""As-of joins and the change feed against direct computation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from applens.operators.asof import join_as_of
from tests.compare import same_rows


def test_rows_see_the_newest_version_of_their_time(spark):
    """Made-up rows: one key and one instant hold most of them, so they spread over several tasks."""
    draw = random.Random(3)
    at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    rows = [("hot", at(50), n) for n in range(300)] + [("hot", at(draw.randrange(90)), n) for n in range(300)]
    rows += [(f"k{draw.randrange(20)}", at(draw.randrange(90)), n) for n in range(200)] + [(None, at(60), 1), ("hot", None, 2)]
    one = {(k, at(h)): f"{k}-{h}" for k in ("hot", "k1", "k2", "k3", "absent") for h in range(5, 85, 7)}
    two = {("hot", at(50)): "at once"}
    frames = {
        name: (spark.createDataFrame([(k, t, v) for (k, t), v in known.items()], "key string, since timestamp, fact string"), "since")
        for name, known in (("one", one), ("two", two))
    }

    def newest(known, key, time):
        times = [t for k, t in known if key is not None and k == key and time and t <= time]
        return known[key, max(times)] if times else None

    table = spark.createDataFrame(rows, "key string, time timestamp, n int")
    got = join_as_of(table, "key", "time", frames).select("key", "time", "n", "one.fact", "two.fact").collect()
    want = [(k, t, n, newest(one, k, t), newest(two, k, t)) for k, t, n in rows]
    assert same_rows(got, want) is None
