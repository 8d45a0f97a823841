"""Feature tables and erased persons against direct computation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from applens.plans.erasure import erase_applicants
from applens.schema import KEY, OUTCOMES, TABLES, TARGET
from applens.sources.output import read_output
from applens.sources.tables import read_source_table


def test_erasure_finds_misspelled_keys(spark, small_dir, scratch):
    def plain(key):
        text = key.strip()
        return text.zfill(11) if text.isascii() and text.isdigit() and len(text) < 11 else text

    tables = {t: read_source_table(spark, small_dir, t).collect() for t in (*TABLES, OUTCOMES)}
    stored = {r[KEY] for rows in tables.values() for r in rows}
    wanted = {plain(k) for k in stored if plain(k) != k or k.endswith("7")} - {"0" * 11}
    requests = spark.createDataFrame([(f" {k.lstrip('0')} ",) for k in wanted] + [(None,)], f"{KEY} string")
    got = {r.table_name: tuple(r)[1:] for r in erase_applicants(spark, small_dir, requests, scratch).collect()}
    for t, rows in tables.items():
        gone = [plain(r[KEY]) for r in rows if plain(r[KEY]) in wanted]
        assert got[t] == (len(rows), len(gone), len(rows) - len(gone), len(set(gone)))
        left = Counter(map(str, read_output(spark, f"{scratch}/{t}").collect()))
        assert left == Counter(str(r) for r in rows if plain(r[KEY]) not in wanted)
