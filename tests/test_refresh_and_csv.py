"""Refreshing from new files, header CSV deliveries, hourly loads and constant columns."""

from __future__ import annotations

import datetime as dt
import os

from applens.functions.keys import key_is_well_formed
from applens.plans.applicants import raw_rows
from applens.plans.builds import csv_delivery_reports
from applens.plans.reports import partner_outcome_counts
from applens.schema import BASIC, MEASURES, TABLES
from applens.sources.csv import write_csv_table
from applens.sources.output import output_root, read_output
from applens.sources.tables import read_source_tables


def _counts(df) -> dict:
    return {(r[0], r[1]): r.n for r in df.collect() if r.n}


def test_csv_delivery_gives_the_same_report(spark, small_dir, scratch):
    frames = read_source_tables(spark, small_dir)
    for t in TABLES:
        write_csv_table(frames[t], f"{scratch}/csv/{t}.csv")
    got = partner_outcome_counts(read_source_tables(spark, f"{scratch}/csv"))
    assert _counts(got) == _counts(partner_outcome_counts(frames))


def test_csv_keeps_line_breaks_in_text(spark, scratch):
    from applens.sources.csv import read_csv_table

    rows = [("1", "one\ntwo"), ("2", 'a "quoted", text')]
    write_csv_table(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/t.csv")
    assert sorted(map(tuple, read_csv_table(spark, f"{scratch}/t.csv", ["a", "b"]).collect())) == rows


def test_csv_files_split_unless_text_holds_line_breaks(spark, scratch):
    from applens.sources.csv import has_line_breaks, read_csv_table

    write_csv_table(spark.createDataFrame([(str(n), 'say "x", y') for n in range(5000)], "a string, b string").coalesce(1), f"{scratch}/plain.csv")
    write_csv_table(spark.createDataFrame([("1", "one\ntwo")], "a string, b string"), f"{scratch}/broken.csv")
    assert [has_line_breaks(spark, f"{scratch}/{name}.csv") for name in ("plain", "broken")] == [False, True]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_csv_table(spark, f"{scratch}/plain.csv", ["b", "a"])
        assert rows.rdd.getNumPartitions() > 1 and rows.distinct().count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_delivery_run_sets_malformed_records_apart(spark, small_dir, scratch):
    """The delivery has reordered columns and, in one table, two made-up records of the wrong length."""
    frames = read_source_tables(spark, small_dir)
    for t in TABLES:
        write_csv_table(frames[t].select(*reversed(frames[t].columns)).coalesce(1), f"{scratch}/csv/{t}.csv")
    with open(f"{scratch}/csv/{BASIC}.csv/part-extra.csv", "w") as extra:
        names = list(reversed(frames[BASIC].columns))
        extra.write(",".join(names) + '\n"1","2"\n' + ",".join(['"7"'] * (len(names) + 1)) + "\n")
    got = csv_delivery_reports(spark, f"{scratch}/csv", f"{scratch}/out")
    malformed = {r.table_name: r.records for r in read_output(spark, f"{scratch}/out/delivered/malformed").collect()}
    assert malformed == {t: 2 * (t == BASIC) for t in TABLES}
    values = {(r.key_a, r.key_b): r.value for r in got.where("report = 'partner_outcome_report'").collect()}
    assert {k: v for k, v in values.items() if v} == _counts(partner_outcome_counts(frames))
    assert got.where("report = 'raw_column_means_profile'").count() == len(MEASURES)
    assert spark.table("applicants_raw").count() == raw_rows(spark, small_dir).count()


def test_key_with_a_final_line_break_is_malformed(spark):
    df = spark.createDataFrame([("12345678901",), ("12345678901\n",)], "k string")
    assert [r[0] for r in df.select(key_is_well_formed("k")).collect()] == [True, False]


def test_output_folder_of_a_uri_does_not_depend_on_the_working_folder(spark, scratch, monkeypatch):
    before = output_root(spark, "job", "hdfs://nn/x")
    monkeypatch.chdir(scratch)
    assert output_root(spark, "job", "hdfs://nn/x") == before
