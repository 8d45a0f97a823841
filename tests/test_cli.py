"""The job catalogue and command line."""

from __future__ import annotations

from applens.__main__ import main
from applens.jobs import catalogue


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(catalogue())


def test_run_prints_a_job_result(spark, small_dir, capsys):
    assert main(["run", "welfare_count", small_dir, "--show", "1"]) == 0
    assert "n" in capsys.readouterr().out


def test_run_writes_a_new_version(spark, small_dir, scratch):
    from applens.sources.output import read_output

    assert main(["run", "high_income_count", small_dir, "--output", scratch]) == 0
    assert read_output(spark, scratch).count() == 1
