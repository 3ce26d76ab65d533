"""The command-line runner lists the jobs and writes a job's result."""

import os

import pytest

from sedimento.__main__ import jobs, main


def test_lists_every_named_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "bronze_to_silver" in listed and "rows_per_year" in listed and len(listed) == len(jobs())


def test_writes_a_result_and_refuses_an_existing_path(spark, sf001, scratch):
    out = os.path.join(scratch, "rows_per_year")
    assert main(["rows_per_year", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
    with pytest.raises(Exception):
        main(["rows_per_year", sf001, "--out", out])
