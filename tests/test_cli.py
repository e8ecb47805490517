"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from sluice.__main__ import job_table, main
from sluice.session import new_run_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(job_table()) and "summary_by_category_band" in listed


def test_runs_a_job_to_parquet(spark, tiny):
    out = f"{new_run_dir(spark, 'test-cli')}/out"
    assert main(["band_counts", tiny, "--output", out]) == 0
    rows = dict(spark.read.parquet(out).collect())
    assert set(rows) == {"low", "medium", "high"}
