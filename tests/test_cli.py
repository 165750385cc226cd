"""The command-line runner writes a job's result."""

from __future__ import annotations

import pytest

from decanter.__main__ import find_job, main
from decanter.jobs import staging


def test_cli_writes_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "quarterly")
    assert main(["quarterly_profit_report", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = staging.quarterly_profit_report(spark, sf001)
    assert sorted(written.collect()) == sorted(expected.collect())


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
