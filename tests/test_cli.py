"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from runway.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("delay_by_origin_bos", "score_json_requests", "stream_flights_dedup", "linreg_summary"):
        assert name in out
    assert len(jobs()) >= 75


def test_run_writes_a_new_folder(spark, sf0001, scratch):
    target = os.path.join(scratch, "report")
    assert main(["run", "delay_by_origin_bos", sf0001, "--output", target], spark=spark) == 0
    assert spark.read.parquet(target).columns == ["origin", "num_departures", "avg_dep_delay"]
    assert main(["run", "no_such_job", sf0001], spark=spark) == 2
