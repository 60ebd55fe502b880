"""The command line lists every job and runs one over a table folder."""

from __future__ import annotations

import os

from tidepool.__main__ import jobs, main


def test_every_job_is_listed_with_a_description():
    listed = jobs()
    assert len(listed) >= 85
    assert all(doc for _, doc in listed.values())


def test_run_writes_a_job(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "weather")
    assert main(["run", "current_weather", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["temperature"] is not None
    assert main(["list"]) == 0
    assert "status_board" in capsys.readouterr().out
