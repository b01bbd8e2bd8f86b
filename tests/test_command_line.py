"""Job parameters on the command line."""

import pytest

from eventide import cli
from eventide.plans import calendar, feeds, text
from eventide.streaming import jobs


def test_parameters_are_read_by_the_job_they_are_for():
    assert cli.job_options(text.frequent_words, ["minimum=5"]) == {"minimum": 5}
    assert cli.job_options(feeds.region_case_totals, ['names=["A", "B=C"]']) == {"names": ["A", "B=C"]}
    assert cli.job_options(calendar.order_ageing_report, ["as_of_local=2026-01-02 00:00:00"]) == {"as_of_local": "2026-01-02 00:00:00"}
    assert cli.job_options(jobs.area_traffic_bulletins, ["size_ms=60000", "delay=7 seconds"]) == {"size_ms": 60_000, "delay": "7 seconds"}
    for job in (text.frequent_words, text.word_counts):
        with pytest.raises(SystemExit, match="unknown parameter 'least'"):
            cli.job_options(job, ["least=1"])


def test_job_runs_with_its_parameters(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(["frequent_words", "--data", f"{data_root}/odd", "--out", str(tmp_path / "out"), "--set", "minimum=40"])
    totals = [r.total for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert totals and min(totals) >= 40
