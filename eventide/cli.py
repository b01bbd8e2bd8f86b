"""Run one batch job over a folder of input tables and write its result.

    python -m eventide.cli JOB --data /data/tables --out /out/result [--format parquet|csv|json|text]
        [--set minimum=5] [--set 'names=["Hubei", "Hunan"]']

Jobs are the public functions of eventide.plans modules that take (spark, data_dir).
`--set` gives one of a job's own parameters, as JSON or plain text.
`--format text` writes one tab-separated line per row, sorted when the job is a report.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable

from pyspark.sql import functions as F

import eventide.plans
from eventide.session import build_session

SORTED_REPORTS = {"access_log_etl": ["time", "file_name", "line_no"], "word_frequency_ranking": ["rank"],
                  "traffic_breakdown_reports": ["report", "rank"]}


def batch_jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def job_options(job: Callable, given: list[str]) -> dict:
    """Parameters written as name=value, for those that the job has a default for."""
    known = {name: p.default for name, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    options = {}
    for pair in given:
        name, _, text = pair.partition("=")
        if name not in known:
            raise SystemExit(f"unknown parameter {name!r}; this job has: {', '.join(known) or 'none'}")
        try:
            options[name] = text if isinstance(known[name], str) else json.loads(text)
        except ValueError:
            options[name] = text
    return options


def main(argv: list[str] | None = None) -> None:
    jobs = batch_jobs()
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(jobs))
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"])
    p.add_argument("--set", action="append", default=[], help="name=value; repeat per parameter of the job")
    a = p.parse_args(argv)
    options = job_options(jobs[a.job], a.set)
    spark = build_session(f"eventide-{a.job}")
    df = jobs[a.job](spark, a.data, **options)
    if a.job in SORTED_REPORTS:
        df = df.orderBy(*SORTED_REPORTS[a.job])
    if a.job == "traffic_breakdown_reports" and a.format == "text":
        # each report to its own text output
        line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns if c != "report"])
        df.select("report", line.alias("value")).write.mode("overwrite").partitionBy("report").text(a.out)
        return
    if a.job == "access_log_etl":
        # malformed access lines are counted beside the output
        from eventide.plans.weblogs import rejected_access_lines
        from eventide.sources.tables import load
        rejected_access_lines(load(spark, a.data, "server_logs")).write.mode("overwrite").json(f"{a.out}_rejected")
    if a.format == "text":
        line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
        df.select(line.alias("value")).write.mode("overwrite").text(a.out)
    elif a.format == "csv":
        df.write.mode("overwrite").option("header", True).csv(a.out)
    else:
        df.write.mode("overwrite").format(a.format).save(a.out)


if __name__ == "__main__":
    main()
