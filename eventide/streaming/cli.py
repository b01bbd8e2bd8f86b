"""Run one streaming job.

    python -m eventide.streaming.cli JOB --source sightings=/data/sightings \\
        --source speed_limits=/data/speed_limits.parquet --sink /out/alerts \\
        --checkpoint /chk/alerts [--trigger-seconds 5 | --available-now] [--max-files 1] \\
        [--set refresh_s=600]

`--set` gives one of a job's own parameters.

A sink that starts with `jdbc:` is a database: the result goes to the table --table (the job's
name by default), with --property user=... and the like. A sink `client:package.module:function`
names the function that opens a client of another store. A sink `load:http://...` is the load
address of an analytics table, with --property user=... and password=...
"""

from __future__ import annotations

import argparse

from eventide.cli import job_options
from eventide.session import build_session
from eventide.streaming.bulk_load import http_table
from eventide.streaming.database import Database
from eventide.streaming.event_time import STATE_STORE
from eventide.streaming.jobs import JOBS
from eventide.streaming.outside import named_client


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--source", action="append", default=[], help="table=path; repeat per input table")
    p.add_argument("--sink", required=True)
    p.add_argument("--table", help="table of a database sink")
    p.add_argument("--property", action="append", default=[], help="name=value; repeat per property of a database or load sink")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger-seconds", type=float, default=None)
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--set", action="append", default=[], help="name=value; repeat per parameter of the job")
    a = p.parse_args(argv)
    options = job_options(JOBS[a.job], a.set)
    sources = dict(s.split("=", 1) for s in a.source)
    trigger = {"availableNow": True} if a.available_now or a.trigger_seconds is None else \
        {"processingTime": f"{a.trigger_seconds} seconds"}
    # Large keyed state (dedup, windows, detectors) lives in RocksDB rather than the JVM heap.
    spark = build_session(f"eventide-stream-{a.job}", extra=STATE_STORE)
    properties = dict(x.split("=", 1) for x in a.property)
    kind, _, rest = a.sink.partition(":")
    sink = Database(a.sink, a.table or a.job, properties) if kind == "jdbc" else \
        named_client(rest) if kind == "client" else http_table(rest, **properties) if kind == "load" else a.sink
    query = JOBS[a.job](spark, sources, sink, a.checkpoint, **({"trigger": trigger, "max_files": a.max_files} | options))
    query.awaitTermination()


if __name__ == "__main__":
    main()
