"""Stores outside Spark, through a made-up client that keeps rows in a small database file and fails now and then."""

import json
import sqlite3

import pytest
from pyspark.sql import Row, functions as F

from eventide.plans import text, traffic, vehicles, weblogs
from eventide.streaming import cli, jobs
from eventide.streaming.outside import Outside, send
from eventide.streaming.sinks import AppendTable
from tests.streaming_replay import split_into_files


def store(path: str) -> Outside:
    class Client:
        def __init__(self):
            self.db = sqlite3.connect(path, timeout=60)
            self.db.execute("CREATE TABLE IF NOT EXISTS kept (id TEXT PRIMARY KEY, value TEXT)")

        def write(self, rows):
            assert 0 < len(rows) <= 100
            before = self.db.execute("SELECT count(*) FROM kept").fetchone()[0]
            with self.db:
                for row in rows:
                    *key, value = row.values()
                    self.db.execute("REPLACE INTO kept VALUES (?, ?)", (json.dumps(key, default=str), json.dumps(value, default=str)))
            if self.db.execute("SELECT count(*) FROM kept").fetchone()[0] > before and len(rows) % 2:
                raise ConnectionError  # stored, but the answer is lost

        def close(self):
            self.db.close()
    return Outside(Client, group=99, tries=20, wait_s=0.0)


def kept(path) -> dict:
    with sqlite3.connect(path) as db:
        return {tuple(map(str, json.loads(k))): json.loads(v) for k, v in db.execute("SELECT id, value FROM kept")}


def test_groups_are_bounded_and_repeated_until_stored(tmp_path):
    sent, state = [], {"left": 2, "open": 0}

    class Client:
        def __init__(self):
            state["open"] += 1

        def write(self, rows):
            sent.append([r["k"] for r in rows])
            if state["left"]:
                state["left"] -= 1
                raise ConnectionError

        def close(self):
            state["open"] -= 1
    rows = [Row(k=k) for k in range(5)]
    send(Outside(Client, 2, 3, 0.0), iter(rows))
    assert sent == [[0, 1], [0, 1], [0, 1], [2, 3], [4]] and state["open"] == 0
    state["left"] = 9
    with pytest.raises(ConnectionError):
        send(Outside(Client, 2, 3, 0.0), iter(rows))
    assert state["open"] == 0
    send(Outside(None), iter([]))  # nothing to send opens nothing


CASES = {
    "latest_vehicle_positions": ("gps_reports", "ingest_time", vehicles.latest_vehicle_positions, lambda r: (("latest_positions", r.sim_no), None)),
    "request_leaderboards": ("server_logs", "line_no", weblogs.request_leaderboards, lambda r: ((r.board, str(r.member)), r.score)),
    "live_word_totals": ("documents", "doc_id", text.live_word_totals, lambda r: ((r.word,), r.asDict())),
}


@pytest.mark.parametrize("job", CASES)
def test_store_holds_the_latest_values(spark, data_root, tmp_path, job):
    table, order, batch, expected = CASES[job]
    source = split_into_files(spark, f"{data_root}/odd/{table}.parquet", str(tmp_path / "src"), order, 2)
    path = str(tmp_path / "kept.db")
    for attempt in ("first", "again"):  # another query sends everything once more
        jobs.JOBS[job](spark, {table: source}, store(path), str(tmp_path / attempt), max_files=1).awaitTermination()
        want = dict(expected(r) for r in batch(spark, f"{data_root}/odd").collect())
        got = kept(path)
        assert got.keys() == want.keys() and all(v is None or got[k] == v for k, v in want.items())


def test_client_is_named_on_the_command_line():
    assert cli.named_client("sqlite3:connect").connect is sqlite3.connect


def test_car_reach_is_near_the_exact_numbers(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.01"
    sink = str(tmp_path / "sketches")
    source = split_into_files(spark, f"{data}/sightings.parquet", str(tmp_path / "src"), "ingest_time", 3)
    for attempt in ("first", "again"):  # the same sightings twice count once
        jobs.area_car_reach(spark, {"sightings": source}, sink, str(tmp_path / attempt), max_files=1).awaitTermination()
    local = F.col("action_time") + 8 * 3_600_000
    seen = spark.read.parquet(f"{data}/sightings.parquet").select("car", "area_id", F.inline(F.array(*(
        F.struct(F.lit(level).alias("level"), F.timestamp_millis((F.floor(local / ms) * ms - 8 * 3_600_000).cast("long")).alias("period_start")) for level, ms in
        (("hour", 3_600_000), ("day", 86_400_000))))))
    exact = {(r.level, r.period_start, r.area_id if r.by_area else None): r.n for r in seen.groupingSets([["level", "period_start", "area_id"], ["level", "period_start"]], "level", "period_start", "area_id")
             .agg(F.count_distinct("car").alias("n"), (F.grouping("area_id") == 0).alias("by_area")).collect()}
    for frame in (traffic.area_car_reach(spark, data), traffic.car_reach_frame(AppendTable(sink).read(spark))):
        got = {(r.level, r.period_start, r.area_id): r.car_count for r in frame.collect()}
        assert got.keys() == exact.keys() and all(abs(n - exact[k]) <= max(2, 0.05 * exact[k]) for k, n in got.items())
