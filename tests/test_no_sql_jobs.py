"""Jobs whose result is not stated as SQL: brute-force versions, round trips and laws."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from eventide.plans import app_events, shop, text, traffic


def _local(y, mo, d, h=0, mi=0, s=0, ms=0):
    try:
        t = dt.datetime(y, mo, d, h, mi, s, ms * 1000)
    except ValueError:
        return None
    return t - dt.timedelta(hours=8)


def normalize(raw):
    """Plain-Python reading of a mixed-format time (wall-clock forms at UTC+08:00)."""
    if raw is None:
        return None
    t = raw.strip()
    forms = [(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", 6), (r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})", 6),
             (r"(\d{4})(\d{2})(\d{2}) (\d{2}):(\d{2}):(\d{2}):(\d{3})", 7), (r"(\d{4})(\d{2})(\d{2})(\d{2}):(\d{2}):(\d{2})", 6),
             (r"(\d{4})-(\d{2})-(\d{2})", 3), (r"(\d{4})(\d{2})(\d{2})", 3)]
    for pattern, _ in forms:
        m = re.fullmatch(pattern, t)
        if m:
            got = _local(*map(int, m.groups()))
            if got is not None:
                return got
    if re.fullmatch(r"\d+", t):
        n = int(t)
        if len(t) <= 10:
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)
        if len(t) <= 15:
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=n)
    return None


def test_event_time_normalize_matches_python(spark, data_root):
    for ds in ("odd", "sf0.01"):
        got = {(r.topic_partition, r.kafka_offset): (r.event_ts, r.valid)
               for r in shop.event_time_normalize(spark, f"{data_root}/{ds}").collect()}
        src = pd.read_parquet(f"{data_root}/{ds}/browse_events.parquet").drop_duplicates(["topic_partition", "kafka_offset"])
        for tp, off, raw in zip(src.topic_partition, src.kafka_offset, src.event_time):
            want = normalize(raw)
            ts, valid = got[(tp, off)]
            assert valid == (want is not None), raw
            assert (ts.replace(tzinfo=None) if ts else None) == want, raw


def test_event_time_normalize_edge_cases(spark):
    rows = ["2026-03-02 08:00:00", " 2026-03-02T08:00:00 ", "20260302 08:00:00:250", "2026030208:00:00",
            "2026-03-02", "20260302", "1772409600", "1772409600123", "20261399", "2026-02-30 10:00:00",
            "2026/03/02 08:00:00", "", None]
    df = spark.createDataFrame([(0, i, r) for i, r in enumerate(rows)], "topic_partition int, kafka_offset long, event_time string")
    got = {r.kafka_offset: r.event_ts for r in shop.event_time_normalize_frame(df).collect()}
    for i, raw in enumerate(rows):
        assert (got[i].replace(tzinfo=None) if got[i] else None) == normalize(raw), raw


def test_sightings_json_round_trip(spark, data_root):
    out = traffic.sightings_json_publish(spark, f"{data_root}/odd").collect()
    src = pd.read_parquet(f"{data_root}/odd/sightings.parquet").drop(columns=["ingest_time"]).drop_duplicates()
    assert len(out) == len(src) and all(r.topic == "traffic-json" for r in out)
    values = [json.loads(r.value) for r in out]
    back = [(v["areaId"], v["roadId"], v["monitorId"], v["cameraId"], v["actionTime"], v["car"],
             None if v["speed"] is None else float(v["speed"])) for v in values]
    want = [(a, b, c, d, int(e), f, None if pd.isna(g) else float(g)) for a, b, c, d, e, f, g in src.itertuples(index=False)]
    assert sorted(back, key=repr) == sorted(want, key=repr)
    assert all(r.key == f"{v['cameraId']}_{v['actionTime']}_{v['car']}" for r, v in zip(out, values))


def test_approx_distinct_laws(spark, data_root):
    for ds in ("odd", "sf0.01"):
        exact = {(r.window_start, r.area_id): r.car_count for r in traffic.area_distinct_cars(spark, f"{data_root}/{ds}").collect()}
        approx = {(r.window_start, r.area_id): r.car_count
                  for r in traffic.area_distinct_cars_approx(spark, f"{data_root}/{ds}").collect()}
        assert set(exact) == set(approx)
        for k, e in exact.items():
            assert approx[k] >= 1 and abs(approx[k] - e) <= max(2, 0.05 * e)


@pytest.mark.parametrize("prefix, counts", [(None, {"a": 3, "b": 1}), ("x", {"a": 1})])
def test_approx_distinct_groups_stay_narrow(spark, prefix, counts):
    rows = spark.createDataFrame([("a", 0, c) for c in ("", "x", "x", "y", None)] + [("b", 0, "")], "area_id string, action_time long, car string")
    out = traffic.approx_distinct_frame(rows, prefix)
    assert {r.area_id: r.car_count for r in out.collect()} == counts
    step, widths = out._jdf.queryExecution().sparkPlan(), []
    while step.children().size():
        widths.append(step.output().size())
        step = step.children().head()
    assert max(widths) < 10  # a group with few cars doesn't hold a column for every register of a sketch


def test_approx_distinct_rows_wait_as_short_values(spark):
    rows = spark.createDataFrame([("a", 119_999, "x"), ("a", -1, "x"), ("a", 60_000, "y")], "area_id string, action_time long, car string")
    out = traffic.approx_distinct_frame(rows)
    assert sorted((r.start, r.end, r.car_count) for r in out.selectExpr(
        "unix_millis(window_start) start", "unix_millis(window_end) end", "car_count").collect()) == [(-60_000, 0, 1), (60_000, 120_000, 2)]
    step = out._jdf.queryExecution().sparkPlan()
    while step.children().head().children().size() and "Aggregate" in step.toString():
        step = step.children().head()
    kinds = [step.output().apply(k).dataType().simpleString() for k in range(step.output().size())]
    assert sorted(kinds) == ["bigint", "bigint", "string"]  # a task holds all its rows like this while it groups them


def test_per_batch_counts_add_up(spark, data_root):
    per_batch = text.per_batch_counts(spark, f"{data_root}/sf0.01")
    totals = per_batch.groupBy("word").sum("counts").withColumnRenamed("sum(counts)", "counts")
    live = text.live_word_totals(spark, f"{data_root}/sf0.01")
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, live.collect()))


def test_exactly_once_ids_are_stable(spark, data_root):
    a = {(r.topic_partition, r.kafka_offset): r.message_id
         for r in app_events.exactly_once_message_load(spark, f"{data_root}/odd").collect()}
    b = {(r.topic_partition, r.kafka_offset): r.message_id
         for r in app_events.exactly_once_message_load(spark, f"{data_root}/odd").collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_gate_speed_percentiles_within_rank_error(spark, data_root):
    import numpy as np
    got = traffic.gate_speed_percentiles(spark, f"{data_root}/odd").toPandas()
    src = pd.read_parquet(f"{data_root}/odd/sightings.parquet").drop(columns=["ingest_time"]).drop_duplicates()
    src = src[src.speed.notna()]
    src["local_hour"] = (pd.to_datetime(src.action_time, unit="ms") + pd.Timedelta(hours=8)).dt.strftime("%H")
    groups = src.groupby(["area_id", "road_id", "monitor_id", "local_hour"]).speed
    assert len(got) == groups.ngroups
    for r in got.itertuples():
        v = np.sort(groups.get_group((r.area_id, r.road_id, r.monitor_id, r.local_hour)).to_numpy())
        assert r.sightings == len(v)
        for q, est in ((0.5, r.median_speed), (0.95, r.p95_speed)):
            lo, hi = np.searchsorted(v, est, side="left") / len(v), np.searchsorted(v, est, side="right") / len(v)
            assert est in v and lo - 1 / len(v) - 0.001 <= q <= hi + 0.001
