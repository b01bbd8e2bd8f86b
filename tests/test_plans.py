"""Physical plans: built-in jobs stay in the JVM, lookups never become nested loops,
filters and column pruning reach the Parquet scan."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from eventide.plans import (app_events, calendar, enforcement, feeds, orders, shop, text, traffic, vehicles,
                            warehouse, weblogs)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")

JOBS = [traffic.gate_tumbling_totals, traffic.overspeed_alerts, traffic.cloned_plate_alerts, traffic.car_sessions,
        traffic.dangerous_driving_alerts, traffic.global_count_windows, enforcement.violation_police_matches,
        enforcement.violation_response_reconcile, app_events.app_top_products_sliding, orders.order_state_upsert,
        orders.order_lines_with_header_fallback, shop.late_event_tagging, shop.running_user_spend,
        calendar.payment_due_dates, weblogs.ip_locations, weblogs.access_counts_by_province,
        weblogs.url_count_time_series, feeds.tracking_events_load, text.word_frequency_ranking, text.clean_text,
        warehouse.lineitem_star_enrichment, warehouse.part_category_by_substring, vehicles.vehicle_inactivity_alerts]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_nested_loops(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in LOOP_NODES), plan


def test_scan_pushdown_and_pruning(spark, data_root):
    plan = _plan(traffic.overspeed_alerts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(speed)]" in plan
    assert "ingest_time" not in plan.split("ReadSchema:")[1].split("\n")[0]
    logs = _plan(weblogs.ip_locations(spark, f"{data_root}/sf0.001"))
    assert "StringEndsWith(file_name,access.log)" in logs


def test_windows_of_the_smoothest_monitors_add_up_counts_of_ten_seconds(spark):
    schema = "area_id string, road_id string, monitor_id string, camera_id string, action_time long, car string, speed double"
    rows = [("1", "2", "a", "x", 9_999, "c1", 120.0), ("1", "2", "a", "x", 9_999, "c1", 120.0),  # a copy counts once
            ("1", "2", "a", "y", 10_000, "c1", 90.0), ("1", "2", "b", "x", 59_999, "c2", 59.9), ("1", "2", "b", "x", 60_000, "c2", 60.0),
            ("1", None, "c", "x", 5, "c3", float("nan")), ("1", "2", "d", "x", 5, "c4", None), ("1", "2", "a", "x", -1, "c1", 10.0),
            ("1", "2", "e", "x", None, "c5", 130.0)]
    out = traffic.smoothest_monitors_top5_frame(spark.createDataFrame(rows, schema))
    expected = {}
    for area, road, monitor, _, at, _, speed in set(rows[1:]):
        for start in range(at // 10_000 - 5, at // 10_000 + 1) if at is not None and speed is not None else ():
            band = next((k for k, least in enumerate((120, 90, 60)) if not speed < least), 3)
            expected.setdefault(start, {}).setdefault((monitor, area, road), [0] * 4)[band] += 1
    got = {(int(r.at), r["rank"], r.monitor_id, r.area_id, r.road_id, r.high_count, r.middle_count, r.normal_count, r.low_count)
           for r in out.withColumn("at", F.unix_millis("window_start") / 10_000).collect()}
    assert got == {(start, k, *gate, *counts) for start, gates in expected.items()
                   for k, (gate, counts) in enumerate(sorted(gates.items(), key=lambda g: ([-c for c in g[1]], g[0][0])), 1)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan[plan.index("partial_count"):]  # sightings are counted before they are spread over windows
    assert len(re.findall(r"Exchange hashpartitioning\(window_start", plan)) == 1  # one for the sums and the ranking
