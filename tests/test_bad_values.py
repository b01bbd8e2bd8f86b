"""One bad row beside one good row: the good one keeps its result, and the bad one stops nothing. All rows are made up."""

import json
from datetime import datetime, timezone

import pytest

from eventide.plans import app_events, feeds, shop_reports, vehicles, weblogs
from eventide.streaming import jobs, state
from eventide.streaming.sinks import AppendTable

NOW = datetime(2026, 3, 2, tzinfo=timezone.utc)
FAR = 9_223_372_036_854_775_000  # no moment of any year


def messages(spark, *values):
    return spark.createDataFrame([(0, k, NOW, v) for k, v in enumerate(values)], "topic_partition int, kafka_offset long, kafka_time timestamp, value string")


def test_repeated_json_keys_keep_their_message(spark):
    text = '{"device": "d1", "device": "d2", "event": "pay", "os": 7, "uid": "", "time": 1772409600000, "product": {"name": "n", "name": "m", "category": null}}'
    row, plain = app_events.access_message_decode_frame(messages(spark, text, '{"device": "d3", "event": "pay", "time": 0}')).orderBy("kafka_offset").collect()
    assert row.valid and (row.device, row.event, row.os, row.uid, row.product_name, row.category) == ("d2", "pay", None, "", "m", None)
    assert plain.device == "d3"


def test_repeated_json_keys_keep_their_request(spark):
    line = "[site][INFO] [2026-03-02 10:00:00] x | [Statistics Info]^"
    lines = ['{"url": "/a", "ip": "1.1.1.1", "ip": "2.2.2.2"}', '{"url": "/b"}', '{"url": 5}', '{"url": null}', '{"ip": "1.1.1.1"}']
    logs = spark.createDataFrame([("h/app.log", k, line + x) for k, x in enumerate(lines)], "file_name string, line_no long, line string")
    assert sorted((r.url, r.ip) for r in weblogs.app_request_table_frame(logs).collect()) == [("/a", "2.2.2.2"), ("/b", None)]


def test_impossible_times_stop_no_tracking_event(spark):
    batch = json.dumps([{"event": "a", "time": 1_772_409_600_000}, {"event": "b", "time": FAR}])
    rows = {r.event_name: r for r in feeds.tracking_events_frame(messages(spark, batch)).collect()}
    assert rows["a"].event_time and rows["b"].event_time is None and rows["b"].event_date is None


@pytest.mark.parametrize("job,expected", [("daily_vehicle_means", {("a",), (None,)}), ("vehicle_inactivity_alerts", {("a",), ("b",)}), ("vehicle_online_duration", {("a",)})])
def test_impossible_times_stop_no_vehicle_report(spark, job, expected):
    schema = ("sim_no string, plate_no string, send_time long, online boolean, latitude double, longitude double, velocity double, direction int, "
              "altitude double, mileage double, alarm_flag int, ingest_time timestamp")
    reports = spark.createDataFrame([(sim, "p", at, True, 1.0, 1.0, 5.0, 1, 1.0, 1.0, 0, NOW) for sim, at in [("a", 1_772_409_600_000), ("b", FAR), ("b", -FAR)]], schema)
    assert {(r.sim_no,) for r in getattr(vehicles, job + "_frame")(reports).collect()} == expected


def test_sums_beyond_their_type_are_null(spark):
    def change(k, table, **row):
        return json.dumps({"data": [row], "es": k, "id": k, "table": table, "type": "INSERT", "isDdl": False, "ts": k, "database": "shop", "sql": ""})
    rows = messages(spark, change(1, "orderdetail", id="1", order_id="1", money="99999999999999", amount="2000000000"), change(2, "ordermain", oid="1", total_money="5"),
                    change(3, "orderdetail", id="2", order_id="2", money="2.50", amount="2"), change(4, "ordermain", oid="2", total_money="5"))
    found = {r.order_id: r for r in shop_reports.order_total_audit_frame(rows).collect()}
    assert found[1].lines_total is None and found[1].outcome == "differs" and found[2].outcome == "match"


def test_any_gate_name_survives_in_state(spark, tmp_path):
    """Three fast sightings over three batches, at gates whose names hold separators."""
    schema = "car string, at long, gate string"
    for k, gate in enumerate(["a;b", "c|d", 'e"f']):
        spark.createDataFrame([("x", 1000 * k, gate)], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "src"))
        found = state.repeated_within(stream, "car", "at", "gate", ["at"], 3, 5000)
        jobs.start(found, AppendTable(str(tmp_path / "sink")).write_batch, str(tmp_path / "checkpoint")).awaitTermination()
    row, = AppendTable(str(tmp_path / "sink")).read(spark).collect()
    assert (row.first_gate, row.second_gate, row.third_gate) == ("a;b", "c|d", 'e"f')
