"""Streaming forms replayed from files must converge to the batch forms."""

import pytest

from eventide.plans import app_events, enforcement, feeds, orders, shop, text, traffic, vehicles, warehouse, weblogs
from eventide.streaming import jobs
from eventide.streaming.recompute import read_results
from eventide.streaming.sinks import AppendTable, KeyedTable, LedgerTable, MessageTopic
from tests.sql_check import normalized, same_rows
from tests.streaming_replay import split_into_files

ARRIVAL = {"orders": "o_orderkey", "sightings": "ingest_time", "access_messages": "kafka_time", "browse_events": "kafka_time",
           "server_logs": "line_no", "gps_reports": "ingest_time", "case_reports": "kafka_time",
           "documents": "doc_id", "order_changes": "kafka_time", "tracking_batches": "kafka_time"}

CASES = [
    # job, streamed table, static tables, result reader, batch job
    ("gate_tumbling_totals", "sightings", [], lambda s, p: KeyedTable(p, ["monitor_id", "window_start"]).read(s),
     traffic.gate_tumbling_totals),
    ("monitor_average_speed", "sightings", [], lambda s, p: KeyedTable(p, ["window_start", "area_id", "road_id", "monitor_id"]).read(s),
     traffic.monitor_average_speed),
    ("area_distinct_cars", "sightings", [], lambda s, p: KeyedTable(p, ["window_start", "area_id"]).read(s),
     traffic.area_distinct_cars),
    ("overspeed_alerts", "sightings", ["speed_limits"], lambda s, p: AppendTable(p).read(s), traffic.overspeed_alerts),
    ("smoothest_monitors_top5", "sightings", [],
     lambda s, p: KeyedTable(p + "/ranking", ["window_start", "rank"]).read(s), traffic.smoothest_monitors_top5),
    ("app_top_products_sliding", "access_messages", [],
     lambda s, p: KeyedTable(p + "/ranking", ["window_start", "event", "category", "rank"]).read(s),
     app_events.app_top_products_sliding),
    ("event_province_counts", "access_messages", [],
     lambda s, p: KeyedTable(p, ["level", "event", "province"]).read(s), app_events.event_province_counts),
    ("request_leaderboards", "server_logs", [], lambda s, p: KeyedTable(p, ["board", "member"]).read(s),
     weblogs.request_leaderboards),
    ("latest_vehicle_positions", "gps_reports", [], lambda s, p: KeyedTable(p + "/table", ["sim_no"]).read(s),
     vehicles.latest_vehicle_positions),
    ("case_metrics_upsert", "case_reports", [], lambda s, p: KeyedTable(p, ["id"]).read(s), feeds.case_metrics_upsert),
    ("live_word_totals", "documents", [], lambda s, p: KeyedTable(p, ["word"]).read(s), text.live_word_totals),
    ("window_price_sums", "browse_events", [], lambda s, p: KeyedTable(p, ["product_id", "window_start"]).read(s),
     shop.window_price_sums),
    ("event_time_split", "browse_events", [], lambda s, p: AppendTable(p).read(s), shop.event_time_split),
    ("sightings_json_publish", "sightings", [], lambda s, p: MessageTopic(p).read(s), traffic.sightings_json_publish),
    ("ip_locations", "server_logs", ["ip_ranges"], lambda s, p: AppendTable(p).read(s), weblogs.ip_locations),
    ("gate_sliding_totals", "sightings", [], lambda s, p: KeyedTable(p, ["monitor_id", "window_start"]).read(s),
     traffic.gate_sliding_totals),
    ("monitor_car_counts_upsert", "sightings", [], lambda s, p: KeyedTable(p, traffic.GATE).read(s),
     traffic.monitor_car_counts_upsert),
    ("area_distinct_cars_approx", "sightings", [], lambda s, p: KeyedTable(p, ["window_start", "area_id"]).read(s),
     traffic.area_distinct_cars_approx),
    ("vehicle_online_events", "gps_reports", [], lambda s, p: MessageTopic(p).read(s), vehicles.vehicle_online_events),
    ("url_hit_counts_upsert", "server_logs", [], lambda s, p: KeyedTable(p, ["url"]).read(s),
     weblogs.url_hit_counts_upsert),
    ("keyword_window_counts", "server_logs", [],
     lambda s, p: KeyedTable(p + "/counts", ["window_start", "keyword"]).read(s), weblogs.keyword_window_counts),
    ("arrival_time_window_counts", "access_messages", [],
     lambda s, p: KeyedTable(p, ["level", "window_start", "event"]).read(s), app_events.arrival_time_window_counts),
    ("product_views_local_windows", "browse_events", [],
     lambda s, p: KeyedTable(p, ["product_id", "window_start_local"]).read(s), shop.product_views_local_windows),
    ("order_state_upsert", "order_changes", [], lambda s, p: KeyedTable(p, ["oid"], deleted="deleted").read(s),
     orders.order_state_upsert),
    ("customer_balances", "orders", [], lambda s, p: KeyedTable(p, ["o_custkey"]).read(s),
     warehouse.customer_balances),
]


@pytest.mark.parametrize("job,table,static,reader,batch", CASES, ids=[c[0] for c in CASES])
def test_replay_equals_batch(spark, data_root, tmp_path, job, table, static, reader, batch):
    data = f"{data_root}/odd"
    sources = {table: split_into_files(spark, f"{data}/{table}.parquet", str(tmp_path / "src"), ARRIVAL[table])}
    for name in static:
        sources[name] = f"{data}/{name}.parquet"
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = jobs.JOBS[job](spark, sources, sink, ckpt, max_files=1)
    q.awaitTermination()
    got = reader(spark, sink)
    want = batch(spark, data)
    got = got.select(*want.columns)
    assert same_rows(normalized(got.collect()), normalized(want.collect()))


def test_restart_does_not_double(spark, data_root, tmp_path):
    """Stopping after part of the input and restarting from the checkpoint neither loses nor repeats rows."""
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/access_messages.parquet", str(tmp_path / "src"), "kafka_time", 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = jobs.exactly_once_message_load(spark, {"access_messages": src}, sink, ckpt,
                                       trigger={"processingTime": "0 seconds"}, max_files=1)
    q.processAllAvailable()
    q.stop()
    q = jobs.exactly_once_message_load(spark, {"access_messages": src}, sink, ckpt, max_files=1)
    q.awaitTermination()
    got = LedgerTable(sink).read(spark)
    want = app_events.exactly_once_message_load(spark, data)
    assert got.count() == want.count()
    assert got.select("topic_partition", "kafka_offset").distinct().count() == want.count()
    assert same_rows(normalized(got.select("message_id").collect()), normalized(want.select("message_id").collect()))


STATE_CASES = [
    ("running_user_spend", {"browse_events": [r"case when event_time rlike '^\\d{4}-\\d{2}-\\d{2} "
                                             r"\\d{2}:\\d{2}:\\d{2}$' then event_time else '9' end", "kafka_time"]},
     [], shop.running_user_spend, "append"),
    ("cloned_plate_alerts", {"sightings": "ingest_time"}, [], traffic.cloned_plate_alerts, "append"),
    ("car_count_windows", {"sightings": "ingest_time"}, [], traffic.car_count_windows, "append"),
    ("url_count_time_series", {"server_logs": [r"regexp_extract(line, '\\[(\\d{4}-[^\\]]*)\\]', 1)", "file_name",
                                                       "line_no"]},
     [], weblogs.url_count_time_series, "append"),
    ("dangerous_driving_alerts", {"sightings": "action_time"}, ["speed_limits"],
     traffic.dangerous_driving_alerts, "append"),
    ("violation_response_reconcile", {"violations": "create_time", "police_responses": "police_time"}, [],
     enforcement.violation_response_reconcile, "per_key"),
    ("violation_police_matches", {"violations": "create_time", "police_responses": "police_time"}, [],
     enforcement.violation_police_matches, "append"),
    ("violation_police_window_join", {"violations": "create_time", "police_responses": "police_time"}, [],
     enforcement.violation_police_window_join, "append"),
]

KEYS = {"violation_response_reconcile": "car"}


@pytest.mark.parametrize("job,streamed,static,batch,kind", STATE_CASES, ids=[c[0] for c in STATE_CASES])
def test_stateful_replay(spark, data_root, tmp_path, job, streamed, static, batch, kind):
    """Replayed in the order the batch form assumes, keyed state gives the batch result."""
    data = f"{data_root}/odd"
    sources = {t: split_into_files(spark, f"{data}/{t}.parquet", str(tmp_path / f"src_{t}"), col)
               for t, col in streamed.items()}
    for name in static:
        sources[name] = f"{data}/{name}.parquet"
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.JOBS[job](spark, sources, sink, ckpt, max_files=1).awaitTermination()
    if kind == "append":
        got = AppendTable(sink).read(spark)
    else:
        got = read_results(spark, f"{sink}/results", KEYS[job])
    want = batch(spark, data)
    assert same_rows(normalized(got.select(*want.columns).collect()), normalized(want.collect()))


@pytest.mark.parametrize("job,table,joined,batch", [
    ("car_sessions", "sightings", traffic.joined_car_sessions, traffic.car_sessions),
    ("arrival_sliding_sessions", "access_messages", app_events.joined_arrivals, app_events.arrival_sliding_sessions),
    ("vehicle_online_duration", "gps_reports", vehicles.joined_online_time, vehicles.vehicle_online_duration)])
def test_sessions_in_any_order_of_arrival(spark, data_root, tmp_path, job, table, joined, batch):
    """Neighbours of a session come in different batches, over a restart, and close gaps late."""
    data = f"{data_root}/sf0.01"
    source = split_into_files(spark, f"{data}/{table}.parquet", str(tmp_path / "src"), "xxhash64(*)", 3)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    query = jobs.JOBS[job](spark, {table: source}, sink, checkpoint, {"processingTime": "0 seconds"}, max_files=2)
    query.processAllAvailable()
    query.stop()
    jobs.JOBS[job](spark, {table: source}, sink, checkpoint, max_files=1).awaitTermination()
    want = batch(spark, data)
    assert same_rows(normalized(joined(AppendTable(sink).read(spark)).select(*want.columns).collect()), normalized(want.collect()))


def test_global_count_windows_carry(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/sightings.parquet", str(tmp_path / "src"), "ingest_time", 5)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.global_count_windows(spark, {"sightings": src}, sink, ckpt, max_files=1).awaitTermination()
    got = AppendTable(sink + "/groups").read(spark)
    want = traffic.global_count_windows(spark, data)
    assert same_rows(normalized(got.select(*want.columns).collect()), normalized(want.collect()))


def test_late_event_tagging_stream(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/browse_events.parquet", str(tmp_path / "src"),
                           ["kafka_time", "topic_partition", "kafka_offset"], 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.late_event_tagging(spark, {"browse_events": src}, sink, ckpt, max_files=1).awaitTermination()
    got = AppendTable(sink + "/on_time").read(spark).unionByName(AppendTable(sink + "/late").read(spark))
    want = shop.late_event_tagging(spark, data)
    # copies of a message may fall in different files; the stream keeps the first copy
    assert same_rows(normalized(got.select(*want.columns).collect()), normalized(want.collect()))


def test_order_lines_with_headers_stream(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/order_changes.parquet", str(tmp_path / "src"), "kafka_time", 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.order_lines_with_headers(spark, {"order_changes": src}, sink, ckpt, max_files=1).awaitTermination()
    got = read_results(spark, sink + "/results", "_order")
    want = orders.order_lines_with_headers(spark, data)
    assert same_rows(normalized(got.select(*want.columns).collect()), normalized(want.collect()))


def test_order_fallback_stream(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/order_changes.parquet", str(tmp_path / "src"),
                           ["kafka_time", "topic_partition", "kafka_offset"], 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.order_lines_with_header_fallback(spark, {"order_changes": src}, sink, ckpt, max_files=1).awaitTermination()
    got = read_results(spark, sink + "/results", "_order").filter("line_id is not null or order_id is not null")
    want = orders.order_lines_with_header_fallback(spark, data)
    assert same_rows(normalized(got.select(*want.columns).collect()), normalized(want.collect()))


def test_keyed_table_compaction(spark, tmp_path):
    t = KeyedTable(str(tmp_path / "t"), ["k"], deleted="gone")
    schema = "k string, v long, gone boolean"
    t.write_batch(spark.createDataFrame([("a", 1, False), ("b", 1, False)], schema), 0)
    t.write_batch(spark.createDataFrame([("a", 2, False), ("c", 1, False)], schema), 1)
    t.compact(spark, 1)
    t.write_batch(spark.createDataFrame([("b", 0, True), ("c", 5, False)], schema), 2)
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [("a", 2), ("c", 5)]
    t.compact(spark, 2)
    t.write_batch(spark.createDataFrame([("b", 7, False)], schema), 3)
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [("a", 2), ("b", 7), ("c", 5)]


def test_decode_and_quarantine_stream(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/access_messages.parquet", str(tmp_path / "src"), "kafka_time")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.access_message_decode(spark, {"access_messages": src}, sink, ckpt, max_files=1).awaitTermination()
    want = app_events.access_message_decode(spark, data)
    valid = AppendTable(sink + "/valid").read(spark)
    bad = AppendTable(sink + "/quarantine").read(spark)
    assert same_rows(normalized(valid.select(*want.columns).collect()), normalized(want.filter("valid").collect()))
    assert same_rows(normalized(bad.collect()),
                     normalized(want.filter("not valid").select("topic_partition", "kafka_offset", "raw").collect()))


def test_watchlist_cells_stream(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, f"{data}/sightings.parquet", str(tmp_path / "src"), "ingest_time")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.watchlist_sightings(spark, {"sightings": src, "violations": f"{data}/violations.parquet"}, sink, ckpt,
                             max_files=1).awaitTermination()
    cells = KeyedTable(sink, ["row_key", "qualifier"]).read(spark)
    want = traffic.watchlist_sightings(spark, data)
    assert cells.select("row_key").distinct().count() == want.select("row_key").distinct().count()
    got_cars = {(r.row_key, r.value) for r in cells.filter("qualifier = 'car'").collect()}
    assert got_cars == {(r.row_key, r.car) for r in want.collect()}
