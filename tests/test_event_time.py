"""Windows that close and deadlines that pass, on streams whose rows come out of order and over restarts.

Each stream ends with a made-up row of a later day: it lets the watermark pass everything before it.
"""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.plans import shop, traffic, vehicles
from eventide.streaming import jobs
from eventide.streaming.sinks import AppendTable, KeyedTable
from tests.sql_check import normalized, same_rows
from tests.streaming_replay import split_into_files

END = datetime(2026, 6, 1, tzinfo=timezone.utc)


def ended(spark, data_root, tmp_path, table, order, last: dict, pieces=4) -> str:
    """The odd table in files by arrival, and one more row that ends the stream."""
    rows = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    one = rows.limit(1).select(*[F.lit(last[f.name]).cast(f.dataType).alias(f.name) if f.name in last else F.col(f"`{f.name}`") for f in rows.schema.fields])
    rows.unionAll(one).write.parquet(str(tmp_path / "table"))
    return split_into_files(spark, str(tmp_path / "table"), str(tmp_path / "src"), order, pieces)


def run_with_a_stop(job, spark, sources, tmp_path, **options):
    """Runs over some files, stops, and goes on from the checkpoint."""
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    query = job(spark, sources, sink, checkpoint, {"processingTime": "0 seconds"}, max_files=2, **options)
    query.processAllAvailable()
    query.stop()
    job(spark, sources, sink, checkpoint, max_files=1, **options).awaitTermination()
    return sink


def sighting(car: str, made: int, arrived: int, area: str = "01"):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    return (area, "01", "0001", "c", int((start + timedelta(seconds=made)).timestamp() * 1000), car, 50.0, start + timedelta(seconds=arrived))


def test_a_window_is_published_once_and_corrected_after(spark, tmp_path):
    # Made-up sightings, (car, second made, second arrived), one list to a batch. The fourth batch passes the end of the first window by far.
    batches = [[("a", 10, 11), ("a", 10, 11), ("b", 299, 300)], [("b", 299, 300), ("c", 20, 301), ("d", 304, 304)], [("e", 30, 305), ("f", 305, 306)],
               [("g", 40, 307), ("g", 40, 307)], [("g", 40, 307), ("h", 50, 308), ("i", 9_000_000, 309)], [("j", 310, 310)], [("k", 700, 701)], [("l", 320, 702)]]
    folder = tmp_path / "src"
    schema = spark.createDataFrame([sighting("a", 0, 0)], "area_id string, road_id string, monitor_id string, camera_id string, action_time long, car string, speed double, ingest_time timestamp").schema
    for batch in batches:
        spark.createDataFrame([sighting(*row) for row in batch], schema).coalesce(1).write.mode("append").parquet(str(folder))
        sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
        jobs.area_traffic_bulletins(spark, {"sightings": str(folder)}, sink, checkpoint).awaitTermination()  # a restart for every batch
    published, corrections = ({(int(r.window_start.replace(tzinfo=timezone.utc).timestamp()) % 86_400 if r.window_start.year == 2026 and r.window_start.month == 3 else -1): r.n for r in
                               AppendTable(f"{sink}/{part}").read(spark).groupBy("window_start").agg(F.sum("sightings").alias("n"), F.count("*").alias("rows")).collect()}
                              for part in ("published", "corrections"))
    assert AppendTable(f"{sink}/published").read(spark).count() == len(published)
    assert published[0] == 4 and corrections[0] == 2  # a, b, c, e in time; g and h late; copies count once
    assert published[300] == 3 and corrections[300] == 1  # d, f, j; l came after the window's end
    assert 600 not in published and -1 not in published  # still open, the one of the fast clock too


def test_published_and_corrected_sightings_add_up(spark, data_root, tmp_path):
    last = {"area_id": "last", "action_time": int(END.timestamp() * 1000), "ingest_time": END}
    sources = {"sightings": ended(spark, data_root, tmp_path, "sightings", ["ingest_time", "car", "camera_id", "action_time"], last, 5)}
    sink = run_with_a_stop(jobs.area_traffic_bulletins, spark, sources, tmp_path)
    published, corrections = (AppendTable(f"{sink}/{part}").read(spark) for part in ("published", "corrections"))
    assert published.groupBy("window_start", "area_id").count().filter("count > 1").isEmpty()
    got = published.unionAll(corrections).groupBy("window_start", "area_id").agg(F.sum("sightings"))
    want = traffic.area_traffic_bulletins(spark, f"{data_root}/odd").select("window_start", "area_id", "sightings")
    assert same_rows(normalized(got.collect()), normalized(want.collect()))


def test_silent_vehicles_are_told_once(spark, data_root, tmp_path):
    last = {"sim_no": "last", "send_time": int(END.timestamp() * 1000), "ingest_time": END}
    sources = {"gps_reports": ended(spark, data_root, tmp_path, "gps_reports", "ingest_time", last)}
    sink = run_with_a_stop(jobs.vehicle_inactivity_alerts, spark, sources, tmp_path, delay="3 hours")
    columns = ["sim_no", "plate_no", "last_send_time", "latitude", "longitude"]
    got, want = AppendTable(f"{sink}/alerts").read(spark), vehicles.vehicle_inactivity_alerts(spark, f"{data_root}/odd")
    assert AppendTable(f"{sink}/late").read(spark).isEmpty()
    assert same_rows(normalized(got.select(*columns).collect()), normalized(want.select(*columns).collect()))


@pytest.mark.parametrize("delay", ["0 seconds", "2 hours"])
def test_orders_are_judged_when_their_deadline_has_passed(spark, data_root, tmp_path, delay):
    last = {"order_id": "last", "event_type": "create", "event_time": "2026-06-01 08:00:00", "kafka_time": END, "kafka_offset": -1}
    sources = {"browse_events": ended(spark, data_root, tmp_path, "browse_events", "kafka_time", last)}
    sink = run_with_a_stop(jobs.order_payment_timeouts, spark, sources, tmp_path, delay=delay)
    want = shop.order_payment_timeouts(spark, f"{data_root}/odd")
    got = KeyedTable(f"{sink}/orders", ["order_id"]).read(spark).select(*want.columns)
    assert same_rows(normalized(got.collect()), normalized(want.collect()))
    alerts = {r.order_id for r in AppendTable(f"{sink}/alerts").read(spark).filter("status = 'timed_out'").collect()}
    assert alerts >= {r.order_id for r in want.filter("status = 'timed_out'").collect()}


def test_rule_alerts_of_a_stream(spark, data_root, tmp_path):
    last = {"order_id": "last", "event_type": "create", "event_time": "2026-06-01 08:00:00", "kafka_time": END, "kafka_offset": -1}
    sources = {"browse_events": ended(spark, data_root, tmp_path, "browse_events", "kafka_time", last)}
    sink = run_with_a_stop(jobs.rule_driven_timeouts, spark, sources, tmp_path)
    want = shop.rule_driven_timeouts(spark, f"{data_root}/odd")
    got = KeyedTable(sink, ["key_value"]).read(spark).filter("message is not null").select(*want.columns)
    assert same_rows(normalized(got.collect()), normalized(want.collect()))
