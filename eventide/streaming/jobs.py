"""Streaming jobs. Each takes (spark, sources, sink, checkpoint, trigger, max_files) where
`sources` maps table names to source folders, `sink` is the target root and `checkpoint`
the checkpoint folder, and returns the started StreamingQuery.

Keyed results (window totals, counts, latest rows) run in update mode and are upserted
per micro-batch, so every row counts however late it arrives and a replayed batch changes
nothing. Dimension tables are re-read between micro-batches.

A sink is a folder or, for jobs with one result, a `Database`; jobs made for key-value,
document, cell or time-series stores also take an `Outside` store, as do bulk loads.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import epoch_ms_to_ts, local_to_utc
from eventide.operators.ordering import arrival_buckets, global_row_number, max_before
from eventide.plans import (app_events, enforcement, feeds, orders, shop, text, traffic, vehicles, warehouse,
                           weblogs)
from eventide.streaming import state as keyed
from eventide.streaming.bulk_load import BulkLoad
from eventide.streaming.event_time import closing_counts, silences, transitions
from eventide.streaming.outside import Outside, OutsideTable, cells, documents, hash_fields, points, set_members
from eventide.streaming.recompute import per_key_results
from eventide.operators.topn import top_n_per_group
from eventide.operators.windows import window_aggregate
from eventide.sources.topics import is_topic, topic_stream
from eventide.streaming.database import Database, DatabaseTable
from eventide.streaming.runner import read, start
from eventide.streaming.sinks import (AppendTable, KeyedTable, LedgerTable, MessageTopic, _batch_path, _fs_exists,
                                     fan_out)


def _read(spark, sources, name, max_files):
    """The stream of a table: a folder that files land in, or the topic that its messages come from."""
    return topic_stream(spark, sources[name], name) if is_topic(sources[name]) else read(spark, sources[name], max_files)


COMPACT_EVERY = 100


def _upsert(agg: DataFrame, keys, sink: str | Database | Outside, checkpoint: str, trigger, compact_every: int = COMPACT_EVERY, shape=None):
    """Update-mode results upserted per batch; every `compact_every` batches the table is
    snapshotted so reads do not replay the whole change history."""
    if isinstance(sink, Database):
        return start(agg, DatabaseTable(sink, keys).write_batch, checkpoint, "update", trigger)
    if isinstance(sink, Outside):
        return start(agg, OutsideTable(sink, shape or documents(*keys)).write_batch, checkpoint, "update", trigger)
    table = KeyedTable(sink, keys)

    def write(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact(df.sparkSession, batch_id)
    return start(agg, write, checkpoint, "update", trigger)


def _appended(sink: str | Database) -> AppendTable | DatabaseTable:
    return DatabaseTable(sink) if isinstance(sink, Database) else AppendTable(sink)


def _append(df: DataFrame, sink: str | Database, checkpoint: str, trigger):
    return start(df, _appended(sink).write_batch, checkpoint, "append", trigger)


class RefreshedTable:
    """A dimension re-read when older than `every_s` seconds; the whole snapshot is replaced."""

    def __init__(self, spark: SparkSession, path: str, every_s: float = 1800.0):
        self.spark, self.path, self.every_s = spark, path, every_s
        self._df, self._loaded = None, 0.0

    def get(self) -> DataFrame:
        if self._df is None or time.monotonic() - self._loaded >= self.every_s:
            if self._df is not None:
                self._df.unpersist()
            self._df = self.spark.read.parquet(self.path).persist()
            self._loaded = time.monotonic()
        return self._df


# --- stateless per-row jobs -----------------------------------------------------------

def sightings_json_publish(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    out = traffic.sightings_json_publish_frame(_read(spark, sources, "sightings", max_files))
    return start(out, MessageTopic(sink).write_batch, checkpoint, "append", trigger)


def vehicle_online_events(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    out = vehicles.vehicle_online_events_frame(_read(spark, sources, "gps_reports", max_files))
    return start(out, MessageTopic(sink).write_batch, checkpoint, "append", trigger)


def access_message_decode(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Valid rows to `<sink>/valid`, undecodable messages to `<sink>/quarantine`."""
    decoded = app_events.access_message_decode_frame(_read(spark, sources, "access_messages", max_files))
    valid, bad = AppendTable(f"{sink}/valid"), AppendTable(f"{sink}/quarantine")
    write = fan_out(lambda df, b: valid.write_batch(df.filter("valid"), b),
                    lambda df, b: bad.write_batch(df.filter("not valid").select("topic_partition", "kafka_offset", "raw"), b))
    return start(decoded, write, checkpoint, "append", trigger)


def event_time_split(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    return _append(shop.event_time_split_frame(_read(spark, sources, "browse_events", max_files)), sink, checkpoint,
                   trigger)


def app_request_table(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Typed requests to `<sink>/requests`; per-batch counts of dropped marker lines to `<sink>/dropped`."""
    logs = _read(spark, sources, "server_logs", max_files)
    requests, dropped = AppendTable(f"{sink}/requests"), AppendTable(f"{sink}/dropped")

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        requests.write_batch(weblogs.app_request_table_frame(df), batch_id)
        dropped.write_batch(weblogs.dropped_marker_lines(df), batch_id)
        df.unpersist()
    return start(logs, write, checkpoint, "append", trigger)


def tracking_events_load(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Rows are loaded as labelled JSON batches, so that a retried batch isn't loaded twice: chunks under
    their labels for an `Outside` store, and a folder named by the batch otherwise."""
    rows = feeds.tracking_events_frame(_read(spark, sources, "tracking_batches", max_files))
    target = BulkLoad(sink, f"{checkpoint}/chunks") if isinstance(sink, Outside) else AppendTable(sink, fmt="json")
    return start(rows, target.write_batch, checkpoint, "append", trigger)


def case_metrics_report(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Delimited text report with a header line, overwritten per micro-batch folder."""
    rows = feeds.case_metrics_frame(_read(spark, sources, "case_reports", max_files)).drop("kafka_time")

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").option("header", True).csv(f"{sink}/batch_id={batch_id}")
    return start(rows, write, checkpoint, "append", trigger)


def ip_locations(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    ranges = RefreshedTable(spark, sources["ip_ranges"])
    target = _appended(sink)
    logs = _read(spark, sources, "server_logs", max_files)
    return start(logs, lambda df, b: target.write_batch(weblogs.ip_locations_frame(df, ranges.get()), b),
                 checkpoint, "append", trigger)


def overspeed_alerts(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                     refresh_s: float = 1800.0) -> StreamingQuery:
    """Alerts appended per micro-batch; the limit table is re-read at least every 30 minutes."""
    limits = RefreshedTable(spark, sources["speed_limits"], refresh_s)
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files))
    target = _appended(sink)
    return start(once, lambda df, b: target.write_batch(traffic.overspeed_alerts_frame(df, limits.get()), b),
                 checkpoint, "append", trigger)


def watchlist_sightings(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Hits stored as cells (row_key, qualifier, value); the watch list is re-read every batch."""
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files))
    table = OutsideTable(sink, cells("row_key", "qualifier", "value")) if isinstance(sink, Outside) else KeyedTable(sink, ["row_key", "qualifier"])

    def write(df: DataFrame, batch_id: int) -> None:
        hits = traffic.watchlist_sightings_frame(df, spark.read.parquet(sources["violations"]))
        as_cells = hits.select("row_key", F.inline(F.array(
            *[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
              for c in ["car", "area_id", "road_id", "monitor_id", "camera_id", "action_time", "speed"]])))
        table.write_batch(as_cells, batch_id)
    return start(once, write, checkpoint, "append", trigger)


def exactly_once_message_load(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Rows become visible per batch only after its commit marker; committed batches are
    skipped on replay, and copies of a message share one replay-stable message_id."""
    rows = app_events.exactly_once_message_load_frame(_read(spark, sources, "access_messages", max_files))
    table = DatabaseTable(sink, ["message_id"]) if isinstance(sink, Database) else LedgerTable(sink)
    return start(rows, table.write_batch, checkpoint, "append", trigger)


# --- keyed aggregations, upserted -------------------------------------------------------

def _sightings_agg(frame, keys):
    def job(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
        return _upsert(frame(_read(spark, sources, "sightings", max_files)), keys, sink, checkpoint, trigger)
    job.__doc__ = frame.__doc__
    return job


gate_tumbling_totals = _sightings_agg(traffic.gate_tumbling_totals_frame, ["monitor_id", "window_start"])
gate_sliding_totals = _sightings_agg(traffic.gate_sliding_totals_frame, ["monitor_id", "window_start"])
monitor_average_speed = _sightings_agg(traffic.monitor_average_speed_frame,
                                       ["window_start", "area_id", "road_id", "monitor_id"])
monitor_car_counts_upsert = _sightings_agg(traffic.monitor_car_counts_frame, ["area_id", "road_id", "monitor_id"])
area_distinct_cars_approx = _sightings_agg(traffic.approx_distinct_frame, ["window_start", "area_id"])


def local_plate_distinct_cars_approx(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                                     prefix: str = traffic.LOCAL_PROVINCE_PREFIX) -> StreamingQuery:
    agg = traffic.approx_distinct_frame(_read(spark, sources, "sightings", max_files), prefix)
    return _upsert(agg, ["window_start", "area_id"], sink, checkpoint, trigger)


def area_distinct_cars(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Exact distinct counts on a stream: deduplicate (area, minute, car), then count."""
    s = _read(spark, sources, "sightings", max_files).withColumn("ts", epoch_ms_to_ts("action_time"))
    keyed = s.withColumn("_minute", F.window("ts", "1 minute")).dropDuplicates(["area_id", "_minute", "car"])
    agg = keyed.groupBy("_minute", "area_id").agg(F.count(F.lit(1)).alias("car_count")).select(
        F.col("_minute.start").alias("window_start"), F.col("_minute.end").alias("window_end"), "area_id", "car_count")
    return _upsert(agg, ["window_start", "area_id"], sink, checkpoint, trigger)


def area_car_reach(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """One small sketch of the cars per batch, area and minute; `traffic.car_reach_frame` unites what is
    stored into hours and days. Uniting a sketch twice changes nothing, and late sightings count everywhere."""
    sightings, table = _read(spark, sources, "sightings", max_files), AppendTable(sink)
    return start(sightings, lambda df, b: table.write_batch(traffic.minute_car_sketches(df), b), checkpoint, "append", trigger)


def _messages_agg(table, frame, keys, shape=None):
    def job(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
        return _upsert(frame(_read(spark, sources, table, max_files)), keys, sink, checkpoint, trigger, shape=shape)
    job.__doc__ = frame.__doc__
    return job


event_province_counts = _messages_agg("access_messages", app_events.event_province_counts_frame,
                                      ["level", "event", "province"])
arrival_time_window_counts = _messages_agg("access_messages", app_events.arrival_time_window_counts_frame,
                                           ["level", "window_start", "event"])
product_views_local_windows = _messages_agg("browse_events", shop.product_views_local_windows_frame,
                                            ["product_id", "window_start_local"])
window_price_sums = _messages_agg("browse_events", shop.window_price_sums_frame, ["product_id", "window_start"])
url_hit_counts_upsert = _messages_agg("server_logs", weblogs.url_hit_counts_frame, ["url"])
request_leaderboards = _messages_agg("server_logs", weblogs.request_leaderboards_frame, ["board", "member"],
                                     set_members("board", "member", "score"))
live_word_totals = _messages_agg("documents", text.live_word_totals_frame, ["word"])
customer_balances = _messages_agg("orders", warehouse.customer_balances_frame, ["o_custkey"])
case_metrics_upsert = _messages_agg("case_reports", feeds.case_metrics_upsert_frame, ["id"])


def order_state_upsert(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Latest change per order (update mode); a delete is upserted as a deletion flag."""
    changes = _read(spark, sources, "order_changes", max_files)
    rows = orders.change_rows(orders.decode_envelopes(changes), ("INSERT", "UPDATE", "DELETE")) \
        .filter(F.col("table") == orders.HEADER)
    typed = rows.select(*orders.header_columns(), "type", "es", "envelope_id", "pos").filter(F.col("oid").isNotNull())
    cols = ["create_time", "total_money", "status", "update_time", "uid", "province", "city", "type"]
    latest = orders.latest_per_key(typed, ["oid"], ["es", "envelope_id", "pos"], cols)
    out = latest.withColumn("deleted", F.col("type") == "DELETE").drop("type")
    return start(out, _with_deletes(sink, ["oid"]).write_batch, checkpoint, "update", trigger)


def _with_deletes(sink: str | Database, keys: list[str]) -> KeyedTable | DatabaseTable:
    return (DatabaseTable if isinstance(sink, Database) else KeyedTable)(sink, keys, deleted="deleted")


def order_status_upsert(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """The status of every order after its latest change; deleted orders leave the table."""
    changes = _read(spark, sources, "order_changes", max_files)
    latest = orders.order_statuses_frame(changes).withColumn("deleted", F.col("type") == "DELETE").drop("type")
    return start(latest, _with_deletes(sink, ["oid"]).write_batch, checkpoint, "update", trigger)


def latest_vehicle_positions(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """The latest report per terminal, delivered once per batch to two sinks: a key-value
    hash of JSON documents (`<sink>/hash`, field = sim_no) and a keyed table (`<sink>/table`)."""
    latest = vehicles.latest_vehicle_positions_frame(_read(spark, sources, "gps_reports", max_files))
    if isinstance(sink, Outside):
        return start(latest, OutsideTable(sink, hash_fields("latest_positions", "sim_no")).write_batch, checkpoint, "update", trigger)
    table = KeyedTable(f"{sink}/table", ["sim_no"])
    kv = KeyedTable(f"{sink}/hash", ["field"])

    def write(df: DataFrame, batch_id: int) -> None:
        # The batch is written once; the hash is filled from the rows just written, so the
        # stateful aggregation is not run a second time.
        table.write_batch(df, batch_id)
        written = df.sparkSession.read.parquet(_batch_path(table.path, batch_id))
        kv.write_batch(written.selectExpr("sim_no AS field", "to_json(struct(*)) AS value"), batch_id)
    return start(latest, write, checkpoint, "update", trigger)


def daily_url_counts(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Counts per URL and local day, upserted into one table per day named `<sink>/<yyyyMMdd>`."""
    counts = weblogs.daily_url_counts_frame(_read(spark, sources, "server_logs", max_files))

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        for (day,) in df.select(F.date_format("day", "yyyyMMdd")).distinct().collect():
            KeyedTable(f"{sink}/{day}", ["day", "url"]).write_batch(
                df.filter(F.date_format("day", "yyyyMMdd") == day), batch_id)
        df.unpersist()
    return start(counts, write, checkpoint, "update", trigger)


def keyword_window_counts(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Keyword counts per 5-second window, upserted (`<sink>/counts`) and published per
    batch as one JSON message per window on `<sink>/topic` (key = window start)."""
    counts = weblogs.keyword_window_counts_frame(_read(spark, sources, "server_logs", max_files))
    table, topic = KeyedTable(f"{sink}/counts", ["window_start", "keyword"]), MessageTopic(f"{sink}/topic")

    def publish(df: DataFrame, batch_id: int) -> None:
        msgs = df.groupBy("window_start", "window_end").agg(
            F.map_from_entries(F.collect_list(F.struct("keyword", "keyword_count"))).alias("counts"))
        topic.write_batch(msgs.select(F.lit("keyword-counts").alias("topic"),
                                      F.col("window_start").cast("string").alias("key"),
                                      F.to_json(F.struct("window_start", "window_end", "counts")).alias("value")),
                          batch_id)
    return start(counts, fan_out(table.write_batch, publish), checkpoint, "update", trigger)


# --- rankings over upserted counts ------------------------------------------------------

def _ranked(spark, counts: DataFrame, count_keys, group, order, n, sink, checkpoint, trigger, topic: str | None = None):
    """Counts are upserted; the ranking of every window touched by a batch is recomputed
    from the stored counts and upserted by (group, rank). With `topic`, each recomputed
    ranking is also published as one JSON message per group on `<sink>/topic`."""
    store = KeyedTable(f"{sink}/counts", count_keys)
    ranking = KeyedTable(f"{sink}/ranking", list(group) + ["rank"])
    messages = MessageTopic(f"{sink}/topic") if topic else None

    def write(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, batch_id)
        touched = df.select(*group).distinct()
        current = store.read(df.sparkSession).join(touched, list(group), "left_semi")
        ranked = top_n_per_group(current, group, order, n).persist()
        ranking.write_batch(ranked, batch_id)
        if messages:
            rows = F.sort_array(F.collect_list(F.struct(*ranked.columns)))
            grouped = ranked.groupBy(*group).agg(rows.alias("ranking"))
            messages.write_batch(grouped.select(F.lit(topic).alias("topic"),
                                                F.to_json(F.struct(*group)).alias("key"),
                                                F.to_json(F.struct(*group, "ranking")).alias("value")), batch_id)
        ranked.unpersist()
    return start(counts, write, checkpoint, "update", trigger)


def app_top_products_sliding(spark, sources, sink, checkpoint, trigger=None, max_files=None, n: int = 3):
    messages = _read(spark, sources, "access_messages", max_files)
    d = app_events.decode_access(messages).filter(
        F.col("parsed") & F.col("time").isNotNull() & F.col("event").isNotNull() & (F.col("event") != "startup")
        & F.col("category").isNotNull() & F.col("product_name").isNotNull()).withColumn("ts", epoch_ms_to_ts("time"))
    counts = window_aggregate(d, ["event", "category", "product_name"], "ts", "5 minutes",
                                         [F.count(F.lit(1)).alias("product_count")], "1 minute")
    return _ranked(spark, counts, ["window_start", "event", "category", "product_name"],
                   ["window_start", "event", "category"], [F.desc("product_count"), F.asc("product_name")], n,
                   sink, checkpoint, trigger)


def smoothest_monitors_top5(spark, sources, sink, checkpoint, trigger=None, max_files=None, n: int = 5):
    """Counts per gate and window, ranked per window; delivered to the ranking table and,
    per batch, as messages on `<sink>/topic`."""
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files)).filter(F.col("speed").isNotNull())
    sp = F.col("speed")
    counts = window_aggregate(once, traffic.GATE, "ts", "60 seconds", [
        F.count_if(sp >= 120).alias("high_count"), F.count_if((sp >= 90) & (sp < 120)).alias("middle_count"),
        F.count_if((sp >= 60) & (sp < 90)).alias("normal_count"), F.count_if(sp < 60).alias("low_count")], "10 seconds")
    order = [F.desc("high_count"), F.desc("middle_count"), F.desc("normal_count"), F.desc("low_count"),
             F.asc("monitor_id"), F.asc("area_id"), F.asc("road_id")]
    return _ranked(spark, counts, ["window_start"] + traffic.GATE, ["window_start"], order, n, sink, checkpoint, trigger,
                   topic="smoothest-monitors")


JOBS = {
    "sightings_json_publish": sightings_json_publish,
    "vehicle_online_events": vehicle_online_events,
    "access_message_decode": access_message_decode,
    "event_time_split": event_time_split,
    "app_request_table": app_request_table,
    "tracking_events_load": tracking_events_load,
    "case_metrics_report": case_metrics_report,
    "ip_locations": ip_locations,
    "overspeed_alerts": overspeed_alerts,
    "watchlist_sightings": watchlist_sightings,
    "exactly_once_message_load": exactly_once_message_load,
    "gate_tumbling_totals": gate_tumbling_totals,
    "gate_sliding_totals": gate_sliding_totals,
    "monitor_average_speed": monitor_average_speed,
    "monitor_car_counts_upsert": monitor_car_counts_upsert,
    "area_distinct_cars": area_distinct_cars,
    "area_distinct_cars_approx": area_distinct_cars_approx,
    "local_plate_distinct_cars_approx": local_plate_distinct_cars_approx,
    "event_province_counts": event_province_counts,
    "arrival_time_window_counts": arrival_time_window_counts,
    "product_views_local_windows": product_views_local_windows,
    "window_price_sums": window_price_sums,
    "keyword_window_counts": keyword_window_counts,
    "url_hit_counts_upsert": url_hit_counts_upsert,
    "request_leaderboards": request_leaderboards,
    "daily_url_counts": daily_url_counts,
    "live_word_totals": live_word_totals,
    "latest_vehicle_positions": latest_vehicle_positions,
    "customer_balances": customer_balances,
    "case_metrics_upsert": case_metrics_upsert,
    "order_state_upsert": order_state_upsert,
    "order_status_upsert": order_status_upsert,
    "app_top_products_sliding": app_top_products_sliding,
    "smoothest_monitors_top5": smoothest_monitors_top5,
}


# --- keyed state (applyInPandasWithState) ---------------------------------------------------



def running_user_spend(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Per-user running totals, emitted for every paid event, kept in keyed state."""
    e = shop.shop_events(_read(spark, sources, "browse_events", max_files)).filter(F.col("event_type") == "pay")
    out = keyed.running_total(e, "user_id", "product_price", ["ts", "kafka_time", "topic_partition", "kafka_offset"],
                              ["topic_partition", "kafka_offset", "user_id", "event_time", "product_price"])
    return _append(out, sink, checkpoint, trigger)


def cloned_plate_alerts(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files))
    out = keyed.rapid_repeats(once, "car", "action_time", ["ingest_time", "action_time", "camera_id", "speed"],
                              10_000, ["car", "action_time", "monitor_id", "camera_id", "speed"])
    return _append(out.select("car", "action_time", "previous_time", "gap_ms", "monitor_id", "camera_id", "speed"),
                   sink, checkpoint, trigger)


def car_count_windows(spark, sources, sink, checkpoint, trigger=None, max_files=None, n: int = 5) -> StreamingQuery:
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files))
    out = keyed.count_windows(once, "car", ["ingest_time", "action_time", "camera_id", "speed"], "speed",
                              "action_time", n)
    return _append(out, sink, checkpoint, trigger)


def new_device_flags(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    d = app_events.decode_access(_read(spark, sources, "access_messages", max_files)).filter(
        F.col("parsed") & F.col("device").isNotNull() & F.col("deviceType").isNotNull() & F.col("time").isNotNull()
        & (F.col("event") == "startup")).withColumnRenamed("deviceType", "device_type")
    out = keyed.first_seen(d, ["device_type", "device"], ["time", "topic_partition", "kafka_offset"],
                           ["device_type", "device", "time", "topic_partition", "kafka_offset"])
    return _append(out, sink, checkpoint, trigger)


def dangerous_driving_alerts(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                             factor: float = 1.2, default: float = 10.0, within_ms: int = 5_000) -> StreamingQuery:
    """Qualifying sightings (speed above factor times the gate limit) feed a per-car
    state holding the last two; every third within the span is a match."""
    limits = traffic.gate_limits(spark.read.parquet(sources["speed_limits"]))
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files))
    limited = once.join(F.broadcast(limits), traffic.GATE, "left").withColumn(
        "limit_speed", F.coalesce(F.col("speed_limit"), F.lit(float(default))))
    fast = limited.filter(F.col("speed") > F.col("limit_speed") * factor)
    out = keyed.repeated_within(fast, "car", "action_time", "monitor_id", ["action_time", "camera_id", "speed"], 3,
                                within_ms)
    return _append(out, sink, checkpoint, trigger)


def url_count_time_series(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Running count per sanitised URL tag, one point per request."""
    r = weblogs.url_requests(_read(spark, sources, "server_logs", max_files)).filter(F.col("log_time").isNotNull())
    tagged = r.select(F.translate(F.col("req.url"), ":%()", "----").alias("tag_type"), "log_time", "file_name",
                      "line_no", F.lit(1).alias("_one"))
    out = keyed.running_total(tagged, "tag_type", "_one", ["log_time", "file_name", "line_no"],
                              ["tag_type", "log_time", "file_name", "line_no"], total="value")
    counts = out.select(F.lit("metric").alias("metric"), "tag_type", F.col("log_time").alias("ts"), "value",
                        "file_name", "line_no")
    if isinstance(sink, Outside):
        # Requests of one URL in the same second share a point; the last count stays.
        last = lambda df: points("metric", ["tag_type"], "ts", "value")(df.groupBy("metric", "tag_type", "ts").agg(F.max("value").alias("value")))
        return start(counts, OutsideTable(sink, last).write_batch, checkpoint, "append", trigger)
    return _append(counts, sink, checkpoint, trigger)


# --- per-key recomputation over stored history ------------------------------------------

def _per_key(spark, stream: DataFrame, key: str, compute, sink: str, checkpoint: str, trigger):
    write = per_key_results(f"{sink}/history", f"{sink}/results", key, compute)
    return start(stream, write, checkpoint, "append", trigger)


def car_sessions(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Parts of sessions per batch; `traffic.joined_car_sessions` joins what is stored, so that a late
    sighting still closes the gap between two sessions."""
    once, table = traffic.sightings_once(_read(spark, sources, "sightings", max_files)), AppendTable(sink)
    return start(once, lambda df, b: table.write_batch(traffic.car_session_pieces(df), b), checkpoint, "append", trigger)


def arrival_sliding_sessions(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Counts in windows and parts of sessions per batch; `app_events.joined_arrivals` adds up what is stored."""
    decoded, table = app_events.decode_access(_read(spark, sources, "access_messages", max_files)), AppendTable(sink)
    return start(decoded, lambda df, b: table.write_batch(app_events.arrival_pieces(df), b), checkpoint, "append", trigger)


def area_traffic_bulletins(spark, sources, sink, checkpoint, trigger=None, max_files=None, size_ms: int = 300_000,
                           delay: str = "5 seconds") -> StreamingQuery:
    """Each area's sightings per window, published once to `<sink>/published` when the window
    closes; what arrives later is counted in `<sink>/corrections`."""
    counts = closing_counts(_read(spark, sources, "sightings", max_files), ["area_id"], "action_time", F.col("ingest_time"), size_ms, delay)
    published, corrections = AppendTable(f"{sink}/published"), AppendTable(f"{sink}/corrections")

    def write(df: DataFrame, batch_id: int) -> None:
        totals = df.groupBy("window_start", "area_id", "late").agg(F.sum("n").alias("sightings")).persist()
        published.write_batch(totals.filter("not late").drop("late"), batch_id)
        corrections.write_batch(totals.filter("late").drop("late"), batch_id)
        totals.unpersist()
    return start(counts, write, checkpoint, "append", trigger)


def vehicle_inactivity_alerts(spark, sources, sink, checkpoint, trigger=None, max_files=None, gap_ms: int = 180_000,
                              delay: str = "2 hours") -> StreamingQuery:
    """One alert per silent moment of a terminal to `<sink>/alerts`, as soon as no report can follow in time
    any more; reports that arrive later than `delay` go to `<sink>/late`."""
    r = _read(spark, sources, "gps_reports", max_files).filter(~F.col("sim_no").rlike(r"^\s*$"))
    told = silences(r, "sim_no", "send_time", F.col("ingest_time"), gap_ms, delay, [F.unix_micros("ingest_time"), F.col("mileage")],
                    ["plate_no", "latitude", "longitude"])
    rows = told.select("sim_no", "plate_no", F.col("send_time").alias("last_send_time"), F.col("following").alias("next_send_time"),
                       "latitude", "longitude", "late")
    alerts, late = AppendTable(f"{sink}/alerts"), AppendTable(f"{sink}/late")
    return start(rows, fan_out(lambda df, b: alerts.write_batch(df.filter("not late").drop("late"), b),
                               lambda df, b: late.write_batch(df.filter("late").drop("late", "next_send_time"), b)), checkpoint, "append", trigger)


def _order_transitions(spark, sources, max_files, rule: dict, delay: str) -> DataFrame:
    e = _read(spark, sources, "browse_events", max_files).filter(
        F.col(rule["key_col"]).isNotNull() & F.col(rule["state_col"]).isin(rule["start"], rule["next"]))
    return transitions(e.withColumn("_at", F.unix_millis(local_to_utc(rule["time_col"]))), rule["key_col"], "_at", F.col("kafka_time"),
                       F.col(rule["state_col"]) == rule["start"], rule["delay_ms"], delay)


def order_payment_timeouts(spark, sources, sink, checkpoint, trigger=None, max_files=None, timeout_ms: int = 120_000,
                           delay: str = "1 hour") -> StreamingQuery:
    """The status of every order once its deadline has passed, kept current in `<sink>/orders` when a payment
    still comes. Orders without a payment in time also go to `<sink>/alerts`, each time that is found."""
    told = _order_transitions(spark, sources, max_files, shop.ORDER_PAY_RULE | {"delay_ms": timeout_ms}, delay)
    orders_table, alerts = KeyedTable(f"{sink}/orders", ["order_id"]), AppendTable(f"{sink}/alerts")

    def write(df: DataFrame, batch_id: int) -> None:
        rows = shop.order_statuses(df, timeout_ms)
        orders_table.write_batch(rows, batch_id)
        alerts.write_batch(rows.filter(F.col("status").isin("timed_out", "orphan_end")), batch_id)
    return start(told, fan_out(write), checkpoint, "append", trigger)


def rule_driven_timeouts(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                         rule: dict = shop.ORDER_PAY_RULE, delay: str = "1 hour") -> StreamingQuery:
    """The alert of every key whose transition missed the rule's deadline, replaced when a later row changes it."""
    told = _order_transitions(spark, sources, max_files, rule, delay)
    return start(shop.rule_alerts(told, rule), KeyedTable(sink, ["key_value"]).write_batch, checkpoint, "append", trigger)


def _violations_and_responses(spark, sources, max_files) -> DataFrame:
    v = _read(spark, sources, "violations", max_files).withColumn("_side", F.lit("violation"))
    p = _read(spark, sources, "police_responses", max_files).withColumn("_side", F.lit("response"))
    return v.unionByName(p, allowMissingColumns=True)


def _split_sides(h: DataFrame):
    v = h.filter(F.col("_side") == "violation").select("car", "violation", "create_time", "detail")
    p = h.filter(F.col("_side") == "response").select("car", "police_id", "police_time", "police_state")
    return v, p


def violation_response_reconcile(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    both = _violations_and_responses(spark, sources, max_files)
    return _per_key(spark, both, "car", lambda h: enforcement.violation_response_reconcile_frame(*_split_sides(h)),
                    sink, checkpoint, trigger)


def _violations_near_responses(spark, sources, max_files, within_ms: int, delay: str) -> DataFrame:
    """Violations joined with responses of the same car at most `within_ms` apart. Both streams have a
    watermark, so rows leave the join's state once no partner can come; rows later than `delay` are left out."""
    v = enforcement.with_violation_time(_read(spark, sources, "violations", max_files)).withColumn("_v_ts", F.timestamp_millis("violation_time"))
    p = _read(spark, sources, "police_responses", max_files).withColumn("_p_ts", epoch_ms_to_ts("police_time")).withColumnRenamed("car", "_car")
    v = v.withWatermark("_v_ts", delay).dropDuplicatesWithinWatermark(["car", "violation", "create_time", "detail"])
    apart = F.expr(f"interval {within_ms} milliseconds")
    return v.join(p.withWatermark("_p_ts", delay), (F.col("car") == F.col("_car")) & (F.col("_p_ts") >= F.col("_v_ts") - apart)
                  & (F.col("_p_ts") <= F.col("_v_ts") + apart))


def violation_police_matches(spark, sources, sink, checkpoint, trigger=None, max_files=None, within_ms: int = 10_000, delay: str = "1 hour") -> StreamingQuery:
    """Pairs of a violation and a response of the same car, as soon as both have arrived."""
    pairs = _violations_near_responses(spark, sources, max_files, within_ms, delay)
    return _append(pairs.select("car", "violation", "violation_time", "detail", "police_id", "police_time", "police_state"), sink, checkpoint, trigger)


def violation_police_window_join(spark, sources, sink, checkpoint, trigger=None, max_files=None, size_ms: int = 10_000, delay: str = "1 hour") -> StreamingQuery:
    """Pairs in the same tumbling window, as soon as both have arrived."""
    window = lambda at: (F.floor(F.col(at) / size_ms) * size_ms).cast("long")
    pairs = _violations_near_responses(spark, sources, max_files, size_ms, delay).filter(window("violation_time") == window("police_time"))
    return _append(pairs.select("car", F.timestamp_millis(window("violation_time")).alias("window_start"), "violation", "violation_time", "police_id", "police_time"),
                   sink, checkpoint, trigger)


def violation_police_window_latest(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    both = _violations_and_responses(spark, sources, max_files)
    return _per_key(spark, both, "car", lambda h: enforcement.violation_police_window_latest_frame(*_split_sides(h)),
                    sink, checkpoint, trigger)


JOBS.update({
    "running_user_spend": running_user_spend,
    "cloned_plate_alerts": cloned_plate_alerts,
    "car_count_windows": car_count_windows,
    "new_device_flags": new_device_flags,
    "dangerous_driving_alerts": dangerous_driving_alerts,
    "url_count_time_series": url_count_time_series,
    "area_traffic_bulletins": area_traffic_bulletins,
    "area_car_reach": area_car_reach,
    "car_sessions": car_sessions,
    "arrival_sliding_sessions": arrival_sliding_sessions,
    "vehicle_inactivity_alerts": vehicle_inactivity_alerts,
    "order_payment_timeouts": order_payment_timeouts,
    "rule_driven_timeouts": rule_driven_timeouts,
    "violation_response_reconcile": violation_response_reconcile,
    "violation_police_matches": violation_police_matches,
    "violation_police_window_join": violation_police_window_join,
    "violation_police_window_latest": violation_police_window_latest,
})


def log_tail_ingest(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                    block_bytes: int = 64 << 20) -> StreamingQuery:
    """Follow the files under sources["logs"]: complete lines once each, resuming from the
    byte offsets stored in the checkpoint. Line numbers continue each file's count from
    the previous batch (a per-file carry written per batch id) and are assigned in two
    levels over (file, byte block), so a fast-growing file is numbered in parallel."""
    from eventide.sources.tail import tail_lines
    lines = tail_lines(spark, sources["logs"])
    target, counts_root = AppendTable(sink), f"{sink}_line_counts"

    def write(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prev = _previous(s, counts_root, batch_id)
        numbered = global_row_number(df, [F.asc("byte_offset")],
                                     [("_block", F.floor(F.col("byte_offset") / block_bytes), True)],
                                     "_n", partition=["file_name"])
        if prev is not None:
            numbered = numbered.join(prev, "file_name", "left")
        else:
            numbered = numbered.withColumn("lines_before", F.lit(None).cast("long"))
        out = numbered.select("file_name", (F.col("_n") + F.coalesce(F.col("lines_before"), F.lit(0))).alias("line_no"),
                              "line").persist()
        target.write_batch(out, batch_id)
        batch_counts = out.groupBy("file_name").agg(F.max("line_no").alias("lines_now"))
        carried = batch_counts if prev is None else prev.join(batch_counts, "file_name", "full")
        totals = carried.select("file_name", F.coalesce(
            F.col("lines_now"), F.col("lines_before") if prev is not None else F.lit(None)).cast("long")
            .alias("lines_before"))
        totals.write.mode("overwrite").parquet(_batch_path(counts_root, batch_id))
        out.unpersist()
    return start(lines, write, checkpoint, "append", trigger)


JOBS["log_tail_ingest"] = log_tail_ingest


# --- per-batch carries and high-water marks -------------------------------------------------



def _previous(spark, root: str, batch_id: int):
    """The carry written by the latest earlier batch, or None."""
    if batch_id == 0 or not _fs_exists(spark, root):
        return None
    prior = spark.read.parquet(root).filter(F.col("batch_id") < batch_id)
    last = prior.agg(F.max("batch_id")).first()[0]
    return None if last is None else prior.filter(F.col("batch_id") == last).drop("batch_id")


def global_count_windows(spark, sources, sink, checkpoint, trigger=None, max_files=None, n: int = 5):
    """Groups of n consecutive sightings of the whole stream. Each micro-batch is numbered
    in parallel (two-level row numbers) after the rows left over from the previous batch;
    complete groups are appended and the remainder is carried, per batch id."""
    once = traffic.sightings_once(_read(spark, sources, "sightings", max_files)).drop("ts")
    groups, carry_root = AppendTable(f"{sink}/groups"), f"{sink}/carry"
    order = [F.asc("ingest_time"), F.asc("action_time"), F.asc_nulls_first("car"), F.asc_nulls_first("camera_id"),
             F.asc_nulls_first("speed")]

    def write(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        carry = _previous(s, carry_root, batch_id)
        done = 0 if carry is None else carry.agg(F.max("groups_done")).first()[0] or 0
        rows = df.select("ingest_time", "action_time", "car", "camera_id", "speed")
        if carry is not None:
            rows = carry.select(*rows.columns).filter(F.col("ingest_time").isNotNull()).unionByName(rows)
        numbered = global_row_number(rows, order, arrival_buckets("ingest_time"), "_pos") \
            .withColumn("_g", F.floor((F.col("_pos") - 1) / n)).persist()
        complete = numbered.groupBy("_g").agg(F.count(F.lit(1)).alias("sightings"), F.sum("speed").alias("speed_sum")) \
            .filter(F.col("sightings") == n)
        groups.write_batch(complete.select((F.col("_g") + 1 + done).cast("long").alias("group_no"), "sightings",
                                           "speed_sum"), batch_id)
        full = numbered.agg(F.count(F.lit(1))).first()[0] // n
        left = numbered.filter(F.col("_g") >= full).drop("_pos", "_g").withColumn("groups_done", F.lit(done + full).cast("long"))
        if left.isEmpty():
            left = s.createDataFrame([(None, None, None, None, None, done + full)],
                                     "ingest_time timestamp, action_time long, car string, camera_id string, "
                                     "speed double, groups_done long")
        left.write.mode("overwrite").parquet(_batch_path(carry_root, batch_id))
        numbered.unpersist()
    return start(once, write, checkpoint, "append", trigger)


def late_event_tagging(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                       size_ms: int = 5000, delay_ms: int = 2000):
    """Rows whose 5-second window closed before they arrived go to `<sink>/late`, the
    others to `<sink>/on_time`. The high-water mark (largest event time seen) is stored per
    batch id, so a replayed batch sees the same mark."""
    events = shop.shop_events(_read(spark, sources, "browse_events", max_files)).filter(F.col("ts").isNotNull())
    on_time, late, marks = AppendTable(f"{sink}/on_time"), AppendTable(f"{sink}/late"), f"{sink}/marks"

    def write(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prev = _previous(s, marks, batch_id)
        mark = None if prev is None else prev.first()["mark"]
        e = df.withColumn("_ms", F.unix_millis("ts"))
        arrival = [F.asc("kafka_time"), F.asc("topic_partition"), F.asc("kafka_offset")]
        m = max_before(e, "_ms", arrival, arrival_buckets(), "_seen").withColumn(
            "_seen", F.greatest(F.col("_seen"), F.lit(mark).cast("long")))
        ws = (F.floor(F.col("_ms") / size_ms) * size_ms).cast("long")
        tagged = m.select("topic_partition", "kafka_offset", "order_id", "event_type", F.col("ts").alias("event_ts"),
                          F.timestamp_millis(ws).alias("window_start"),
                          F.coalesce(ws + size_ms <= F.col("_seen") - delay_ms, F.lit(False)).alias("is_late")).persist()
        on_time.write_batch(tagged.filter(~F.col("is_late")), batch_id)
        late.write_batch(tagged.filter("is_late"), batch_id)
        top = e.agg(F.max("_ms")).first()[0]
        new_mark = max(x for x in (mark, top) if x is not None) if (mark is not None or top is not None) else None
        s.createDataFrame([(new_mark,)], "mark long").write.mode("overwrite").parquet(_batch_path(marks, batch_id))
        tagged.unpersist()
    return start(events, write, checkpoint, "append", trigger)


def per_batch_counts(spark, sources, sink, checkpoint, trigger=None, max_files=None):
    """Word counts of each micro-batch alone (no state between batches), tagged with the batch id."""
    docs = _read(spark, sources, "documents", max_files)
    target = AppendTable(sink)

    def write(df: DataFrame, batch_id: int) -> None:
        target.write_batch(text.per_batch_counts_frame(df, F.lit(batch_id).cast("long")), batch_id)
    return start(docs, write, checkpoint, "append", trigger or {"processingTime": "5 seconds"})


def _order_of_line():
    """What a joined line is kept under: its order, or a negative number of its own without one."""
    return F.coalesce("order_id", -F.abs(F.xxhash64("line_id")))


def _order_of_change():
    """The same for a changed header or line."""
    number = lambda name: F.expr(f"try_cast(_row['{name}'] as bigint)")
    return F.coalesce(number("order_id"), number("oid"), -F.abs(F.xxhash64(number("id"))))


def order_lines_with_headers(spark, sources, sink, checkpoint, trigger=None, max_files=None):
    """Line-header window join recomputed for the orders each batch touched, so a header
    or line arriving late still meets its partner."""
    changes = _read(spark, sources, "order_changes", max_files)
    rows = orders.change_rows(orders.decode_envelopes(changes))
    return _per_key(spark, rows.withColumn("_order", _order_of_change()), "_order",
                    lambda h: orders.order_lines_join(h).withColumn("_order", _order_of_line()),
                    sink, checkpoint, trigger)


JOBS.update({
    "global_count_windows": global_count_windows,
    "late_event_tagging": late_event_tagging,
    "per_batch_counts": per_batch_counts,
    "order_lines_with_headers": order_lines_with_headers,
})


def order_lines_with_header_fallback(spark, sources, sink, checkpoint, trigger=None, max_files=None,
                                     size_ms: int = 5000, delay_ms: int = 2000):
    """Lines are tagged late at arrival against the stored high-water mark (late lines
    also go to `<sink>/late`, the side output); the join with fallback is then recomputed
    for the orders each batch touched, over their stored history."""
    from eventide.streaming.recompute import History
    env = orders.decode_envelopes(_read(spark, sources, "order_changes", max_files))
    marks, late = f"{sink}/marks", AppendTable(f"{sink}/late")
    history = History(f"{sink}/history", "_order")
    results = KeyedTable(f"{sink}/results", ["_order"])

    def write(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prev = _previous(s, marks, batch_id)
        mark = None if prev is None else prev.first()["mark"]
        arrival = [F.asc("kafka_time"), F.asc("topic_partition"), F.asc("kafka_offset")]
        seen = max_before(df.filter(F.col("es").isNotNull()), "es", arrival, arrival_buckets(), "_seen_max") \
            .withColumn("_seen_max", F.greatest(F.col("_seen_max"), F.lit(mark).cast("long")))
        rows = orders.change_rows(seen, extra=("_seen_max",)).withColumn("_order", _order_of_change()).persist()
        late_lines = orders.fallback_join(rows.filter(F.col("table") == orders.LINE), size_ms, delay_ms) \
            .filter("is_late").select("line_id", "order_id")
        late.write_batch(late_lines, batch_id)
        history.append(rows, batch_id)
        out = orders.fallback_join(history.for_keys(rows, batch_id), size_ms, delay_ms).withColumn("_order", _order_of_line())
        cols = [c for c in out.columns if c != "_order"]
        packed = out.groupBy("_order").agg(F.collect_list(F.struct(*cols)).alias("rows"))
        results.write_batch(rows.select("_order").distinct().join(packed, "_order", "left"), batch_id)
        top = df.agg(F.max("es")).first()[0]
        new_mark = max([x for x in (mark, top) if x is not None], default=None)
        s.createDataFrame([(new_mark,)], "mark long").write.mode("overwrite").parquet(_batch_path(marks, batch_id))
        rows.unpersist()
    return start(env, write, checkpoint, "append", trigger)


JOBS["order_lines_with_header_fallback"] = order_lines_with_header_fallback


def vehicle_online_duration(spark, sources, sink, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Parts of online spans per batch; `vehicles.joined_online_time` joins what is stored."""
    moments, table = vehicles.online_moments(_read(spark, sources, "gps_reports", max_files)), AppendTable(sink)
    return start(moments, lambda df, b: table.write_batch(vehicles.online_pieces(df), b), checkpoint, "append", trigger)


JOBS["vehicle_online_duration"] = vehicle_online_duration
