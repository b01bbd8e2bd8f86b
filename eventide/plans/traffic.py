"""Traffic-camera jobs over `sightings` (one camera record of a passing car) and the
per-gate `speed_limits` and `violations`/`police_responses` tables.

A sighting is identified by every column except `ingest_time`; copies of a sighting
count once and keep their earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.times import epoch_ms_to_ts, utc_to_local_text
from eventide.operators.joins import latest_per_key
from eventide.operators.ordering import (arrival_buckets, global_row_number, max_before, next_rows, time_buckets)
from eventide.operators.topn import top_n_per_group
from eventide.operators.windows import count_windows, joined_sessions, session_pieces, window_aggregate, windowed
from eventide.sources.tables import load

SIGHTING_ID = ["area_id", "road_id", "monitor_id", "camera_id", "action_time", "car", "speed"]
GATE = ["area_id", "road_id", "monitor_id"]
LOCAL_PROVINCE_PREFIX = "京"  # plate prefix of the local province


def sightings_once(sightings: DataFrame) -> DataFrame:
    """One row per sighting, arriving at its earliest ingest_time, with `ts` = event time.

    On a stream the first arrival of each sighting is kept, however late it comes.
    """
    cols = [c for c in SIGHTING_ID if c in sightings.columns]
    if sightings.isStreaming:
        return sightings.dropDuplicates(cols).withColumn("ts", epoch_ms_to_ts("action_time"))
    if "ingest_time" in sightings.columns:
        once = sightings.groupBy(*cols).agg(F.min("ingest_time").alias("ingest_time"))
    else:
        once = sightings.dropDuplicates(cols)
    return once.withColumn("ts", epoch_ms_to_ts("action_time"))


def gate_limits(limits: DataFrame) -> DataFrame:
    """Configured limit per gate: the latest row, ties to the larger limit."""
    return latest_per_key(limits, GATE, ["updated_at", "speed_limit"], ["speed_limit"])


def with_limit(sightings: DataFrame, limits: DataFrame, default: float) -> DataFrame:
    """Attach `limit_speed` (the gate's configured limit, else `default`)."""
    dim = gate_limits(limits)
    joined = sightings.join(dim, GATE, "left")
    return joined.withColumn("limit_speed", F.coalesce(F.col("speed_limit"), F.lit(float(default)))).drop("speed_limit")


# --- windowed totals ---------------------------------------------------------------

def gate_tumbling_totals_frame(s: DataFrame, size: str = "10 seconds") -> DataFrame:
    out = window_aggregate(sightings_once(s), ["monitor_id"], "ts", size,
                           [F.count(F.lit(1)).alias("sightings"), F.sum("speed").alias("speed_sum")])
    return out.select("monitor_id", "window_start", "window_end",
                      (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("window_rowtime"),
                      "sightings", "speed_sum")


def gate_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and total speed per gate in 10-second event-time windows."""
    return gate_tumbling_totals_frame(load(spark, data_dir, "sightings"))


GATE_TUMBLING_TOTALS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings)
select monitor_id, epoch_ms((action_time // 10000) * 10000) as window_start,
       epoch_ms((action_time // 10000) * 10000 + 10000) as window_end,
       epoch_ms((action_time // 10000) * 10000 + 9999) as window_rowtime,
       count(*) as sightings, sum(speed) as speed_sum
from s group by all
"""


def gate_sliding_totals_frame(s: DataFrame, size: str = "6 seconds", slide: str = "2 seconds") -> DataFrame:
    out = window_aggregate(sightings_once(s), ["monitor_id"], "ts", size,
                           [F.count(F.lit(1)).alias("sightings"), F.sum("speed").alias("speed_sum")], slide)
    return out.select("monitor_id", "window_start", "window_end", "sightings", "speed_sum")


def gate_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and total speed per gate in 6-second windows sliding by 2 seconds."""
    return gate_sliding_totals_frame(load(spark, data_dir, "sightings"))


GATE_SLIDING_TOTALS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings),
k as (select s.*, (action_time // 2000) * 2000 - o * 2000 as ws from s, (values (0), (1), (2)) t(o))
select monitor_id, epoch_ms(ws) as window_start, epoch_ms(ws + 6000) as window_end,
       count(*) as sightings, sum(speed) as speed_sum
from k group by all
"""


def monitor_average_speed_frame(s: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """The mean is taken in decimal arithmetic so half-up rounding does not depend on the
    order in which partial sums of doubles were combined."""
    once = sightings_once(s).filter(F.col("speed").isNotNull())
    out = window_aggregate(once, GATE, "ts", size,
                           [F.count(F.lit(1)).alias("car_count"),
                            F.round(F.avg(F.col("speed").cast("decimal(20,6)")), 2).cast("double").alias("avg_speed")],
                           slide)
    return out.select("window_start", "window_end", *GATE, "car_count", "avg_speed")


def monitor_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car count and mean speed per gate over 5-minute windows sliding by 1 minute."""
    return monitor_average_speed_frame(load(spark, data_dir, "sightings"))


MONITOR_AVERAGE_SPEED_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings
           where speed is not null),
k as (select s.*, (action_time // 60000) * 60000 - o * 60000 as ws from s, (values (0), (1), (2), (3), (4)) t(o))
select epoch_ms(ws) as window_start, epoch_ms(ws + 300000) as window_end, area_id, road_id, monitor_id,
       count(*) as car_count,
       round(avg(cast(speed as decimal(20,6))), 2)::double as avg_speed
from k group by all
"""


def smoothest_monitors_top5_frame(s: DataFrame, n: int = 5) -> DataFrame:
    """Sightings are counted once per gate and 10 seconds; each window then adds up the six counts it covers.

    Windows are dealt out by their start, for the sums and the ranking alike. As each count goes to six
    windows, they get six times the usual number of partitions, so that a task holds no more than before them.
    """
    once = sightings_once(s).filter(F.col("speed").isNotNull())
    sp = F.col("speed")
    parts = window_aggregate(once, GATE, "ts", "10 seconds", [
        F.count_if(sp >= 120).alias("high_count"),
        F.count_if((sp >= 90) & (sp < 120)).alias("middle_count"),
        F.count_if((sp >= 60) & (sp < 90)).alias("normal_count"),
        F.count_if(sp < 60).alias("low_count")])
    partitions = 6 * int(s.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (windowed(parts.withColumnRenamed("window_start", "ts").drop("window_end"), "ts", "60 seconds", "10 seconds").drop("ts")
              .repartition(partitions, "window_start").groupBy("window_start", "window_end", *GATE)
              .agg(*(F.sum(c).alias(c) for c in ("high_count", "middle_count", "normal_count", "low_count"))))
    order = [F.desc("high_count"), F.desc("middle_count"), F.desc("normal_count"), F.desc("low_count"),
             F.asc("monitor_id"), F.asc("area_id"), F.asc("road_id")]
    ranked = top_n_per_group(counts, ["window_start"], order, n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), *GATE,
                         "high_count", "middle_count", "normal_count", "low_count")


def smoothest_monitors_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 60 s window sliding by 10 s, the five gates with most fast traffic."""
    return smoothest_monitors_top5_frame(load(spark, data_dir, "sightings"))


SMOOTHEST_MONITORS_TOP5_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings
           where speed is not null),
k as (select s.*, (action_time // 10000) * 10000 - o * 10000 as ws from s, (values (0),(1),(2),(3),(4),(5)) t(o)),
c as (select ws, area_id, road_id, monitor_id,
        count(*) filter (where speed >= 120) as high_count,
        count(*) filter (where speed >= 90 and speed < 120) as middle_count,
        count(*) filter (where speed >= 60 and speed < 90) as normal_count,
        count(*) filter (where speed < 60) as low_count
      from k group by all),
r as (select *, row_number() over (partition by ws order by high_count desc, middle_count desc, normal_count desc,
        low_count desc, monitor_id, area_id, road_id) as rank from c)
select epoch_ms(ws) as window_start, epoch_ms(ws + 60000) as window_end, cast(rank as integer) as rank,
       area_id, road_id, monitor_id, high_count, middle_count, normal_count, low_count
from r where rank <= 5
"""


# --- distinct cars -----------------------------------------------------------------

def area_distinct_cars_frame(s: DataFrame) -> DataFrame:
    ts = s.withColumn("ts", epoch_ms_to_ts("action_time"))
    return window_aggregate(ts, ["area_id"], "ts", "1 minute", [F.count_distinct("car").alias("car_count")])


def area_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cars per area and one-minute window."""
    return area_distinct_cars_frame(load(spark, data_dir, "sightings"))


AREA_DISTINCT_CARS_SQL = """
select epoch_ms((action_time // 60000) * 60000) as window_start, epoch_ms((action_time // 60000) * 60000 + 60000)
       as window_end, area_id, count(distinct car) as car_count
from sightings group by all
"""


#: Size of a sketch: 2**14 registers, a standard error of 0.8 percent.
SKETCH_BITS = 14
MINUTE_MS = 60_000


def approx_distinct_frame(s: DataFrame, prefix: str | None = None, bits: int = SKETCH_BITS) -> DataFrame:
    """HyperLogLog estimate per area and minute, clamped to the window's row count and to at least one.

    A group takes 2**bits bytes at most, and one with few cars takes a few bytes for each. Groups are
    often as many as the rows, so rows wait for them as three short values: area, minute and the car's hash.
    """
    minute = F.col("action_time") - F.pmod("action_time", F.lit(MINUTE_MS))
    rows = s.filter(epoch_ms_to_ts("action_time").isNotNull())
    if prefix is not None:
        rows = rows.filter(F.col("car").startswith(prefix))
    car = F.when(F.col("car").isNotNull(), F.xxhash64("car"))  # a sketch leaves out empty texts
    out = rows.select("area_id", minute.alias("_minute"), car.alias("_car")).groupBy("_minute", "area_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_car", F.lit(bits))).alias("_est"), F.count(F.lit(1)).alias("_rows"))
    return out.select(F.timestamp_millis("_minute").alias("window_start"), F.timestamp_millis(F.col("_minute") + MINUTE_MS).alias("window_end"), "area_id",
                      F.greatest(F.least(F.col("_est"), F.col("_rows")), F.lit(1)).cast("long").alias("car_count"))


def area_distinct_cars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cars per area and one-minute window."""
    return approx_distinct_frame(load(spark, data_dir, "sightings"))


def local_plate_distinct_cars_approx(spark: SparkSession, data_dir: str,
                                     prefix: str = LOCAL_PROVINCE_PREFIX) -> DataFrame:
    """Approximate distinct local-plate cars per area and one-minute window."""
    return approx_distinct_frame(load(spark, data_dir, "sightings"), prefix)


# --- alerts --------------------------------------------------------------------------

def overspeed_alerts_frame(s: DataFrame, limits: DataFrame, factor: float = 1.2, default: float = 60.0) -> DataFrame:
    limited = with_limit(sightings_once(s), limits, default)
    hits = limited.filter(F.col("speed") > F.col("limit_speed") * factor)
    return hits.select("car", *GATE, "camera_id", "action_time", F.col("ts").alias("action_ts"),
                       F.col("speed").alias("real_speed"), "limit_speed")


def overspeed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings faster than 1.2 times their gate's limit (60 when none is configured)."""
    return overspeed_alerts_frame(load(spark, data_dir, "sightings"), load(spark, data_dir, "speed_limits"))


LIMITS_SQL = """
lim as (select area_id, road_id, monitor_id, speed_limit from (
          select *, row_number() over (partition by area_id, road_id, monitor_id
                                       order by updated_at desc, speed_limit desc nulls last) rn
          from speed_limits) where rn = 1)
"""

OVERSPEED_ALERTS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings),
""" + LIMITS_SQL + """,
j as (select s.*, coalesce(lim.speed_limit, 60.0) as limit_speed from s left join lim using (area_id, road_id, monitor_id))
select car, area_id, road_id, monitor_id, camera_id, action_time, epoch_ms(action_time) as action_ts,
       speed as real_speed, limit_speed
from j where speed > limit_speed * 1.2
"""


def watchlist_sightings_frame(s: DataFrame, violations: DataFrame) -> DataFrame:
    watch = violations.select("car").distinct()
    hits = sightings_once(s).join(watch, "car", "left_semi")
    return hits.select(F.concat_ws("_", "car", F.col("action_time").cast("string")).alias("row_key"),
                       "car", *GATE, "camera_id", "action_time", "speed")


def watchlist_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting of a car on the violation watch list, keyed car_time."""
    return watchlist_sightings_frame(load(spark, data_dir, "sightings"), load(spark, data_dir, "violations"))


WATCHLIST_SIGHTINGS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings)
select car || '_' || cast(action_time as varchar) as row_key, car, area_id, road_id, monitor_id, camera_id,
       action_time, speed
from s where car in (select car from violations)
"""


def arrival_order(*tail: str):
    """Arrival order of sightings: earliest ingest_time, then the given tie-breakers."""
    cols = [F.asc("ingest_time")]
    for c in tail:
        cols.append(F.asc_nulls_first(c))
    return cols


def cloned_plate_alerts_frame(s: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """previous_time is a prefix maximum per car in arrival order, computed over
    (car, arrival minute) buckets so a plate with very many sightings is spread out."""
    once = sightings_once(s)
    order = arrival_order("action_time", "camera_id", "speed")
    prev = max_before(once, "action_time", order, arrival_buckets("ingest_time", "minute"), "previous_time",
                      partition=["car"])
    gap = F.abs(F.col("action_time") - F.col("previous_time"))
    return (prev.filter(F.col("previous_time").isNotNull() & (gap < within_ms))
            .select("car", "action_time", "previous_time", gap.alias("gap_ms"), "monitor_id", "camera_id", "speed"))


def cloned_plate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plate seen again within 10 s of its latest earlier sighting, anywhere."""
    return cloned_plate_alerts_frame(load(spark, data_dir, "sightings"))


CLONED_PLATE_ALERTS_SQL = """
with s as (select area_id, road_id, monitor_id, camera_id, action_time, car, speed, min(ingest_time) ingest_time
           from sightings group by all),
p as (select *, max(action_time) over (partition by car order by ingest_time, action_time, camera_id nulls first,
        speed nulls first rows between unbounded preceding and 1 preceding) as previous_time from s)
select car, action_time, previous_time, abs(action_time - previous_time) as gap_ms, monitor_id, camera_id, speed
from p where previous_time is not null and abs(action_time - previous_time) < 10000
"""


def dangerous_driving_alerts_frame(s: DataFrame, limits: DataFrame, factor: float = 1.2,
                                   default: float = 10.0, within_ms: int = 5_000) -> DataFrame:
    limited = with_limit(sightings_once(s), limits, default)
    fast = limited.filter(F.col("speed") > F.col("limit_speed") * factor)
    nxt = next_rows(fast, ["action_time", "monitor_id"], ["action_time", "camera_id", "speed"],
                    time_buckets(F.col("ts"), "minute"), 2, "_next", partition=["car"])
    second, third = F.get(F.col("_next"), 0), F.get(F.col("_next"), 1)
    seq = (nxt.withColumn("second_time", second["action_time"]).withColumn("third_time", third["action_time"])
           .withColumn("second_monitor_id", second["monitor_id"]).withColumn("third_monitor_id", third["monitor_id"]))
    hits = seq.filter(F.col("third_time").isNotNull() & (F.col("third_time") - F.col("action_time") < within_ms))
    return hits.select("car", F.col("action_time").alias("first_time"), "second_time", "third_time",
                       F.col("monitor_id").alias("first_monitor_id"), "second_monitor_id", "third_monitor_id")


def dangerous_driving_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three sightings of a car above 1.2 times the gate limit within 5 seconds."""
    return dangerous_driving_alerts_frame(load(spark, data_dir, "sightings"), load(spark, data_dir, "speed_limits"))


DANGEROUS_DRIVING_ALERTS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings),
""" + LIMITS_SQL + """,
f as (select s.* from s left join lim using (area_id, road_id, monitor_id)
      where s.speed > coalesce(lim.speed_limit, 10.0) * 1.2),
q as (select car, action_time, monitor_id,
        lead(action_time, 1) over w as second_time, lead(action_time, 2) over w as third_time,
        lead(monitor_id, 1) over w as second_monitor_id, lead(monitor_id, 2) over w as third_monitor_id
      from f window w as (partition by car order by action_time, camera_id, speed))
select car, action_time as first_time, second_time, third_time, monitor_id as first_monitor_id,
       second_monitor_id, third_monitor_id
from q where third_time is not null and third_time - action_time < 5000
"""


def monitor_car_counts_frame(s: DataFrame) -> DataFrame:
    return sightings_once(s).groupBy(*GATE).agg(F.count(F.lit(1)).alias("car_count"))


def monitor_car_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sightings per gate (the state a keyed upsert target converges to)."""
    return monitor_car_counts_frame(load(spark, data_dir, "sightings"))


MONITOR_CAR_COUNTS_UPSERT_SQL = """
select area_id, road_id, monitor_id, count(*) as car_count
from (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings) group by all
"""


def sightings_json_publish_frame(s: DataFrame, topic: str = "traffic-json") -> DataFrame:
    once = sightings_once(s)
    value = F.to_json(F.struct(F.col("area_id").alias("areaId"), F.col("road_id").alias("roadId"),
                               F.col("monitor_id").alias("monitorId"), F.col("camera_id").alias("cameraId"),
                               F.col("action_time").alias("actionTime"), "car", "speed"),
                      {"ignoreNullFields": "false"})
    key = F.concat_ws("_", "camera_id", F.col("action_time").cast("string"), "car")
    return once.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def sightings_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting as a keyed JSON message for the traffic-json topic."""
    return sightings_json_publish_frame(load(spark, data_dir, "sightings"))


# --- sessions and count windows ------------------------------------------------------

def car_sessions_frame(s: DataFrame, gap_ms: int = 5_000) -> DataFrame:
    """A session starts where a sighting follows the car's previous one by more than the gap."""
    return joined_car_sessions(car_session_pieces(sightings_once(s), gap_ms), gap_ms)


def car_session_pieces(once: DataFrame, gap_ms: int = 5_000) -> DataFrame:
    """Parts of sessions, from some of the sightings or all; no sighting may be in two of them."""
    return session_pieces(once, ["car"], "action_time", gap_ms, 60_000,
                          [F.count("*").alias("n"), F.sum("speed").alias("speed"), F.collect_set("monitor_id").alias("seen")])


def joined_car_sessions(pieces: DataFrame, gap_ms: int = 5_000) -> DataFrame:
    """The sessions that pieces add up to, whenever each was stored."""
    out = joined_sessions(pieces, ["car"], gap_ms, [
        F.sum("n").alias("sightings"), F.sum("speed").alias("speed_sum"),
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("long").alias("gates")])
    return out.select("car", epoch_ms_to_ts("first").alias("session_start"),
                      epoch_ms_to_ts(F.col("last") + gap_ms).alias("session_end"), "sightings", "speed_sum", "gates")


def car_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions per car with a 5-second gap."""
    return car_sessions_frame(load(spark, data_dir, "sightings"))


CAR_SESSIONS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings),
f as (select *, case when action_time - lag(action_time) over (partition by car order by action_time) <= 5000
                     then 0 else 1 end as nw from s),
g as (select *, sum(nw) over (partition by car order by action_time rows between unbounded preceding and current row) sid from f)
select car, epoch_ms(min(action_time)) as session_start, epoch_ms(max(action_time) + 5000) as session_end,
       count(*) as sightings, sum(speed) as speed_sum, count(distinct monitor_id) as gates
from g group by car, sid
"""


def car_count_windows_frame(s: DataFrame, n: int = 5) -> DataFrame:
    """Positions per car in arrival order come from two-level row numbers over (car,
    arrival minute) buckets; groups of n positions are then an ordinary aggregation."""
    once = sightings_once(s)
    order = arrival_order("action_time", "camera_id", "speed")
    pos = F.struct("ingest_time", "action_time", "camera_id", "speed")
    out = count_windows(once, ["car"], order, arrival_buckets("ingest_time", "minute"), n, [
        F.sum("speed").alias("speed_sum"), F.min_by("action_time", pos).alias("first_time"),
        F.max_by("action_time", pos).alias("last_time")])
    return out.select("car", "group_no", "speed_sum", "first_time", "last_time")


def car_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total speed of each group of 5 consecutive sightings of a car, in arrival order."""
    return car_count_windows_frame(load(spark, data_dir, "sightings"))


CAR_COUNT_WINDOWS_SQL = """
with s as (select area_id, road_id, monitor_id, camera_id, action_time, car, speed, min(ingest_time) ingest_time
           from sightings group by all),
p as (select *, row_number() over (partition by car order by ingest_time, action_time, camera_id nulls first,
        speed nulls first) as pos from s),
g as (select *, (pos - 1) // 5 + 1 as group_no from p)
select car, cast(group_no as bigint) as group_no, sum(speed) as speed_sum, arg_min(action_time, pos) as first_time,
       arg_max(action_time, pos) as last_time
from g group by car, group_no having count(*) = 5
"""


def global_count_windows_frame(s: DataFrame, n: int = 5) -> DataFrame:
    once = sightings_once(s)
    order = [F.asc("ingest_time"), F.asc("action_time"), F.asc_nulls_first("car"),
             F.asc_nulls_first("camera_id"), F.asc_nulls_first("speed")]
    numbered = global_row_number(once, order, arrival_buckets("ingest_time"), "_pos")
    grouped = numbered.withColumn("group_no", (F.floor((F.col("_pos") - 1) / n) + 1).cast("long"))
    out = grouped.groupBy("group_no").agg(F.count(F.lit(1)).alias("sightings"), F.sum("speed").alias("speed_sum"))
    return out.filter(F.col("sightings") == n)


def global_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total speed of each 5 consecutive sightings of the whole stream, in arrival order."""
    return global_count_windows_frame(load(spark, data_dir, "sightings"))


GLOBAL_COUNT_WINDOWS_SQL = """
with s as (select area_id, road_id, monitor_id, camera_id, action_time, car, speed, min(ingest_time) ingest_time
           from sightings group by all),
p as (select *, row_number() over (order by ingest_time, action_time, car nulls first, camera_id nulls first,
        speed nulls first) as pos from s)
select cast((pos - 1) // 5 + 1 as bigint) as group_no, count(*) as sightings, sum(speed) as speed_sum
from p group by 1 having count(*) = 5
"""


# --- reports -----------------------------------------------------------------------

def traffic_breakdown_reports_frame(s: DataFrame) -> DataFrame:
    """Four mean-speed reports from one scan, via grouping sets (one Expand, one shuffle)."""
    once = sightings_once(s).filter(F.col("speed").isNotNull())
    local = once.withColumn("_day", utc_to_local_text("ts", pattern="yyyy-MM-dd")) \
        .withColumn("_hour", utc_to_local_text("ts", pattern="HH"))
    once_view = local.select("area_id", "road_id", "_day", "_hour", "speed")
    agg = (once_view.groupingSets([["area_id", "road_id"], ["area_id"], ["_day"], ["_hour"]],
                                  "area_id", "road_id", "_day", "_hour")
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("sightings"), F.avg("speed").alias("mean_speed")))
    # grouping_id bits follow (area_id, road_id, _day, _hour); a 0 bit means the column is grouped.
    wanted = {0b0011: "area_road", 0b0111: "area", 0b1101: "day", 0b1110: "hour"}
    report = F.lit(None).cast("string")
    for gid, name in wanted.items():
        report = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(report)
    key1 = (F.when(F.col("_gid").isin(0b0011, 0b0111), F.col("area_id"))
            .when(F.col("_gid") == 0b1101, F.col("_day")).when(F.col("_gid") == 0b1110, F.col("_hour")))
    key2 = F.when(F.col("_gid") == 0b0011, F.col("road_id"))
    reports = agg.filter(F.col("_gid").isin(*wanted)).select(
        report.alias("report"), key1.alias("key1"), key2.alias("key2"), "sightings", "mean_speed")
    ranked = top_n_per_group(reports, ["report"], [F.desc("mean_speed"), F.asc("key1"), F.asc("key2")], None)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def traffic_breakdown_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-speed reports by area and road, area, local day and local hour."""
    return traffic_breakdown_reports_frame(load(spark, data_dir, "sightings"))


TRAFFIC_BREAKDOWN_REPORTS_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings
           where speed is not null),
l as (select area_id, road_id, strftime(epoch_ms(action_time) + interval 8 hour, '%Y-%m-%d') d,
             strftime(epoch_ms(action_time) + interval 8 hour, '%H') h, speed from s),
r as (select 'area_road' report, area_id key1, road_id key2, count(*) sightings, avg(speed) mean_speed from l group by 1,2,3
      union all select 'area', area_id, null, count(*), avg(speed) from l group by 1,2,3
      union all select 'day', d, null, count(*), avg(speed) from l group by 1,2,3
      union all select 'hour', h, null, count(*), avg(speed) from l group by 1,2,3)
select *, cast(row_number() over (partition by report order by mean_speed desc, key1, key2) as integer) as rank from r
"""


def gate_speed_percentiles_frame(s: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile speed per gate and local hour of day (UTC+08:00), for
    reviewing configured limits. Percentiles are approximate (bounded memory per group,
    rank error about 1/accuracy), so a busy gate costs no more than a quiet one."""
    once = sightings_once(s).filter(F.col("speed").isNotNull())
    hour = utc_to_local_text("ts", pattern="HH").alias("local_hour")
    pct = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    out = once.groupBy(*GATE, hour).agg(F.count(F.lit(1)).alias("sightings"), pct.alias("_p"))
    return out.select(*GATE, "local_hour", "sightings", F.col("_p")[0].alias("median_speed"),
                      F.col("_p")[1].alias("p95_speed"))


def gate_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile speed per gate and local hour of day."""
    return gate_speed_percentiles_frame(load(spark, data_dir, "sightings"))


# --- travel times ----------------------------------------------------------------------

def gate_travel_times_frame(sightings: DataFrame, longest_ms: int = 1_800_000) -> DataFrame:
    """Travel times from gate to gate of a road by local hour, from each car's consecutive sightings.

    A car's time is cut into buckets as long as the longest passage. The first sighting of a
    bucket also closes the bucket before it, so one car's sightings never form a single group.
    """
    rows = (sightings.select(*SIGHTING_ID).dropDuplicates().withColumn("at", F.struct("action_time", *GATE))
            .select("car", "at", F.floor(F.col("action_time") / longest_ms).alias("bucket"), F.lit(True).alias("own")))
    closing = rows.groupBy("car", "bucket").agg(F.min("at").alias("at")).select("car", "at", (F.col("bucket") - 1).alias("bucket"), F.lit(False).alias("own"))
    following = F.lead("at").over(Window.partitionBy("car", "bucket").orderBy("at"))
    steps = rows.unionAll(closing).withColumn("next", following).filter("own and next is not null")
    took = F.col("next.action_time") - F.col("at.action_time")
    same_road = (F.col("at.area_id") == F.col("next.area_id")) & (F.col("at.road_id") == F.col("next.road_id"))
    hour = F.hour(F.from_utc_timestamp(epoch_ms_to_ts("at.action_time"), "+08:00"))
    return (steps.filter(same_road & (F.col("at.monitor_id") != F.col("next.monitor_id")) & (took <= longest_ms))
            .groupBy("at.area_id", "at.road_id", F.col("at.monitor_id").alias("from_monitor_id"), F.col("next.monitor_id").alias("to_monitor_id"), hour.alias("hour"))
            .agg(F.count("*").alias("passages"), (F.avg(took) / 1000).alias("mean_seconds"), (F.min(took) / 1000).alias("min_seconds")))


def gate_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times between neighbouring gates by hour of day."""
    return gate_travel_times_frame(load(spark, data_dir, "sightings"))


GATE_TRAVEL_TIMES_SQL = """
with s as (select distinct area_id, road_id, monitor_id, camera_id, action_time, car, speed from sightings),
n as (select *, lead(struct_pack(a := area_id, r := road_id, m := monitor_id, t := action_time)) over (partition by car order by action_time, area_id, road_id, monitor_id) x from s)
select area_id, road_id, monitor_id from_monitor_id, x.m to_monitor_id, hour(epoch_ms(action_time) + interval 8 hour)::int as hour,
  count(*) passages, avg(x.t - action_time) / 1000 mean_seconds, min(x.t - action_time) / 1000 min_seconds
from n where x.a = area_id and x.r = road_id and x.m <> monitor_id and x.t - action_time <= 1800000 group by all
"""


def area_traffic_bulletins_frame(sightings: DataFrame, size_ms: int = 300_000, delay_ms: int = 5_000) -> DataFrame:
    """A window closes when the first sighting arrives that was made `delay_ms` after its end or later.

    The moments of closing follow from one row per span of that length, so only those few are put in order.
    """
    s = sightings.dropDuplicates()
    span = lambda ms: (F.floor(ms / size_ms) * size_ms).cast("long")
    firsts = s.groupBy(span(F.col("action_time") - delay_ms).alias("reached")).agg(F.min("ingest_time").alias("first"))
    windows = s.select(span(F.col("action_time")).alias("start")).distinct()
    # Windows and spans in one falling order: a window closes with the earliest arrival in any span from its end on.
    marks = firsts.select(F.col("reached").alias("at"), "first", F.lit(None).cast("long").alias("start")).unionAll(
        windows.select((F.col("start") + size_ms).alias("at"), F.lit(None).cast("timestamp"), "start"))
    later = Window.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closes = marks.withColumn("closes", F.min("first").over(later)).filter("start is not null").select("start", "closes")
    in_time = F.col("closes").isNull() | (F.col("ingest_time") < F.col("closes"))
    return (s.withColumn("start", span(F.col("action_time"))).join(closes, "start").groupBy("start", "area_id")
            .agg(F.count_if(in_time).alias("published"), F.count_if(~in_time).alias("corrections"), F.count("*").alias("sightings"))
            .select(epoch_ms_to_ts("start").alias("window_start"), epoch_ms_to_ts(F.col("start") + size_ms).alias("window_end"), "area_id",
                    "published", "corrections", "sightings"))


def area_traffic_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per area and five minutes as published when the window closed, and those that came later."""
    return area_traffic_bulletins_frame(load(spark, data_dir, "sightings"))


AREA_TRAFFIC_BULLETINS_SQL = """
with s as (select distinct *, action_time // 300000 * 300000 w from sightings),
c as (select w, (select min(ingest_time) from s l where l.action_time >= d.w + 305000) closes from (select distinct w from s) d)
select epoch_ms(w) window_start, epoch_ms(w + 300000) window_end, area_id,
  count(*) filter (where closes is null or ingest_time < closes) published, count(*) filter (where ingest_time >= closes) corrections, count(*) sightings
from s join c using (w) group by all
"""


def minute_car_sketches(sightings: DataFrame) -> DataFrame:
    """One sketch of the distinct cars per area and minute, of 16 KB at most; few cars take a few bytes each."""
    minute = (F.floor(F.col("action_time") / 60_000) * 60_000).cast("long")
    return sightings.groupBy("area_id", minute.alias("minute")).agg(F.hll_sketch_agg("car", F.lit(SKETCH_BITS)).alias("cars"))


def car_reach_frame(sketches: DataFrame, offset_ms: int = 8 * 3_600_000) -> DataFrame:
    """Unites minute sketches into local hours and days, per area and (area_id null) over all areas."""
    def period(level: str, ms: int):
        return F.struct(F.lit(level).alias("level"), (F.floor((F.col("minute") + offset_ms) / ms) * ms - offset_ms).cast("long").alias("start"))
    periods = sketches.select("area_id", "cars", F.inline(F.array(period("hour", 3_600_000), period("day", 86_400_000))))
    # Areas are united first, so that all areas together take one sketch per area and period.
    areas = periods.groupBy("level", "start", "area_id").agg(F.hll_union_agg("cars").alias("cars"))
    total = areas.groupBy("level", "start").agg(F.hll_union_agg("cars").alias("cars")).select("level", "start", F.lit(None).cast("string").alias("area_id"), "cars")
    return areas.unionAll(total).select("level", epoch_ms_to_ts("start").alias("period_start"), "area_id", F.hll_sketch_estimate("cars").alias("car_count"))


def area_car_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cars per local hour and day, by area and overall, from one sketch per area and minute."""
    return car_reach_frame(minute_car_sketches(load(spark, data_dir, "sightings")))
