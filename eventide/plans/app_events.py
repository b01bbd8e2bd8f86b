"""App-access message jobs over `access_messages` (one JSON event per message)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.times import epoch_ms_to_ts
from eventide.operators.topn import top_n_per_group
from eventide.operators.windows import joined_sessions, session_pieces, window_aggregate
from eventide.sources.messages import decode_access, once_per_message
from eventide.sources.tables import load

ACCESS_FIELDS = ["device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "ip", "time", "version",
                 "province", "city", "category", "product_name"]
#: A session of arrivals goes on for this long after each message.
ARRIVAL_GAP_US = 5_000_000

DECODED_SQL = """
m as (select distinct on (topic_partition, kafka_offset) * from access_messages),
d as (select topic_partition, kafka_offset, kafka_time, value,
        coalesce(case when json_valid(value) then json_type(case when json_valid(value) then value end) = 'OBJECT'
                 end, false) as parsed,
        case when json_valid(value) then value end as js from m),
a as (select *, js->>'$.device' device, js->>'$.deviceType' deviceType, js->>'$.os' os, js->>'$.event' event,
        js->>'$.net' net, js->>'$.channel' channel, js->>'$.uid' uid, try_cast(js->>'$.nu' as integer) nu,
        js->>'$.ip' ip, case when json_type(js, '$.time') in ('UBIGINT', 'BIGINT') then (js->>'$.time')::bigint end time,
        js->>'$.version' version, js->>'$.province' province, js->>'$.city' city,
        js->>'$.product.category' category, js->>'$.product.name' product_name from d where parsed)
"""


def access_message_decode_frame(messages: DataFrame) -> DataFrame:
    d = decode_access(messages)
    valid = d["parsed"] & d["time"].isNotNull()
    out = d.withColumn("valid", valid)

    def keep(c):
        return F.when(F.col("valid"), F.col(c) if isinstance(c, str) else c)
    return out.select(
        "topic_partition", "kafka_offset", "valid", keep("device").alias("device"),
        keep("deviceType").alias("device_type"), *[keep(c).alias(c) for c in ["os", "event", "net", "channel", "uid",
                                                                             "nu", "ip", "time"]],
        keep(epoch_ms_to_ts("time")).alias("time_ts"),
        *[keep(c).alias(c) for c in ["version", "province", "city", "category", "product_name"]],
        F.when(~F.col("valid"), F.col("value")).alias("raw"))


def access_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app-access events; undecodable messages are flagged invalid and kept raw."""
    return access_message_decode_frame(load(spark, data_dir, "access_messages"))


ACCESS_MESSAGE_DECODE_SQL = "with " + DECODED_SQL + """,
all_m as (select m.topic_partition, m.kafka_offset, m.value, a.* exclude (topic_partition, kafka_offset, value,
            kafka_time, parsed, js), coalesce(a.parsed and a.time is not null, false) valid
          from m left join a using (topic_partition, kafka_offset))
select topic_partition, kafka_offset, valid,
  case when valid then device end device, case when valid then deviceType end device_type,
  case when valid then os end os, case when valid then event end event, case when valid then net end net,
  case when valid then channel end channel, case when valid then uid end uid, case when valid then nu end nu,
  case when valid then ip end ip, case when valid then time end time,
  case when valid then epoch_ms(time) end time_ts, case when valid then version end version,
  case when valid then province end province, case when valid then city end city,
  case when valid then category end category, case when valid then product_name end product_name,
  case when not valid then value end raw
from all_m
"""


def event_province_counts_frame(messages: DataFrame) -> DataFrame:
    d = decode_access(messages).filter(F.col("parsed") & F.col("event").isNotNull())
    agg = d.groupingSets([["event"], ["event", "province"]], "event", "province").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("message_count"))
    level = F.when(F.col("_gid") == 1, "event").otherwise("event_province")
    return agg.select(level.alias("level"), "event", "province", "message_count")


def event_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events counted by event type, and by event type and province."""
    return event_province_counts_frame(load(spark, data_dir, "access_messages"))


EVENT_PROVINCE_COUNTS_SQL = "with " + DECODED_SQL + """
select 'event' as level, event, null::varchar as province, count(*) as message_count from a
where event is not null group by event
union all
select 'event_province', event, province, count(*) from a where event is not null group by event, province
"""


def new_device_flags_frame(messages: DataFrame) -> DataFrame:
    """The first startup per (device type, device) is found by a partial aggregation (min
    of the ordering key), then joined back, so a busy device is reduced map-side."""
    d = decode_access(messages).filter(
        F.col("parsed") & F.col("device").isNotNull() & F.col("deviceType").isNotNull() & F.col("time").isNotNull()
        & (F.col("event") == "startup"))
    first = d.groupBy("deviceType", "device").agg(F.min(F.struct("time", "topic_partition", "kafka_offset"))
                                                   .alias("_first"))
    j = d.join(first, ["deviceType", "device"])
    is_new = F.struct("time", "topic_partition", "kafka_offset") == F.col("_first")
    return j.select(F.col("deviceType").alias("device_type"), "device", "time", "topic_partition", "kafka_offset",
                    is_new.alias("is_new"))


def new_device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every startup event, flagged when it is the device's first within its device type."""
    return new_device_flags_frame(load(spark, data_dir, "access_messages"))


NEW_DEVICE_FLAGS_SQL = "with " + DECODED_SQL + """
select deviceType device_type, device, time, topic_partition, kafka_offset,
  row_number() over (partition by deviceType, device order by time, topic_partition, kafka_offset) = 1 as is_new
from a where device is not null and deviceType is not null and time is not null and event = 'startup'
"""


def app_top_products_sliding_frame(messages: DataFrame, n: int = 3) -> DataFrame:
    d = decode_access(messages).filter(
        F.col("parsed") & F.col("time").isNotNull() & F.col("event").isNotNull() & (F.col("event") != "startup")
        & F.col("category").isNotNull() & F.col("product_name").isNotNull()).withColumn("ts", epoch_ms_to_ts("time"))
    counts = window_aggregate(d, ["event", "category", "product_name"], "ts", "5 minutes",
                              [F.count(F.lit(1)).alias("product_count")], "1 minute")
    ranked = top_n_per_group(counts, ["window_start", "event", "category"],
                             [F.desc("product_count"), F.asc("product_name")], n)
    return ranked.select("window_start", "window_end", "event", "category", F.col("rank").cast("int").alias("rank"),
                         "product_name", "product_count")


def app_top_products_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three products per event and category over 5-minute windows sliding by a minute."""
    return app_top_products_sliding_frame(load(spark, data_dir, "access_messages"))


APP_TOP_PRODUCTS_SLIDING_SQL = "with " + DECODED_SQL + """,
k as (select *, (time // 60000) * 60000 - o * 60000 ws from a, (values (0),(1),(2),(3),(4)) t(o)
      where time is not null and event is not null and event <> 'startup' and category is not null
        and product_name is not null),
c as (select ws, event, category, product_name, count(*) product_count from k group by all),
r as (select *, row_number() over (partition by ws, event, category order by product_count desc, product_name) rank
      from c)
select epoch_ms(ws) window_start, epoch_ms(ws + 300000) window_end, event, category, rank::integer rank,
       product_name, product_count from r where rank <= 3
"""


def arrival_time_window_counts_frame(messages: DataFrame, size: str = "5 seconds") -> DataFrame:
    d = decode_access(messages)
    d = d.withColumn("event", F.when(F.col("parsed"), F.col("event")))
    w = F.window("kafka_time", size)
    agg = d.groupingSets([[w, "event"], [w]], w, "event").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("messages"))
    level = F.when(F.col("_gid") == 0, "event").otherwise("all")
    return agg.select(level.alias("level"), F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "event", "messages")


def arrival_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per event type and in total, in 5-second windows of arrival time."""
    return arrival_time_window_counts_frame(load(spark, data_dir, "access_messages"))


ARRIVAL_TIME_WINDOW_COUNTS_SQL = "with " + DECODED_SQL + """,
e as (select m.kafka_time, a.event, epoch_us(m.kafka_time) // 5000000 * 5000000 wus
      from m left join a using (topic_partition, kafka_offset))
select 'event' level, make_timestamp(wus) window_start, make_timestamp(wus + 5000000) window_end, event,
       count(*) messages from e group by all
union all
select 'all', make_timestamp(wus), make_timestamp(wus + 5000000), null, count(*) from e group by all
"""


def arrival_sliding_sessions_frame(messages: DataFrame) -> DataFrame:
    """Message counts by arrival time, in sliding windows and in sessions."""
    return joined_arrivals(arrival_pieces(decode_access(messages)))


def arrival_pieces(decoded: DataFrame, size: str = "10 seconds", slide: str = "5 seconds", gap_us: int = ARRIVAL_GAP_US) -> DataFrame:
    """Counts per event in sliding windows and in parts of sessions, from some of the messages or all: kind, event, first, last, messages."""
    d = decoded.select(F.when(F.col("parsed"), F.col("event")).alias("event"), "kafka_time", F.unix_micros("kafka_time").alias("at"))
    count = F.count("*").alias("messages")
    slid = d.groupBy(F.window("kafka_time", size, slide).alias("w"), "event").agg(count)
    own = session_pieces(d, ["event"], "at", gap_us, 60_000_000, [count])
    return (slid.select(F.lit("sliding").alias("kind"), "event", F.unix_micros("w.start").alias("first"), F.unix_micros("w.end").alias("last"), "messages")
            .unionAll(own.select(F.lit("session").alias("kind"), "event", "first", "last", "messages")))


def joined_arrivals(pieces: DataFrame, gap_us: int = ARRIVAL_GAP_US) -> DataFrame:
    """The windows and sessions that pieces add up to, whenever each was stored."""
    total = F.sum("messages").alias("messages")
    slid = pieces.filter("kind = 'sliding'").groupBy("first", "last", "event").agg(total)
    every = slid.groupBy("first", "last").agg(total).withColumn("event", F.lit(None).cast("string"))
    own = joined_sessions(pieces.filter("kind = 'session'"), ["event"], gap_us, [total]).withColumn("last", F.col("last") + gap_us)
    return reduce(DataFrame.unionAll, (
        rows.select(F.lit(kind).alias("kind"), F.timestamp_micros("first").alias("window_start"), F.timestamp_micros("last").alias("window_end"), "event", "messages")
        for kind, rows in (("sliding", slid), ("sliding_all", every), ("session", own))))


def arrival_sliding_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App messages in sliding windows and sessions of their arrival time."""
    return arrival_sliding_sessions_frame(load(spark, data_dir, "access_messages"))


ARRIVAL_SLIDING_SESSIONS_SQL = "with " + DECODED_SQL + """,
e as (select epoch_us(m.kafka_time) t, a.event from m left join a using (topic_partition, kafka_offset)),
w as (select (t // 5000000 - k) * 5000000 s, event from e, (values (0), (1)) v(k)),
g as (select *, coalesce((t - lag(t) over (partition by event order by t) > 5000000)::int, 1) opens from e),
n as (select *, sum(opens) over (partition by event order by t) session from g)
select 'sliding' kind, make_timestamp(s) window_start, make_timestamp(s + 10000000) window_end, event, count(*) messages from w group by all
union all select 'sliding_all', make_timestamp(s), make_timestamp(s + 10000000), null, count(*) from w group by all
union all select 'session', make_timestamp(min(t)), make_timestamp(max(t) + 5000000), event, count(*) from n group by event, session
"""


def exactly_once_message_load_frame(messages: DataFrame) -> DataFrame:
    """Non-blank messages with a replay-stable id (a hash of the source position)."""
    m = once_per_message(messages).filter(~F.col("value").rlike(r"^\s*$"))
    mid = F.sha2(F.concat_ws(":", F.col("topic_partition").cast("string"), F.col("kafka_offset").cast("string")), 256)
    return m.select(mid.alias("message_id"), "topic_partition", "kafka_offset", "value",
                    F.current_timestamp().alias("loaded_at"))


def exactly_once_message_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank app message once, with a stable id and a load time."""
    return exactly_once_message_load_frame(load(spark, data_dir, "access_messages"))
