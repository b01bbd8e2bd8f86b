"""Shop event jobs over `browse_events` (browse, cart, create and pay events with a
local wall-clock `event_time` at UTC+08:00). Rows with the same (topic_partition,
kafka_offset) are copies of one message and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.times import LOCAL_ZONE, local_to_utc, normalize_event_time, utc_to_local_text
from eventide.operators.detectors import transition_status, transition_times
from eventide.operators.ordering import arrival_buckets, max_before, sum_through
from eventide.operators.windows import window_aggregate
from eventide.sources.messages import once_per_message
from eventide.sources.tables import load

LOCAL_TS_SQL = ("case when regexp_matches(event_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') "
                "then try_strptime(event_time, '%Y-%m-%d %H:%M:%S') - interval 8 hour end")

EVENTS_SQL = f"""
b as (select distinct on (topic_partition, kafka_offset) *, {LOCAL_TS_SQL} as ts from browse_events)
"""


def shop_events(events: DataFrame) -> DataFrame:
    """Messages once, with `ts` = event_time of the exact local form as UTC (else null)."""
    return once_per_message(events).withColumn("ts", local_to_utc("event_time"))


# --- timeouts ------------------------------------------------------------------------

def order_payment_timeouts_frame(events: DataFrame, timeout_ms: int = 120_000) -> DataFrame:
    e = shop_events(events)
    return order_statuses(transition_times(e, "order_id", "event_type", "ts", "create", "pay"), timeout_ms)


def order_statuses(times: DataFrame, timeout_ms: int = 120_000) -> DataFrame:
    """Classifies orders by their first creation and payment."""
    return times.select("order_id", transition_status(F.col("start_ts"), F.col("end_ts"), timeout_ms).alias("status"),
                    F.col("start_ts").alias("create_time"), F.col("end_ts").alias("pay_time"))


def order_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order classified by whether payment came within 2 minutes of creation."""
    return order_payment_timeouts_frame(load(spark, data_dir, "browse_events"))


TIMES_SQL = """,
t as (select order_id, min(ts) filter (where event_type = 'create') s, min(ts) filter (where event_type = 'pay') e
      from b where order_id is not null and event_type in ('create', 'pay') and ts is not null group by order_id)
"""

ORDER_PAYMENT_TIMEOUTS_SQL = "with " + EVENTS_SQL + TIMES_SQL + """
select order_id, case
  when s is not null and e is not null and e >= s then case when e < s + interval 2 minute then 'completed'
       else 'completed_late' end
  when s is not null and e is not null then case when s < e + interval 2 minute then 'completed' else 'orphan_end' end
  when s is not null then 'timed_out' else 'orphan_end' end status, s create_time, e pay_time
from t
"""

ORDER_PAY_RULE = {"queue": "order_pay", "state_col": "event_type", "start": "create", "next": "pay",
                  "key_col": "order_id", "time_col": "event_time", "delay_ms": 120_000}


def rule_driven_timeouts_frame(events: DataFrame, rule: dict = ORDER_PAY_RULE) -> DataFrame:
    """Transition alerts whose columns, states, key and delay come from a rule."""
    e = once_per_message(events).withColumn("_ts", local_to_utc(rule["time_col"]))
    return rule_alerts(transition_times(e, rule["key_col"], rule["state_col"], "_ts", rule["start"], rule["next"]), rule).filter("message is not null")


def rule_alerts(times: DataFrame, rule: dict = ORDER_PAY_RULE) -> DataFrame:
    """The alert of every key by its first times in both states; message is null for a transition in time."""
    s, n = F.unix_millis("start_ts"), F.unix_millis("end_ts")
    d = rule["delay_ms"]
    message = (F.when(s.isNotNull() & n.isNull(), "timed_out")
               .when(s.isNull() & n.isNotNull(), "next_without_start")
               .when((n < s) & (s >= n + d), "next_without_start")
               .when((s <= n) & (n >= s + d), "completed_late"))
    status = F.when(message == "completed_late", "1").otherwise("0")
    return times.select(F.lit(rule["queue"]).alias("queue"), F.col(rule["key_col"]).alias("key_value"),
                   message.alias("message"), status.alias("status"))


def rule_driven_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeout alerts for the configured order-creation-to-payment rule."""
    return rule_driven_timeouts_frame(load(spark, data_dir, "browse_events"))


RULE_DRIVEN_TIMEOUTS_SQL = "with " + EVENTS_SQL + TIMES_SQL + """,
m as (select order_id, case when s is not null and e is null then 'timed_out'
        when s is null and e is not null then 'next_without_start'
        when e < s and s >= e + interval 2 minute then 'next_without_start'
        when s <= e and e >= s + interval 2 minute then 'completed_late' end message from t)
select 'order_pay' queue, order_id key_value, message, case when message = 'completed_late' then '1' else '0' end status
from m where message is not null
"""


# --- windows -------------------------------------------------------------------------

def product_views_local_windows_frame(events: DataFrame, size: str = "10 seconds") -> DataFrame:
    e = shop_events(events).filter(F.col("ts").isNotNull())
    out = window_aggregate(e, ["product_id"], "ts", size, [F.count(F.lit(1)).alias("event_count")])
    return out.select("product_id", utc_to_local_text("window_start").alias("window_start_local"),
                      utc_to_local_text("window_end").alias("window_end_local"), "event_count")


def product_views_local_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per product in 10-second windows, bounds printed as local time."""
    return product_views_local_windows_frame(load(spark, data_dir, "browse_events"))


PRODUCT_VIEWS_LOCAL_WINDOWS_SQL = "with " + EVENTS_SQL + """,
w as (select product_id, time_bucket(interval 10 second, ts) ws from b where ts is not null)
select product_id, strftime(ws + interval 8 hour, '%Y-%m-%d %H:%M:%S') window_start_local,
       strftime(ws + interval 10 second + interval 8 hour, '%Y-%m-%d %H:%M:%S') window_end_local,
       count(*) event_count
from w group by all
"""


def window_price_sums_frame(events: DataFrame, size: str = "2 seconds") -> DataFrame:
    e = shop_events(events).filter(F.col("ts").isNotNull())
    out = window_aggregate(e, ["product_id"], "ts", size, [F.sum(F.col("product_price").cast("long")).alias("price_sum"),
                                                           F.count(F.lit(1)).alias("row_count")])
    return out.select("product_id", "window_start", "window_end",
                      utc_to_local_text("window_start").alias("window_start_local"),
                      utc_to_local_text("window_end").alias("window_end_local"), "price_sum", "row_count")


def window_price_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer sum of product prices per product and 2-second window."""
    return window_price_sums_frame(load(spark, data_dir, "browse_events"))


WINDOW_PRICE_SUMS_SQL = "with " + EVENTS_SQL + """,
w as (select product_id, product_price, time_bucket(interval 2 second, ts) ws from b where ts is not null)
select product_id, ws window_start, ws + interval 2 second window_end,
       strftime(ws + interval 8 hour, '%Y-%m-%d %H:%M:%S') window_start_local,
       strftime(ws + interval 2 second + interval 8 hour, '%Y-%m-%d %H:%M:%S') window_end_local,
       sum(product_price)::bigint price_sum, count(*) row_count
from w group by all
"""


def late_event_tagging_frame(events: DataFrame, size_ms: int = 5000, delay_ms: int = 2000) -> DataFrame:
    """Tag rows whose window closed before they arrived: window end <= M - delay, where M is
    the greatest event time among rows that arrived earlier (two-level prefix maximum)."""
    e = shop_events(events).filter(F.col("ts").isNotNull()).withColumn("_ms", F.unix_millis("ts"))
    arrival = [F.asc("kafka_time"), F.asc("topic_partition"), F.asc("kafka_offset")]
    m = max_before(e, "_ms", arrival, arrival_buckets(), "_seen_max")
    ws = (F.floor(F.col("_ms") / size_ms) * size_ms).cast("long")
    late = F.coalesce(ws + size_ms <= F.col("_seen_max") - delay_ms, F.lit(False))
    return m.select("topic_partition", "kafka_offset", "order_id", "event_type", F.col("ts").alias("event_ts"),
                    F.timestamp_millis(ws).alias("window_start"), late.alias("is_late"))


def late_event_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop events tagged late when their 5-second window closed under a 2-second delay."""
    return late_event_tagging_frame(load(spark, data_dir, "browse_events"))


LATE_EVENT_TAGGING_SQL = "with " + EVENTS_SQL + """,
x as (select *, epoch_ms(ts) ms, max(epoch_ms(ts)) over (order by kafka_time, topic_partition, kafka_offset
        rows between unbounded preceding and 1 preceding) m from b where ts is not null)
select topic_partition, kafka_offset, order_id, event_type, ts event_ts, epoch_ms(ms // 5000 * 5000) window_start,
       coalesce(ms // 5000 * 5000 + 5000 <= m - 2000, false) is_late
from x
"""


# --- per-row time functions ------------------------------------------------------------

def event_time_split_frame(events: DataFrame) -> DataFrame:
    e = once_per_message(events)
    t = F.col("event_time")
    sp = F.instr(t, " ")
    rest = F.expr("substring(event_time, instr(event_time, ' ') + 1)")
    return e.select("topic_partition", "kafka_offset", "user_id", "event_type", "event_time",
                    F.when(sp > 0, F.substring_index(t, " ", 1)).otherwise(t).alias("event_date"),
                    F.when(sp > 0, F.substring_index(rest, " ", 1)).alias("event_clock"))


def event_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its time text split at the first space into date and clock."""
    return event_time_split_frame(load(spark, data_dir, "browse_events"))


EVENT_TIME_SPLIT_SQL = "with " + EVENTS_SQL + """
select topic_partition, kafka_offset, user_id, event_type, event_time,
  case when instr(event_time, ' ') > 0 then split_part(event_time, ' ', 1) else event_time end event_date,
  case when instr(event_time, ' ') > 0 then split_part(substr(event_time, instr(event_time, ' ') + 1), ' ', 1) end
    event_clock
from b
"""


def event_time_normalize_frame(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    e = once_per_message(events).withColumn("event_ts", normalize_event_time("event_time", zone))
    return e.select("topic_partition", "kafka_offset", "event_time", "event_ts",
                    F.col("event_ts").isNotNull().alias("valid"))


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-format event times conformed to one UTC timestamp plus a validity flag."""
    return event_time_normalize_frame(load(spark, data_dir, "browse_events"))


def running_user_spend_frame(events: DataFrame) -> DataFrame:
    """Running sums per user, in two levels over (user, hour) buckets of the order."""
    e = shop_events(events).filter(F.col("event_type") == "pay").withColumn(
        "_price", F.col("product_price").cast("long"))
    order = [F.asc_nulls_last("ts"), F.asc("kafka_time"), F.asc("topic_partition"), F.asc("kafka_offset")]
    buckets = [("_late", F.col("ts").isNull(), True),
               ("_hour", F.date_trunc("hour", F.coalesce(F.col("ts"), F.col("kafka_time"))), True)]
    summed = sum_through(e, "_price", order, buckets, "_total", partition=["user_id"])
    return summed.select("topic_partition", "kafka_offset", "user_id", "event_time", "product_price",
                         F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("running_total"))


def running_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each user's paid prices, one output per paid event."""
    return running_user_spend_frame(load(spark, data_dir, "browse_events"))


RUNNING_USER_SPEND_SQL = "with " + EVENTS_SQL + """
select topic_partition, kafka_offset, user_id, event_time, product_price,
  coalesce(sum(product_price) over (partition by user_id order by ts nulls last, kafka_time, topic_partition,
    kafka_offset rows between unbounded preceding and current row), 0)::bigint running_total
from b where event_type = 'pay'
"""
