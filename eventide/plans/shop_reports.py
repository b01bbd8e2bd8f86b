"""Reports of the shop: order histories and audits, daily sales, timeouts by rule, and how app
devices move through a day and come back on later days."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.functions.times import epoch_ms_to_ts, local_date, local_to_utc
from eventide.operators.detectors import transition_times
from eventide.operators.joins import latest_per_key
from eventide.plans.app_events import DECODED_SQL
from eventide.plans.orders import ENVELOPE_ROWS_SQL, HEADER, LINE, change_rows
from eventide.plans.shop import EVENTS_SQL
from eventide.sources.messages import decode_access, decode_envelopes, once_per_message
from eventide.sources.tables import load

ALL_CHANGES = ("INSERT", "UPDATE", "DELETE")
CHANGE_ORDER = ["es", "envelope_id", "pos"]


def field(name: str, kind: str) -> Column:
    """A quoted value of a changed row as a number, null if it isn't one."""
    return F.expr(f"try_cast(_row['{name}'] as {kind})")


# --- order history -----------------------------------------------------------------------

def order_history_frame(changes: DataFrame) -> DataFrame:
    """Each version of each order header with the span in which it held."""
    own = Window.partitionBy("oid").orderBy(*CHANGE_ORDER)
    rows = change_rows(decode_envelopes(changes), ALL_CHANGES).filter(F.col("table") == HEADER).withColumn("oid", field("oid", "bigint"))
    kept = (F.col("type") != "DELETE").cast("int")
    return (rows.filter("oid is not null").withColumns({"valid_to": epoch_ms_to_ts(F.lead("es").over(own)), "version": F.sum(kept).over(own).cast("int")})
            .filter(F.col("type") != "DELETE")
            .select("oid", "version", F.col("type").alias("change_type"), field("status", "int").alias("status"), field("total_money", "double").alias("total_money"),
                    F.col("_row")["province"].alias("province"), F.col("_row")["city"].alias("city"), epoch_ms_to_ts("es").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order header, with the time span in which it was valid."""
    return order_history_frame(load(spark, data_dir, "order_changes"))


ORDER_HISTORY_SQL = "with " + ENVELOPE_ROWS_SQL + """,
h as (select *, lead(es) over w next_es, count(*) filter (where type <> 'DELETE') over w n, from heads where oid is not null
      window w as (partition by oid order by es, envelope_id, pos))
select oid, n::int as version, type change_type, status, total_money, province, city, epoch_ms(es) valid_from, epoch_ms(next_es) valid_to, next_es is null is_current
from h where type <> 'DELETE'
"""


# --- current orders and their lines --------------------------------------------------------

def current_rows(changes: DataFrame, table: str, key: str, cols: dict[str, Column]) -> DataFrame:
    """The latest state of each row of a shop table; deleted rows are gone."""
    rows = change_rows(decode_envelopes(changes), ALL_CHANGES).filter(F.col("table") == table).withColumn("_key", field(key, "bigint"))
    latest = latest_per_key(rows.filter("_key is not null").withColumns(cols), ["_key"], CHANGE_ORDER, ["type", *cols])
    return latest.filter(F.col("type") != "DELETE").drop("type")


def line_values(changes: DataFrame, **more: Column) -> DataFrame:
    """Current order lines with their exact value."""
    lines = current_rows(changes, LINE, "id", {"order_id": field("order_id", "bigint"), "money": field("money", "decimal(20,6)"), "amount": field("amount", "int"), **more})
    return lines.filter("order_id is not null").withColumn("value", F.try_multiply("money", "amount").try_cast("decimal(30,6)"))


def order_total_audit_frame(changes: DataFrame) -> DataFrame:
    """Every order's total beside the sum of its lines, and whether they agree."""
    heads = current_rows(changes, HEADER, "oid", {"header_total": field("total_money", "decimal(20,6)")}).withColumn("has_header", F.lit(True))
    lines = line_values(changes).groupBy(F.col("order_id").alias("_key")).agg(
        F.count("*").alias("line_count"), F.coalesce(F.try_sum("value"), F.lit(0).cast("decimal(30,6)")).alias("lines_total"))
    outcome = (F.when(F.col("has_header").isNull(), "no_header").when(F.col("line_count").isNull(), "no_lines")
               .when(F.col("header_total") == F.col("lines_total"), "match").otherwise("differs"))
    cents = lambda c: F.col(c).try_cast("decimal(18,2)").alias(c)
    return heads.join(lines, "_key", "full").withColumn("outcome", outcome).select(
        F.col("_key").alias("order_id"), cents("header_total"), F.coalesce("line_count", F.lit(0)).alias("line_count"), cents("lines_total"), "outcome")


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every current order's total against its current lines."""
    return order_total_audit_frame(load(spark, data_dir, "order_changes"))


CURRENT_SQL = """,
all_lines as (select try_cast(elem->>'$.id' as bigint) line_id, try_cast(elem->>'$.order_id' as bigint) order_id, elem->>'$.categoryName' category_name,
                try_cast(elem->>'$.money' as decimal(20,6)) money, try_cast(elem->>'$.amount' as integer) amount, elem, type, es, envelope_id, pos
              from r where tbl = 'orderdetail'),
cl as (select * from (select *, row_number() over (partition by line_id order by es desc, envelope_id desc, pos desc) k from all_lines where line_id is not null)
       where k = 1 and type <> 'DELETE' and order_id is not null),
ch as (select * from (select try_cast(elem->>'$.oid' as bigint) oid, try_cast(elem->>'$.total_money' as decimal(20,6)) total, try_cast(elem->>'$.status' as int) status,
                        elem->>'$.province' province, elem->>'$.create_time' created, type,
                        row_number() over (partition by try_cast(elem->>'$.oid' as bigint) order by es desc, envelope_id desc, pos desc) k from r where tbl = 'ordermain')
       where k = 1 and type <> 'DELETE' and oid is not null)
"""

ORDER_TOTAL_AUDIT_SQL = "with " + ENVELOPE_ROWS_SQL + CURRENT_SQL + """,
l as (select order_id, count(*) n, coalesce(sum(money * amount), 0) total from cl group by order_id)
select coalesce(oid, order_id) order_id, round(ch.total, 2)::decimal(18,2) header_total, coalesce(n, 0) line_count, round(l.total, 2)::decimal(18,2) lines_total,
  case when oid is null then 'no_header' when order_id is null then 'no_lines' when ch.total = l.total then 'match' else 'differs' end outcome
from ch full join l on oid = order_id
"""


def category_sales_daily_frame(changes: DataFrame, paid: int = 2) -> DataFrame:
    """Orders, units and revenue of paid orders per local day, province and category."""
    created = F.col("_row")["create_time"]
    day = F.when(created.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & F.try_to_timestamp(created).isNotNull(), F.expr("try_cast(substring(_row['create_time'], 1, 10) as date)"))
    heads = current_rows(changes, HEADER, "oid", {"status": field("status", "int"), "province": F.col("_row")["province"], "day": day})
    lines = line_values(changes, category_name=F.col("_row")["categoryName"]).drop("_key")
    return (lines.join(heads.filter(F.col("status") == paid), F.col("order_id") == F.col("_key")).groupBy("day", "province", "category_name")
            .agg(F.countDistinct("order_id").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("units"),
                 F.coalesce(F.try_sum("value"), F.lit(0)).try_cast("decimal(18,2)").alias("revenue")))


def category_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales report of the shop by province and product category."""
    return category_sales_daily_frame(load(spark, data_dir, "order_changes"))


CATEGORY_SALES_DAILY_SQL = "with " + ENVELOPE_ROWS_SQL + CURRENT_SQL + """
select case when regexp_matches(created, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') then try_strptime(created, '%Y-%m-%d %H:%M:%S')::date end as day, province, category_name,
  count(distinct order_id) orders, coalesce(sum(amount), 0)::bigint units, round(coalesce(sum(money * amount), 0), 2)::decimal(18,2) revenue
from cl join ch on order_id = oid where status = 2 group by all
"""


# --- timeouts by rule ------------------------------------------------------------------------

class TimeoutRule(NamedTuple):
    """An alert for keys of a queue that go from state `start` to `next` too late or not at all."""

    rule: str
    queue: str
    key: str
    state: str
    time: str
    start: str
    next: str
    delay_ms: int


TIMEOUT_RULES = [
    TimeoutRule("unpaid", "browse_events", "order_id", "event_type", "event_time", "create", "pay", 120_000),
    TimeoutRule("expired", "browse_events", "order_id", "event_type", "event_time", "create", "pay", 600_000),
    TimeoutRule("stuck", "order_changes", "oid", "status", "update_time", "1", "2", 900_000),
]


def timeout_rule_table_frame(queues: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Alerts of all rules. queues: per name its events, with text columns that rules name; rules: a table of TimeoutRule."""
    wanted = [TimeoutRule(**r.asDict()) for r in rules.collect()]  # configuration: one row per alert rule
    out = None
    for rule in wanted:
        events = queues[rule.queue].withColumns({"_key": F.col(rule.key).cast("string"), "_state": F.col(rule.state).cast("string"), "_time": local_to_utc(rule.time)})
        times = transition_times(events, "_key", "_state", "_time", rule.start, rule.next)
        s, n = F.unix_millis("start_ts"), F.unix_millis("end_ts")
        message = (F.when(n.isNull(), "timed_out").when(s.isNull() | (s >= n + rule.delay_ms), "next_without_start")
                   .when(n >= s + rule.delay_ms, "completed_late"))
        alerts = times.withColumn("message", message).filter("message is not null").select(
            F.lit(rule.rule).alias("rule"), F.lit(rule.queue).alias("queue"), F.col("_key").alias("key_value"), "message",
            F.when(F.col("message") == "completed_late", "1").otherwise("0").alias("status"), F.timestamp_millis(F.least(s, n) + rule.delay_ms).alias("due_time"))
        out = alerts if out is None else out.unionAll(alerts)
    return out


def timeout_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeout alerts of the shop's queues by the default rules."""
    rows = change_rows(decode_envelopes(load(spark, data_dir, "order_changes"))).filter(F.col("table") == HEADER)
    headers = rows.select(*(F.col("_row")[c].alias(c) for c in ("oid", "status", "update_time")))
    queues = {"browse_events": once_per_message(load(spark, data_dir, "browse_events")), "order_changes": headers}
    return timeout_rule_table_frame(queues, spark.createDataFrame(TIMEOUT_RULES))


TIMEOUT_RULE_TABLE_SQL = "with " + ENVELOPE_ROWS_SQL + ", " + EVENTS_SQL + """,
q as (select 'browse_events' queue, order_id k, event_type state, ts from b
      union all select 'order_changes', elem->>'$.oid', elem->>'$.status',
        case when regexp_matches(elem->>'$.update_time', '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
             then try_strptime(elem->>'$.update_time', '%Y-%m-%d %H:%M:%S') - interval 8 hour end
      from r where tbl = 'ordermain' and type in ('INSERT', 'UPDATE')),
rules(rule, queue, a, z, delay) as (values ('unpaid', 'browse_events', 'create', 'pay', interval 2 minute),
  ('expired', 'browse_events', 'create', 'pay', interval 10 minute), ('stuck', 'order_changes', '1', '2', interval 15 minute)),
t as (select rule, queue, k, any_value(delay) delay, min(ts) filter (where state = a) s, min(ts) filter (where state = z) n
      from q join rules using (queue) where k is not null and ts is not null and state in (a, z) group by rule, queue, k),
alerts as (select *, case when n is null then 'timed_out' when s is null or s >= n + delay then 'next_without_start' when n >= s + delay then 'completed_late' end message from t)
select rule, queue, k key_value, message, case when message = 'completed_late' then '1' else '0' end status, least(s, n) + delay due_time from alerts where message is not null
"""


# --- devices -----------------------------------------------------------------------------

def device_events(messages: DataFrame) -> DataFrame:
    """Events of identified devices with their time and local day."""
    rows = decode_access(messages).filter("parsed and device is not null and deviceType is not null and event is not null")
    return (rows.select(F.col("deviceType").alias("device_type"), "device", "event", epoch_ms_to_ts("time").alias("ts")).filter("ts is not null")
            .withColumn("day", local_date("ts")))


APP_DEVICE_DAYS_SQL = DECODED_SQL + """,
ev as (select deviceType device_type, device, event, epoch_ms(time) ts, (epoch_ms(time) + interval 8 hour)::date as day
       from a where device is not null and deviceType is not null and event is not null and time is not null)
"""


def device_shop_funnel_frame(messages: DataFrame) -> DataFrame:
    """Per device and day the times at which it started, then browsed, then filled the cart, then paid."""
    own = Window.partitionBy("day", "device_type", "device")
    rows, before = device_events(messages), None
    steps = {"started_at": "startup", "browsed_at": "browse", "carted_at": "cart", "paid_at": "pay"}
    rows = rows.filter(F.col("event").isin(*steps.values()))
    for name, event in steps.items():
        counts = F.col("event") == event
        rows = rows.withColumn(name, F.min(F.when(counts if before is None else counts & (F.col("ts") >= F.col(before)), F.col("ts"))).over(own))
        before = name
    reached = sum(F.col(c).isNotNull().cast("int") for c in steps)
    return (rows.filter("started_at is not null").groupBy("day", "device_type", "device").agg(*(F.min(c).alias(c) for c in steps))
            .withColumn("steps", reached))


def device_shop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each app device got towards a payment on each day."""
    return device_shop_funnel_frame(load(spark, data_dir, "access_messages"))


DEVICE_SHOP_FUNNEL_SQL = "with " + APP_DEVICE_DAYS_SQL + """,
s as (select day, device_type, device, min(ts) started_at from ev where event = 'startup' group by all),
b as (select s.*, (select min(ts) from ev where ev.day = s.day and ev.device_type = s.device_type and ev.device = s.device and event = 'browse' and ts >= started_at) browsed_at from s),
c as (select b.*, (select min(ts) from ev where ev.day = b.day and ev.device_type = b.device_type and ev.device = b.device and event = 'cart' and ts >= browsed_at) carted_at from b),
p as (select c.*, (select min(ts) from ev where ev.day = c.day and ev.device_type = c.device_type and ev.device = c.device and event = 'pay' and ts >= carted_at) paid_at from c)
select *, (1 + (browsed_at is not null)::int + (carted_at is not null)::int + (paid_at is not null)::int)::int steps from p
"""


def device_retention_frame(messages: DataFrame) -> DataFrame:
    """How many devices of each first day start the app again after so many days."""
    days = device_events(messages).filter(F.col("event") == "startup").select("device_type", "device", "day").distinct()
    first = days.groupBy("device_type", "device").agg(F.min("day").alias("cohort_day"))
    counts = (days.join(first, ["device_type", "device"]).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
              .agg(F.count("*").alias("devices")))
    sizes = first.groupBy("cohort_day").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").withColumn("retention", F.col("devices") / F.col("cohort_size"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of new app devices by day."""
    return device_retention_frame(load(spark, data_dir, "access_messages"))


DEVICE_RETENTION_SQL = "with " + APP_DEVICE_DAYS_SQL + """,
days as (select distinct device_type, device, day from ev where event = 'startup'),
f as (select device_type, device, min(day) cohort_day from days group by all),
n as (select cohort_day, count(*) cohort_size from f group by all)
select cohort_day, (day - cohort_day)::int days_after, count(*) devices, any_value(cohort_size) cohort_size, count(*) / any_value(cohort_size) retention
from days join f using (device_type, device) join n using (cohort_day) group by cohort_day, days_after
"""
