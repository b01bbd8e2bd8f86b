"""Jobs over landed JSON feeds: case-count snapshots (`case_reports`) and batches of web
tracking events (`tracking_batches`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.times import LOCAL_ZONE, epoch_ms_to_ts, local_to_utc
from eventide.operators.joins import latest_per_key
from eventide.sources.messages import TRACKING_SCHEMA, decode_cases, once_per_message
from eventide.sources.tables import load


def _int(c: str):
    return F.expr(f"try_cast(`{c}` as bigint)")


def case_metrics_frame(reports: DataFrame) -> DataFrame:
    """Snapshots with all three totals present, plus active cases and death rate.

    The death rate is divided in decimal and rounded half-up to 2 places.
    """
    c = decode_cases(reports).filter(F.col("total_confirm").isNotNull() & F.col("total_heal").isNotNull()
                                     & F.col("total_dead").isNotNull())
    c = c.withColumn("confirmed", _int("total_confirm")).withColumn("healed", _int("total_heal")) \
        .withColumn("dead", _int("total_dead"))
    rate = F.when(F.col("confirmed") != 0, F.round(F.try_divide(F.col("dead").cast("decimal(20,0)"),
                                                                F.col("confirmed").cast("decimal(20,0)")), 2))
    return c.select("topic_partition", "kafka_offset", "kafka_time", "id", "name",
                    F.col("lastUpdateTime").alias("last_update_time"), "confirmed", "healed", "dead",
                    (F.col("confirmed") - F.col("healed") - F.col("dead")).alias("active"),
                    rate.cast("double").alias("dead_rate"))


def case_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded case snapshots with active cases and death rate."""
    return case_metrics_frame(load(spark, data_dir, "case_reports")).drop("kafka_time")


CASES_SQL = """
m as (select distinct on (topic_partition, kafka_offset) * from case_reports),
j as (select topic_partition, kafka_offset, kafka_time, value js from m
      where json_valid(value) and json_type(case when json_valid(value) then value end) = 'OBJECT'),
c as (select topic_partition, kafka_offset, kafka_time, js->>'$.id' id, js->>'$.name' "name",
        js->>'$.lastUpdateTime' last_update_time, try_cast(js->>'$.total_confirm' as bigint) confirmed,
        try_cast(js->>'$.total_heal' as bigint) healed, try_cast(js->>'$.total_dead' as bigint) dead
      from j where (js->>'$.total_confirm') is not null and (js->>'$.total_heal') is not null
        and (js->>'$.total_dead') is not null),
cm as (select *, confirmed - healed - dead active,
        case when confirmed <> 0 then round(dead::decimal(20,0) / confirmed::decimal(20,0), 2)::double end dead_rate
       from c)
"""

CASE_METRICS_REPORT_SQL = "with " + CASES_SQL + """
select topic_partition, kafka_offset, id, "name", last_update_time, confirmed, healed, dead, active, dead_rate from cm
"""


def case_metrics_upsert_frame(reports: DataFrame) -> DataFrame:
    m = case_metrics_frame(reports).withColumn("_t", F.try_to_timestamp("last_update_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    cols = ["name", "last_update_time", "confirmed", "healed", "dead", "active", "dead_rate"]
    return latest_per_key(m, ["id"], ["_t", "kafka_time", "topic_partition", "kafka_offset"], cols)


def case_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per reporting region, the latest snapshot winning."""
    return case_metrics_upsert_frame(load(spark, data_dir, "case_reports"))


CASE_METRICS_UPSERT_SQL = "with " + CASES_SQL + """,
r as (select *, row_number() over (partition by id order by
        case when regexp_matches(last_update_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
             then try_strptime(last_update_time, '%Y-%m-%d %H:%M:%S') end desc nulls last,
        kafka_time desc, topic_partition desc, kafka_offset desc) rn from cm)
select id, "name", last_update_time, confirmed, healed, dead, active, dead_rate from r where rn = 1
"""


def region_case_totals_frame(reports: DataFrame, names: list[str] | None = None) -> DataFrame:
    c = decode_cases(reports).filter(F.col("name").isNotNull())
    c = c.withColumn("_t", local_to_utc("lastUpdateTime")).filter(F.col("_t").isNotNull())
    if names is not None:
        c = c.filter(F.col("name").isin(*names))
    c = c.withColumn("day", F.substring("lastUpdateTime", 1, 10))
    last = latest_per_key(c, ["name", "day"], ["_t", "topic_partition", "kafka_offset"],
                          ["today_confirm", "today_dead"])
    return last.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum(_int("today_confirm")), F.lit(0)).cast("long").alias("new_cases"),
        F.coalesce(F.sum(_int("today_dead")), F.lit(0)).cast("long").alias("new_deaths"))


def region_case_totals(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """New cases and deaths per region, of all or of those named, from its last snapshot of each local day."""
    return region_case_totals_frame(load(spark, data_dir, "case_reports"), names)


REGION_CASE_TOTALS_SQL = """
with m as (select distinct on (topic_partition, kafka_offset) * from case_reports),
j as (select topic_partition, kafka_offset, value js from m
      where json_valid(value) and json_type(case when json_valid(value) then value end) = 'OBJECT'),
c as (select topic_partition, kafka_offset, js->>'$.name' "name", js->>'$.lastUpdateTime' lt,
        js->>'$.today_confirm' tc, js->>'$.today_dead' td from j
      where (js->>'$.name') is not null and regexp_matches(js->>'$.lastUpdateTime', '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
        and try_strptime(js->>'$.lastUpdateTime', '%Y-%m-%d %H:%M:%S') is not null),
r as (select *, row_number() over (partition by "name", substr(lt, 1, 10) order by lt desc, topic_partition desc,
        kafka_offset desc) rn from c)
select "name", count(*) as "days", coalesce(sum(try_cast(tc as bigint)), 0)::bigint new_cases,
       coalesce(sum(try_cast(td as bigint)), 0)::bigint new_deaths
from r where rn = 1 group by 1
"""


def tracking_events_frame(batches: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One typed row per tracking event, with its 0-based position in its batch."""
    m = once_per_message(batches)
    ok = m.filter(F.coalesce(F.expr("json_array_length(value)").isNotNull(), F.lit(False)))
    events = ok.select("topic_partition", "kafka_offset",
                       F.posexplode(F.from_json("value", TRACKING_SCHEMA)).alias("position", "e"))
    t = epoch_ms_to_ts("e.time")
    local = F.from_utc_timestamp(t, zone)
    return events.select(
        "topic_partition", "kafka_offset", F.col("position").cast("int").alias("position"),
        F.col("e.distinct_id").alias("id"), F.col("e.event").alias("event_name"),
        F.col("e.properties.`$title`").alias("page_title"), F.col("e.properties.`$user_id`").alias("user_id"),
        F.col("e.properties.time_at").alias("time_at"), t.alias("event_time"), F.to_date(local).alias("event_date"),
        F.hour(local).alias("event_hour"))


def tracking_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking event batches flattened into one typed row per event."""
    return tracking_events_frame(load(spark, data_dir, "tracking_batches"))


TRACKING_EVENTS_LOAD_SQL = """
with m as (select distinct on (topic_partition, kafka_offset) * from tracking_batches),
j as (select topic_partition, kafka_offset, value js from m
      where json_valid(value) and json_type(case when json_valid(value) then value end) = 'ARRAY'),
e as (select topic_partition, kafka_offset, u.pos - 1 position, u.el from j,
        lateral (select generate_subscripts(js->'$[*]', 1) pos, unnest(js->'$[*]') el) u)
select topic_partition, kafka_offset, position::integer position, el->>'$.distinct_id' id, el->>'$.event' event_name,
  el->>'$.properties."$title"' page_title, try_cast(el->>'$.properties."$user_id"' as bigint) user_id,
  try_cast(el->>'$.properties.time_at' as bigint) time_at, epoch_ms((el->>'$.time')::bigint) event_time,
  (epoch_ms((el->>'$.time')::bigint) + interval 8 hour)::date event_date,
  hour(epoch_ms((el->>'$.time')::bigint) + interval 8 hour)::integer event_hour
from e
"""
