"""Date jobs over shop events: a calendar dimension, payment deadlines and order ageing.

Local times are wall-clock text `yyyy-MM-dd HH:mm:ss` at UTC+08:00; arithmetic on them is
done on the wall-clock value (the session runs in UTC, so no daylight-saving shifts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.times import LOCAL_PATTERN, local_date, local_to_utc
from eventide.operators.calendar import add_working_days, calendar_table, period_between
from eventide.plans.shop import EVENTS_SQL
from eventide.sources.messages import once_per_message
from eventide.sources.tables import load

_LOCAL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def calendar_days_frame(events: DataFrame) -> DataFrame:
    days = events.select(local_date(local_to_utc("event_time")).alias("d")).filter(F.col("d").isNotNull())
    bounds = days.agg(F.min("d").alias("first_day"), F.max("d").alias("last_day"))
    return calendar_table(bounds, "first_day", "last_day")


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows for every day across the shop events' local date range."""
    return calendar_days_frame(load(spark, data_dir, "browse_events"))


CALENDAR_DAYS_SQL = "with " + EVENTS_SQL + """,
r as (select min((ts + interval 8 hour)::date) a, max((ts + interval 8 hour)::date) z from b where ts is not null),
d as (select unnest(generate_series(a, z, interval 1 day))::date dd from r)
select "day", year("day")::integer as "year", month("day")::integer as "month", day("day")::integer day_of_month,
  isodow("day")::integer as "weekday", dayofyear("day")::integer day_of_year, quarter("day")::integer as "quarter",
  ("day" - (isodow("day") - 1)::integer) week_start, ("day" - (isodow("day") - 1)::integer + 6) week_end,
  date_trunc('month', "day")::date month_start, last_day("day") month_end, date_trunc('quarter', "day")::date quarter_start,
  (date_trunc('quarter', "day") + interval 3 month - interval 1 day)::date quarter_end,
  date_trunc('year', "day")::date year_start, (date_trunc('month', "day") - interval 1 month)::date prev_month_start,
  (date_trunc('month', "day") - interval 1 day)::date prev_month_end,
  (date_trunc('quarter', "day") - interval 3 month)::date prev_quarter_start,
  (date_trunc('quarter', "day") - interval 1 day)::date prev_quarter_end,
  (date_trunc('year', "day") - interval 1 day)::date prev_year_end,
  "day" = date_trunc('month', "day")::date is_month_start, "day" = last_day("day") is_month_end,
  ("day" - (dayofweek("day"))::integer - 2) prev_friday, ("day" - (dayofweek("day"))::integer - 1) prev_saturday,
  ("day" - (dayofweek("day"))::integer - 7) prev_sunday, ("day" - interval 1 year)::date same_day_last_year
from (select dd as "day" from d) d
"""


def _created(events: DataFrame) -> DataFrame:
    e = once_per_message(events).filter((F.col("event_type") == "create") & F.col("event_time").rlike(_LOCAL_SHAPE))
    return e.withColumn("_local", F.try_to_timestamp("event_time", F.lit(LOCAL_PATTERN))).filter(
        F.col("_local").isNotNull())


def payment_due_dates_frame(events: DataFrame, n: int = 3, as_of_local: str = "2026-03-09 00:00:00",
                            hours: tuple[str, str] = ("09:00", "18:00")) -> DataFrame:
    e = _created(events)
    deadline = add_working_days(F.col("_local"), n)
    as_of = F.to_timestamp(F.lit(as_of_local))
    clock = F.date_format("_local", "HH:mm:ss")
    in_hours = (clock > F.lit(hours[0] + ":00")) & (clock < F.lit(hours[1] + ":00"))
    return e.select("topic_partition", "kafka_offset", "order_id",
                    F.date_format("_local", LOCAL_PATTERN).alias("created_local"),
                    F.date_format(deadline, LOCAL_PATTERN).alias("deadline_local"),
                    (as_of <= deadline).alias("before_deadline"), in_hours.alias("in_hours"))


def payment_due_dates(spark: SparkSession, data_dir: str, n: int = 3, as_of_local: str = "2026-03-09 00:00:00") -> DataFrame:
    """Payment deadline n working days after each order's creation, three by default, with flags."""
    return payment_due_dates_frame(load(spark, data_dir, "browse_events"), n, as_of_local)


CREATED_SQL = """
c as (select distinct on (topic_partition, kafka_offset) topic_partition, kafka_offset, order_id,
        try_strptime(event_time, '%Y-%m-%d %H:%M:%S') lt from browse_events
      where event_type = 'create' and regexp_matches(event_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')),
cc as (select * from c where lt is not null)
"""

PAYMENT_DUE_DATES_SQL = "with " + CREATED_SQL + """,
dl as (select *, list_filter(generate_series(lt + interval 1 day, lt + interval 12 day, interval 1 day),
                   lambda x: isodow(x) <= 5)[3] deadline from cc)
select topic_partition, kafka_offset, order_id, strftime(lt, '%Y-%m-%d %H:%M:%S') created_local,
  strftime(deadline, '%Y-%m-%d %H:%M:%S') deadline_local, timestamp '2026-03-09 00:00:00' <= deadline before_deadline,
  strftime(lt, '%H:%M:%S') > '09:00:00' and strftime(lt, '%H:%M:%S') < '18:00:00' in_hours
from dl
"""


def order_ageing_report_frame(events: DataFrame, as_of_local: str = "2026-03-10 00:00:00") -> DataFrame:
    e = _created(events)
    as_of = F.to_timestamp(F.lit(as_of_local))
    secs = F.unix_seconds(as_of) - F.unix_seconds(F.col("_local"))
    y, mo, dd = period_between(F.to_date("_local"), F.to_date(as_of))
    dec = "decimal(38,18)"
    tenor_years = F.round(y.cast(dec) + mo.cast(dec) / 12 + dd.cast(dec) / 365, 6).cast("decimal(18,6)")
    tenor_months = F.round(y.cast(dec) * 12 + mo.cast(dec) + dd.cast(dec) / 30, 6).cast("decimal(18,6)")
    minute, hour, day, week = 60, 3600, 86400, 7 * 86400
    bucket = (F.when(secs < minute, "b1").when(secs < 45 * minute, "b2").when(secs < 24 * hour, "b3")
              .when(secs < 48 * hour, "b4").when(secs < 30 * day, "b5").when(secs < 48 * week, "b6").otherwise("b7"))
    whole_days = F.when(secs >= 0, F.floor(secs / day)).otherwise(F.ceil(secs / day)).cast("long")
    rem = secs - whole_days * day
    return e.select("topic_partition", "kafka_offset", "order_id", whole_days.alias("elapsed_days"),
                    whole_days.alias("d"), F.floor(rem / hour).cast("int").alias("h"),
                    F.floor((rem % hour) / minute).cast("int").alias("m"), (rem % minute).cast("int").alias("s"),
                    tenor_years.alias("tenor_years"), tenor_months.alias("tenor_months"), bucket.alias("bucket"))


def order_ageing_report(spark: SparkSession, data_dir: str, as_of_local: str = "2026-03-10 00:00:00") -> DataFrame:
    """Age of every created order at a given moment: parts, calendar tenor and bucket."""
    return order_ageing_report_frame(load(spark, data_dir, "browse_events"), as_of_local)


ORDER_AGEING_REPORT_SQL = "with " + CREATED_SQL + """,
a as (select *, date_diff('second', lt, timestamp '2026-03-10 00:00:00') secs,
        date_diff('month', lt::date, date '2026-03-10') - case when day(date '2026-03-10') < day(lt::date) then 1
          else 0 end mon from cc),
b2 as (select *, (secs // 86400)::bigint dd_, mon // 12 y, mon % 12 mo,
         date_diff('day', (lt::date + to_months(mon))::date, date '2026-03-10') dd from a)
select topic_partition, kafka_offset, order_id, dd_ elapsed_days, dd_ d, ((secs % 86400) // 3600)::integer h,
  ((secs % 3600) // 60)::integer m, (secs % 60)::integer s,
  round(y::decimal(38,18) + mo::decimal(38,18) / 12 + dd::decimal(38,18) / 365, 6)::decimal(18,6) tenor_years,
  round(y::decimal(38,18) * 12 + mo + dd::decimal(38,18) / 30, 6)::decimal(18,6) tenor_months,
  case when secs < 60 then 'b1' when secs < 2700 then 'b2' when secs < 86400 then 'b3' when secs < 172800 then 'b4'
       when secs < 2592000 then 'b5' when secs < 29030400 then 'b6' else 'b7' end bucket
from b2
"""
