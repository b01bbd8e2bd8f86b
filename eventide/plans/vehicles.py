"""Vehicle-tracking jobs over `gps_reports` (terminal position reports in arrival order).

Reports with a blank terminal id (`sim_no` empty or white space) are dropped, and exact
copies count once, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.times import epoch_ms_to_ts, local_date
from eventide.operators.joins import latest_per_key
from eventide.operators.ordering import next_rows
from eventide.operators.windows import joined_sessions, session_pieces
from eventide.sources.tables import load

REPORT_COLS = ["sim_no", "plate_no", "send_time", "online", "latitude", "longitude", "velocity", "direction",
               "altitude", "mileage", "alarm_flag", "ingest_time"]
ONLINE_TOPIC = "json-vehicle-online"


def known_reports(reports: DataFrame) -> DataFrame:
    return reports.dropDuplicates().filter(~F.col("sim_no").rlike(r"^\s*$"))


REPORTS_SQL = """
r as (select distinct * from gps_reports where not regexp_matches(sim_no, '^\\s*$'))
"""


def latest_vehicle_positions_frame(reports: DataFrame) -> DataFrame:
    r = known_reports(reports)
    latest = latest_per_key(r, ["sim_no"], ["send_time", "ingest_time", "velocity", "mileage"], REPORT_COLS[1:])
    return latest.select(*REPORT_COLS)


def latest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest position report of each terminal."""
    return latest_vehicle_positions_frame(load(spark, data_dir, "gps_reports"))


LATEST_VEHICLE_POSITIONS_SQL = "with " + REPORTS_SQL + """
select * exclude (rn) from (select *, row_number() over (partition by sim_no order by send_time desc,
  ingest_time desc, velocity desc nulls last, mileage desc) rn from r) where rn = 1
"""


def vehicle_online_events_frame(reports: DataFrame, topic: str = ONLINE_TOPIC) -> DataFrame:
    r = reports.dropDuplicates().filter(F.col("online") == F.lit(False))
    return r.select(F.lit(topic).alias("topic"), F.col("sim_no").alias("message_key"), "plate_no", "send_time",
                    "latitude", "longitude", "velocity")


def vehicle_online_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose online flag is false, as came-online events for their own topic."""
    return vehicle_online_events_frame(load(spark, data_dir, "gps_reports"))


VEHICLE_ONLINE_EVENTS_SQL = """
select 'json-vehicle-online' topic, sim_no message_key, plate_no, send_time, latitude, longitude, velocity
from (select distinct * from gps_reports) where online = false
"""


def vehicle_inactivity_alerts_frame(reports: DataFrame, gap_ms: int = 180_000) -> DataFrame:
    """A terminal's report is silent when its next later report is more than the gap away
    (or none follows); reports at one send_time are one moment."""
    r = known_reports(reports)
    moments = latest_per_key(r, ["sim_no", "send_time"], ["ingest_time", "mileage"],
                             ["plate_no", "latitude", "longitude"])
    buckets = [("_hour", F.floor(F.col("send_time") / 3_600_000), True)]
    nxt = next_rows(moments, ["send_time"], ["send_time"], buckets, 1, "_next", partition=["sim_no"]) \
        .withColumn("next_send_time", F.get(F.col("_next"), 0)["send_time"])
    silent = nxt.filter(F.coalesce(F.try_subtract("next_send_time", "send_time") > gap_ms, F.lit(True)))
    return silent.select("sim_no", "plate_no", F.col("send_time").alias("last_send_time"), "next_send_time",
                         "latitude", "longitude")


def vehicle_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A terminal's last report each time no newer report follows within 3 minutes."""
    return vehicle_inactivity_alerts_frame(load(spark, data_dir, "gps_reports"))


VEHICLE_INACTIVITY_ALERTS_SQL = "with " + REPORTS_SQL + """,
m as (select sim_no, send_time, arg_max(struct_pack(plate_no, latitude, longitude), (ingest_time, mileage)) v
      from r group by all),
n as (select *, lead(send_time) over (partition by sim_no order by send_time) next_send_time from m)
select sim_no, v.plate_no, send_time last_send_time, next_send_time, v.latitude, v.longitude from n
where next_send_time is null or next_send_time - send_time > 180000
"""


def stale_vehicles_frame(reports: DataFrame, as_of: str = "2026-03-09 00:00:00", limit_ms: int = 180_000) -> DataFrame:
    """Terminals whose latest known report (ingested by as_of, UTC) is older than the limit."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    r = known_reports(reports).filter(F.col("ingest_time") <= as_of_ts)
    last = r.groupBy("sim_no").agg(F.max("send_time").alias("last_send_time"))
    age = F.unix_millis(as_of_ts) - F.col("last_send_time")
    return last.select("sim_no", "last_send_time", age.alias("age_ms")).filter(F.col("age_ms") > limit_ms)


def stale_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals silent for more than 3 minutes at a given moment."""
    return stale_vehicles_frame(load(spark, data_dir, "gps_reports"))


STALE_VEHICLES_SQL = "with " + REPORTS_SQL + """,
l as (select sim_no, max(send_time) last_send_time from r where ingest_time <= timestamptz '2026-03-09 00:00:00+00'
      group by 1)
select sim_no, last_send_time, epoch_ms(timestamp '2026-03-09 00:00:00') - last_send_time age_ms from l
where epoch_ms(timestamp '2026-03-09 00:00:00') - last_send_time > 180000
"""


def daily_vehicle_means_frame(reports: DataFrame) -> DataFrame:
    r = known_reports(reports).withColumn("day", local_date(epoch_ms_to_ts("send_time"))).filter("day is not null")
    agg = r.groupingSets([["day", "sim_no"], ["day"]], "day", "sim_no").agg(
        F.count(F.lit(1)).alias("report_count"), F.avg("velocity").alias("avg_velocity"),
        F.avg("altitude").alias("avg_altitude"))
    return agg.select("day", "sim_no", "report_count", "avg_velocity", "avg_altitude")


def daily_vehicle_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and altitude per terminal per local day, and per day over all terminals. Reports without a possible time have no day."""
    return daily_vehicle_means_frame(load(spark, data_dir, "gps_reports"))


DAILY_VEHICLE_MEANS_SQL = "with " + REPORTS_SQL + """,
d as (select *, (epoch_ms(send_time) + interval 8 hour)::date "day" from r)
select "day", sim_no, count(*) report_count, avg(velocity) avg_velocity, avg(altitude) avg_altitude from d group by all
union all
select "day", null, count(*), avg(velocity), avg(altitude) from d group by 1
"""


def vehicle_online_duration_frame(reports: DataFrame, gap_ms: int = 180_000) -> DataFrame:
    """Time each terminal spent reporting, per local day: reports no more than the silence
    gap apart form one online span (from its first to its last report); spans are
    attributed to the local day (UTC+08:00) they start in."""
    return joined_online_time(online_pieces(online_moments(reports), gap_ms), gap_ms)


def online_moments(reports: DataFrame) -> DataFrame:
    """Each moment at which a terminal reported, once."""
    known = ~F.col("sim_no").rlike(r"^\s*$") & epoch_ms_to_ts("send_time").isNotNull()
    return reports.filter(known).select("sim_no", "send_time").distinct()


def online_pieces(moments: DataFrame, gap_ms: int = 180_000) -> DataFrame:
    """Parts of online spans, from some of the moments or all; no moment may be in two of them."""
    return session_pieces(moments, ["sim_no"], "send_time", gap_ms, 3_600_000, [F.count("*").alias("n")])


def joined_online_time(pieces: DataFrame, gap_ms: int = 180_000) -> DataFrame:
    """Time online from all pieces, whenever each was stored."""
    spans = joined_sessions(pieces, ["sim_no"], gap_ms, [F.sum("n").alias("n")])
    return spans.groupBy(local_date(F.timestamp_millis("first")).alias("day"), "sim_no").agg(
        F.count("*").alias("spans"), F.sum(F.col("last") - F.col("first")).alias("online_ms"), F.sum("n").alias("reports"))


def vehicle_online_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online spans and time online per terminal per local day."""
    return vehicle_online_duration_frame(load(spark, data_dir, "gps_reports"))


VEHICLE_ONLINE_DURATION_SQL = "with " + REPORTS_SQL + """,
t as (select distinct sim_no, send_time from r),
f as (select *, case when send_time - lag(send_time) over (partition by sim_no order by send_time) <= 180000
                     then 0 else 1 end nw from t),
g as (select *, sum(nw) over (partition by sim_no order by send_time rows between unbounded preceding and current row)
        span from f),
s as (select sim_no, span, min(send_time) st, max(send_time) en, count(*) n from g group by all)
select (epoch_ms(st) + interval 8 hour)::date "day", sim_no, count(*) spans, sum(en - st)::bigint online_ms,
       sum(n)::bigint reports
from s group by all
"""
