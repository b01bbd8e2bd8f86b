"""Joins of recorded violations with police responses for the same car.

A violation's time is `create_time` when it is all ASCII digits (epoch ms); other
violations are skipped, and exact copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.times import LAST_MS
from eventide.operators.joins import interval_join
from eventide.operators.ordering import previous_row, sum_through
from eventide.sources.tables import load


def timed_violations(violations: DataFrame) -> DataFrame:
    """Distinct violations with their creation time; text that is no moment up to the year 9999 is left out."""
    return with_violation_time(violations.dropDuplicates())


def with_violation_time(violations: DataFrame) -> DataFrame:
    return (violations.filter(F.col("create_time").rlike(r"^[0-9]+$"))
            .withColumn("violation_time", F.expr("try_cast(create_time as bigint)"))
            .filter(F.col("violation_time") <= LAST_MS))


VIOLATIONS_SQL = """
v as (select distinct car, violation, create_time, detail, try_cast(create_time as bigint) violation_time
      from violations where regexp_matches(create_time, '^[0-9]+$'))
"""


def violation_police_matches_frame(violations: DataFrame, police: DataFrame, within_ms: int = 10_000) -> DataFrame:
    v = timed_violations(violations).select("car", "violation", "violation_time", "detail")
    p = police.select("car", "police_id", "police_time", "police_state")
    pairs = interval_join(v, p, "car", "violation_time", "police_time", -within_ms, within_ms)
    return pairs.select("car", "violation", "violation_time", "detail", "police_id", "police_time", "police_state")


def violation_police_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations paired with police responses of the same car within ten seconds either side."""
    return violation_police_matches_frame(load(spark, data_dir, "violations"), load(spark, data_dir, "police_responses"))


VIOLATION_POLICE_MATCHES_SQL = "with " + VIOLATIONS_SQL + """
select v.car, violation, violation_time, detail, police_id, police_time, police_state
from v join police_responses p on v.car = p.car
 and p.police_time between v.violation_time - 10000 and v.violation_time + 10000
"""


def _tumble_ms(c: str, size_ms: int):
    return (F.floor(F.col(c) / size_ms) * size_ms).cast("long")


def violation_police_window_join_frame(violations: DataFrame, police: DataFrame, size_ms: int = 10_000) -> DataFrame:
    v = timed_violations(violations).withColumn("_w", _tumble_ms("violation_time", size_ms))
    p = police.withColumn("_w", _tumble_ms("police_time", size_ms)).select("car", "_w", "police_id", "police_time")
    j = v.join(p, ["car", "_w"], "inner")
    return j.select("car", F.timestamp_millis("_w").alias("window_start"), "violation", "violation_time",
                    "police_id", "police_time")


def violation_police_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and police responses of the same car in the same 10-second window."""
    return violation_police_window_join_frame(load(spark, data_dir, "violations"),
                                              load(spark, data_dir, "police_responses"))


VIOLATION_POLICE_WINDOW_JOIN_SQL = "with " + VIOLATIONS_SQL + """
select v.car, epoch_ms((violation_time // 10000) * 10000) as window_start, violation, violation_time,
       police_id, police_time
from v join police_responses p on v.car = p.car and v.violation_time // 10000 = p.police_time // 10000
"""


def violation_police_window_latest_frame(violations: DataFrame, police: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per car and window the latest violation and the latest response (not a SQL full join)."""
    v = timed_violations(violations).withColumn("_w", _tumble_ms("violation_time", size_ms))
    p = police.withColumn("_w", _tumble_ms("police_time", size_ms))
    lv = v.groupBy("car", "_w").agg(F.max_by(F.struct("violation", "violation_time"),
                                             F.struct("violation_time", "violation", "detail")).alias("_v"))
    lp = p.groupBy("car", "_w").agg(F.max_by(F.struct("police_id", "police_time"),
                                             F.struct("police_time", "police_id")).alias("_p"))
    j = lv.join(lp, ["car", "_w"], "full")
    return j.select("car", F.timestamp_millis("_w").alias("window_start"), F.col("_v.violation").alias("violation"),
                    F.col("_v.violation_time").alias("violation_time"), F.col("_p.police_id").alias("police_id"),
                    F.col("_p.police_time").alias("police_time"))


def violation_police_window_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car and 10-second window, the last violation and the last police response."""
    return violation_police_window_latest_frame(load(spark, data_dir, "violations"),
                                                load(spark, data_dir, "police_responses"))


VIOLATION_POLICE_WINDOW_LATEST_SQL = "with " + VIOLATIONS_SQL + """,
lv as (select car, violation_time // 10000 w, arg_max(violation, (violation_time, violation, detail)) violation,
              max(violation_time) violation_time from v group by all),
lp as (select car, police_time // 10000 w, arg_max(police_id, (police_time, police_id)) police_id,
              max(police_time) police_time from police_responses group by all)
select coalesce(lv.car, lp.car) car, epoch_ms(coalesce(lv.w, lp.w) * 10000) window_start, violation, violation_time,
       police_id, police_time
from lv full join lp on lv.car = lp.car and lv.w = lp.w
"""


def violation_response_reconcile_frame(violations: DataFrame, police: DataFrame, timeout_ms: int = 5_000) -> DataFrame:
    """Pair violations and responses one to one, in either order, within the timeout.

    The walk that holds at most one waiting row is equivalent to: link each row to its
    predecessor when they are of different sides and less than the timeout apart; in each
    run of linked rows pair positions 1-2, 3-4, ...; any row left alone is unmatched.
    Predecessors and run numbers are two-level computations over (car, minute) buckets.
    """
    v = timed_violations(violations).select(
        "car", F.lit(0).alias("_side"), F.col("violation_time").alias("_t"), "violation", "violation_time", "detail",
        F.lit(None).cast("string").alias("police_id"), F.lit(None).cast("long").alias("police_time"))
    p = police.select(
        "car", F.lit(1).alias("_side"), F.col("police_time").alias("_t"), F.lit(None).cast("string").alias("violation"),
        F.lit(None).cast("long").alias("violation_time"), F.lit(None).cast("string").alias("detail"),
        "police_id", "police_time")
    seq = v.unionByName(p)
    order = ["_t", "_side", "violation", "detail", "police_id"]
    buckets = [("_minute", F.floor(F.col("_t") / 60_000), True)]
    prev = previous_row(seq, ["_side", "_t"], order, buckets, "_prev", partition=["car"])
    linked = (F.col("_prev._side") != F.col("_side")) & (F.col("_t") - F.col("_prev._t") < timeout_ms)
    starts = prev.withColumn("_run_start", F.when(linked, 0).otherwise(1))
    runs = sum_through(starts, "_run_start", [F.asc_nulls_first(c) for c in order], buckets, "_run",
                       partition=["car"])
    pos = runs.withColumn("_pos", F.row_number().over(Window.partitionBy("car", "_run").orderBy(*order)))
    pairs = pos.withColumn("_pair", F.floor((F.col("_pos") - 1) / 2))
    out = pairs.groupBy("car", "_run", "_pair").agg(
        F.count(F.lit(1)).alias("_n"), F.max("violation").alias("violation"),
        F.max("violation_time").alias("violation_time"), F.max("police_id").alias("police_id"),
        F.max("police_time").alias("police_time"))
    status = (F.when(F.col("_n") == 2, "matched").when(F.col("violation_time").isNotNull(), "violation_only")
              .otherwise("response_only"))
    return out.select("car", status.alias("status"), "violation", "violation_time", "police_id", "police_time")


def violation_response_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one pairing of violations and police responses within 5 seconds."""
    return violation_response_reconcile_frame(load(spark, data_dir, "violations"),
                                              load(spark, data_dir, "police_responses"))


VIOLATION_RESPONSE_RECONCILE_SQL = "with " + VIOLATIONS_SQL + """,
seq as (select car, 0 side, violation_time t, violation, violation_time, detail, null::varchar police_id,
               null::bigint police_time from v
        union all select car, 1, police_time, null, null, null, police_id, police_time from police_responses),
l as (select *, case when lag(side) over w <> side and t - lag(t) over w < 5000 then 0 else 1 end rs
      from seq window w as (partition by car order by t, side, violation, detail, police_id)),
r as (select *, sum(rs) over (partition by car order by t, side, violation, detail, police_id
                              rows between unbounded preceding and current row) run from l),
p as (select *, (row_number() over (partition by car, run order by t, side, violation, detail, police_id) - 1) // 2 pr
      from r)
select car, case when count(*) = 2 then 'matched' when max(violation_time) is not null then 'violation_only'
                 else 'response_only' end status,
       max(violation) violation, max(violation_time) violation_time, max(police_id) police_id,
       max(police_time) police_time
from p group by car, run, pr
"""
