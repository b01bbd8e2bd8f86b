"""Parsers for web-server log lines (`file_name`, `line_no`, `line`).

Application lines carry a marker followed by JSON request details; access lines are
Common Log Format. Bad lines are dropped or flagged, never failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.times import local_to_utc
from eventide.sources.messages import json_text

MARKER = "[Statistics Info]^"
REQUEST_SCHEMA = ("class_method string, cookieMap map<string, string>, ip string, method string, args string, "
                  "userVO struct<id: long, username: string, email: string>, url string")
_BRACKET_TIME = r"\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]"
ACCESS_TIME_PATTERN = "'['dd/MMM/yyyy:HH:mm:ss Z']'"


def bracket_local_time(line: Column) -> Column:
    """Text of the line's first `[yyyy-MM-dd HH:mm:ss]`, or null."""
    t = F.regexp_extract(line, _BRACKET_TIME, 1)
    return F.when(t != "", t)


def marker_requests(logs: DataFrame, marker: str = MARKER) -> DataFrame:
    """Lines holding the marker whose text after its first occurrence is a JSON object,
    with `req` (the decoded request), `local_time` (bracketed text) and `log_time` (UTC)."""
    pos = F.instr(F.col("line"), marker)
    tagged = logs.filter(pos > 0).withColumn(
        "_json", F.expr(f"substring(line, instr(line, '{marker}') + {len(marker)})"))
    decoded = tagged.withColumn("req", F.from_json("_json", REQUEST_SCHEMA)).filter(
        F.json_object_keys("_json").isNotNull())
    local = bracket_local_time(F.col("line"))
    return decoded.withColumn("local_time", local).withColumn("log_time", local_to_utc(local))


def url_requests(logs: DataFrame) -> DataFrame:
    """Marker requests whose url is text."""
    return marker_requests(logs).filter(json_text(F.from_json("_json", "url variant")["url"]).isNotNull())


def access_requests(logs: DataFrame, suffix: str = "access.log") -> DataFrame:
    """Common Log Format lines of `*access.log` files parsed into typed columns plus `ok`.

    A line is split on single spaces; it is kept (ok) when it has 9 or 10 fields and
    fields 4 and 5 form a parseable `[dd/MMM/yyyy:HH:mm:ss Z]`. Nine fields mean the
    request has no protocol.
    """
    lines = logs.filter(F.col("file_name").endswith(suffix))
    f = F.split(F.col("line"), " ", -1)
    n = F.size(f)

    def at(i):  # 1-based field
        return F.try_element_at(f, F.lit(i))
    stamp = F.concat_ws(" ", at(4), at(5))
    time = F.try_to_timestamp(stamp, F.lit(ACCESS_TIME_PATTERN))
    nine = n == 9
    parsed = lines.select(
        "file_name", "line_no", "line", time.alias("time"), at(1).alias("host"),
        F.regexp_replace(at(6), '^"', "").alias("method"),
        F.when(nine, F.regexp_replace(at(7), '"$', "")).otherwise(at(7)).alias("resource"),
        F.when(nine, F.lit("")).otherwise(F.regexp_replace(at(8), '"$', "")).alias("protocol"),
        F.expr("try_cast(try_element_at(split(line, ' ', -1), size(split(line, ' ', -1)) - 1) as int)").alias("status"),
        F.expr("try_cast(try_element_at(split(line, ' ', -1), size(split(line, ' ', -1))) as bigint)").alias("bytes"),
        (n.isin(9, 10) & time.isNotNull()).alias("ok"))
    return parsed
