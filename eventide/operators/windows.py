"""Event-time windows: tumbling, sliding, sessions and count windows.

Windows are epoch-aligned and half-open [start, end), as Spark's `window` produces them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def windowed(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add `window_start`/`window_end` for every window holding `ts` (a row lands in
    size/slide windows when sliding)."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                     aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Group by (window, keys) and aggregate; partial aggregation runs before the shuffle."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(w.alias("_w"), *keys).agg(*aggs)
    return out.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[F.col(k) for k in keys], *[c for c in out.columns if c not in ("_w", *keys)])


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], buckets, n: int,
                  aggs: Sequence[Column], group_name: str = "group_no") -> DataFrame:
    """Cut each key's rows, in `order`, into consecutive groups of `n` and aggregate every
    complete group; an incomplete last group is never emitted. Positions come from
    two-level row numbers over (key, bucket), see ordering.global_row_number."""
    from eventide.operators.ordering import global_row_number
    numbered = global_row_number(df, order, buckets, "_pos", partition=keys)
    grouped = numbered.withColumn(group_name, (F.floor((F.col("_pos") - 1) / n) + 1).cast("long"))
    out = grouped.groupBy(*keys, group_name).agg(F.count(F.lit(1)).alias("_size"), *aggs)
    return out.filter(F.col("_size") == n).drop("_size")


def session_pieces(df: DataFrame, keys: Sequence[str], at: str, gap: int, bucket: int, parts: Sequence[Column]) -> DataFrame:
    """Groups each key's rows while each follows the one before by at most `gap`, inside each bucket
    of time: the keys, first and last time, and the aggregates `parts`. All times are numbers in one unit.

    `joined_sessions` makes whole sessions of these few pieces, whenever and wherever each was built.
    """
    within = [*keys, "_bucket"]
    return (_numbered(df.withColumn("_bucket", F.floor(F.col(at) / bucket)), within, at, at, gap).groupBy(*within, "_session")
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), *parts).drop("_session", "_bucket"))


def joined_sessions(pieces: DataFrame, keys: Sequence[str], gap: int, merged: Sequence[Column]) -> DataFrame:
    """Whole sessions from pieces, which may lie inside one another, with the aggregates `merged` over theirs."""
    return (_numbered(pieces, keys, "first", "last", gap).groupBy(*keys, "_session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), *merged).drop("_session"))


def _numbered(rows: DataFrame, within: Sequence[str], start: str, end: str, gap: int) -> DataFrame:
    """Adds the number of each row's session; one opens where all rows before ended more than the gap ago."""
    own = Window.partitionBy(*within).orderBy(start, end)
    before = F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("_opens", F.coalesce((F.col(start) - before > gap).cast("int"), F.lit(1))).withColumn("_session", F.sum("_opens").over(own))
