"""Batch forms of the stateful detectors: transition timeouts and first-seen flags.

Each is a keyed aggregation or a keyed window, so the work spreads over keys; the
streaming forms keep the same per-key facts in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def transition_times(df: DataFrame, key: str, state: str, ts: str, start: str, end: str) -> DataFrame:
    """Per key: earliest time in the start state and earliest time in the end state."""
    rel = df.filter(F.col(key).isNotNull() & F.col(state).isin(start, end) & F.col(ts).isNotNull())
    return rel.groupBy(key).agg(F.min(F.when(F.col(state) == start, F.col(ts))).alias("start_ts"),
                                F.min(F.when(F.col(state) == end, F.col(ts))).alias("end_ts"))


def transition_status(start_ts, end_ts, timeout_ms: int):
    """completed / completed_late / timed_out / orphan_end for a key whose deadlines all passed.

    An end at or after the start completes in time when it comes before start + timeout; an
    end that came first is completed when the start follows within the timeout.
    """
    s, e = F.unix_millis(start_ts), F.unix_millis(end_ts)
    return (F.when(s.isNotNull() & e.isNotNull() & (e >= s), F.when(e < s + timeout_ms, "completed")
                   .otherwise("completed_late"))
            .when(s.isNotNull() & e.isNotNull(), F.when(s < e + timeout_ms, "completed").otherwise("orphan_end"))
            .when(s.isNotNull(), "timed_out")
            .otherwise("orphan_end"))
