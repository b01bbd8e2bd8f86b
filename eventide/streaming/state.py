"""Keyed-state streaming operators built on `applyInPandasWithState`.

Each function receives one key's new rows of a micro-batch (possibly in several pandas
chunks), sorts them in the operator's order, continues from the stored state and
returns the rows to emit. State is one small tuple per key, checkpointed by Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package


def _concat(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(frames)
    return pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]


# --- running total per key ---------------------------------------------------------------

def running_total(df: DataFrame, key: str, value: str, order: list[str], out_cols: list[str],
                  total: str = "running_total") -> DataFrame:
    """Emit, for every input row, the key's total of `value` so far (nulls add nothing)."""
    ship_package(df.sparkSession)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*out_cols).schema.fields]
                       + [f"{total} long"])

    def step(k, frames, state: GroupState):
        rows = _concat(frames).sort_values(order, na_position="last", kind="stable")
        start = state.get[0] if state.exists else 0
        sums = rows[value].fillna(0).astype("int64").cumsum() + start
        state.update((int(sums.iloc[-1]),))
        out = rows[out_cols].copy()
        out[total] = sums.values
        yield out
    return df.groupBy(key).applyInPandasWithState(step, schema, "total long", "append",
                                                  GroupStateTimeout.NoTimeout)


# --- repeats within a gap -----------------------------------------------------------------

def rapid_repeats(df: DataFrame, key: str, ts: str, order: list[str], within: int, out_cols: list[str]) -> DataFrame:
    """Rows whose `ts` is less than `within` from the largest earlier `ts` of their key."""
    ship_package(df.sparkSession)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"{c} {fields[c]}" for c in out_cols] + ["previous_time long", "gap_ms long"])

    def step(k, frames, state: GroupState):
        rows = _concat(frames).sort_values(order, na_position="first", kind="stable")
        seen = state.get[0] if state.exists else None
        prev = []
        for t in rows[ts]:
            prev.append(seen)
            seen = t if seen is None else max(seen, t)
        state.update((int(seen),))
        rows = rows.assign(previous_time=prev)
        rows = rows[rows["previous_time"].notna()]
        rows = rows.assign(gap_ms=(rows[ts] - rows["previous_time"]).abs())
        hit = rows[rows["gap_ms"] < within]
        yield hit[out_cols + ["previous_time", "gap_ms"]].astype({"previous_time": "int64", "gap_ms": "int64"})
    return df.groupBy(key).applyInPandasWithState(step, schema, "max_ts long", "append", GroupStateTimeout.NoTimeout)


# --- count windows ------------------------------------------------------------------------

def count_windows(df: DataFrame, key: str, order: list[str], value: str, ts: str, n: int) -> DataFrame:
    """Per key, every complete group of n consecutive rows: (key, group_no, sum, first, last)."""
    ship_package(df.sparkSession)
    key_type = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[key]
    schema = f"{key} {key_type}, group_no long, speed_sum double, first_time long, last_time long"
    state_schema = "done long, buffered string"

    def step(k, frames, state: GroupState):
        rows = _concat(frames).sort_values(order, na_position="first", kind="stable")
        done, buffered = state.get if state.exists else (0, "")
        pending = [] if not buffered else [tuple(x.split(",")) for x in buffered.split(";")]
        pending = [(None if v == "" else float(v), int(t)) for v, t in pending]
        out = []
        for v, t in zip(rows[value], rows[ts]):
            pending.append((None if pd.isna(v) else float(v), int(t)))
            if len(pending) == n:
                done += 1
                vals = [p[0] for p in pending if p[0] is not None]
                out.append((k[0], done, sum(vals) if vals else None, pending[0][1], pending[-1][1]))
                pending = []
        state.update((done, ";".join(f"{'' if v is None else v},{t}" for v, t in pending)))
        yield pd.DataFrame(out, columns=[key, "group_no", "speed_sum", "first_time", "last_time"])
    return df.groupBy(key).applyInPandasWithState(step, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


# --- first seen ---------------------------------------------------------------------------

def first_seen(df: DataFrame, keys: list[str], order: list[str], out_cols: list[str], flag: str = "is_new") -> DataFrame:
    """Every row, flagged when it is the first of its key (exact membership, kept in state)."""
    ship_package(df.sparkSession)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"{c} {fields[c]}" for c in out_cols] + [f"{flag} boolean"])

    def step(k, frames, state: GroupState):
        rows = _concat(frames).sort_values(order, kind="stable")
        flags = [False] * len(rows)
        if not state.exists:
            flags[0] = True
            state.update((True,))
        out = rows[out_cols].copy()
        out[flag] = flags
        yield out
    return df.groupBy(*keys).applyInPandasWithState(step, schema, "seen boolean", "append",
                                                    GroupStateTimeout.NoTimeout)


# --- n occurrences within a span ----------------------------------------------------------

def repeated_within(df: DataFrame, key: str, ts: str, tag: str, order: list[str], n: int, within: int) -> DataFrame:
    """Per key, every run of n consecutive rows whose last and first `ts` differ by less
    than `within` (matches overlap). The last n - 1 rows are kept in state."""
    ship_package(df.sparkSession)
    key_type = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[key]
    names = ["first", "second", "third"][:n]
    schema = ", ".join([f"{key} {key_type}"] + [f"{x}_time long" for x in names] + [f"{x}_{tag} string" for x in names])

    def step(k, frames, state: GroupState):
        rows = _concat(frames).sort_values(order, kind="stable")
        tail = json.loads(state.get[0]) if state.exists else []
        out = []
        for t, g in zip(rows[ts], rows[tag]):
            tail.append((int(t), g))
            if len(tail) >= n:
                win = tail[-n:]
                if win[-1][0] - win[0][0] < within:
                    out.append((k[0], *[w[0] for w in win], *[w[1] for w in win]))
            tail = tail[-(n - 1):]
        state.update((json.dumps(tail),))
        cols = [key] + [f"{x}_time" for x in names] + [f"{x}_{tag}" for x in names]
        yield pd.DataFrame(out, columns=cols)
    return df.groupBy(key).applyInPandasWithState(step, schema, "tail string", "append", GroupStateTimeout.NoTimeout)
