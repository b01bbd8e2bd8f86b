"""Windows that close and deadlines that pass, by Spark's watermark.

The watermark follows the latest event time at a given delay, and Spark keeps it in the
checkpoint. State functions set timers on it: a timer fires once, when the watermark passes it,
also if no further row of its key ever comes, and also after a restart.

Spark leaves out rows behind the watermark wherever it finds the watermarked column. Here that
column ends before the state function, which gets all rows and decides itself what is late.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.times import LAST_MS, epoch_ms_to_ts
from eventide.session import ship_package

#: State functions with timers need this state store.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
#: A window's rows are counted in so many parts, so that a busy one is spread over tasks.
PARTS = 16


def watermarked(df: DataFrame, at_ms: str, arrived: Column, delay: str, columns: Sequence[Column]) -> DataFrame:
    """Selects columns behind a watermark. A clock that runs ahead counts as the time of arrival, so it can't close windows early."""
    ts = epoch_ms_to_ts(at_ms)
    return df.withColumn("_clock", F.when(ts.isNotNull(), F.least(ts, arrived))).withWatermark("_clock", delay).select(*columns)


class ClosingWindow(StatefulProcessor):
    """Counts the rows of one window until it closes; rows that come later are passed on as late at once.

    Copies of a row arrive at the same moment, so only rows of the latest moment are remembered.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("window", "n long, arrived long, seen array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        closed, known = timerValues.getCurrentWatermarkInMs(), self.state.exists()
        count, arrived, seen = self.state.get() if known else (0, None, [])
        seen, latest, fresh = set(seen), set(seen), 0
        for part in rows:
            part = part[["arrived", "row_hash"]].drop_duplicates()
            part = part[~part["row_hash"].isin(seen)]
            fresh += len(part)
            seen.update(part["row_hash"].tolist())
            if len(part) and (arrived is None or part["arrived"].max() >= arrived):
                newest = int(part["arrived"].max())
                latest = (latest if newest == arrived else set()) | set(part["row_hash"][part["arrived"] == newest].tolist())
                arrived = newest
        late = key[-2] <= closed
        self.state.update((count if late else count + fresh, arrived, sorted(latest)))
        if not known:
            self.handle.registerTimer(closed + 1 if late else int(key[-2]))
        if late and fresh:
            yield self.result(key, True, fresh)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        count, arrived, seen = self.state.get()
        if count:  # copies of late rows may still come with the next batch
            self.state.update((0, arrived, seen))
            self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 1)
            yield self.result(key, False, count)
        else:
            self.state.clear()

    @staticmethod
    def result(key, late: bool, n: int) -> pd.DataFrame:
        return pd.DataFrame([(*key, late, n)])

    def close(self) -> None:
        pass


def closing_counts(df: DataFrame, keys: Sequence[str], at_ms: str, arrived: Column, size_ms: int, delay: str) -> DataFrame:
    """A stream of counts per key and window: window_start, the keys, late and n.

    A window's count comes once, when the watermark passes its end (late is false); rows that arrive
    after that come with the batch they arrive in (late is true). A batch may hold several rows for
    the same window, to be added up. Copies of a row, equal in all columns, count once.
    """
    ship_package(df.sparkSession)
    end = ((F.floor(F.col(at_ms) / size_ms) + 1) * size_ms).cast("long")
    row_hash = F.xxhash64(*df.columns)
    rows = watermarked(df, at_ms, arrived, delay, [*keys, end.alias("window_end"), F.pmod(row_hash, F.lit(PARTS)).cast("int").alias("part"),
                                                F.unix_micros(arrived).alias("arrived"), row_hash.alias("row_hash")])
    types = "".join(f"`{k}` {df.schema[k].dataType.simpleString()}, " for k in keys)
    counts = rows.groupBy(*keys, "window_end", "part").transformWithStateInPandas(
        ClosingWindow(), f"{types}window_end long, part int, late boolean, n long", "append", "eventTime")
    return counts.select(epoch_ms_to_ts(F.col("window_end") - size_ms).alias("window_start"), *keys, "late", "n")


class Silence(StatefulProcessor):
    """Holds a key's moments until the watermark shows whether another one followed in time."""

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("moments", "times array<long>, ranks array<array<double>>, details array<string>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        moments = {t: (list(r), d) for t, r, d in zip(*self.state.get())} if self.state.exists() else {}
        late = []
        for part in rows:
            for at, rank, detail in zip(part["at"].tolist(), part["rank"], part["detail"]):
                rank = [float(x) for x in rank]
                if not passed <= at <= LAST_MS:
                    late.append((key[0], at, None, True, detail))
                    continue
                if at not in moments:
                    self.handle.registerTimer(at + self.gap_ms + 1)
                if at not in moments or (rank, detail) > moments[at]:
                    moments[at] = (rank, detail)
        self.keep(moments)
        if late:
            yield pd.DataFrame(late).astype({2: "Int64"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs() - self.gap_ms - 1
        moments = {t: (list(r), d) for t, r, d in zip(*self.state.get())}
        following = min((t for t in moments if t > at), default=None)
        _, detail = moments.pop(at)
        self.keep(moments)
        if following is None or following - at > self.gap_ms:
            yield pd.DataFrame([(key[0], at, following, False, detail)]).astype({2: "Int64"})

    def keep(self, moments: dict) -> None:
        if moments:
            times = sorted(moments)
            self.state.update((times, [moments[t][0] for t in times], [moments[t][1] for t in times]))
        elif self.state.exists():
            self.state.clear()

    def close(self) -> None:
        pass


def silences(df: DataFrame, key: str, at_ms: str, arrived: Column, gap_ms: int, delay: str, rank: Sequence[Column], details: Sequence[str]) -> DataFrame:
    """A stream of moments after which a key was silent: the key, at_ms, following, late and `details`.

    A moment is silent when no row of its key lies within the next `gap_ms`. It is told once, when the
    watermark has passed the gap. following is the next moment, if one is known by then. Of rows at the
    same moment, the one with the highest `rank` (numbers) is told. Rows from before the watermark can't
    change what was told; they are passed on with late = true.
    """
    ship_package(df.sparkSession)
    detail = F.to_json(F.struct(*details))
    rows = watermarked(df, at_ms, arrived, delay, [
        F.col(key), F.col(at_ms).alias("at"), F.array(*(r.cast("double") for r in rank)).alias("rank"), detail.alias("detail")])
    kind = df.schema[key].dataType.simpleString()
    told = rows.groupBy(key).transformWithStateInPandas(Silence(gap_ms), f"`{key}` {kind}, at long, following long, late boolean, detail string", "append", "eventTime")
    fields = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in details)
    return told.withColumn("detail", F.from_json("detail", fields)).select(key, F.col("at").alias(at_ms), "following", "late", "detail.*")


class Transition(StatefulProcessor):
    """Keeps a key's first time in each of two states, and tells them when the deadline has passed and whenever they change after it."""

    def __init__(self, within_ms: int, keep_ms: int):
        self.within_ms, self.keep_ms = within_ms, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("times", "start long, next long, told boolean, forget long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.state.exists()
        start, following, told, forget = before = self.state.get() if known else (None, None, False, None)
        for part in rows:
            begun, ended = part["at"][part["begins"]], part["at"][~part["begins"]]
            start = min((int(t) for t in (start, begun.min() if len(begun) else None) if t is not None), default=None)
            following = min((int(t) for t in (following, ended.min() if len(ended) else None) if t is not None), default=None)
        first = min(t for t in (start, following) if t is not None)
        if not known:
            self.handle.registerTimer(first + self.within_ms)
            forget = max(first, timerValues.getCurrentWatermarkInMs()) + self.keep_ms
        self.state.update((start, following, told, forget))
        if told and (start, following) != tuple(before[:2]):
            yield self.result(key, start, following)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start, following, told, forget = self.state.get()
        if told:
            self.state.clear()
            return
        self.handle.registerTimer(forget)
        self.state.update((start, following, True, forget))
        yield self.result(key, start, following)

    @staticmethod
    def result(key, start: int | None, following: int | None) -> pd.DataFrame:
        return pd.DataFrame([(key[0], start, following)]).astype({1: "Int64", 2: "Int64"})

    def close(self) -> None:
        pass


def transitions(df: DataFrame, key: str, at_ms: str, arrived: Column, begins: Column, within_ms: int, delay: str, keep_ms: int = 7 * 86_400_000) -> DataFrame:
    """A stream of the key, start_ts and end_ts: the first times at which a key entered one state and the next.

    begins tells rows of the first state from those of the next. A key is told once `within_ms` have passed
    since its first row, even if nothing followed, and again when a later arrival changes its times. It is
    forgotten `keep_ms` after its first row. Times outside the years 1 to 9999 are left out.
    """
    ship_package(df.sparkSession)
    rows = watermarked(df.filter(epoch_ms_to_ts(at_ms).isNotNull()), at_ms, arrived, delay, [F.col(key), F.col(at_ms).alias("at"), begins.alias("begins")])
    kind = df.schema[key].dataType.simpleString()
    told = rows.groupBy(key).transformWithStateInPandas(Transition(within_ms, keep_ms), f"`{key}` {kind}, start long, following long", "append", "eventTime")
    return told.select(key, F.timestamp_millis("start").alias("start_ts"), F.timestamp_millis("following").alias("end_ts"))
