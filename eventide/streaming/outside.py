"""Delivery to stores outside Spark through their own client libraries: hashes, sorted sets, documents, cells and points.

Every task opens one client and sends rows in groups of bounded size. Rows hold absolute values,
never increments, so a group that is sent twice, by a retry or a repeated task, changes nothing.
"""

from __future__ import annotations

import importlib
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row, functions as F

from eventide.session import ship_package


class Client(Protocol):
    def write(self, rows: list[dict]) -> None:
        """Stores all rows or raises; stored rows may come again."""

    def close(self) -> None: ...


class Outside(NamedTuple):
    """A store: how a task opens a client, how many rows go in one group, and how often and after how long a failed group is sent again."""

    connect: Callable[[], Client]
    group: int = 500
    tries: int = 4
    wait_s: float = 1.0


def named_client(path: str) -> Outside:
    """A store by the name of its connecting function, `package.module:function`."""
    module, _, function = path.partition(":")
    return Outside(getattr(importlib.import_module(module), function))


def send(store: Outside, rows: Iterator[Row]) -> None:
    """Sends one partition. A group that keeps failing fails the task, which Spark then runs again."""
    client, group = None, []

    def flush() -> None:
        nonlocal client
        for attempt in range(1, store.tries + 1):
            try:
                client = client or store.connect()
                client.write(group)
                return group.clear()
            except Exception:
                if client:  # the connection may be what broke
                    with suppress(Exception):
                        client.close()
                    client = None
                if attempt == store.tries:
                    raise
                time.sleep(store.wait_s * 2 ** (attempt - 1))
    try:
        for row in rows:
            group.append(row.asDict(recursive=True))
            if len(group) >= store.group:
                flush()
        if group:
            flush()
    finally:
        if client:
            client.close()


class OutsideTable:
    """Micro-batches sent to a store, each row in the form that `shape` gives it."""

    def __init__(self, store: Outside, shape: Callable[[DataFrame], DataFrame]):
        self.store, self.shape = store, shape

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        ship_package(df.sparkSession)
        store = self.store
        self.shape(df).foreachPartition(lambda rows: send(store, rows))


def hash_fields(name: str, field: str) -> Callable[[DataFrame], DataFrame]:
    """key, field and value: one field of a hash per row, holding the row as JSON."""
    return lambda df: df.select(F.lit(name).alias("key"), F.col(field).alias("field"), F.to_json(F.struct("*")).alias("value"))


def set_members(key: str, member: str, score: str) -> Callable[[DataFrame], DataFrame]:
    """key, member and score of sorted sets."""
    return lambda df: df.select(F.col(key).alias("key"), F.col(member).alias("member"), F.col(score).alias("score"))


def documents(key: str) -> Callable[[DataFrame], DataFrame]:
    """_id and document: replaced as a whole or inserted."""
    return lambda df: df.select(F.col(key).alias("_id"), F.struct("*").alias("document"))


def cells(row_key: str, qualifier: str, value: str, family: str = "cf") -> Callable[[DataFrame], DataFrame]:
    """row_key, family, qualifier and value of single cells."""
    return lambda df: df.select(F.col(row_key).alias("row_key"), F.lit(family).alias("family"), F.col(qualifier).alias("qualifier"), F.col(value).alias("value"))


def points(metric: str, tags: list[str], ts: str, value: str) -> Callable[[DataFrame], DataFrame]:
    """metric, tags, time in milliseconds and value of time series. Points with the same metric, tags and time replace each other."""
    return lambda df: df.select(F.col(metric).alias("metric"), F.struct(*tags).alias("tags"), F.unix_millis(ts).alias("time"), F.col(value).alias("value"))
