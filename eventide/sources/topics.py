"""Message topics as streaming sources.

A topic is named by its address, `kafka://host:port/topic`, and read by Spark's Kafka connector, or it
is a `Topic` around a client for any other log of numbered messages. Both start at the earliest
offset of every partition, keep their position in the checkpoint, take gaps between offsets as
normal, and fail when the checkpoint's position is no longer in the topic. Both give the columns of a
landed table: topic_partition, kafka_offset, kafka_time and value, or fields read from the value.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import count
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventide.session import ship_package
from eventide.sources.files import read_kafka

SCHEMA = "topic_partition int, kafka_offset long, kafka_time timestamp, value string"
#: Offsets read by one task.
TASK_OFFSETS = 100_000
#: Tables whose messages are objects with these fields, and land as columns.
FIELDS = {"browse_events": "user_id string, event_time string, event_type string, product_id string, product_price int, order_id string"}

_numbers = count()


class Client(Protocol):
    """Reads one topic; tasks get their own copy."""

    def offsets(self) -> dict[int, tuple[int, int]]:
        """For each partition, the earliest offset that it still holds and the one after its last."""

    def read(self, partition: int, start: int, end: int) -> Iterator[tuple[int, datetime, str | None]]:
        """Offset, arrival time and value of the messages from `start` up to, not including, `end`."""


class Topic(NamedTuple):
    client: Client


class _Range(InputPartition):
    def __init__(self, partition: int, start: int, end: int):
        self.partition, self.start, self.end = partition, start, end


class TopicReader(DataSourceStreamReader):
    """Positions are kept as {partition: next offset}."""

    def __init__(self, client: Client):
        self.client = client

    def initialOffset(self) -> dict:
        return {str(p): earliest for p, (earliest, _) in self.client.offsets().items()}

    def latestOffset(self) -> dict:
        return {str(p): end for p, (_, end) in self.client.offsets().items()}

    def partitions(self, start: dict, end: dict) -> list[_Range]:
        held, ranges = self.client.offsets(), []
        for partition, stop in sorted((int(p), o) for p, o in end.items()):
            earliest, last = held.get(partition, (stop, stop))
            begin = start.get(str(partition), earliest)  # a new partition is read from its beginning
            if begin < stop and (begin < earliest or stop > last):
                raise ValueError(f"Offsets {begin} to {stop - 1} of partition {partition} are needed, but the topic holds {earliest} to {last - 1}")
            if begin > stop:
                raise ValueError(f"Partition {partition} ends at offset {stop}, before the position {begin} of the checkpoint")
            ranges += [_Range(partition, at, min(at + TASK_OFFSETS, stop)) for at in range(begin, stop, TASK_OFFSETS)]
        return ranges

    def read(self, partition: _Range) -> Iterator[tuple]:
        for offset, arrived, value in self.client.read(partition.partition, partition.start, partition.end):
            yield partition.partition, offset, arrived, value

    def commit(self, end: dict) -> None:
        pass


def topic_stream(spark: SparkSession, source: str | Topic, table: str | None = None) -> DataFrame:
    """The messages of a topic, as the landed table of that name would hold them."""
    if isinstance(source, Topic):
        rows = _client_stream(spark, source.client)
    else:
        servers, _, topic = source.removeprefix("kafka://").partition("/")
        rows = read_kafka(spark, servers, topic, "earliest")
    if table not in FIELDS:
        return rows
    return rows.select("topic_partition", "kafka_offset", "kafka_time", F.from_json("value", FIELDS[table]).alias("_value")).select(
        "topic_partition", "kafka_offset", "kafka_time", "_value.*")


def _client_stream(spark: SparkSession, client: Client) -> DataFrame:
    ship_package(spark)
    label = f"topic_{next(_numbers)}"

    class TopicSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return label

        def schema(self) -> str:
            return SCHEMA

        def streamReader(self, schema) -> TopicReader:
            return TopicReader(client)

    spark.dataSource.register(TopicSource)
    return spark.readStream.format(label).load()


def is_topic(source) -> bool:
    return isinstance(source, Topic) or str(source).startswith("kafka://")
