"""Replaying topics from their earliest offset, with an account of what each partition delivered."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.topics import Topic, topic_stream
from eventide.streaming.runner import start
from eventide.streaming.sinks import AppendTable

TOPICS = ["access_messages", "order_changes", "tracking_batches", "case_reports", "browse_events"]


def account_messages(spark: SparkSession, topic: str | Topic, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Reads a topic and stores, per batch and partition, which offsets came and how many messages they were."""
    table = AppendTable(sink)

    def write(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df.groupBy("topic_partition").agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                                                            F.count_distinct("kafka_offset").alias("messages")), batch_id)
    return start(topic_stream(spark, topic).select("topic_partition", "kafka_offset"), write, checkpoint, "append", trigger)


def delivered(spark: SparkSession, sink: str) -> DataFrame:
    """One row per partition: first_offset, last_offset, messages, missing_offsets (gaps are normal) and next_offset.

    Batches hold different offsets, so their numbers add up.
    """
    last = F.max("last_offset")
    return (AppendTable(sink).read(spark).groupBy("topic_partition")
            .agg(F.min("first_offset").alias("first_offset"), last.alias("last_offset"), F.sum("messages").alias("messages"))
            .withColumns({"missing_offsets": F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"), "next_offset": F.col("last_offset") + 1}))


def check_position(query: StreamingQuery, account: DataFrame) -> None:
    """Fails unless the query's checkpoint stands right behind the last delivered message of every partition.

    Topics have few partitions, so their positions are compared here.
    """
    position = json.loads(query.lastProgress.json)["sources"][0]["endOffset"]
    position = json.loads(position) if isinstance(position, str) else position
    if len(position) == 1 and isinstance(inner := next(iter(position.values())), dict):
        position = inner  # the Kafka connector keeps positions by topic
    reached = {str(r.topic_partition): r.next_offset for r in account.collect()}
    if wrong := {p: (o, reached.get(p)) for p, o in position.items() if reached.get(p, o) != o}:
        raise ValueError(f"Checkpoint and delivered messages differ, by partition: {wrong}")


def replay(spark: SparkSession, topics: dict[str, str | Topic], sink: str, checkpoint: str) -> DataFrame:
    """Reads topics to their present end, from the checkpoint or else the earliest offset: the account of all, by topic."""
    accounts = []
    for name, topic in topics.items():
        query = account_messages(spark, topic, f"{sink}/{name}", f"{checkpoint}/{name}")
        query.awaitTermination()
        account = delivered(spark, f"{sink}/{name}")
        if query.lastProgress:
            check_position(query, account)
        accounts.append(account.select(F.lit(name).alias("topic"), "*"))
    first, *others = accounts
    for other in others:
        first = first.unionAll(other)
    return first


TOPIC_REPLAY_SQL = " union all ".join(f"""
select '{topic}' topic, topic_partition, min(kafka_offset) first_offset, max(kafka_offset) last_offset, count(distinct kafka_offset) messages,
  max(kafka_offset) - min(kafka_offset) + 1 - count(distinct kafka_offset) missing_offsets, max(kafka_offset) + 1 next_offset
from {topic} group by topic_partition""" for topic in TOPICS)


def main(argv: list[str] | None = None) -> None:
    """python -m eventide.streaming.replay --topic NAME=kafka://host:port/topic ... --sink DIR --checkpoint DIR"""
    import argparse

    from eventide.session import build_session
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--topic", action="append", required=True, help="name=address; repeat per topic")
    parser.add_argument("--sink", required=True)
    parser.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    replay(build_session("eventide-replay"), dict(t.split("=", 1) for t in args.topic), args.sink, args.checkpoint).show(1000, False)


if __name__ == "__main__":
    main()
