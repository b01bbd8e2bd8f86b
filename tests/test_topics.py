"""Topics as sources, through a client that serves made-up messages from memory."""

from datetime import datetime, timedelta, timezone

import pytest

from eventide.plans import app_events, shop
from eventide.sources.topics import Topic, TopicReader
from eventide.streaming import jobs, replay
from eventide.streaming.sinks import AppendTable, KeyedTable
from tests.sql_check import normalized, same_rows

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


class Messages:
    """{partition: {offset: value}}; offsets below `expired` are gone."""

    def __init__(self, held: dict, expired: int = 0):
        self.held, self.expired = held, expired

    def offsets(self):
        return {p: (max(min(values), self.expired), max(values) + 1) for p, values in self.held.items()}

    def read(self, partition, start, end):
        for offset in sorted(self.held[partition]):
            if max(start, self.expired) <= offset < end:
                yield offset, START + timedelta(seconds=offset), self.held[partition][offset]


FIRST = {0: {3: "{}", 4: "", 9: "x"}, 1: {0: None}}
MORE = {0: FIRST[0] | {10: "y", 15: "z"}, 1: {0: None, 1: "a"}, 2: {7: "new partition"}}


def test_replay_goes_on_where_it_stopped(spark, tmp_path):
    run = lambda held: sorted(tuple(r) for r in replay.replay(spark, {"t": Topic(Messages(held))}, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).collect())
    assert run(FIRST) == [("t", 0, 3, 9, 3, 4, 10), ("t", 1, 0, 0, 1, 0, 1)]
    later = [("t", 0, 3, 15, 5, 8, 16), ("t", 1, 0, 1, 2, 0, 2), ("t", 2, 7, 7, 1, 0, 8)]
    assert run(MORE) == later
    assert run(MORE) == later  # nothing is read twice


def test_expired_offsets_stop_the_replay(spark, tmp_path):
    run = lambda client: replay.replay(spark, {"t": Topic(client)}, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    run(Messages(FIRST))
    with pytest.raises(Exception, match="Offsets 10 to 15 of partition 0 are needed, but the topic holds 12 to 15"):
        run(Messages({0: MORE[0], 1: FIRST[1]}, expired=12))


def test_ranges_are_split_and_checked():
    reader = TopicReader(Messages({0: {0: "a", 250_000: "b"}}))
    ranges = [(r.start, r.end) for r in reader.partitions({"0": 0}, {"0": 250_001})]
    assert ranges == [(0, 100_000), (100_000, 200_000), (200_000, 250_001)] and reader.partitions({"0": 250_001}, {"0": 250_001}) == []
    with pytest.raises(ValueError, match="before the position"):
        reader.partitions({"0": 300_000}, {"0": 250_001})


def held_by(rows, value) -> Messages:
    held = {}
    for r in rows:
        held.setdefault(r.topic_partition, {})[r.kafka_offset] = value(r)
    return Messages(held)


def test_message_jobs_accept_a_topic(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    rows = spark.read.parquet(f"{data}/access_messages.parquet").collect()
    sink = str(tmp_path / "messages")
    jobs.event_province_counts(spark, {"access_messages": Topic(held_by(rows, lambda r: r.value))}, sink, str(tmp_path / "a")).awaitTermination()
    want = app_events.event_province_counts(spark, data)
    assert same_rows(normalized(KeyedTable(sink, ["level", "event", "province"]).read(spark).select(*want.columns).collect()), normalized(want.collect()))


def test_fields_of_a_message_land_as_columns(spark, data_root, tmp_path):
    import json
    data = f"{data_root}/odd"
    rows = spark.read.parquet(f"{data}/browse_events.parquet").collect()
    fields = ["user_id", "event_time", "event_type", "product_id", "product_price", "order_id"]
    sink = str(tmp_path / "events")
    jobs.event_time_split(spark, {"browse_events": Topic(held_by(rows, lambda r: json.dumps({f: r[f] for f in fields})))}, sink, str(tmp_path / "b")).awaitTermination()
    want = shop.event_time_split(spark, data)
    assert same_rows(normalized(AppendTable(sink).read(spark).select(*want.columns).collect()), normalized(want.collect()))
