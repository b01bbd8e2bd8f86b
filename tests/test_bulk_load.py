"""Labelled loads into a made-up table store that keeps each label once and sometimes loses its answer."""

import io
import json
import sqlite3

import pytest
from pyspark.sql import functions as F

from eventide.plans import feeds
from eventide.streaming import jobs
from eventide.streaming.bulk_load import BulkLoad, HttpLoader, SameRequest, labelled_chunks
from eventide.streaming.outside import Outside
from tests.streaming_replay import split_into_files


def table_store(path: str, broken_after: int | None = None) -> Outside:
    """broken_after: chunks that the store takes before it stops answering."""
    class Client:
        def __init__(self):
            self.db = sqlite3.connect(path, timeout=60)
            self.db.execute("CREATE TABLE IF NOT EXISTS loads (label TEXT PRIMARY KEY, body TEXT)")

        def write(self, rows):
            (row,) = rows
            have = self.db.execute("SELECT count(*) FROM loads").fetchone()[0]
            if broken_after is not None and have >= broken_after:
                raise ConnectionError
            with self.db:
                new = self.db.execute("INSERT OR IGNORE INTO loads VALUES (?, ?)", (row["label"], bytes(row["body"]).decode())).rowcount
            if new and have % 3 == 0:
                raise ConnectionError  # stored, but the answer is lost

        def close(self):
            self.db.close()
    return Outside(Client, tries=3, wait_s=0.0)


def loaded(path: str) -> list[dict]:
    with sqlite3.connect(path) as db:
        return [row for (body,) in db.execute("SELECT body FROM loads") for row in json.loads(body)]


def test_chunks_hold_every_row_once_within_their_size(spark):
    sizes = [0, 5, 5, 400, 7, 7, 90, 90, 1]
    df = spark.createDataFrame([(k, "é" * n if n else None) for k, n in enumerate(sizes)], "k long, text string").coalesce(1)
    chunks = labelled_chunks(df, "job-1", 250).collect()
    parts = [json.loads(c.body) for c in chunks]
    assert [r["k"] for part in parts for r in part] == list(range(len(sizes))) and parts[0][0] == {"k": 0, "text": None}
    assert len({c.label for c in chunks}) == len(chunks) > 3
    assert all(len(c.body) <= 250 or len(part) == 1 for c, part in zip(chunks, parts))
    assert labelled_chunks(df.limit(0), "job-1").count() == 0


def test_repeated_batch_sends_the_same_chunks(spark, tmp_path):
    rows = spark.range(1000).withColumn("text", F.lit("same"))
    path, staging = str(tmp_path / "kept.db"), str(tmp_path / "staging")
    with pytest.raises(Exception, match="ConnectionError"):
        BulkLoad(table_store(path, broken_after=4), staging, 2000).write_batch(rows.repartition(3), 7)
    assert 0 < len(loaded(path)) < 1000
    # After a restart the same batch comes in other partitions and another order.
    again = BulkLoad(table_store(path), staging, 2000)
    again.write_batch(rows.repartition(5).orderBy(F.desc("id")), 7)
    again.write_batch(rows.limit(0), 8)
    again.write_batch(rows.withColumn("id", F.col("id") + 1000), 9)
    assert sorted(r["id"] for r in loaded(path)) == list(range(2000))
    assert sorted(p.name for p in (tmp_path / "staging").iterdir()) == ["batch_id=7", "batch_id=9"]


def test_tracking_events_are_loaded_once(spark, data_root, tmp_path):
    source = split_into_files(spark, f"{data_root}/odd/tracking_batches.parquet", str(tmp_path / "src"), "kafka_offset", 2)
    path = str(tmp_path / "kept.db")
    jobs.tracking_events_load(spark, {"tracking_batches": source}, table_store(path), str(tmp_path / "check"), max_files=5).awaitTermination()
    key = lambda r: (r["topic_partition"], r["kafka_offset"], r["position"], r["id"], r["page_title"])
    want = [key(r) for r in feeds.tracking_events_load(spark, f"{data_root}/odd").collect()]
    assert want and sorted(map(key, loaded(path)), key=str) == sorted(want, key=str)


def test_answers_of_the_http_interface(monkeypatch):
    sent, answers = [], [{"Status": "Success"}, {"Status": "Label Already Exists", "ExistingJobStatus": "FINISHED"},
                         {"Status": "Label Already Exists", "ExistingJobStatus": "RUNNING"}, {"Status": "Fail", "Message": "too many filtered rows"}]
    loader = HttpLoader("http://front/api/shop/events/_stream_load", "me", "secret")
    monkeypatch.setattr(loader.opener, "open", lambda request, timeout: sent.append(request) or io.BytesIO(json.dumps(answers[len(sent) - 1]).encode()))
    loader.write([{"label": "a", "body": b"[1]"}, {"label": "b", "body": b"[2]"}])
    for message in ("Already Exists", "too many"):
        with pytest.raises(ConnectionError, match=message):
            loader.write([{"label": "c", "body": b"[3]"}])
    assert [r.get_header("Label") for r in sent] == ["a", "b", "c", "c"] and sent[0].get_method() == "PUT"
    moved = SameRequest().redirect_request(sent[0], None, 307, "", {}, "http://me:secret@back:8040/api/shop/events/_stream_load")
    assert (moved.host, moved.data, moved.get_method(), moved.headers) == ("back:8040", b"[1]", "PUT", sent[0].headers)
