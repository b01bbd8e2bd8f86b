"""Loads into analytics databases: JSON arrays of bounded size, each under a label that the database accepts once.

A batch is cut into chunks and stored before any is sent, so that a repeated batch sends the same rows
under the same labels, however its tasks fall. The database then knows the chunks that it has.
"""

from __future__ import annotations

import base64
import hashlib
import json
import urllib.request
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventide.session import ship_package
from eventide.streaming.outside import Outside, send
from eventide.streaming.sinks import _batch_path, _fs_exists

#: Bytes of a chunk; only a single row may be larger.
CHUNK_BYTES = 4 << 20
CHUNKS = "label string, body binary"
JSON_FORM = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
#: Chunks are large values: Parquet looks at its memory after each one.
STAGED = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def labelled_chunks(df: DataFrame, name: str, max_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Columns label and body: all rows as JSON arrays. A label tells its chunk's name, place and content."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, rows, size = TaskContext.get().partitionId(), 0, [], 2

        def chunk() -> pa.RecordBatch:
            body = b"[" + b",".join(rows) + b"]"
            label = f"{name}-{task}-{made}-{hashlib.md5(body).hexdigest()}"
            return pa.RecordBatch.from_arrays([pa.array([label]), pa.array([body], pa.binary())], ["label", "body"])

        for batch in batches:
            for row in batch.column(0):
                row = row.as_py()
                if rows and size + len(row) > max_bytes:
                    yield chunk()
                    made, rows, size = made + 1, [], 2
                rows.append(row)
                size += len(row) + 1
        if rows:
            yield chunk()

    return df.select(F.to_json(F.struct("*"), JSON_FORM).cast("binary")).mapInArrow(pack, CHUNKS)


class BulkLoad:
    """Micro-batches loaded into a store whose client takes rows of label and body, and skips labels that it has.

    staging: a shared folder for the chunks of the current batch.
    """

    def __init__(self, store: Outside, staging: str, max_bytes: int = CHUNK_BYTES):
        self.store, self.staging, self.max_bytes = store._replace(group=1), staging, max_bytes
        self._stored: str | None = None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        ship_package(spark)
        path = _batch_path(self.staging, batch_id)
        if self._stored not in (None, path):  # the next batch starts only once Spark has recorded the last one
            old = spark._jvm.org.apache.hadoop.fs.Path(self._stored)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
            self._stored = None
        if not _fs_exists(spark, f"{path}/_SUCCESS"):
            query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
            labelled_chunks(df, f"{query}-{batch_id}", self.max_bytes).write.mode("overwrite").options(**STAGED).parquet(path)
            self._stored = path
        store = self.store
        spark.read.schema(CHUNKS).parquet(path).foreachPartition(lambda rows: send(store, rows))


class SameRequest(urllib.request.HTTPRedirectHandler):
    """Follows the database from the node that was asked to the node that loads, with the same request."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        url = urlsplit(newurl)
        plain = url._replace(netloc=url.netloc.rpartition("@")[2]).geturl()
        return urllib.request.Request(plain, req.data, req.headers, method=req.get_method())


class HttpLoader:
    """Puts chunks into one table over the HTTP load interface that StarRocks and Doris share.

    url: `http://host:port/api/database/table/_stream_load`.
    """

    def __init__(self, url: str, user: str = "root", password: str = "", timeout: float = 600.0):
        self.url, self.timeout = url, timeout
        self.headers = {"Authorization": "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode(),
                        "Expect": "100-continue", "Format": "json", "Strip_outer_array": "true"}
        self.opener = urllib.request.build_opener(SameRequest)

    def write(self, rows: list[dict]) -> None:
        for row in rows:
            request = urllib.request.Request(self.url, bytes(row["body"]), self.headers | {"Label": row["label"]}, method="PUT")
            with self.opener.open(request, timeout=self.timeout) as response:
                answer = json.load(response)
            # A label that is still being loaded may yet fail, so it is asked for again.
            known = answer["Status"] == "Label Already Exists" and answer.get("ExistingJobStatus") == "FINISHED"
            if not known and answer["Status"] not in ("Success", "Publish Timeout"):
                raise ConnectionError(f"{row['label']}: {answer['Status']}: {answer.get('Message')}")

    def close(self) -> None:
        self.opener.close()


def http_table(url: str, **login: str) -> Outside:
    """A table by its load address, with user and password."""
    return Outside(lambda: HttpLoader(url, **login))
