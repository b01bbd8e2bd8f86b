"""Calls to external services from executors, batched per partition.

Distinct request keys are computed first (one call per key, not per row); each task then
calls the service with a bounded thread pool and a timeout, and the answers are joined
back. Clients are plain callables so a job can use HTTP, a test can use an in-process
fake, and the number of concurrent calls per task stays bounded.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.session import ensure_checkpoint_dir, ship_package

#: Messages that a task turns into Python texts at once.
SENT_ROWS = 256


def http_get(url: str, timeout: float = 10.0) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of a GET; error is the failure text when no response came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        return e.code, None, None
    except Exception as e:  # network failures and timeouts are answers, not job failures
        return None, None, type(e).__name__


def http_post(url: str, body: str, timeout: float = 10.0) -> int | None:
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as r:
            return r.status
    except urllib.error.HTTPError as e:
        return e.code
    except Exception:
        return None


def call_per_key(df: DataFrame, keys: Sequence[str], call: Callable[..., dict], out_schema: str,
                 concurrency: int = 10) -> DataFrame:
    """Add the fields of `out_schema` from `call(**key_values)` for every row.

    Keys are deduplicated before the calls; at most `concurrency` calls run at once per
    task. A call that raises gives null fields.
    """
    ship_package(df.sparkSession)
    distinct = df.select(*keys).dropDuplicates()
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema.fields)
    out_fields = [f.split()[0].strip("`") for f in out_schema.split(",")]

    def safe(kw):
        try:
            return call(**kw) or {}
        except Exception:
            return {}

    def run(batches):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                answers = list(pool.map(safe, rows))
                out = pdf.copy()
                for f in out_fields:
                    out[f] = [a.get(f) for a in answers]
                yield out
    answered = distinct.mapInPandas(run, f"{key_schema}, {out_schema}")
    return df.join(answered, list(keys), "left")


def with_retries(send: Callable[[], int | None], attempts: int, backoff_s: float = 0.0) -> tuple[bool, int, int | None]:
    """(delivered, attempts used, last status) of a send retried until HTTP 200."""
    status = None
    for i in range(1, attempts + 1):
        status = send()
        if status == 200:
            return True, i, status
        if backoff_s:
            time.sleep(backoff_s * i)
    return False, attempts, status


def deliver(df: DataFrame, body: str, post: Callable[[str], int | None], attempts: int = 3,
            concurrency: int = 10) -> DataFrame:
    """Send each row's `body` now, retrying a bounded number of times; adds delivered,
    attempts and last_status. The outcome is stored, so reading it, whole or split into
    delivered rows and dead letters, sends nothing again."""
    ensure_checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)

    def run(batches):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, SENT_ROWS):
                    part = batch.slice(start, SENT_ROWS)
                    res = list(pool.map(lambda b: with_retries(lambda: post(b), attempts), part.column(body).to_pylist()))
                    outcome = [pa.array([r[k] for r in res], kind) for k, kind in enumerate((pa.bool_(), pa.int32(), pa.int32()))]
                    yield pa.RecordBatch.from_arrays([*part.columns, *outcome], [*part.schema.names, "delivered", "attempts", "last_status"])
        pa.default_memory_pool().release_unused()  # the worker lives on, beside others that need the memory
    return df.mapInArrow(run, f"{schema}, delivered boolean, attempts int, last_status int").checkpoint()


def json_field(text: str | None, *path: str):
    """A field of a JSON document, or None."""
    try:
        v = json.loads(text)
        for p in path:
            v = v[p] if isinstance(v, dict) else v[int(p)]
        return v
    except Exception:
        return None
