"""Jobs that talk to external services: link checking, reverse geocoding, coordinate
filling, message delivery and paged API ingestion. Service clients are parameters
(callables), defaulting to plain HTTP against a configured base URL."""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.joins import latest_per_key
from eventide.operators.remote import call_per_key, deliver, http_get, http_post, json_field
from eventide.session import ensure_checkpoint_dir, ship_package



# --- dead links ----------------------------------------------------------------------

def link_status(url: str, fetch: Callable = http_get, timeout: float = 10.0) -> dict:
    try:
        status, body, error = fetch(url, timeout)
    except Exception as e:  # a check that breaks off found no working page
        status, body, error = None, None, type(e).__name__
    if error:
        reason = "timeout" if "timeout" in error.lower() else "failed"
    elif status != 200:
        reason = "status"
    elif body is None or not body.strip():
        reason = "blank"
    else:
        reason = None
    return {"status": status, "reason": reason}


def dead_links_frame(pages: DataFrame, fetch: Callable = http_get, timeout: float = 10.0,
                     concurrency: int = 10) -> DataFrame:
    """URLs that fail, time out, answer other than 200, or answer with a blank body."""
    checked = call_per_key(pages.select("url").filter(F.col("url").isNotNull()), ["url"],
                           lambda url: link_status(url, fetch, timeout), "status int, reason string", concurrency)
    return checked.filter(F.col("reason").isNotNull()).dropDuplicates(["url"])


# --- geocoding -------------------------------------------------------------------------

def reverse_geocode_http(base_url: str, timeout: float = 3.0) -> Callable:
    """Client for a reverse-geocoding service answering {"province": ...} for lon/lat."""
    def call(longitude, latitude):
        status, body, _ = http_get(f"{base_url}?location={longitude},{latitude}", timeout)
        province = json_field(body, "province") if status == 200 and body else None
        return {"province": province or None}
    return call


def remote_geocode_frame(reports: DataFrame, geocode: Callable, concurrency: int = 10) -> DataFrame:
    """Province of each position report via the service; null on a non-200 or empty reply."""
    pos = reports.select("sim_no", "send_time", "longitude", "latitude")
    located = call_per_key(pos.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()),
                           ["longitude", "latitude"], geocode, "province string", concurrency)
    missing = pos.filter(F.col("longitude").isNull() | F.col("latitude").isNull()) \
        .withColumn("province", F.lit(None).cast("string"))
    return located.unionByName(missing)


def forward_geocode_http(base_url: str, timeout: float = 3.0) -> Callable:
    """Client for a place search answering {"results": [{"location": "lon,lat"}, ...]}."""
    def call(query):
        status, body, _ = http_get(f"{base_url}?q={urllib.parse.quote(query)}", timeout)
        loc = json_field(body, "results", "0", "location") if status == 200 else None
        return {"location": loc}
    return call


def fill_missing_coordinates_frame(rows: DataFrame, name: str, geocode: Callable, concurrency: int = 10) -> DataFrame:
    """Rows without a longitude get the first longitude and latitude the search returns for
    their punctuation-stripped name; other rows are unchanged."""
    clean = F.regexp_replace(F.col(name), r"[^\p{L}\p{N}_\s]", "")
    need = rows.filter(F.col("longitude").isNull()).withColumn("_query", clean)
    found = call_per_key(need, ["_query"], lambda _query: geocode(_query), "location string", concurrency)
    filled = found.withColumn("longitude", F.coalesce(F.col("longitude"), F.expr("try_cast(split(location, ',')[0] as double)"))) \
        .withColumn("latitude", F.when(F.col("location").isNotNull(),
                                       F.expr("try_cast(split(location, ',')[1] as double)")).otherwise(F.col("latitude"))) \
        .drop("_query", "location")
    return rows.filter(F.col("longitude").isNotNull()).unionByName(filled)


# --- delivery -------------------------------------------------------------------------

def movie_message_delivery_frame(messages: DataFrame, post: Callable[[str], int | None], msg_type: str = "movie",
                                 attempts: int = 3) -> DataFrame:
    """POST the body of each message of one type with bounded retries; rows with
    delivered = false form the dead-letter table."""
    chosen = messages.filter(F.col("msgType") == msg_type)
    return deliver(chosen, "body", post, attempts)


def post_http(url: str, timeout: float = 10.0) -> Callable[[str], int | None]:
    return lambda body: http_post(url, body, timeout)


# --- paged API ---------------------------------------------------------------------------

#: Rows of many pages that a task hands to Spark at once.
FRAME_ROWS = 5_000


def paged_api_frame(spark: SparkSession, fetch_page: Callable[[int, int], dict], row_schema: str,
                    page_size: int = 20, attempts: int = 3) -> DataFrame:
    """Ingest a paged API answering {"rows": [...]} until a page is short or empty.

    Pages are fetched in parallel, in rounds of twice as many pages each, and stored, so every
    page is asked for once. A page that fails is tried again; one that keeps failing fails the
    job, as its rows would be missing.
    """
    ship_package(spark)
    folder = f"{ensure_checkpoint_dir(spark)}/pages-{uuid.uuid4().hex}"
    names = [f.split()[0].strip("`") for f in row_schema.split(",")]

    def fetch(number: int) -> list[dict]:
        for attempt in range(attempts):
            try:
                return fetch_page(number, page_size)["rows"] or []
            except Exception:
                if attempt == attempts - 1:
                    raise

    def frame(rows: list[dict]) -> pd.DataFrame:
        columns = {f: [r.get(f) for r in rows] for f in [*names, "page", "page_rows"]}
        # Whole numbers beside nulls stay exact as objects.
        return pd.DataFrame({f: pd.Series(v, dtype=object if None in v else None) for f, v in columns.items()})

    def run(batches):
        read = []
        for number in (int(n) for pdf in batches for n in pdf["id"]):
            rows = fetch(number)
            # A page without rows still reports that it was read.
            read += [r | {"page": number, "page_rows": len(rows)} for r in rows or [{}]]
            if len(rows) < page_size:
                break  # the task's other pages lie behind the end
            if len(read) >= FRAME_ROWS:
                yield frame(read)
                read = []
        if read:
            yield frame(read)

    start, width, last = 1, 16, None
    while last is None:
        path = f"{folder}/{start}"
        (spark.range(start, start + width, numPartitions=max(16, min(width // 64, 4 * spark.sparkContext.defaultParallelism), width // 4096))
         .mapInPandas(run, f"{row_schema}, page long, page_rows long").write.parquet(path))
        last = spark.read.parquet(path).filter(F.col("page_rows") < page_size).agg(F.min("page")).first()[0]
        start, width = start + width, 2 * width
    return spark.read.parquet(f"{folder}/*").filter((F.col("page") <= last) & (F.col("page_rows") > 0)).drop("page_rows")


def upsert_by_code(rows: DataFrame, code: str = "reqCode", order: str = "page") -> DataFrame:
    """One row per request code, the last page's row winning."""
    cols = [c for c in rows.columns if c != code]
    return latest_per_key(rows, [code], [order], cols)
