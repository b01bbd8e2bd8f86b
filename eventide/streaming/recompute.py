"""Exact streaming for order-dependent results by recomputing only the keys a micro-batch
touched.

Each micro-batch is appended to a history table (partitioned by a hash bucket of the key,
so reading the touched keys back prunes partitions), the batch job is rerun over the
full history of the touched keys only, and each key's complete result replaces the
previous one in a KeyedTable (one row per key holding its result rows). Late rows are
therefore always placed correctly, and a replayed batch rewrites the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from eventide.streaming.sinks import KeyedTable, _batch_path

BUCKETS = 256


class History:
    """Rows seen so far, written per batch id and bucketed by key hash."""

    def __init__(self, path: str, key: str, buckets: int = BUCKETS):
        self.path, self.key, self.buckets = path, key, buckets

    def append(self, df: DataFrame, batch_id: int) -> None:
        b = F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets))
        df.withColumn("_bucket", b).write.mode("overwrite").partitionBy("_bucket") \
            .parquet(_batch_path(self.path, batch_id))

    def for_keys(self, touched: DataFrame, upto_batch: int) -> DataFrame:
        """History rows of the touched keys. The touched buckets (at most `buckets` small
        numbers) are listed first, so the scan reads only their partition folders."""
        spark = touched.sparkSession
        keys = touched.select(self.key).distinct().withColumn(
            "_bucket", F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)))
        buckets = [r[0] for r in keys.select("_bucket").distinct().collect()]
        hist = spark.read.parquet(self.path).filter(
            (F.col("batch_id") <= upto_batch) & F.col("_bucket").isin(buckets))
        return hist.join(keys, ["_bucket", self.key], "left_semi").drop("_bucket", "batch_id")


def per_key_results(history_path: str, sink: str, key: str, compute: Callable[[DataFrame], DataFrame]):
    """foreachBatch writer: history append, recompute touched keys, replace their results."""
    history = History(history_path, key)
    results = KeyedTable(sink, [key])

    def write(df: DataFrame, batch_id: int) -> None:
        history.append(df, batch_id)
        rows = history.for_keys(df, batch_id)
        out = compute(rows)
        cols = [c for c in out.columns if c != key]
        packed = out.groupBy(key).agg(F.collect_list(F.struct(*cols)).alias("rows"))
        touched = df.select(key).distinct()
        # Keys that now have no result rows still replace their previous result with an empty one.
        full = touched.join(packed, key, "left").withColumn(
            "rows", F.coalesce(F.col("rows"), F.array().cast(packed.schema["rows"].dataType)))
        results.write_batch(full, batch_id)
    return write


def read_results(spark, sink: str, key: str) -> DataFrame:
    current = KeyedTable(sink, [key]).read(spark)
    return current.select(key, F.inline("rows"))
