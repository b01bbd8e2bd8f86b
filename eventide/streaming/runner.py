"""Starting streaming queries: Parquet-folder sources, foreachBatch sinks, checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.tables import stream


def read(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming source over a folder of Parquet files (new files are new input)."""
    return stream(spark, path, max_files_per_trigger)


def start(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
          mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run `df` into `write_batch` with the checkpoint at `checkpoint`.

    `trigger` is passed to DataStreamWriter.trigger, e.g. {"processingTime": "5 seconds"}
    or {"availableNow": True} (the default: process what is there, then stop).
    """
    writer = (df.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()
