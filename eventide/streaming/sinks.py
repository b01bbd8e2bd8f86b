"""Idempotent micro-batch sinks for `foreachBatch`.

Every sink writes a micro-batch under its batch id with overwrite semantics, so a batch
that Spark replays after a failure rewrites the same place instead of adding rows
twice. Readers assemble the current table from the batch folders:

* AppendTable   all rows of all batches (alerts, decoded rows, messages).
* KeyedTable    the last written row per key (upserts, deletes by flag).
* LedgerTable   only batches whose commit marker exists, so a batch becomes visible
                as a whole after it committed, and a committed batch is never redone.

Paths may be any Hadoop file system URI; existence checks go through the Hadoop
FileSystem of the active session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

BATCH_COL = "batch_id"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


class AppendTable:
    """Rows appended per micro-batch, exactly once per batch id."""

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path
        self.fmt = fmt

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(self.fmt).save(_batch_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path).drop(BATCH_COL)


class KeyedTable:
    """Upsert target: the current row of a key is the one written by the latest batch.

    `deleted` names a boolean column; a key whose latest row has it true is absent.
    `compact(upto)` writes the current table as a snapshot; readers then start from the
    newest snapshot and apply only the batches after it, so reads stay proportional to
    the table plus recent changes rather than to the whole change history.
    """

    def __init__(self, path: str, keys: Sequence[str], deleted: str | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.deleted = deleted

    @property
    def _snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        if not _fs_exists(spark, self._snapshots):
            return None
        jvm = spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self._snapshots)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(root)
                if st.getPath().getName().startswith("upto=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
        return max(done) if done else None

    def _rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        snap = self._latest_snapshot(spark)
        parts = []
        if _fs_exists(spark, self.path):
            changes = spark.read.parquet(self.path)
            if snap is not None:
                changes = changes.filter(F.col(BATCH_COL) > snap)
            if upto is not None:
                changes = changes.filter(F.col(BATCH_COL) <= upto)
            parts.append(changes)
        if snap is not None:
            base = spark.read.parquet(f"{self._snapshots}/upto={snap}").withColumn(BATCH_COL, F.lit(snap))
            parts.append(base.select(*parts[0].columns) if parts else base)
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = rows.withColumn("_r", F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COL))))
        return latest.filter(F.col("_r") == 1).drop("_r", BATCH_COL)

    def read(self, spark: SparkSession) -> DataFrame:
        out = self._rows(spark)
        if out is not None and self.deleted:
            out = out.filter(~F.col(self.deleted)).drop(self.deleted)
        return out

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of batch `upto` as a snapshot (deleted keys kept as tombstones
        until then, dropped from the snapshot)."""
        current = self._rows(spark, upto)
        if current is None:
            return
        if self.deleted:
            current = current.filter(~F.col(self.deleted))
        current.write.mode("overwrite").parquet(f"{self._snapshots}/upto={upto}")


class LedgerTable:
    """Exactly-once delivery: rows are staged per batch, then a commit marker publishes
    the batch; a batch whose marker is complete is skipped on replay. Batches are told
    apart by the streaming query too, so a new checkpoint can write to an old table."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        marker = _batch_path(f"{self.path}/commits/query_id={query}", batch_id)
        if _fs_exists(spark, f"{marker}/_SUCCESS"):
            return
        df.write.mode("overwrite").parquet(_batch_path(f"{self.path}/data/query_id={query}", batch_id))
        spark.createDataFrame([(True,)], "committed boolean").coalesce(1).write.mode("overwrite").parquet(marker)

    def read(self, spark: SparkSession) -> DataFrame:
        batch = ["query_id", BATCH_COL]
        committed = spark.read.parquet(f"{self.path}/commits").select(*batch).distinct()
        return spark.read.parquet(f"{self.path}/data").join(committed, batch, "left_semi").drop(*batch)


class MessageTopic(AppendTable):
    """A message topic on files: (topic, key, value) rows as JSON lines, at least once.

    On a cluster with the Kafka connector, `write_kafka` publishes the same rows."""

    def __init__(self, path: str):
        super().__init__(path, fmt="json")


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish (key, value[, topic]) rows with the Kafka connector (needs its package)."""
    writer = df.selectExpr(*[c for c in ("topic", "key", "value") if c in df.columns]).write.format("kafka") \
        .option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def fan_out(*writers):
    """One micro-batch delivered to several sinks; the batch is cached once for all of them."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()
    return write


def write_console(df: DataFrame, label: str | None = None, checkpoint: str | None = None):
    """Print rows, tagged with a label and the task's partition number. A stream starts a
    console query; a batch is printed by the tasks themselves (to executor output), so
    nothing is gathered on the driver."""
    tagged = df.withColumn("task", F.spark_partition_id())
    if label:
        tagged = tagged.withColumn("label", F.lit(label))
    if df.isStreaming:
        w = tagged.writeStream.format("console").option("truncate", False)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()
    tagged.foreachPartition(lambda rows: [print(*r) for r in rows])
    return None


def write_files(df: DataFrame, path: str, fmt: str = "csv", sep: str = ",", header: bool = True,
                single_file: bool = False) -> None:
    """Overwrite a text, CSV or Parquet output. `single_file` is for small reports only:
    it funnels the rows through one task."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("sep", sep).option("header", header).csv(path)
    elif fmt == "text":
        out.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                   .alias("value")).write.mode("overwrite").text(path)
    else:
        writer.format(fmt).save(path)
