"""Generic file, database and socket sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, paths: str | list[str], streaming: bool = False) -> DataFrame:
    """One row per text line (`value`), from local or distributed storage, batch or stream."""
    if streaming:
        return reduce(DataFrame.unionAll, [spark.readStream.text(p) for p in ([paths] if isinstance(paths, str) else paths)])
    return spark.read.text(paths)


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Typed CSV/TSV scan that skips the header and drops malformed lines (wrong field
    count or a value that does not fit its type), instead of failing the job."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    with_bad = StructType(st.fields + [StructType.fromDDL("_corrupt_record string").fields[0]])
    df = (spark.read.schema(with_bad).option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").option("enforceSchema", True).csv(path))
    return df.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Bounded database scan; with a numeric partition column it is read by `partitions`
    parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text stream from a socket (not replayable; for demos and tests)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_kafka(spark: SparkSession, servers: str, topics: str | list[str], starting: str = "latest",
               schema: str | None = None) -> DataFrame:
    """Subscribe to topics from the earliest or latest offsets (resuming from the checkpoint
    once a query has run), as (topic_partition, kafka_offset, kafka_time, value) strings, or
    decoded against a JSON `schema` into column `j`. Needs the Kafka connector package."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
           .option("startingOffsets", starting).load())
    rows = raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_time"), F.col("value").cast("string").alias("value"))
    return rows.withColumn("j", F.from_json("value", schema)) if schema else rows
