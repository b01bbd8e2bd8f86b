"""Loading the input tables, as batches or as streams.

Each table is a Parquet dataset `<data_dir>/<name>.parquet`. Column pruning and
filter pushdown reach the scan because every job selects and filters declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a Parquet source folder; the schema comes from a batch read.

    A single file is read as its folder filtered to that file's name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)
