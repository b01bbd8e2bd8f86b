"""Shards of bounded size by extendible hashing.

A document's address is a string of bits hashed from its identifier. A shard is a prefix of
addresses. Starting from one shard for everything, only a shard over its byte limit splits on
the next bit, so shards in dense parts of the address space get longer prefixes. The directory
is a table of a few entries per shard and is never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.session import ensure_checkpoint_dir
from eventide.sources.tables import load

ADDRESS_BITS = 128
SHARD_BYTES = 128 << 20


def bit_string(hashed) -> F.Column:
    return F.lpad(F.bin(hashed), 64, "0")


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: id, n_bytes, shard (its bit prefix, empty when one shard holds all),
    shard_bytes and shard_rows.

    No shard holds more than `max_bytes` of UTF-8 text, unless one document alone is larger; that
    document then has a shard of its own. Rows that repeat an identifier, or have none, share the
    first 64 bits of their address and so stay together until they exceed the limit; the next 64
    bits differ by row. Null texts weigh nothing. Other columns of `docs` are ignored.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("address", F.concat(bit_string(F.xxhash64("id")), bit_string(F.xxhash64("row"))))
            .checkpoint())
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = 0, min(ADDRESS_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 2)
    assigned, rest = None, rows
    while True:
        rest = rest.withColumn("cell", F.substring("address", 1, depth))
        cells = rest.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        prefixes = (cells.withColumn("bits", F.explode(F.sequence(F.lit(known), F.lit(depth))))
                    .groupBy("bits", F.expr("substring(cell, 1, bits)").alias("prefix"))
                    .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
        siblings = Window.partitionBy("bits", F.expr("substring(prefix, 1, bits - 1)"))
        fits = lambda size, n: (size <= max_bytes) | (n == 1)
        prefixes = (prefixes.withColumn("parent_fits", (F.col("bits") > known)
                                        & fits(F.sum("bytes").over(siblings), F.sum("rows").over(siblings)))
                    .withColumn("fits", fits(F.col("bytes"), F.col("rows")) | (F.col("bits") == ADDRESS_BITS))
                    .checkpoint())
        shards = prefixes.filter("fits and not parent_fits")
        found = (rest.join(cells.select("cell", F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("bits"))
                           .withColumn("prefix", F.expr("substring(cell, 1, bits)"))
                           .join(shards, ["bits", "prefix"]).select("cell", "prefix", "bytes", "rows"), "cell")
                 .select(F.col("id").alias(id_col), "n_bytes", F.col("prefix").alias("shard"),
                         F.col("bytes").alias("shard_bytes"), F.col("rows").alias("shard_rows")))
        assigned = found if assigned is None else assigned.unionAll(found)
        over = prefixes.filter((F.col("bits") == depth) & ~F.col("fits"))
        if over.isEmpty():
            return assigned
        rest = rest.join(over.select(F.col("prefix").alias("cell")), "cell", "left_semi")
        known, depth = depth, min(ADDRESS_BITS, depth + 8)


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> None:
    """Writes each document once, with all its columns, to `path` in one folder per shard (column `shard_prefix`).

    Identifiers must be unique and present here, since they lead each document to its shard.
    """
    shards = assign_shards(docs, id_col, text_col, max_bytes).select(F.col(id_col), F.concat(F.lit("p"), "shard").alias("shard_prefix"))
    docs.join(shards, id_col).repartition("shard_prefix").write.partitionBy("shard_prefix").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals the documents into shards of at most 128 MB of text."""
    return assign_shards(load(spark, data_dir, "documents"))
