"""Replaying a table as a stream: the table is cut into several Parquet files in arrival
order and fed one file per micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession, Window, functions as F


def split_into_files(spark: SparkSession, src: str, dest: str, order_col, pieces: int = 4) -> str:
    """Write `src` as `pieces` files under `dest`, each a consecutive slice in the order of
    the SQL expression `order_col`."""
    df = spark.read.parquet(src)
    exprs = [order_col] if isinstance(order_col, str) else list(order_col)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*[F.expr(e) for e in exprs])))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(dest, f"part{i:03d}"))
    # Flatten into one folder of files so a file source sees them as successive inputs.
    flat = os.path.join(dest, "all")
    os.makedirs(flat, exist_ok=True)
    for i in range(1, pieces + 1):
        part = os.path.join(dest, f"part{i:03d}")
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(flat, f"{i:03d}-{name}"))
                os.utime(os.path.join(flat, f"{i:03d}-{name}"), (1_700_000_000 + i, 1_700_000_000 + i))
    return flat
