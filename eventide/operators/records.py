"""Record-level ETL: splitting delimited text into typed columns, common filters,
stamping records with a replay-stable id, and user-defined window aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType


def split_records(df: DataFrame, col: str, sep: str, schema: str | StructType, strict: bool = False) -> DataFrame:
    """Delimited text to typed columns. A line with the wrong number of fields, or a value
    that does not cast, is dropped (or, with strict=True, fails the job)."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = F.split(F.col(col), sep, -1)
    typed = [F.expr(f"try_cast(try_element_at(split({col}, '{sep}', -1), {i + 1}) as {f.dataType.simpleString()})")
             .alias(f.name) for i, f in enumerate(st.fields)]
    ok = (F.size(parts) == len(st.fields))
    for i, f in enumerate(st.fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        ok = ok & (raw.isNull() | (raw == "") | F.expr(
            f"try_cast(try_element_at(split({col}, '{sep}', -1), {i + 1}) as {f.dataType.simpleString()})").isNotNull())
    out = df.withColumn("_ok", ok)
    if strict:
        out = out.withColumn("_ok", F.when(F.col("_ok"), True).otherwise(F.raise_error(F.lit("malformed record"))))
    return out.filter("_ok").select(*typed)


def not_blank(c: str) -> Column:
    """Not null and not only white space."""
    return F.col(c).isNotNull() & ~F.col(c).rlike(r"^\s*$")


def not_equal_keep_null(c: str, value) -> Column:
    """`c != value`, keeping rows where c is null (as a Java `!value.equals(c)` test does)."""
    return ~F.col(c).eqNullSafe(F.lit(value))


def stamp_records(df: DataFrame, col: str, id_cols: Sequence[str]) -> DataFrame:
    """Drop blank records; add `record_id` (a hash of the source position, the same on every
    replay) and `ingested_at`."""
    rid = F.sha2(F.concat_ws(":", *[F.col(c).cast("string") for c in id_cols]), 256)
    return df.filter(not_blank(col)).withColumn("record_id", rid).withColumn("ingested_at", F.current_timestamp())


def window_udaf(df: DataFrame, keys: Sequence[str], ts: str, size: str, value: str,
                agg: Callable, name: str = "agg", return_type: str = "double") -> DataFrame:
    """A user-defined aggregate per key and tumbling window, as a grouped-aggregate pandas
    UDF (Arrow batches; partial aggregation is not possible, so prefer a built-in when one
    exists)."""
    from pyspark.sql.functions import pandas_udf

    from eventide.session import ship_package
    ship_package(df.sparkSession)
    udaf = pandas_udf(agg, return_type)
    w = F.window(ts, size)
    out = df.groupBy(w.alias("_w"), *keys).agg(udaf(F.col(value)).alias(name))
    return out.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, name)
