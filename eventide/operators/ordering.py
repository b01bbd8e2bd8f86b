"""Order-dependent computations without funnelling a whole table, or a whole hot key,
into one task.

Row numbers, prefix maxima and running sums in an order are computed in two levels. The
caller names coarse *buckets*: columns that are a prefix of the order (for an arrival
order, the arrival second or hour). Level one aggregates per (partition key, bucket), a
table whose size is bounded by the number of buckets and not by the rows, and takes the
prefix over it; level two works inside each (partition key, bucket) with an ordinary
window. A key holding a third of all rows is therefore spread over its buckets. Every
step is a deterministic function of the data, so recomputing a lost partition gives the
same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

Bucket = tuple[str, Column, bool]  # (name, expression, ascending)


def _bucketed(df: DataFrame, buckets: Sequence[Bucket]) -> tuple[DataFrame, list[str], list[Column]]:
    names = [b[0] for b in buckets]
    out = df
    for name, expr, _ in buckets:
        out = out.withColumn(name, expr)
    order = [F.asc_nulls_first(n) if asc else F.desc_nulls_last(n) for n, _, asc in buckets]
    return out, names, order


def _join_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join the per-bucket summary back, null keys matching null keys."""
    renamed = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                             *[c for c in summary.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_s_{k}"]) for k in keys]
    return rows.join(renamed, cond, "inner").drop(*[f"_s_{k}" for k in keys])


def global_row_number(df: DataFrame, order: Sequence[Column], buckets: Sequence[Bucket],
                      name: str = "row_no", partition: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..N in `order` (within each `partition` key, or over the whole table).

    `order` must be a total order and must begin with the buckets' order.
    """
    part = list(partition)
    b, names, border = _bucketed(df, buckets)
    sizes = b.groupBy(*part, *names).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(*part, *names, F.coalesce(
        F.sum("_rows").over(Window.partitionBy(*part).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*part, *names).orderBy(*order)
    return (_join_summary(b, offsets, part + names)
            .withColumn(name, (F.row_number().over(local) + F.col("_offset")).cast("long"))
            .drop("_offset", *names))


def max_before(df: DataFrame, value: str, order: Sequence[Column], buckets: Sequence[Bucket],
               name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add `name` = the largest `value` among rows strictly earlier in `order` (within the
    partition key); null for the first row."""
    part = list(partition)
    b, names, border = _bucketed(df, buckets)
    per_bucket = b.groupBy(*part, *names).agg(F.max(value).alias("_bucket_max"))
    earlier = per_bucket.select(*part, *names, F.max("_bucket_max").over(
        Window.partitionBy(*part).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_max"))
    local = Window.partitionBy(*part, *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (_join_summary(b, earlier, part + names)
            .withColumn(name, F.greatest(F.max(value).over(local), F.col("_earlier_max")))
            .drop("_earlier_max", *names))


def sum_through(df: DataFrame, value: str, order: Sequence[Column], buckets: Sequence[Bucket],
                name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add `name` = the sum of `value` over this row and all earlier rows in `order`
    (within the partition key); nulls add nothing, and the sum is null until a value appears."""
    part = list(partition)
    b, names, border = _bucketed(df, buckets)
    per_bucket = b.groupBy(*part, *names).agg(F.sum(value).alias("_bucket_sum"))
    earlier = per_bucket.select(*part, *names, F.sum("_bucket_sum").over(
        Window.partitionBy(*part).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_sum"))
    local = Window.partitionBy(*part, *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = F.sum(value).over(local)
    total = F.when(inside.isNull() & F.col("_earlier_sum").isNull(), F.lit(None)).otherwise(
        F.coalesce(inside, F.lit(0)) + F.coalesce(F.col("_earlier_sum"), F.lit(0)))
    return (_join_summary(b, earlier, part + names).withColumn(name, total).drop("_earlier_sum", *names))


def arrival_buckets(ts: str = "kafka_time", unit: str = "second") -> list[Bucket]:
    """Buckets for an arrival order that starts with timestamp `ts`."""
    return [("_arrival_bucket", F.date_trunc(unit, F.col(ts)), True)]


def time_buckets(ts: Column, unit: str = "hour", name: str = "_time_bucket") -> list[Bucket]:
    """Buckets for an order that starts with the timestamp expression `ts`, nulls first."""
    return [(name, F.date_trunc(unit, ts), True)]


def previous_row(df: DataFrame, cols: Sequence[str], order: Sequence[str], buckets: Sequence[Bucket],
                 name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add struct `name` holding `cols` of the previous row in ascending `order` (column
    names, nulls first) within the partition key; null for the first row.

    Inside a bucket this is `lag`; the first row of a bucket takes the last row of the
    nearest earlier non-empty bucket from the per-bucket summary.
    """
    part = list(partition)
    b, names, border = _bucketed(df, buckets)
    payload = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    per_bucket = b.groupBy(*part, *names).agg(F.max_by(payload, rank).alias("_bucket_last"))
    earlier = per_bucket.select(*part, *names, F.last("_bucket_last", ignorenulls=True).over(
        Window.partitionBy(*part).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_last"))
    local = Window.partitionBy(*part, *names).orderBy(*[F.asc_nulls_first(c) for c in order])
    return (_join_summary(b, earlier, part + names)
            .withColumn(name, F.coalesce(F.lag(payload).over(local), F.col("_earlier_last")))
            .drop("_earlier_last", *names))


def next_rows(df: DataFrame, cols: Sequence[str], order: Sequence[str], buckets: Sequence[Bucket],
              n: int, name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add array `name` of up to n structs of `cols` from the rows that follow in ascending
    `order` within the partition key.

    Inside a bucket these are `lead`s; rows near a bucket's end continue with the first
    rows of the next non-empty buckets (at most n buckets are needed), taken from the
    per-bucket summary of each bucket's first n rows.
    """
    part = list(partition)
    b, names, border = _bucketed(df, buckets)
    payload = F.struct(*[F.col(c) for c in cols])
    keyed = F.struct(F.struct(*[F.col(c) for c in order]).alias("k"), payload.alias("v"))
    firsts = b.groupBy(*part, *names).agg(
        F.transform(F.slice(F.sort_array(F.collect_list(keyed)), 1, n), lambda x: x["v"]).alias("_firsts"))
    following = firsts.select(*part, *names, F.slice(F.flatten(F.collect_list("_firsts").over(
        Window.partitionBy(*part).orderBy(*border).rowsBetween(1, n))), 1, n).alias("_following"))
    local = Window.partitionBy(*part, *names).orderBy(*[F.asc_nulls_first(c) for c in order])
    leads = F.filter(F.array(*[F.lead(payload, i).over(local) for i in range(1, n + 1)]), lambda x: x.isNotNull())
    return (_join_summary(b, following, part + names)
            .withColumn(name, F.slice(F.concat(leads, F.coalesce(F.col("_following"), F.array())), 1, n))
            .drop("_following", *names))
