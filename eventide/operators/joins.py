"""Joins and enrichment: interval and window joins, range lookups, dimension lookups.

No join asks for a broadcast: adaptive execution picks one from the sizes it measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of `cols` from the row greatest in `order` (a struct
    comparison, nulls lowest). Built with max_by, so a hot key is reduced map-side."""
    rank = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal `key` and left_ts + lower <= right_ts <= left_ts + upper (epoch ms).

    Both sides are cut into time buckets one interval wide and the left side is repeated
    into the buckets its interval touches, so the join is an equi-join on (key, bucket):
    a key with many rows over a long time never meets all of its partners.
    """
    width = max(upper_ms - lower_ms, 1)
    lo = F.floor((F.col(left_ts) + lower_ms) / width)
    hi = F.floor((F.col(left_ts) + upper_ms) / width)
    l = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    r = right.withColumn("_bucket", F.floor(F.col(right_ts) / width)).withColumnRenamed(key, "_rkey")
    cond = ((l[key] == r["_rkey"]) & (l["_bucket"] == r["_bucket"])
            & (r[right_ts] >= l[left_ts] + lower_ms) & (r[right_ts] <= l[left_ts] + upper_ms))
    return l.join(r, cond, "inner").drop("_bucket", "_rkey")


def range_lookup(df: DataFrame, value: str, ranges: DataFrame, start: str, end: str,
                 cols: Sequence[str], bucket_bits: int = 16) -> DataFrame:
    """Left-join each row to the range with start <= value <= end (ranges disjoint).

    Ranges are exploded into fixed-width buckets of the value (2^bucket_bits wide); for
    disjoint ranges over 32-bit values that table holds at most #ranges + 2^(32-bits)
    rows. The join is an equi-join on the bucket plus the range test, never a nested loop.
    """
    shift = bucket_bits
    exploded = ranges.select(
        F.explode(F.sequence(F.shiftright(F.col(start), shift), F.shiftright(F.col(end), shift))).alias("_rb"),
        F.col(start).alias("_rs"), F.col(end).alias("_re"), *[F.col(c).alias(f"_r_{c}") for c in cols])
    keyed = df.withColumn("_rb", F.shiftright(F.col(value), shift))
    cond = ((keyed["_rb"] == exploded["_rb"]) & (keyed[value] >= exploded["_rs"])
            & (keyed[value] <= exploded["_re"]))
    joined = keyed.join(exploded, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[F.col(f"_r_{c}").alias(c) for c in cols])


def lookup_one(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, cols: Sequence[str],
               order: Sequence[str], fill: dict | None = None) -> DataFrame:
    """Exactly one output row per input row: attributes of the last dimension row per key
    in `order`, else the `fill` defaults (null when absent)."""
    one = latest_per_key(dim, [right_key], order, cols).withColumnRenamed(right_key, "_dim_key")
    out = df.join(one, df[left_key] == one["_dim_key"], "left").drop("_dim_key")
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def backfill(target: DataFrame, source: DataFrame, target_key: str, source_key: str,
             mapping: dict[str, str], clear_unmatched: bool = True) -> DataFrame:
    """Overwrite target columns from the source row with the same key (source keys unique).

    With clear_unmatched the columns become null where no source row matches; otherwise
    the target's own values are kept there.
    """
    src = source.select(F.col(source_key).alias("_src_key"),
                        *[F.col(s).alias(f"_src_{t}") for t, s in mapping.items()])
    joined = target.join(src, target[target_key] == src["_src_key"], "left")
    out = joined
    for t in mapping:
        value = F.col(f"_src_{t}")
        if not clear_unmatched and t in target.columns:
            value = F.when(F.col("_src_key").isNotNull(), value).otherwise(target[t])
        out = out.withColumn(t, value)
    return out.drop("_src_key", *[f"_src_{t}" for t in mapping])


def backfill_by_substring(df: DataFrame, name: str, patterns: dict[str, str],
                          pattern_col: str = "pattern", value_col: str = "category") -> DataFrame:
    """Fill `value_col` by literal substring match of a pattern in `name`; the longest
    pattern wins, then the smallest in code-point order.

    The pattern table is configuration, so it becomes one CASE expression tried in
    precedence order: no join, no shuffle, and patterns are never treated as wildcards.
    """
    ordered = sorted(patterns.items(), key=lambda kv: (-len(kv[0]), [ord(ch) for ch in kv[0]]))
    pat = F.lit(None).cast("string")
    val = F.lit(None).cast("string")
    for p, v in reversed(ordered):
        hit = F.instr(F.col(name), p) > 0
        pat = F.when(hit, F.lit(p)).otherwise(pat)
        val = F.when(hit, F.lit(v)).otherwise(val)
    return df.withColumn(pattern_col, pat).withColumn(value_col, val)
