"""The discounts of modified Kneser-Ney models, counted apart for each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def discounts(counted: DataFrame, model_col: str) -> DataFrame:
    """The discounts d1 to d3 of each model, from how many of its grams have a count of 1 to 4 (columns n1 to n4)."""
    y = "n1 / (n1 + 2 * n2)"
    return counted.select(model_col, *(F.greatest(f"n{k}", F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4))).selectExpr(
        model_col, f"greatest(0.1, least(0.95, 1 - 2 * {y} * n2 / n1)) AS d1", f"greatest(0.1, least(1.9, 2 - 3 * {y} * n3 / n2)) AS d2",
        f"greatest(0.1, least(2.9, 3 - 4 * {y} * n4 / n3)) AS d3")


def discounted(level: DataFrame, model_col: str, off: DataFrame | None = None) -> DataFrame:
    """Adds `off` to grams of one length with count n: what is taken off the count.

    off: the discounts, if `level` doesn't hold all grams that they are counted from.
    """
    if off is None:
        off = discounts(level.groupBy(model_col).agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))), model_col)
    return level.join(F.broadcast(off), model_col).withColumn("off", F.expr("CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END")).drop("d1", "d2", "d3")
