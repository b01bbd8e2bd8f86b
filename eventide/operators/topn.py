"""Ranking and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int | None,
                    rank_name: str = "rank") -> DataFrame:
    """Rank rows inside each group by `order` (1, 2, 3, ... without ties) and keep ranks <= n.

    `order` must end in a unique tie-breaker. Spark plans a per-group limit below the
    window, so each group's sort only keeps n candidates before the shuffle.
    """
    ranked = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank_name) <= n) if n else ranked
