"""Connected components of a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node that a link names.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then its
    smaller ones, to the smallest neighbour. Rounds grow with the logarithm of the nodes, and a node
    with very many links is only ever aggregated or joined, never gathered.
    """
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high <> low").distinct().checkpoint())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        links = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        smallest = links.groupBy("high").agg(F.min("low").alias("root"))
        links = (links.join(smallest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                 .filter("high <> low").distinct().checkpoint())
        after = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(links.select("low", "low").distinct())
