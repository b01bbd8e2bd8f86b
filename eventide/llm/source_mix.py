"""Mixing sources to target weights by systematic sampling.

Every source has a target: the words that the mix should take from it. Its documents stand in a
line, each as long as the copies expected of it, and the copies are handed out where the line
crosses whole numbers, counted from one random offset. So a source's copies miss their expected
number by less than one, and since documents of like size stand together, its words miss the
target by little more than its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.operators.ordering import global_row_number
from eventide.session import ensure_checkpoint_dir
from eventide.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: The words of the mix, as a share of all words.
SHARE = 1.5
#: No document is taken more often than this.
MOST_COPIES = 2
#: Sizes are told apart by their highest bits, which bounds how many classes a source can have.
SIZE_BITS = 8
#: A class of sizes is dealt into so many parts, so that equal documents don't meet in one task.
PARTS = 64


def numbered(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Adds the place of each row in `order`, from 0: sorted over many tasks, which then start where the one before ended."""
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", 33)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = sizes.select("_task", (F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")).alias("_before"))
    return (placed.withColumn("_task", task).join(F.broadcast(before), "_task")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at", "_task", "_before"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """One row per source: source, source_size and target.

    sizes: columns source and source_size. In the order of their names, null last, sources get the
    given weights in turn. Their targets are in proportion to the weights and add up to `share` of all
    sizes, but none exceeds `most` times its source: what is too much is shared out again by weight.
    """
    if not 0 <= share <= most:
        raise ValueError(f"share must lie between 0 and {most}, not {share}")
    place = F.col("_place") % len(weights)
    weighted = numbered(sizes, [F.asc_nulls_last("source")], "_place").withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")), "top": F.col("source_size") * F.lit(float(most))})
    # Words per unit of weight. It only rises, since sources that reach their top leave more to the others.
    level = 0.0
    while True:
        full = F.col("top") <= F.col("weight") * F.lit(level)
        total, topped, open_weight = weighted.agg(F.sum("source_size"), F.sum(F.when(full, F.col("top"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = ((total or 0) * share - (topped or 0.0)) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return weighted.select("source", "source_size", F.least("top", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size (its words), source_size, target (of its source) and copies (how often the mix takes it).

    A null text has no words, and a null source is a source of its own. Equal rows stay apart: each
    gets its own copies. A source without words has the target 0. The same documents and seed give
    the same mix. Other columns are ignored, whatever their names. No rows in, no rows out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"))
            .withColumn("mark", F.xxhash64("id", F.lit(seed))).checkpoint())
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    # The highest bits of a size, with its length in bits before them, so that classes rise with the size.
    bits = F.length(F.bin("size"))
    size_class = bits * (1 << SIZE_BITS) + F.expr(f"shiftright(size, greatest(length(bin(size)) - {SIZE_BITS}, 0))").cast("int")
    ranked = global_row_number(rows, [F.col("mark"), F.col("id"), F.col("size")],
                               [("size_class", size_class, True), ("part", F.pmod("mark", F.lit(PARTS)), True)], "place", ["source"])
    targets = targets.select(F.col("source").alias("of"), "source_size", "target",
                             F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"),
                             (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("offset"))
    # All documents of a source expect equally many copies, so their sum up to a document follows from its place.
    crossed = F.floor(F.col("expected") * F.col("place") + F.col("offset")) - F.floor(F.col("expected") * (F.col("place") - 1) + F.col("offset"))
    return (ranked.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", F.least(crossed, F.lit(most)).alias("copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    return (mix_sources(load(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")))
