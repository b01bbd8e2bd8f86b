"""Exact copies of documents, found by merging runs of digests in rounds.

Every document gets a digest of its normalised text. Documents are dealt into runs by their
identifier; each run keeps one entry per digest, and in every round groups of eight runs merge
into one, keeping the identifier that stays and the number of copies. An entry that a third of
all documents share is thus one row per run after the first step, never one large group. The
outcome then travels back through the runs, so no join meets all copies under one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.session import ensure_checkpoint_dir
from eventide.sources.tables import load

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Runs merge eight to one in each of three rounds.
ROUND_BITS = 3
ROUNDS = 3


def normalised(text) -> F.Column:
    """Lower-cases A to Z alone; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: id, keep_id (the document of its group that stays), group_size, kept, text_sha256.

    Two texts are equal when their normalised forms have the same SHA-256 digest and byte length.
    `keep` is "smallest" or "largest", by identifier. A row without an identifier stays only when
    no row of its group has one. Of rows that repeat the identifier too, one stays. Other columns
    of `docs` are ignored, whatever their names. No rows in, no rows out.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    ensure_checkpoint_dir(docs.sparkSession)
    text = normalised(F.col("text"))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .select("id", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(text, 256)).alias("digest"),
                    F.octet_length(text).alias("n_bytes"))
            .withColumn("run", F.pmod(F.xxhash64("id", "row"), F.lit(1 << ROUND_BITS * ROUNDS)))
            .checkpoint())
    # A missing identifier orders last, whichever end is kept.
    missing = F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    pick = F.min if keep == "smallest" else F.max
    leaves = (rows.groupBy("run", "digest", "n_bytes")
              .agg(pick(F.struct(missing.alias("missing"), "id", "row")).alias("best"), F.count("*").alias("copies")))
    merged = leaves
    for _ in range(ROUNDS):
        merged = (merged.withColumn("run", F.shiftright("run", ROUND_BITS)).groupBy("run", "digest", "n_bytes")
                  .agg(pick("best").alias("best"), F.sum("copies").alias("copies")))
    entries = leaves.select("run", "digest", "n_bytes").join(merged.drop("run"), ["digest", "n_bytes"])
    return (rows.join(entries, ["run", "digest", "n_bytes"])
            .select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("best.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents are copies; the one with the largest doc_id stays."""
    return exact_copies(load(spark, data_dir, "documents"), keep="largest")


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
      FROM documents)
WINDOW same AS (PARTITION BY t)
"""
