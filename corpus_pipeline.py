"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it kept, as a stored table, and returns them with
its own decisions applied; the last returns tokens. A stage can be run again alone from the table
before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm import byte_bpe, decontaminate, languages, repeated_lines, similar_documents
from eventide.session import ensure_checkpoint_dir
from eventide.sources.tables import load


def keyed(docs: DataFrame) -> DataFrame:
    """Columns key, doc_id, text and lang. Decisions are taken by key, so that a repeated or missing doc_id doesn't mix up texts."""
    return docs.select(text_key(), "doc_id", "text", "lang")


def text_key() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("key")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key isn't listed, with their own columns."""
    rows = docs.select(F.struct("*").alias("doc"), text_key())
    return rows.join(keys.select("key").distinct(), "key", "left_anti").select("doc.*")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in none of the labelled languages, or have no letters."""
    found = languages.predict_languages(keyed(docs), F.lit(True), id_col="key")
    return without(docs, found.filter(~F.col("accepted")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents that hold nothing else."""
    found = repeated_lines.remove_repeated_passages(docs)
    kept = (F.col("n_removed") == 0) | (F.col("doc.text").rlike(r"\S"))
    return found.filter(kept).select("doc.*").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of similar ones."""
    rows = keyed(docs)
    links = similar_documents.link_similar(rows, id_col="key").filter("n_shingles > 0").select("key", "component_id").distinct()
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    stays = rows.select("key", "doc_id").join(links, "key").groupBy("component_id").agg(best.alias("best"))
    gone = links.join(stays, "component_id").filter("key <> best.key")
    # Rows equal in doc_id and text share a key; one of them stays.
    return without(docs, gone).select(F.struct("*").alias("doc"), text_key()).dropDuplicates(["key"]).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontaminate.find_passages(keyed(docs), load(spark, sf_dir, "benchmark"), id_col="key")
    return without(docs, found.filter("n_hit > 0"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Columns doc_id, ids (little-endian unsigned 32-bit integers), n_tokens, and text as decoded from the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    return decoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_repeated_passages),
    ("n-gram similarity join", one_of_similar),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each stored under the checkpoint folder, and returns the last one's table."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
