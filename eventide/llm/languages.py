"""The language of each document, by the character model that finds its text least surprising.

One Kneser-Ney model per language is counted over all labelled documents, and keeps every gram. Tasks
hold the models as sorted arrays; where these are too large for that, blocks of documents ask the table
of all models for the grams they hold, with the same result. A text gets the language with the lowest
cross-entropy per letter. How surprising texts of a language may be is measured on
all labelled documents too; a text far beyond that is rejected as none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.llm import char_models
from eventide.llm.batches import slices, to_blocks, unpack
from eventide.session import ensure_checkpoint_dir, ship_package
from eventide.sources.tables import load

#: Text bytes scored at once.
BLOCK_BYTES = 4 << 20
#: Most grams of all models together that every task holds in memory, at 12 to 24 bytes each.
CARRIED_GRAMS = 2 << 20
#: Letters that count towards the certainty of a prediction.
CERTAIN_LETTERS = 50
#: A text is rejected beyond this share of its language's labelled texts, by a factor and by the noise of short texts.
USUAL_SHARE = 0.99
REJECT_FACTOR = 1.6
LETTER_SPREAD = 6.0


def predict_languages(docs: DataFrame, teaches: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: id, lang_pred, score (0 to 1), entropy (nats a letter) and accepted.

    teaches: true for the rows whose label may be learned from; labels serve nothing else. Null
    texts and texts without letters are `und`, with score 0, and rejected; so is every text when no
    label is known. Repeated rows keep a row each. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("model"), F.coalesce(teaches, F.lit(False)).alias("teaches"))
    counts = char_models.count_grams(rows.filter("teaches AND model IS NOT NULL AND text IS NOT NULL").select("model", "text")).checkpoint()
    names = sorted(r.model for r in counts.select("model").distinct().collect())
    floor = 1 / (1 + counts.select(F.col("gram").bitwiseAND(F.lit(0xFFFF))).distinct().count())
    model = char_models.model_table(counts).select("size", "gram", "model", *(F.col(c).cast("float") for c in ("share", "rest"))).checkpoint()

    def score(batch: pa.RecordBatch, models: char_models.Arrays) -> pa.RecordBatch:
        found, best, score = ["und"] * len(batch), np.zeros(len(batch)), np.zeros(len(batch))
        entropy, sizes = char_models.entropies(names, floor, batch.column("text"), models)
        if names:
            best = entropy.min(axis=1)
            weight = np.exp((best[:, None] - entropy) * np.minimum(sizes, CERTAIN_LETTERS)[:, None])
            score = np.where(sizes > 0, 1 / weight.sum(axis=1), 0)
            found = np.where(sizes > 0, np.array(names, object)[entropy.argmin(axis=1)], "und")
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(found, pa.string()), pa.array(score, pa.float64()), pa.array(best, pa.float64()),
             pa.array(sizes if names else np.zeros(len(batch), int), pa.int64()), agreed(batch, found)], ["id", "lang_pred", "score", "entropy", "letters", "usual"])

    def agreed(batch: pa.RecordBatch, names: Iterable[str]) -> pa.Array:
        """Labelled rows that the models agree with; they show how surprising a language's texts are."""
        return pa.array([t and m == p for t, m, p in zip(batch.column("teaches").to_pylist(), batch.column("model").to_pylist(), names)], pa.bool_())

    columns = f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, entropy double, letters long, usual boolean"
    if model.count() <= CARRIED_GRAMS:
        carried = spark.sparkContext.broadcast(char_models.sorted_arrays(names, model.toArrow()))

        def score_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (score(batch, carried.value) for batch in slices(batches, "text", BLOCK_BYTES))

        scored = rows.mapInArrow(score_rows, columns).checkpoint()
        carried.destroy()
    else:
        def score_block(own: pa.Table, answers: pa.Table) -> pa.Table:
            return pa.Table.from_batches([score(unpack(own.column("docs")[0].as_py()), char_models.sorted_arrays(names, answers))])

        blocks = rows.mapInArrow(lambda batches: to_blocks(batches, BLOCK_BYTES), "block long, docs binary").checkpoint()
        answers = blocks.mapInArrow(char_models.asked_grams, "block long, size int, gram long").join(model, ["size", "gram"])
        scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, columns).checkpoint()
    limits = scored.filter("usual").groupBy("lang_pred").agg(F.percentile_approx("entropy", USUAL_SHARE, 1000).alias("usual_entropy"))
    limit = F.col("usual_entropy") * REJECT_FACTOR + LETTER_SPREAD / F.sqrt("letters")
    return (scored.join(F.broadcast(limits), "lang_pred", "left")
            .select(F.col("id").alias(id_col), "lang_pred", "score", "entropy",
                    F.coalesce((F.col("letters") > 0) & (F.col("entropy") <= limit), F.lit(False)).alias("accepted")))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the identifiers, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels outside the held-out quarter."""
    found = predict_languages(load(spark, data_dir, "documents"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted", "entropy")
