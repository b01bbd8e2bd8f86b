"""Benchmark passages in training documents, found by winnowing.

Of the hashes of five consecutive words, the smallest in each window of six is a fingerprint, so
any ten words that a document shares with a benchmark item hold a fingerprint of both. Documents
and items are joined on fingerprints, and each match is extended word by word on both sides; it
counts when it reaches ten words. Items of fewer than ten words match as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm import filters
from eventide.llm.batches import FOLD, byte_table, flat, ngrams, slices, words
from eventide.session import ensure_checkpoint_dir, ship_package
from eventide.sources.tables import load

#: ASCII characters that separate words, after folding A-Z; digits, a-z and everything beyond ASCII form words.
WORD_BYTES = ~byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Consecutive words that make a match.
SPAN = 10
GRAM = 5

MARK = pa.struct([("span", pa.int32()), ("hash", pa.int64()), ("at", pa.int64()),
                  ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
MARK_SQL = "struct<span: int, hash: long, at: long, before: array<string>, after: array<string>>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """True where a hash is the smallest of some `window` consecutive ones."""
    if window == 1 or not len(grams):
        return np.ones(len(grams), bool)
    edge = np.full(window - 1, np.iinfo(np.uint64).max)
    smallest = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, grams, edge]), window)
    low = smallest[:, 0].copy()
    for k in range(1, window):
        np.minimum(low, smallest[:, k], out=low)
    chosen = np.zeros(len(grams), bool)
    for k in range(window):
        chosen |= low[k:k + len(grams)] == grams
    return chosen


def marks(text: pa.Array, spans: list[int], own_span: bool, keep: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, list[list[dict]]]:
    """Word counts, and the fingerprints of each row with the words around them.

    own_span: rows match by their own length if it is under SPAN, else by SPAN (items); otherwise
    every row is marked for all `spans` (documents).
    """
    data, offsets = flat(text)
    found = words(data, offsets, WORD_BYTES)
    counts = np.diff(found.rows)
    row = np.repeat(np.arange(len(text)), counts)
    out: list[list[dict]] = [[] for _ in range(len(text))]
    folded = FOLD[data]
    word = lambda k: folded[found.start[k]:found.end[k]].tobytes().decode()
    for span in spans:
        gram = min(GRAM, span) if span == SPAN else span
        grams = ngrams(found.hash, gram)
        n = len(grams)
        inside = np.arange(n) + gram <= found.rows[row[:n] + 1]
        if own_span:
            inside &= np.minimum(counts[row[:n]], SPAN) == span
        grams = np.where(inside, grams, np.iinfo(np.uint64).max)
        chosen = np.flatnonzero(inside & winnow(grams, span - gram + 1))
        for k in chosen[keep(grams[chosen])]:
            first, end = found.rows[row[k]], found.rows[row[k] + 1]
            out[row[k]].append({"span": span, "hash": int(grams[k].view(np.int64)), "at": int(k - first),
                                "before": [word(j) for j in range(k - 1, max(first, k - span + gram) - 1, -1)],
                                "after": [word(j) for j in range(k, min(end, k + span))]})
    return counts, out


def marked(rows: DataFrame, spans: list[int], own_span: bool, bits: np.ndarray | None) -> DataFrame:
    """Columns id, row and text become id, row, n_words and marks; `bits` filters the fingerprints."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = lambda h: np.ones(len(h), bool) if shared.value is None else filters.passes(shared.value, h)
        for batch in slices(batches, "text"):
            counts, found = marks(batch.column("text"), spans, own_span, keep)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(counts, pa.int64()),
                                              pa.array(found, pa.list_(MARK))], ["id", "row", "n_words", "marks"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, row long, n_words long, marks array<{MARK_SQL}>")


def equal_start(a: str, b: str) -> str:
    """SQL for the number of entries in which two arrays agree from their first on."""
    same = f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false)"
    return f"if({same} = 0, size({a}), {same} - 1)"


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside a shared passage), spans (their word
    ranges, may overlap) and items (identifiers, as sorted strings, of the items shared with).

    Null and empty texts have no words and match nothing. Items without an identifier count for
    n_hit but aren't listed. Repeated rows and identifiers keep a row each. Empty tables match
    nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    tagged = lambda df, key, text: df.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    known = (marked(tagged(items, item_id_col, item_text_col), list(range(1, SPAN + 1)), True, None)
             .select(F.col("id").cast("string").alias("item"), F.explode("marks").alias("m"))
             .groupBy("m.span", "m.hash", F.col("m.before").alias("item_before"), F.col("m.after").alias("item_after"))
             .agg(F.collect_set("item").alias("items"))
             .checkpoint())
    spans = sorted(r.span for r in known.select("span").distinct().collect())
    scanned = marked(tagged(docs, id_col, text_col), spans, False, filters.build(known)).checkpoint()
    hits = (scanned.select("row", F.explode("marks").alias("m")).select("row", "m.*")
            .join(known, ["span", "hash"])
            .withColumn("left", F.expr(equal_start("before", "item_before")))
            .withColumn("right", F.expr(equal_start("after", "item_after")))
            .filter(F.col("right") >= F.least(F.lit(GRAM), "span")).filter(F.col("left") + F.col("right") >= F.col("span"))
            .groupBy("row")
            .agg(F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end")))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.expr("""aggregate(spans, struct(0L AS n, 0L AS upto),
        (a, s) -> struct(a.n + greatest(0L, s.end - greatest(s.start, a.upto)) AS n, greatest(a.upto, s.end) AS upto), a -> a.n)""")
    return (scanned.select("id", "row", "n_words").join(hits, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"), "spans",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
