"""Toxicity of documents: the most toxic window of words that a recurrent network finds in each.

Labels say that a document is toxic, not where. Training therefore picks one window from each toxic
document, at first by the words that set toxic documents apart and then by the network itself, and
sets it against the windows of other documents that look most toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.llm import gated_network as net
from eventide.llm.batches import FOLD, Words, flat, mix, slices, words
from eventide.llm.decontaminate import WORD_BYTES
from eventide.session import ship_package
from eventide.sources.tables import load

#: The network learns from at most so many labelled documents, toxic and not, of at most so many characters.
TOXIC_DOCS, OTHER_DOCS, TRAINING_CHARS = 800, 2400, 20_000
#: Words of fewer training documents are unknown to the vocabulary.
WORD_DOCS = 4
ROUNDS, EPOCHS, BATCH = 4, 3, 128
#: Bytes of a word that are looked at together.
PART = 5


class Model(NamedTuple):
    weights: dict
    vocabulary: np.ndarray
    scale: float
    shift: float


def lexicon(data: np.ndarray, found: Words, vocabulary: np.ndarray) -> tuple[net.Lexicon, np.ndarray]:
    """Distinct words of a batch, and the index of each word among them."""
    hashes, first, at = np.unique(found.hash, return_index=True, return_inverse=True)
    place = np.searchsorted(vocabulary, hashes)
    known = np.where(np.append(vocabulary, 0)[place] == hashes, place + 1, 0) if len(vocabulary) else np.zeros(len(hashes), int)
    start, size = found.start[first], found.end[first] - found.start[first]
    # All distinct words one after another, with gaps before and after; every byte, and the gap behind, ends one part.
    parts = size + 1
    letters = np.zeros((size + PART).sum(), np.uint64)
    row = np.repeat(np.arange(len(size)), parts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    at_end = (np.cumsum(size + PART) - size - 1)[row] + inner
    inside = inner < size[row]
    letters[at_end[inside]] = FOLD[data[(start[row] + inner)[inside]]]
    packed = np.zeros(len(at_end), np.uint64)
    for k in range(PART):
        packed |= letters[at_end - k] << np.uint64(8 * k)
    parts_at = (mix(packed) % np.uint64(net.PARTS)).astype(np.int64)
    return net.Lexicon(known, parts_at, np.concatenate([[0], np.cumsum(parts)])), at


def best_window(logits: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The window with the highest logit of each row that has any."""
    order = np.lexsort((logits, row))
    return order[np.flatnonzero(np.append(row[order][1:] != row[order][:-1], True))]


def train(texts: list[str], toxic: np.ndarray, seed: int = 11) -> Model | None:
    """None unless there are toxic documents and others, all with words."""
    data, offsets = flat(pa.array(texts, pa.string()))
    found = words(data, offsets, WORD_BYTES)
    filled = np.diff(found.rows) > 0
    if not (toxic[filled].any() and (~toxic[filled]).any()):
        return None
    of = np.repeat(np.arange(len(texts)), np.diff(found.rows))
    pairs = np.unique(np.stack([found.hash, of.astype(np.uint64)]), axis=1)
    hashes, place, docs = np.unique(pairs[0], return_inverse=True, return_counts=True)
    in_toxic = np.bincount(place, toxic[pairs[1].astype(int)], len(hashes))
    odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((docs - in_toxic + 0.5) / ((~toxic).sum() + 1))
    vocabulary = hashes[docs >= WORD_DOCS]
    telling = np.where(docs >= WORD_DOCS, odds, 0)[np.searchsorted(hashes, found.hash)]
    lex, at = lexicon(data, found, vocabulary)
    row, start, size = net.windows(found.rows, net.LEARN_STRIDE)
    steps = np.arange(net.WINDOW)
    inside = steps < size[:, None]
    position = np.where(inside, start[:, None] + steps, start[:, None])
    logits = telling[position].max(axis=1)
    random, weights = np.random.default_rng(seed), net.initial(len(vocabulary))
    steering = net.Adam(weights)
    for turn in range(ROUNDS):
        best = best_window(logits, row)
        if turn:  # labels of documents that still look harmless teach only accidents of their text
            best = best[~toxic[row[best]] | (logits[best] > 0)]
        others = np.flatnonzero(~toxic[row])
        for _ in range(EPOCHS):
            chosen = random.permutation(np.concatenate([best, random.choice(others, min(len(others), 2 * len(texts)))]))
            for batch in np.array_split(chosen, max(1, len(chosen) // BATCH)):
                labels = toxic[row[batch]]
                used, local = np.unique(at[position[batch]], return_inverse=True)
                part = lex.first[used], lex.first[used + 1]
                sizes = part[1] - part[0]
                pieces = lex.parts[np.repeat(part[0] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
                own = net.Lexicon(lex.known[used], pieces, np.concatenate([[0], np.cumsum(sizes)]))
                share = np.where(labels, 0.5 * len(toxic) / max(1, toxic.sum()), 1)
                steering.apply(net.gradients(weights, own, local.reshape(len(batch), -1), inside[batch], labels, share))
        logits = net.score(weights, net.inputs(weights, lex), at, start, size)
    best = best_window(logits, row)
    best = best[~toxic[row[best]] | (logits[best] > 0)]
    return Model(weights, vocabulary, *calibrate(logits[best], toxic[row[best]]))


def calibrate(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a document's highest logit into a probability, by damped logistic regression."""
    wanted = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x = np.stack([logits, np.ones(len(logits))], 1).astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = net.sigmoid(x @ w)
        slope = x.T @ (p - wanted) + 1e-2 * (w - [1, 0])
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + 1e-2 * np.eye(2), slope), -1, 1)
    return float(max(w[0], 1e-3)), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row per document: id and score, the probability that its most toxic window is toxic.

    labels: identifiers and 0/1 labels to learn from; null ones are left out. Texts without words,
    null included, score 0; so does every text when the labels don't show both kinds. Repeated rows
    keep a row each. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).dropna().dropDuplicates(["id"])
    mixed = lambda kind, n: usable.filter(kind).orderBy(F.xxhash64("id"), "id").limit(n)
    sample = mixed(F.col("toxic"), TOXIC_DOCS).unionAll(mixed(~F.col("toxic"), OTHER_DOCS))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    taught = rows.filter(F.length("text") <= TRAINING_CHARS).join(F.broadcast(sample), "id").orderBy("id", "text").toPandas()
    model = spark.sparkContext.broadcast(train(taught["text"].tolist(), taught["toxic"].to_numpy(bool)) if len(taught) else None)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in slices(batches, "text", 2 << 20):
            out = np.zeros(len(batch))
            data, offsets = flat(batch.column("text"))
            found = words(data, offsets, WORD_BYTES)
            if known is not None and len(found.hash):
                lex, at = lexicon(data, found, known.vocabulary)
                row, start, size = net.windows(found.rows)
                logits = np.full(len(batch), -np.inf)
                np.maximum.at(logits, row, net.score(known.weights, net.inputs(known.weights, lex), at, start, size))
                filled = np.isfinite(logits)
                out[filled] = net.sigmoid(known.scale * logits[filled] + known.shift)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the identifiers, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out third."""
    labels = load(spark, data_dir, "labels").filter(~held_out())
    return (score_toxicity(load(spark, data_dir, "documents"), labels)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
