"""Kneser-Ney models of characters: four-letter histories counted over a corpus, kept whole in a table.

Texts are reduced to lower-case letters, with everything between them as one gap. A gram packs up
to four such codes into 64 bits, so it is its own hash, and a shorter history is a mask away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from eventide.llm.batches import flat, slices, unpack
from eventide.llm.kneser_ney import discounted

ORDER = 4
CODE_BITS = np.uint64(16)
#: Text bytes whose grams are looked up at once. A task takes about 50 times as much memory for them; more isn't faster.
SCORED_BYTES = 512 << 10

#: Sorted grams and their values, by model, column of the model table (share or rest) and gram length.
Arrays = dict[tuple[str, str, int], tuple[np.ndarray, np.ndarray]]


@cache
def letter_codes() -> np.ndarray:
    """A 16-bit code for each code point: 0 for what isn't a letter; letters beyond 16 bits share the last codes."""
    points = [k for k in range(0x110000) if not 0xD800 <= k < 0xE000 and chr(k).isalpha()]
    table = np.zeros(0x110000, np.uint16)
    lower = np.array([ord(chr(k).lower()[0]) for k in points])
    table[points] = np.where(lower > 0xFFFF, 0xE000 + lower % 0x1000, lower)
    return table


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all rows with single gaps (0) between words, and where each row starts (one more entry than rows)."""
    data, offsets = flat(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = letter_codes()[points]
    gap = codes == 0
    drop = gap.copy()
    drop[1:] &= gap[:-1]
    drop[chars[chars < len(codes)]] |= gap[chars[chars < len(codes)]]
    return codes[~drop], np.concatenate([[0], np.cumsum(~drop)])[chars]


def grams(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each code with the three before it in its row; before the row's start stand gaps."""
    wide = codes.astype(np.uint64)
    out = wide.copy()
    for k in range(1, ORDER):
        out[k:] |= wide[:-k] << np.uint64(16 * k)
    for k in range(ORDER - 1):
        at = starts[:-1][starts[:-1] + k < starts[1:]] + k
        out[at] &= np.uint64((1 << 16 * (k + 1)) - 1)
    return out


def count_grams(rows: DataFrame) -> DataFrame:
    """Columns model and text become model, gram and n, counted over all rows; each task adds up its batches first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            codes, starts = letters(batch.column("text"))
            found = grams(codes, starts)
            names = batch.column("model").dictionary_encode()
            of = np.repeat(names.indices.to_numpy(zero_copy_only=False), np.diff(starts))
            for k, name in enumerate(names.dictionary.to_pylist()):
                keys, n = np.unique(found[of == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                                                 ["model", "gram", "n"])

    return rows.mapInArrow(run, "model string, gram long, n long").groupBy("model", "gram").agg(F.sum("n").alias("n"))


def suffix(gram: np.ndarray, size: int) -> np.ndarray:
    return gram & np.uint64((1 << 16 * size) - 1)


def model_table(counts: DataFrame) -> DataFrame:
    """Columns size, gram, model, share and rest of all grams, from counts of the longest (model, gram, n).

    share: the gram's own part of its last letter's probability. rest: the weight of shorter grams after
    this one. Shorter grams count the kinds of grams they end.
    """
    level, parts = counts.select("model", "gram", "n"), []
    for size in range(ORDER, 0, -1):
        if size < ORDER:
            level = level.groupBy("model", F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("gram")).agg(F.count("*").alias("n"))
        taken = discounted(level, "model").withColumn("past", F.shiftrightunsigned("gram", 16))
        past = taken.groupBy("model", "past").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
        parts += [taken.join(past, ["model", "past"]).select(F.lit(size).alias("size"), "gram", "model", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"),
                                                             F.lit(None).cast("double").alias("rest")),
                  past.select(F.lit(size - 1).alias("size"), F.col("past").alias("gram"), "model", F.lit(None).cast("double").alias("share"), "rest")]
    return reduce(DataFrame.unionAll, parts).groupBy("size", "gram", "model").agg(F.max("share").alias("share"), F.max("rest").alias("rest"))


def asked_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block with every gram, of any size, that its scoring may need, once."""
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("docs")):
            found = np.unique(grams(*letters(unpack(packed.as_py()).column("text"))))
            for size in range(ORDER + 1):
                past = suffix(found, size + 1) >> CODE_BITS if size < ORDER else found[:0]
                keys = np.unique(np.concatenate([suffix(found, size) if size else found[:0], past])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block, np.int64)), pa.array(np.full(len(keys), size, np.int32)), pa.array(keys)],
                                                 ["block", "size", "gram"])


def sorted_arrays(names: list[str], rows: pa.Table) -> Arrays:
    """The models in rows of the model table, each gram beside its value and found by binary search."""
    of = pc.index_in(rows.column("model").cast(pa.string()), value_set=pa.array(names, pa.string())).to_numpy().astype(np.int64)
    gram, part = rows.column("gram").to_numpy().view(np.uint64), of * (ORDER + 1) + rows.column("size").to_numpy()
    order = np.lexsort((gram, part))
    gram, borders = gram[order], np.searchsorted(part[order], np.arange(len(names) * (ORDER + 1) + 1))
    out = {}
    for column in ("share", "rest"):
        values = rows.column(column).to_numpy()[order]
        for k, (start, end) in enumerate(zip(borders[:-1], borders[1:])):
            known = ~np.isnan(values[start:end])
            out[names[k // (ORDER + 1)], column, k % (ORDER + 1)] = gram[start:end][known], values[start:end][known]
    return out


def entropies(names: list[str], floor: float, texts: pa.Array, models: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Per row and model the cross-entropy in nats a letter (0 without letters), and the letters of each row.

    floor: probability of a letter never seen. models: at least the grams that the texts hold.
    """
    parts = [_entropies(names, floor, part.column("text"), models) for part in slices([pa.record_batch([texts], ["text"])], "text", SCORED_BYTES)]
    if not parts:
        return np.zeros((0, len(names))), np.zeros(0, np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _entropies(names: list[str], floor: float, texts: pa.Array, models: Arrays) -> tuple[np.ndarray, np.ndarray]:
    codes, starts = letters(texts)
    sizes = np.diff(starts)
    out = np.zeros((len(texts), len(names)))
    if not len(codes):
        return out, sizes
    found, at = np.unique(grams(codes, starts), return_inverse=True)
    filled = np.flatnonzero(sizes)

    def look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), missing)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, values[place], missing)

    for k, name in enumerate(names):
        p = np.full(len(found), floor)
        for length in range(1, ORDER + 1):
            part = suffix(found, length)
            p = look(*models[name, "share", length], part, 0) + look(*models[name, "rest", length - 1], part >> CODE_BITS, 1) * p
        out[filled, k] = -np.add.reduceat(np.log(p)[at], starts[:-1][filled]) / sizes[filled]
    return out, sizes
