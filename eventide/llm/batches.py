"""Arrow batches of text as flat byte arrays, and the words in them.

Word separators are ASCII in every word rule used here, so words can be found on UTF-8 bytes
with a few passes of numpy over a whole batch, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the memory of a task, whatever the rows hold.
SLICE_BYTES = 2 << 20
#: Text bytes in a block. Larger blocks ask less often for the same grams, and take more memory.
BLOCK_BYTES = 8 << 20
#: Bytes hashed at once; a longer word widens it.
BLOCK = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(characters: Iterable[int]) -> np.ndarray:
    """A lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: A to Z become a to z; other bytes stay.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit sums over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: One 64-bit value for each byte value.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)
                      for base in (_STEP, _STEP_INVERSE)]
    return _powers[0], _powers[1]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text column holds at most `max_bytes`, or one row. Batches without rows are left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flat(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the worker lives on, beside others that need the memory


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each row starts (one more entry than rows); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def to_blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows with columns row and text, many to a compressed block that is named after its first row: columns block and docs."""
    for batch in slices(batches, "text", max_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays([batch.column("row").slice(0, 1), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "docs"])


def unpack(docs: bytes) -> pa.RecordBatch:
    """The rows of a block."""
    return pa.ipc.open_stream(docs).read_next_batch()


class Words(NamedTuple):
    """Words of a batch in order: byte positions, hashes, and the first word of each row (one more entry than rows)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Finds and hashes the words of every row: longest runs of `word_bytes` after folding A-Z."""
    folded = FOLD[data]
    inside = word_bytes[folded]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        stop = max(done + 1, int(np.searchsorted(end, base + BLOCK, side="right")))
        span = int(end[stop - 1] - base)
        up, down = powers(max(BLOCK, span))
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[folded[base:base + span]] * up[:span], out=sums[1:])
        hashes[done:stop] = (sums[end[done:stop] - base] - sums[start[done:stop] - base]) * down[start[done:stop] - base]
        done = stop
    return Words(start, end, mix(hashes), np.searchsorted(start, offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once. For a document's few hundred, this takes a tenth of np.unique's time."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each n consecutive entries; len(hashes) - n + 1 of them, across row borders too."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _STEP + hashes[k:k + count]
    return mix(total)
