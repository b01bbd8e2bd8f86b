"""Membership filters of a fixed size, built from any number of 64-bit hashes.

A filter is 4 MB however many hashes it holds: more of them only let more others pass. It goes to
every task, which then drops most rows that a later join would drop anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 25


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def build(hashed: DataFrame, column: str = "hash") -> np.ndarray:
    """The filter of a column of hashes; at most 1024 bitmaps of 4 KB reach the driver. Nulls are left out."""
    slot = F.shiftrightunsigned(column, 64 - BITS) + 1
    bitmaps = (hashed.filter(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")).collect())
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for bucket, bitmap in bitmaps:
        start = (bucket - 1) * len(bitmap)
        bits[start:start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that the filter was built from, and for a few others."""
    at = slots(hashes)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
