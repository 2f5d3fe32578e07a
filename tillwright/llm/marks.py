"""A small table of bits that tells which rows a later pass can leave out.

A first pass finds the keys that matter, and marks each one's hash in a table of
fixed size.  A second pass over large rows asks the table before it sends
anything.  Keys that share a bit slip through, so an exact join must follow: the
table saves work and never decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB, whatever the number of keys


def marked(keys: DataFrame, column: str) -> np.ndarray:
    """Bits of all values of the long ``column``; 8 MB at most reach the driver."""
    place = F.pmod(F.col(column), F.lit(1 << BITS))
    tables = keys.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND((1 << 15) - 1).alias("bit")) \
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((1 << BITS - 15, 1 << 12), np.uint8)
    for part, found in tables.toLocalIterator():
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among the marked ones."""
    place = keys.view(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
