"""Sets of 64-bit keys as bitmaps of limited size, which every task can hold; a key may be taken for another one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a bitmap."""
    slots = keys & np.uint64(64 * len(bits) - 1)
    return (bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap(keys: DataFrame, slots: int) -> np.ndarray:
    """A bitmap with the bits of all keys set, put together in Spark: the driver gets at most ``slots`` bits."""
    slot = f"(key & {slots - 1})"
    found = keys.groupBy(F.expr(f"{slot} >> 6").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({slot} & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(slots // 64, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits
