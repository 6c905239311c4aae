"""A filter of fixed size for keys of any number."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BitFilter:
    """Tells whether a 64-bit key may be among those of a table; it never misses one.

    Keys are known by their lowest bits. The bitmap is put together on the executors, and its size does not
    depend on the table: ``2 ** bits`` bits. With very many keys it only lets more others pass.
    """

    def __init__(self, table: DataFrame, key: Column, bits: int = 25):
        place = (key.bitwiseAND(F.lit((1 << bits) - 1)) + 1).alias("place")
        maps = table.select(place).groupBy(F.bitmap_bucket_number("place").alias("part"))
        found = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map")).collect()
        self.mask = np.uint64((1 << bits) - 1)
        self.map = np.zeros(1 << (bits - 3), np.uint8)
        for part, bitmap in found:
            start = (part - 1) * len(bitmap)
            self.map[start : start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)

    def test(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` (unsigned) pass."""
        place = keys & self.mask
        return (self.map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def passes(self, key: Column) -> Column:
        """``test`` as a condition on rows, to drop most of those that a join would not match before they are shuffled."""

        @F.pandas_udf("boolean")
        def test(keys: pd.Series) -> pd.Series:
            return pd.Series(self.test(keys.to_numpy(np.int64).view(np.uint64)))

        return test(key)
