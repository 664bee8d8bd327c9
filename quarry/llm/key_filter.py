"""A Bloom filter over hashes, so that rows with no match are dropped where they are read.

A join with a long list of keys shuffles the other side too, rows without a match included.
If only few rows have one, and some more do no harm, testing them in place moves nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import ship_package

#: Bits of one bitmap that Spark's bitmap functions build.
_BITS = 2**15
#: Bitmaps that a key is noted in, each at another place.
_PLACES = 3
#: With that many keys to a bitmap, about 1 in 4,500 other keys passes.
_KEYS = 2048
#: Bounds the filter to 50 MB, full at 8 million keys; with more, more other keys pass.
MOST_GROUPS = 4096


class KeyFilter:
    """Tells which 64-bit hashes may be among the given ones; it never misses one that is."""

    def __init__(self, keys: DataFrame, most_groups: int = MOST_GROUPS):
        """``keys`` has a column ``key`` of evenly spread hashes, and is read twice."""
        ship_package(keys.sparkSession)
        self.groups = min(keys.count() // _KEYS + 1, most_groups)
        group = F.shiftrightunsigned("key", 15 * _PLACES) % self.groups
        places = [F.shiftrightunsigned("key", 15 * i).bitwiseAND(_BITS - 1) for i in range(_PLACES)]
        found = keys.groupBy(group.alias("group")).agg(
            *(F.bitmap_construct_agg(place).alias(f"bits_{i}") for i, place in enumerate(places)))
        bits = np.zeros((self.groups, _PLACES, _BITS // 8), np.uint8)
        for row in found.collect():
            for i in range(_PLACES):
                bits[row["group"], i] = np.frombuffer(row[f"bits_{i}"], np.uint8)
        self.bits = keys.sparkSession.sparkContext.broadcast(bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of ``keys`` may be among the filter's."""
        keys = keys.view(np.uint64)
        group = (keys >> np.uint64(15 * _PLACES)) % np.uint64(self.groups)
        found = np.ones(len(keys), bool)
        for i in range(_PLACES):
            place = keys >> np.uint64(15 * i) & np.uint64(_BITS - 1)
            byte = self.bits.value[group, i, place >> np.uint64(3)]
            found &= (byte >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found

    def column(self, key: str) -> Column:
        """The same for a column without nulls."""
        @F.pandas_udf("boolean")
        def passes(keys: pd.Series) -> pd.Series:
            return pd.Series(self.passes(keys.to_numpy(np.int64)))

        return passes(key)
