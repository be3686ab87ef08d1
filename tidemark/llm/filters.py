"""A membership filter of fixed size for 64-bit hashes, cheap enough to broadcast.

The filter has one bit for each value of the hashes' first bits, so it takes
eight megabytes whatever it holds.  It may pass hashes that it doesn't hold, and
users must check those; it never rejects one that it does.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 26


@dataclass
class HashFilter:
    words: Any  # broadcast array of 64-bit words

    @staticmethod
    def of(hashes: DataFrame, column: str) -> HashFilter:
        """The filter of a column of hashes; each task sends at most one row for each 64 bits."""
        bit = F.shiftrightunsigned(column, 64 - _BITS)
        rows = hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col("bit"), F.lit(64)).cast("int"))).alias("bits"))
        found = rows.toPandas()
        words = np.zeros(1 << (_BITS - 6), np.int64)
        words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
        return HashFilter(hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64)))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Flags of the hashes that may be in the filter."""
        bit = hashes >> np.uint64(64 - _BITS)
        return (self.words.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def split(self, rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """The ``rows`` whose hash in ``column`` isn't in the filter, and those that must be looked up.

        Few rows are looked up as a rule, so the others needn't be shuffled for it."""
        @F.pandas_udf("boolean")
        def held(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.holds(hashes.to_numpy().view(np.uint64)))

        return rows.filter(~held(column)), rows.filter(held(column))
