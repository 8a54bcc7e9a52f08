"""A filter of fixed size over 64-bit keys, for tasks that should pass on only rows whose key may be wanted.

It never holds back a wanted key.  With more keys it lets more others through, so what follows must
not rely on it.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB, whatever the number of keys.
FILTER_BITS = 26


def key_filter(keys: DataFrame) -> Broadcast:
    """The filter of a table with one column of longs."""
    slot = F.shiftrightunsigned(keys.columns[0], 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    rows = keys.select(F.shiftright(slot, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def passes(wanted: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys may be wanted."""
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (wanted.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
