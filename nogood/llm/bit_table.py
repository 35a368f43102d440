"""A set of 64-bit keys as a table of bits of fixed size.

It holds every key of the set, and lets through others whose place they share;
the fuller it is, the more. It is bounded whatever the number of keys, so it
can be sent to every task, to leave out most of what needs no exact check.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = 1 << 15  # bits packed together


@dataclass
class BitTable:
    bits: np.ndarray

    @staticmethod
    def of(keys: DataFrame, size: int) -> "BitTable":
        """The table of the bigint column ``key``; ``size`` is a power of two."""

        def pack(group: pa.Table) -> pa.Table:
            part = np.zeros(_PART, dtype=bool)
            part[group["at"].to_numpy()] = True
            return pa.table({"part": group["part"][:1], "bits": [np.packbits(part, bitorder="little").tobytes()]})

        place = F.col("key").bitwiseAND(F.lit(size - 1))
        places = keys.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(_PART - 1)).alias("at")).distinct()
        table = np.zeros(size // 8, dtype=np.uint8)
        for r in places.groupBy("part").applyInArrow(pack, "part bigint, bits binary").toLocalIterator():
            table[r["part"] * (_PART // 8) :][: _PART // 8] = np.frombuffer(r["bits"], dtype=np.uint8)
        return BitTable(table)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys & (8 * len(self.bits) - 1)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
