"""A fixed-size filter for 64-bit hashes, so that scans can drop rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^27 bits are 16 MB, whatever the number of hashes. More hashes let more rows pass, never fewer.
SLOT_BITS = 27


def slot_table(hashes: DataFrame, column: str = "hash") -> np.ndarray:
    """A bit for each hash's slot. At most 2^21 words reach the driver, however many hashes there are."""
    slot = F.col(column).bitwiseAND((1 << SLOT_BITS) - 1)
    words = (hashes.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.int64).view(np.uint64)
    return table


def in_slots(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned 64-bit) may be among those of the table."""
    slot = hashes & np.uint64((1 << SLOT_BITS) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
