"""A table of fixed size that tells frequent 64-bit keys from rare ones.

It has a bit for each value of a key's low bits.  A frequent key always has its bit set;
a rare one may share it.  So the table can only be used to pass over rare keys, and what
it lets through must be counted.  Its size is the same for any amount of data: a fuller
table lets more through, which costs time but never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 27
#: Keys held by a task before it passes their counts on.
HELD_KEYS = 1 << 22


def frequent_table(counts: DataFrame, least: int) -> np.ndarray:
    """The table of the keys of ``counts(key, n)`` that occur ``least`` times.  Spark puts
    the bits together, so the driver gets the table and never the keys."""
    slots = counts.where((F.col("n") >= least) & F.col("key").isNotNull()).select(F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1)).alias("slot"))
    bits = slots.groupBy(F.expr("cast(slot div 64 as int)").alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, dtype=np.uint64)
    table[bits["place"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


def maybe_frequent(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are certainly rare."""
    slots = keys & np.uint64(TABLE_BITS - 1)
    return (table[slots // np.uint64(64)] >> (slots % np.uint64(64))) & np.uint64(1) == 1


def counted(parts: Iterator[np.ndarray], held_keys: int = HELD_KEYS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their numbers, for as many ``parts`` at a time as can be held."""
    held: list[np.ndarray] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) > held_keys:
            yield np.unique(np.concatenate(held), return_counts=True)
            held.clear()
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)
