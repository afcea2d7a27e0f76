"""Which queue messages a stream has already seen, exactly and for good.

One bit per offset: the state holds a bitmap for every block of consecutive
offsets of a queue partition.  A copy is recognised however late it is
redelivered, a block never has more than ``BLOCK_OFFSETS`` distinct messages, and
a billion messages take about 125 MB of state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_OFFSETS = 1 << 16


def _unseen(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bits = np.frombuffer(state.get[0], dtype=np.uint8).copy() if state.exists else np.zeros(BLOCK_OFFSETS // 8, dtype=np.uint8)
    for part in rows:
        part = part.drop_duplicates("kafka_offset")
        place = part["kafka_offset"].to_numpy() % BLOCK_OFFSETS
        new = (bits[place // 8] >> (place % 8).astype(np.uint8)) & 1 == 0
        np.bitwise_or.at(bits, place[new] // 8, (1 << (place[new] % 8)).astype(np.uint8))
        yield part[new].drop(columns="_block")
    state.update((bits.tobytes(),))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each message of a stream once, at its first delivery.

    Messages are told apart by (topic, kafka_partition, kafka_offset).
    """
    blocks = messages.withColumn("_block", F.floor(F.col("kafka_offset") / BLOCK_OFFSETS))
    return blocks.groupBy("topic", "kafka_partition", "_block").applyInPandasWithState(_unseen, messages.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
