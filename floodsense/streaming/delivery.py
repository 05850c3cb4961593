"""Deliver each record of a topic once, remembering ranges instead of records.

A captured topic may hold copies of a record, and a partition may be read late.
What was delivered is remembered as ranges of offsets per block of a partition:
a block whose offsets all arrived is one range, so state grows by one small
entry per ``BLOCK`` records, and a copy is known however late it comes.
Blocks spread a busy partition over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 100_000
RECORDS = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, micros BIGINT, timestampType INT"
)
RANGES = "first ARRAY<BIGINT>, last ARRAY<BIGINT>"


def merge_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest ranges of whole numbers that cover the given ones, in order."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    opens = np.append(True, first[1:] > reach[:-1] + 1)
    return first[opens], reach[np.append(opens[1:], True)]


def _keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first, last = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for frame in frames:
        offset = frame["offset"].to_numpy(np.int64)
        new = ~frame["offset"].duplicated().to_numpy()
        if len(first):
            at = np.searchsorted(first, offset, side="right") - 1
            new &= (at < 0) | (offset > last[at])
        offset = offset[new]
        if len(offset):
            first, last = merge_ranges(np.append(first, offset), np.append(last, offset))
            yield frame[new].drop(columns="block")
    state.update((first.tolist(), last.tolist()))


def deliver_new(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of a record stream whose (topic, partition, offset) did not come before."""
    # times cross into Python as plain numbers, whatever the session's time zone
    plain = records.withColumns(
        {"micros": F.unix_micros("timestamp"), "block": F.floor(F.col("offset") / F.lit(block))}
    ).drop("timestamp")
    new = plain.groupBy("topic", "partition", "block").applyInPandasWithState(_keep_new, RECORDS, RANGES, "append", GroupStateTimeout.NoTimeout)
    return new.withColumn("timestamp", F.timestamp_micros("micros")).select(*records.columns)
