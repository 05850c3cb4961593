"""A live detector with a memory: one leaky bucket per client.

Each request adds one to its client's bucket, which drains steadily; a request that
would make it overflow is refused. A client that stays under the rate is never
refused, and one that pauses starts afresh. Nothing is judged by a whole
lifetime's total.

Records of different partitions arrive out of order, and levels depend on the
order. A client's requests are therefore held back until the watermark has
passed them and then taken in order of time, so that results do not
depend on how records are spread over micro-batches. Each batch also reports what
the requests held back amount to so far. A client is forgotten once its
bucket is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from floodsense.streaming.detectors import _start
from floodsense.workspace import read_if_written

CAPACITY = 40
DRAIN_SECONDS = 30
WATERMARK_DELAY = "10 minutes"
BURST = ("burst_start", "last_arrival", "first_refused", "requests", "refused")
_BURST_DDL = ", ".join(f"{name} BIGINT" for name in BURST)
_FOUND = f"ip STRING, settled BOOLEAN, {_BURST_DDL}"
_STATE = f"level BIGINT, {_BURST_DDL}, waiting ARRAY<BIGINT>"


@dataclass(frozen=True)
class LeakyBucket:
    """A bucket of ``capacity`` requests that drains in ``seconds``.

    Levels are whole numbers: a request adds as many units as the bucket drains
    in ``seconds / capacity``, so that nothing is rounded.
    """

    capacity: int = CAPACITY
    seconds: int = DRAIN_SECONDS

    @property
    def request(self) -> int:
        return self.seconds * 1_000_000

    def take(self, level: int, burst: tuple, arrivals: list[int]) -> tuple[int, tuple, list[tuple]]:
        """Take requests in order; returns the level, the current burst and the bursts that ended.

        Times are microseconds; a burst has the fields of BURST, the first refused
        request being 0 while there is none.
        """
        ended = []
        start, last, first_refused, requests, refused = burst
        for now in arrivals:
            level = max(0, level - self.capacity * (now - last)) if requests else 0
            if level == 0:
                if requests:
                    ended.append((start, last, first_refused, requests, refused))
                start, first_refused, requests, refused = now, 0, 0, 0
            last = now
            requests += 1
            if level + self.request <= self.capacity * self.request:
                level += self.request
            else:
                refused += 1
                first_refused = first_refused or now
        return level, (start, last, first_refused, requests, refused), ended

    def empty_at(self, level: int, last: int) -> int:
        """When the bucket will have drained."""
        return last + -(-level // self.capacity)


NO_BURST = (0, 0, 0, 0, 0)


def refused_bursts(events: DataFrame, bucket: LeakyBucket, time_col: str = "arrival") -> DataFrame:
    """Bursts with refused requests per ``ip`` of an event stream that has a watermark on ``time_col``.

    ``settled`` bursts are final; a batch's other rows of an IP stand until the
    next batch that reports the IP. Such a report without refused requests
    takes an earlier one back.
    """

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        level, *burst, waiting = state.get if state.exists else (0, *NO_BURST, [])
        burst = tuple(burst)
        arrivals = np.sort(np.concatenate([np.array(waiting, np.int64), *(frame["micros"].to_numpy() for frame in frames)]))
        passed = np.searchsorted(arrivals, state.getCurrentWatermarkMs() * 1000, side="right")
        level, burst, ended = bucket.take(level, burst, arrivals[:passed].tolist())
        waiting = arrivals[passed:].tolist()
        last_level, current, so_far = bucket.take(level, burst, waiting)
        rows = [(True, *found) for found in ended] + [(False, *found) for found in (*so_far, current)]

        empty_ms = bucket.empty_at(last_level, current[1]) // 1000 + 1
        if state.hasTimedOut and not waiting and empty_ms <= state.getCurrentWatermarkMs():
            rows = [(True, *row[1:]) for row in rows]
            state.remove()
        else:
            state.update((level, *burst, waiting))
            state.setTimeoutTimestamp(max(empty_ms, state.getCurrentWatermarkMs() + 1))
        settled = [row for row in rows if row[0] and row[-1]]
        open_rows = [row for row in rows if not row[0] and row[-1]]
        reported = settled + (open_rows or [(False, *NO_BURST)])
        yield pd.DataFrame([(key[0], *row) for row in reported], columns=["ip", "settled", *BURST])

    arrivals = events.select("ip", time_col, F.unix_micros(time_col).alias("micros"))
    return arrivals.groupBy("ip").applyInPandasWithState(
        update, _FOUND, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )


def leaky_bucket_stream(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    bucket: LeakyBucket = LeakyBucket(),
    time_col: str = "arrival",
    watermark: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each batch's bursts to ``output_dir/bursts``."""
    found = refused_bursts(events.withWatermark(time_col, watermark), bucket, time_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{output_dir}/bursts")
        )

    writer = found.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return _start(writer.foreachBatch(write), trigger)


def read_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every burst with refused requests, as of the last batch."""
    found = read_if_written(spark, f"{_FOUND}, batch_id BIGINT", f"{output_dir}/bursts")
    latest = found.groupBy(F.col("ip").alias("_ip")).agg(F.max("batch_id").alias("latest"))
    stands = F.col("settled") | (F.col("batch_id") == F.col("latest"))
    times = [F.timestamp_micros(name).alias(name) for name in BURST[:3]]
    return (
        found.join(latest, F.col("ip") == F.col("_ip"))
        .where(stands & (F.col("refused") > 0))
        .select("ip", *times, "requests", "refused")
    )
