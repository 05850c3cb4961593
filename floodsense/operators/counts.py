"""Per-client request counts: fixed intervals, sliding windows and lifetime.

Windows follow one rule everywhere: a window of ``length`` seconds every
``slide`` seconds is ``[end - length, end)`` with ``end`` a multiple of
``slide`` since 1970-01-01 UTC. Spark's ``window`` aligns window *starts*,
so the start offset ``(-length) mod slide`` is passed to put the *ends* on
the grid. Every aggregation is a ``groupBy`` whose partial aggregate runs
before the shuffle, so one client sending a third of all lines is folded
to a few rows per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodsense.functions.timegrid import seconds_to_micros, window_ends_micros

INTERVAL_SECONDS = 3
WINDOW_SECONDS = 30
SLIDE_SECONDS = 9


def _duration(seconds: float) -> str:
    return f"{seconds_to_micros(seconds)} microseconds"


def window_column(time_col: str | Column, length: float, slide: float | None = None) -> Column:
    """Spark ``window`` struct with window ends on multiples of ``slide``."""
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    if slide is None or slide == length:
        return F.window(ts, _duration(length))
    lu, su = seconds_to_micros(length), seconds_to_micros(slide)
    offset = (-lu) % su
    return F.window(ts, _duration(length), _duration(slide), f"{offset} microseconds")


def _measures(measures: Mapping[str, Column] | None) -> dict[str, Column]:
    out = {"requests": F.count(F.lit(1))}
    if measures:
        out.update(measures)
    return out


def windowed_aggregate(
    events: DataFrame,
    length: float,
    slide: float | None = None,
    keys: Sequence[str] = ("ip",),
    time_col: str = "ts",
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``events`` per window and key; ``requests`` is always counted.

    Returns ``window_start, window_end, *keys, requests, *measures``. Only
    windows holding at least one event appear.
    """
    aggs = _measures(measures)
    grouped = events.groupBy(window_column(time_col, length, slide).alias("window"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *aggs.keys(),
    )


def interval_counts(
    events: DataFrame,
    seconds: float = INTERVAL_SECONDS,
    keys: Sequence[str] = ("ip",),
    time_col: str = "ts",
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Requests per key in each epoch-aligned tumbling interval."""
    return windowed_aggregate(events, seconds, None, keys, time_col, measures)


def sliding_counts(
    events: DataFrame,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    keys: Sequence[str] = ("ip",),
    time_col: str = "ts",
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Requests per key over the last ``length`` seconds, every ``slide`` seconds."""
    return windowed_aggregate(events, length, slide, keys, time_col, measures)


def lifetime_counts(events: DataFrame, keys: Sequence[str] = ("ip",)) -> DataFrame:
    """Total requests per key over all events."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))


def lifetime_history(
    events: DataFrame,
    seconds: float = INTERVAL_SECONDS,
    time_col: str = "ts",
) -> DataFrame:
    """Running request total per IP at the end of every interval it was active.

    The running sum is a window over one IP's active intervals, so a task
    holds at most one row per interval of the log's time span for an IP,
    however many lines that IP sent.
    """
    counts = interval_counts(events, seconds, ("ip",), time_col)
    running = Window.partitionBy("ip").orderBy("window_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select(
        F.col("window_end").alias("tick"),
        "ip",
        F.sum("requests").over(running).alias("requests"),
    )


def rollup_windows(
    intervals: DataFrame,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    keys: Sequence[str] = ("ip",),
    sums: Sequence[str] = ("requests",),
) -> DataFrame:
    """Sliding-window sums from tumbling-interval sums.

    ``intervals`` holds ``window_start``, ``window_end``, ``keys`` and
    ``sums`` for intervals whose length divides both ``length`` and
    ``slide`` (such as 3 s for 30 s windows every 9 s); each interval lies
    wholly inside the windows it is added to. Plans that need several
    figures from one parse (totals and window peaks) aggregate the events
    once into intervals and roll those up, instead of scanning twice.
    """
    length_us = seconds_to_micros(length)
    start_us = F.unix_micros("window_start")
    grain_us = F.unix_micros("window_end") - start_us
    ends = window_ends_micros(start_us, grain_us, length, slide)
    exploded = intervals.select(*keys, *sums, F.explode(ends).alias("_end"))
    rolled = exploded.groupBy("_end", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    return rolled.select(
        F.timestamp_micros(F.col("_end") - F.lit(length_us)).alias("window_start"),
        F.timestamp_micros("_end").alias("window_end"),
        *keys,
        *[F.col(c).cast("bigint").alias(c) for c in sums],
    )
