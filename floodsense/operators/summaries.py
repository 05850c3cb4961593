"""Distinct clients and suspects of any period from small stored summaries.

Each short span of time keeps its number of requests and two sketches, one of
its clients and one of its suspects. A sketch stays a few kilobytes however
many addresses it has seen, and sketches of several spans merge into one that
counts an address once. Hours, days and the whole log are answered from the
stored table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.functions.timegrid import seconds_to_micros
from floodsense.operators.counts import INTERVAL_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS, rollup_windows
from floodsense.operators.detectors import WINDOWED_LIMIT, over_limit

SPAN_SECONDS = 600
#: 2^14 cells a sketch: estimates lie within about 1 % of the true number.
SKETCH_SIZE = 14


def _start_of(time: Column, seconds: float) -> Column:
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds_to_micros(seconds))))


def source_summaries(
    intervals: DataFrame,
    limit: int = WINDOWED_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    span: float = SPAN_SECONDS,
) -> DataFrame:
    """(span_start, requests, clients, suspects) per ``span`` seconds; the last two are sketches.

    ``intervals`` has the rows of ``interval_counts``. Suspects are the IPs over
    ``limit`` in a window, in the span that holds the window's end.
    """
    seen = intervals.select(_start_of(F.col("window_start"), span).alias("span_start"), "requests", F.col("ip").alias("client"))
    suspects = over_limit(rollup_windows(intervals, length, slide), limit)
    flagged = suspects.select(_start_of(F.col("window_end"), span).alias("span_start"), F.col("ip").alias("suspect"))
    return seen.unionByName(flagged, allowMissingColumns=True).groupBy("span_start").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.hll_sketch_agg("client", F.lit(SKETCH_SIZE)).alias("clients"),
        F.hll_sketch_agg("suspect", F.lit(SKETCH_SIZE)).alias("suspects"),
    )


def sources_by_period(summaries: DataFrame) -> DataFrame:
    """Requests, distinct clients and distinct suspects of each hour, each day and all time."""
    span = F.col("span_start")
    periods = F.array(
        F.struct(F.lit("hour").alias("period"), _start_of(span, 3600).alias("period_start")),
        F.struct(F.lit("day").alias("period"), _start_of(span, 86400).alias("period_start")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("timestamp").alias("period_start")),
    )
    return (
        summaries.select("requests", "clients", "suspects", F.inline(periods))
        .groupBy("period", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("suspects")).alias("approx_suspects"),
        )
    )
