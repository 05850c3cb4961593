"""Approximate answers in bounded memory: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.operators.counts import SLIDE_SECONDS, WINDOW_SECONDS, sliding_counts, windowed_aggregate

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_total(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact event count and a HyperLogLog++ estimate of distinct IPs."""
    return events.agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).alias("approx_distinct_ips"),
    )


def approx_distinct_per_window(
    events: DataFrame,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    rsd: float = 0.01,
) -> DataFrame:
    """Per window: exact requests and an estimate of distinct source IPs.

    Each window keeps one fixed-size sketch instead of its set of IPs, so a
    spread flood with millions of addresses costs the same as a quiet window.
    """
    counts = windowed_aggregate(
        events, length, slide, (), "ts",
        {"approx_distinct_ips": F.approx_count_distinct("ip", rsd)},
    )
    return counts.select("window_start", "window_end", "requests", "approx_distinct_ips")


def approx_window_count_quantiles(
    events: DataFrame,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """Quantiles of per-(window, IP) request counts; each value is an actual count.

    The rank error is at most ``1 / accuracy`` of the number of rows.
    """
    counts = sliding_counts(events, length, slide)
    qs = list(quantiles)
    values = counts.agg(F.percentile_approx("requests", qs, accuracy).alias("_v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def heavy_hitters(
    events: DataFrame,
    share: float = 0.01,
    error: float = 0.001,
    column: str = "ip",
) -> DataFrame:
    """Items with at least ``share`` of all rows, from one bounded-memory pass.

    Reported are items whose estimated count reaches ``(share - error / 2) * N``.
    The sketch keeps enough items for estimates well within ``error / 2 * N``, so
    every item at or above ``share`` is among them and none below ``share - error``.
    """
    most = math.ceil(1 / (share - error))
    top = F.expr(f"approx_top_k(cast(`{column}` AS STRING), {most}, {math.ceil(10 / error)})")
    found = events.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).select("rows", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= (share - error / 2) * F.col("rows"))).select(
        F.col("item").alias(column), F.col("count").alias("est_requests"), (F.col("count") / F.col("rows")).alias("share")
    )
