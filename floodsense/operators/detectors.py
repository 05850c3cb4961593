"""Flood detectors: functions from events to suspect rows.

A detector is any callable taking an events DataFrame and returning a
DataFrame with an ``ip`` column; extra columns (window bounds, counts) are
evidence that sinks may keep or drop. The two built-in rules flag a count
*strictly greater* than a limit, so a count equal to the limit is allowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.operators.counts import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    lifetime_counts,
    sliding_counts,
    windowed_aggregate,
)

Detector = Callable[[DataFrame], DataFrame]

# Limits of the configured runs: the windowed demo limit and the default
# lifetime limit.
WINDOWED_LIMIT = 40
LIFETIME_LIMIT = 75


def over_limit(counts: DataFrame, limit: int, column: str = "requests") -> DataFrame:
    """Rows whose count is strictly greater than ``limit``."""
    return counts.filter(F.col(column) > F.lit(limit))


def detect_windowed(
    events: DataFrame,
    limit: int = WINDOWED_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    time_col: str = "ts",
) -> DataFrame:
    """``(window, ip)`` rows whose request count exceeds ``limit``."""
    return over_limit(sliding_counts(events, length, slide, ("ip",), time_col), limit)


def detect_lifetime(events: DataFrame, limit: int = LIFETIME_LIMIT) -> DataFrame:
    """IPs whose total request count exceeds ``limit``."""
    return over_limit(lifetime_counts(events), limit)


def windowed_detector(
    limit: int = WINDOWED_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    time_col: str = "ts",
) -> Detector:
    """The sliding-window rule as a pluggable detector."""

    def detect(events: DataFrame) -> DataFrame:
        return detect_windowed(events, limit, length, slide, time_col)

    return detect


def lifetime_detector(limit: int = LIFETIME_LIMIT) -> Detector:
    """The whole-log rule as a pluggable detector."""

    def detect(events: DataFrame) -> DataFrame:
        return detect_lifetime(events, limit)

    return detect


def error_response_detector(
    min_requests: int = 20,
    min_error_share: float = 0.5,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    time_col: str = "ts",
) -> Detector:
    """Flag IPs whose requests in a window mostly draw error responses.

    Scanners probing for paths get mostly 4xx answers, and clients of a
    flooded server get 5xx; a window counts when it has more than
    ``min_requests`` requests and more than ``min_error_share`` of them
    have a status of 400 or above.
    """

    def detect(events: DataFrame) -> DataFrame:
        counts = windowed_aggregate(
            events, length, slide, ("ip",), time_col,
            {"errors": F.count_if(F.col("status") >= 400)},
        )
        return (
            counts.filter(
                (F.col("requests") > min_requests)
                & (F.col("errors") > F.col("requests") * F.lit(min_error_share))
            )
            .withColumn("error_share", F.col("errors") / F.col("requests"))
        )

    return detect
