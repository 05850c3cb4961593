"""floodsense: find request floods in web access logs with Spark.

Log lines come from files or message topics. They are parsed into typed
events with built-in Spark expressions, counted per client over fixed
intervals, sliding windows and the whole life of a stream, and the clients
over a limit are reported. Every operator is a plain function from
DataFrame to DataFrame, so the same code serves batch tables and
Structured Streaming.
"""

from floodsense.functions.parsing import (
    ACCESS_LOG_PATTERN,
    ACCESS_LOG_TIME_FORMAT,
    parse_access_log,
    rejected_lines,
    with_parse_result,
)
from floodsense.operators.counts import (
    interval_counts,
    lifetime_counts,
    lifetime_history,
    sliding_counts,
)
from floodsense.operators.detectors import (
    detect_lifetime,
    detect_windowed,
    lifetime_detector,
    windowed_detector,
)

__all__ = [
    "ACCESS_LOG_PATTERN",
    "ACCESS_LOG_TIME_FORMAT",
    "parse_access_log",
    "rejected_lines",
    "with_parse_result",
    "interval_counts",
    "sliding_counts",
    "lifetime_counts",
    "lifetime_history",
    "detect_windowed",
    "detect_lifetime",
    "windowed_detector",
    "lifetime_detector",
]
