"""Traffic profiles and the extra detectors: entropy, errors, upticks, subnets, agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodsense.functions.addresses import is_ipv4, subnet24
from floodsense.functions.timegrid import seconds_to_micros
from floodsense.operators.counts import (
    INTERVAL_SECONDS,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    interval_counts,
    sliding_counts,
    windowed_aggregate,
)
from floodsense.operators.detectors import error_response_detector

# Combined requests per 30 s window above which a network or agent floods.
GROUP_FLOOD_LIMIT = 200
# A 3 s interval is an uptick above this multiple of the five-minute mean ...
UPTICK_FACTOR = 3.0
# ... when it also has more than this many requests.
UPTICK_MIN_REQUESTS = 30
# Intervals in the trailing baseline (100 x 3 s = five minutes).
UPTICK_BASELINE_INTERVALS = 100


def total_bytes() -> Column:
    """Sum of the response sizes; null where it exceeds 64 bits."""
    return F.sum(F.col("bytes").cast("decimal(38,0)")).try_cast("bigint")


def _server_error(status):
    return (status >= 500) & (status <= 599)


def _client_error(status):
    return (status >= 400) & (status <= 499)


def interval_totals(events: DataFrame, seconds: float = INTERVAL_SECONDS) -> DataFrame:
    """Per interval: requests, distinct clients, server errors and bytes sent."""
    counts = windowed_aggregate(
        events, seconds, None, (), "ts",
        {
            "distinct_ips": F.count_distinct("ip"),
            "server_errors": F.count_if(_server_error(F.col("status"))),
            "bytes_sent": total_bytes(),
        },
    )
    return counts.select("window_start", "requests", "distinct_ips", "server_errors", "bytes_sent")


def hourly_summary(events: DataFrame) -> DataFrame:
    """Per UTC hour: requests, clients, 4xx and 5xx responses and bytes."""
    hour_us = F.lit(3600 * 1_000_000)
    micros = F.unix_micros("ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, hour_us))
    return events.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_if(_client_error(F.col("status"))).alias("client_errors"),
        F.count_if(_server_error(F.col("status"))).alias("server_errors"),
        total_bytes().alias("bytes_sent"),
    )


def source_entropy(
    events: DataFrame, length: float = WINDOW_SECONDS, slide: float = SLIDE_SECONDS
) -> DataFrame:
    """Shannon entropy (bits) of the source IPs in each window.

    Low entropy with high volume means few addresses flood; high entropy
    with high volume means many (possibly spoofed) addresses.
    """
    per_ip = sliding_counts(events, length, slide)
    per_window = per_ip.groupBy("window_start", "window_end").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("distinct_ips"),
        F.sum(F.col("requests") * F.log2("requests")).alias("_nlogn"),
    )
    entropy = F.when(F.col("distinct_ips") == 1, F.lit(0.0)).otherwise(
        F.log2("requests") - F.col("_nlogn") / F.col("requests")
    )
    return per_window.select(
        "window_start", "window_end", "requests", "distinct_ips", entropy.alias("entropy")
    )


def status_mix(events: DataFrame, length: float = WINDOW_SECONDS, slide: float = SLIDE_SECONDS) -> DataFrame:
    """Per window, the share of each status class and of the refusals 429 and 503.

    Statuses outside 100 to 599 count as ``other``; 429 and 503 also count in their classes.
    """
    status = F.col("status")
    kinds = {f"share_{c}xx": status.between(100 * c, 100 * c + 99) for c in range(1, 6)}
    kinds |= {"share_other": ~status.between(100, 599), "share_429": status == 429, "share_503": status == 503}
    counts = windowed_aggregate(events, length, slide, (), "ts", {k: F.count_if(is_kind) for k, is_kind in kinds.items()})
    shares = [(F.col(k) / F.col("requests")).alias(k) for k in kinds]
    return counts.select("window_start", "window_end", "requests", *shares)


def new_sources(events: DataFrame, length: float = WINDOW_SECONDS, slide: float = SLIDE_SECONDS) -> DataFrame:
    """Per window, how many of its IPs have their first event of the whole log in it.

    Many new addresses at once point to a flood from spoofed sources, which
    limits per IP miss. An IP is compared over its windows, of which it has
    no more than the log's time span holds, however many requests it sends.
    """
    per_ip = windowed_aggregate(events, length, slide, ("ip",), "ts", {"first": F.min("ts")})
    new = F.col("first") == F.min("first").over(Window.partitionBy("ip"))
    per_window = per_ip.withColumn("new", new).groupBy("window_start", "window_end").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("distinct_ips"), F.count_if("new").alias("new_ips")
    )
    return per_window.withColumn("new_share", F.col("new_ips") / F.col("distinct_ips"))


def error_responses(
    events: DataFrame,
    min_requests: int = 20,
    min_error_share: float = 0.5,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """(window, ip) rows whose requests mostly drew error responses."""
    detect = error_response_detector(min_requests, min_error_share, length, slide)
    return detect(events).select(
        "window_start", "window_end", "ip", "requests", "errors", "error_share"
    )


def traffic_upticks(
    events: DataFrame,
    seconds: float = INTERVAL_SECONDS,
    baseline_intervals: int = UPTICK_BASELINE_INTERVALS,
    factor: float = UPTICK_FACTOR,
    min_requests: int = UPTICK_MIN_REQUESTS,
) -> DataFrame:
    """Compare every busy interval with the mean of the intervals just before it.

    Each interval's count is handed forward to the ``baseline_intervals``
    intervals after it and summed there; empty intervals count as zero.
    The fan-out is over per-interval totals, a table bounded by the time
    span, and runs in parallel rather than in one ordered window.
    """
    step = seconds_to_micros(seconds)
    totals = interval_counts(events, seconds, ()).select(
        F.unix_micros("window_start").alias("start_us"), "requests"
    )
    handed = (
        totals.select("start_us", "requests", F.explode(F.sequence(F.lit(1), F.lit(baseline_intervals))).alias("_k"))
        .select(
            (F.col("start_us") + F.col("_k") * F.lit(step)).alias("start_us"),
            F.col("requests").alias("earlier"),
        )
        .groupBy("start_us").agg(F.sum("earlier").alias("earlier"))
    )
    joined = totals.join(handed, "start_us", "left")
    baseline = F.coalesce(F.col("earlier"), F.lit(0)) / F.lit(float(baseline_intervals))
    return joined.select(
        F.timestamp_micros("start_us").alias("window_start"),
        "requests",
        baseline.alias("baseline"),
        ((F.col("requests") > F.lit(factor) * baseline) & (F.col("requests") > min_requests)).alias("uptick"),
    )


def _group_floods(
    events: DataFrame, key: str, limit: int, length: float, slide: float
) -> DataFrame:
    counts = windowed_aggregate(
        events, length, slide, (key,), "ts", {"distinct_ips": F.count_distinct("ip")}
    )
    return counts.filter(F.col("requests") > limit)


def subnet_floods(
    events: DataFrame,
    limit: int = GROUP_FLOOD_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """/24 networks whose combined requests in a window exceed ``limit``."""
    v4 = events.filter(is_ipv4(F.col("ip"))).withColumn("subnet", subnet24(F.col("ip")))
    return _group_floods(v4, "subnet", limit, length, slide)


def agent_floods(
    events: DataFrame,
    limit: int = GROUP_FLOOD_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """User agents sending more than ``limit`` requests in a window, over all IPs."""
    return _group_floods(events, "user_agent", limit, length, slide)


def clock_skew(events: DataFrame, ahead_seconds: float = 0, behind_seconds: float = 7200) -> DataFrame:
    """Events whose time is after their file's write time or long before it.

    ``events`` must carry ``file_path``, ``byte_offset`` and ``file_mtime``.
    """
    diff_us = F.unix_micros("ts") - F.unix_micros("file_mtime")
    skew = (
        F.when(diff_us > F.lit(round(ahead_seconds * 1_000_000)), F.lit("ahead"))
        .when(diff_us < F.lit(-round(behind_seconds * 1_000_000)), F.lit("behind"))
    )
    seconds = F.expr("(unix_micros(ts) - unix_micros(file_mtime)) div 1000000")
    return (
        events.select("file_path", "byte_offset", "ip", "ts", "file_mtime", skew.alias("skew"), seconds.alias("seconds"))
        .filter(F.col("skew").isNotNull())
    )
