"""Reports built on the counts and detectors: status, history, summaries.

Every report is a declarative plan; where a report needs a global figure
(the last tick of the log, a grid of ticks) it uses a scalar subquery or a
distributed grid, never a value pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.functions.grids import running_sum_by_time, tick_grid
from floodsense.functions.timegrid import seconds_to_micros, window_grain
from floodsense.operators.counts import (
    INTERVAL_SECONDS,
    rollup_windows,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    interval_counts,
    lifetime_history,
    sliding_counts,
)
from floodsense.operators.detectors import LIFETIME_LIMIT, WINDOWED_LIMIT

# Limits tried when calibrating the threshold: doubling from 5.
SWEEP_LIMITS = (5, 10, 20, 40, 80, 160, 320, 640, 1280)


def materialize(df: DataFrame) -> DataFrame:
    """Write an aggregated intermediate to the checkpoint folder and read it back.

    Reports that need a global figure (first and last tick) next to the
    per-row data would otherwise evaluate the plan below twice, parsing the
    log twice. The intermediate is already aggregated, so writing it costs
    far less than a second parse, and it also cuts the lineage.
    """
    return df.checkpoint(eager=True)


def _seconds(seconds: float):
    return F.make_dt_interval(secs=F.lit(seconds_to_micros(seconds) / 1_000_000))


def lifetime_suspect_history(
    events: DataFrame,
    limit: int = LIFETIME_LIMIT,
    seconds: float = INTERVAL_SECONDS,
) -> DataFrame:
    """The lifetime detector's report at every tick: IPs whose total exceeds ``limit``.

    A running total only changes at the end of an interval in which the IP
    was active, so each active interval over the limit stands for every
    tick up to the IP's next active interval (or the log's last tick). Only
    those segments are expanded, after filtering on the limit.
    """
    history = materialize(lifetime_history(events, seconds))
    last_tick = history.agg(F.max("tick")).scalar()
    step = _seconds(seconds)
    by_ip = Window.partitionBy("ip").orderBy("tick")
    segments = (
        history.withColumn("next_tick", F.lead("tick").over(by_ip))
        .filter(F.col("requests") > F.lit(limit))
        .withColumn("until", F.coalesce(F.col("next_tick") - step, last_tick))
    )
    return segments.select(
        F.explode(F.sequence("tick", "until", step)).alias("tick"), "ip", "requests"
    )


def attack_status_lifetime(
    events: DataFrame,
    limit: int = LIFETIME_LIMIT,
    seconds: float = INTERVAL_SECONDS,
) -> DataFrame:
    """At every tick, how many IPs' running totals exceed ``limit``.

    Each IP crosses the limit once, at one tick. The crossings per active
    tick (a table bounded by the time span) are materialized; the number of
    suspects at a tick is their running sum over the full tick grid.
    """
    history = lifetime_history(events, seconds)
    by_ip = Window.partitionBy("ip").orderBy("tick")
    crossing = (F.col("requests") > limit) & F.coalesce(F.lag("requests").over(by_ip) <= limit, F.lit(True))
    per_tick = materialize(
        history.withColumn("_crossing", crossing)
        .groupBy("tick").agg(F.count_if("_crossing").alias("crossed"))
    )
    bounds = per_tick.agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
    grid = tick_grid(bounds, "first", "last", seconds)
    per_grid_tick = grid.join(per_tick, "tick", "left").fillna(0, ["crossed"])
    return running_sum_by_time(per_grid_tick, "tick", "crossed", "suspects").select(
        "tick", F.col("suspects").cast("bigint").alias("suspects"),
        (F.col("suspects") > 0).alias("under_attack"),
    )


def attack_status_windowed(
    events: DataFrame,
    limit: int = WINDOWED_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """At every window end, how many IPs exceed ``limit``, silent ticks included.

    The per-window suspect counts (one row per window with events) are
    materialized; the tick grid spans their first to last window.
    """
    per_window = materialize(
        sliding_counts(events, length, slide)
        .groupBy("window_end").agg(F.count_if(F.col("requests") > limit).alias("suspects"))
    )
    bounds = per_window.agg(F.min("window_end").alias("first"), F.max("window_end").alias("last"))
    grid = tick_grid(bounds, "first", "last", slide, out_col="window_end")
    return grid.join(per_window, "window_end", "left").select(
        "window_end",
        F.coalesce("suspects", F.lit(0)).cast("bigint").alias("suspects"),
        F.coalesce(F.col("suspects") > 0, F.lit(False)).alias("under_attack"),
    )


def lifetime_alerts(history: DataFrame, limit: int) -> DataFrame:
    """A warning each time the running total of an IP over ``limit`` has grown.

    ``history`` has the rows of ``lifetime_history`` (tick, ip, requests).
    """
    message = F.format_string("%s: %d requests so far, limit %d", F.col("ip"), F.col("requests"), F.lit(limit))
    return history.filter(F.col("requests") > limit).select("tick", "ip", "requests", message.alias("message"))


def suspect_alerts(suspects: DataFrame, limit: int) -> DataFrame:
    """One warning row per windowed offender: the IP, its count, the limit and the window."""
    time = "yyyy-MM-dd'T'HH:mm:ssXXX"
    message = F.format_string(
        "%s: %d requests from %s to %s, limit %d",
        F.col("ip"),
        F.col("requests"),
        F.date_format("window_start", time),
        F.date_format("window_end", time),
        F.lit(limit),
    )
    return suspects.select("window_start", "window_end", "ip", "requests", message.alias("message"))


def suspect_summary(suspects: DataFrame) -> DataFrame:
    """Per flagged IP: first and last flagged window end, how often, peak count."""
    return suspects.groupBy("ip").agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("windows_flagged"),
        F.max("requests").alias("peak_requests"),
    )


def suspect_episodes(suspects: DataFrame, slide: float = SLIDE_SECONDS) -> DataFrame:
    """Merge each IP's flagged windows whose ends are one slide apart into episodes."""
    by_ip = Window.partitionBy("ip").orderBy("window_end")
    step = F.lit(seconds_to_micros(slide))
    starts = suspects.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros("window_end") - F.unix_micros(F.lag("window_end").over(by_ip))) != step,
            F.lit(True),
        ).cast("int"),
    ).withColumn("_episode", F.sum("_new").over(by_ip.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("ip", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("requests").alias("peak_requests"),
    ).drop("_episode")


def peak_windows(counts: DataFrame) -> DataFrame:
    """Each IP's largest window count and the earliest window end holding it."""
    best = F.max(F.struct(F.col("requests"), (-F.unix_micros("window_end")).alias("neg_end")))
    return counts.groupBy("ip").agg(best.alias("_best")).select(
        "ip",
        F.col("_best.requests").alias("peak_requests"),
        F.timestamp_micros(-F.col("_best.neg_end")).alias("peak_window_end"),
    )


def detector_comparison(
    events: DataFrame,
    limit: int = WINDOWED_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """Lifetime and windowed verdicts side by side for every IP either flags.

    Events are counted once into 3 s intervals; totals and window peaks are
    both rolled up from those counts.
    """
    intervals = interval_counts(events, window_grain(length, slide))
    totals = intervals.groupBy("ip").agg(F.sum("requests").cast("bigint").alias("lifetime_requests"))
    peaks = rollup_windows(intervals, length, slide).groupBy("ip").agg(
        F.max("requests").alias("peak_window_requests")
    )
    both = totals.join(peaks, "ip")
    return both.select(
        "ip",
        "lifetime_requests",
        "peak_window_requests",
        (F.col("lifetime_requests") > limit).alias("flagged_lifetime"),
        (F.col("peak_window_requests") > limit).alias("flagged_windowed"),
    ).filter(F.col("flagged_lifetime") | F.col("flagged_windowed"))


def limit_sweep(
    events: DataFrame,
    limits: Sequence[int] = SWEEP_LIMITS,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """How many windows and IPs each detector flags at each limit.

    One aggregation per IP computes every limit's figures at once, then a
    global aggregate sums them; no join against the list of limits. Events
    are counted once into intervals, from which both totals and windows
    are rolled up.
    """
    intervals = interval_counts(events, window_grain(length, slide))
    per_ip = rollup_windows(intervals, length, slide).groupBy("ip").agg(
        F.max("requests").alias("peak"),
        *[F.count_if(F.col("requests") > L).alias(f"rows_{i}") for i, L in enumerate(limits)],
    )
    totals = intervals.groupBy("ip").agg(F.sum("requests").alias("requests"))
    joined = per_ip.join(totals, "ip")
    totals = joined.agg(
        *[F.sum(f"rows_{i}").alias(f"wr_{i}") for i in range(len(limits))],
        *[F.count_if(F.col("peak") > L).alias(f"wi_{i}") for i, L in enumerate(limits)],
        *[F.count_if(F.col("requests") > L).alias(f"li_{i}") for i, L in enumerate(limits)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(L).cast("bigint").alias("request_limit"),
            F.coalesce(F.col(f"wr_{i}"), F.lit(0)).cast("bigint").alias("windowed_rows"),
            F.col(f"wi_{i}").cast("bigint").alias("windowed_ips"),
            F.col(f"li_{i}").cast("bigint").alias("lifetime_ips"),
        )
        for i, L in enumerate(limits)
    ])
    return totals.select(F.inline(rows))


def clock_comparison(
    events: DataFrame,
    limit: int = WINDOWED_LIMIT,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    arrival_col: str = "arrival",
    event_col: str = "ts",
) -> DataFrame:
    """Window counts by arrival time and by event time, for rows either flags.

    Each event is expanded once into its windows on both clocks, tagged by
    clock, and one aggregation counts both sides: one scan, one shuffle, no
    join of two count tables.
    """
    from floodsense.functions.timegrid import window_ends_for_ts

    def tagged(col: str, is_arrival: bool):
        return F.transform(
            window_ends_for_ts(F.col(col), length, slide),
            lambda end: F.struct(end.alias("end_us"), F.lit(is_arrival).alias("by_arrival")),
        )

    expanded = events.select(
        "ip", F.explode(F.concat(tagged(arrival_col, True), tagged(event_col, False))).alias("w")
    )
    counts = expanded.groupBy(F.col("w.end_us").alias("end_us"), "ip").agg(
        F.count_if(F.col("w.by_arrival")).alias("arrival_requests"),
        F.count_if(~F.col("w.by_arrival")).alias("event_requests"),
    )
    return counts.select(
        F.timestamp_micros("end_us").alias("window_end"),
        "ip",
        "arrival_requests",
        "event_requests",
        (F.col("arrival_requests") > limit).alias("by_arrival"),
        (F.col("event_requests") > limit).alias("by_event"),
    ).filter(F.col("by_arrival") | F.col("by_event"))
