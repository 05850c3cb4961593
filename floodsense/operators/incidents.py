"""Evidence for attack episodes: what a flagged IP asked for and what it got.

Events meet episodes through shared time intervals. Window bounds are multiples
of an interval (3 s for 30 s windows every 9 s), so an interval lies wholly
inside an episode or wholly outside, and joining on (ip, interval) is exact.
One busy IP is spread over the intervals of its attack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.functions.timegrid import seconds_to_micros, window_grain
from floodsense.operators.counts import SLIDE_SECONDS, WINDOW_SECONDS

EPISODE = ("ip", "episode_start", "episode_end")


def _interval(micros: Column, grain: int) -> Column:
    return (micros - F.pmod(micros, F.lit(grain))).alias("interval")


def incident_evidence(
    events: DataFrame,
    episodes: DataFrame,
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """One row per episode: requests, errors, bytes, and which requests and agents they were.

    ``episodes`` has the rows of ``suspect_episodes``. An event counts once in
    each episode of its IP that holds its time. ``top_request`` is the
    most frequent request text, ties going to the smallest.
    """
    grain = seconds_to_micros(window_grain(length, slide))
    last = F.unix_micros("episode_end") - F.lit(grain)
    intervals = F.explode(F.sequence(F.unix_micros("episode_start"), last, F.lit(grain))).alias("interval")
    spans = episodes.select(*EPISODE, intervals)
    inside = events.select("*", _interval(F.unix_micros("ts"), grain)).join(spans, ["ip", "interval"])
    # one row per distinct request and agent of an episode, however often it was sent
    kinds = inside.groupBy(*EPISODE, "request", "user_agent").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") >= 400).alias("n_errors"),
        F.sum(F.col("bytes").cast("decimal(20,0)")).cast("decimal(38,0)").alias("n_bytes"),
    )
    figures = kinds.groupBy(*EPISODE).agg(
        F.sum("n").alias("requests"),
        F.sum("n_errors").alias("errors"),
        F.sum("n_bytes").cast("decimal(38,0)").alias("bytes_sent"),
        F.count_distinct("request").alias("distinct_requests"),
        F.count_distinct("user_agent").alias("distinct_agents"),
    )
    per_request = kinds.groupBy(*EPISODE, "request").agg((-F.sum("n")).alias("fewest"))
    top = per_request.groupBy(*EPISODE).agg(F.min(F.struct("fewest", "request"))["request"].alias("top_request"))
    return figures.join(top, list(EPISODE)).select(*figures.columns, "top_request")
