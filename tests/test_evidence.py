"""Incident evidence and stored summaries against plain loops over made-up events."""

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from floodsense import detect_windowed, interval_counts
from floodsense.operators.incidents import incident_evidence
from floodsense.operators.reports import suspect_episodes
from floodsense.operators.summaries import source_summaries, sources_by_period
from tests.helpers import EPOCH, at

EVENTS = "ip string, ts timestamp, request string, status int, bytes long, user_agent string"


def made_events(seed=3, n=400):
    draw = random.Random(seed)
    requests = ["GET /a", "GET /b", "get /a", "GET /é", ""]
    return [
        (
            f"10.0.0.{draw.randrange(3)}",
            at(draw.choice([0, 200, 4000]) + draw.randrange(60)),
            draw.choice(requests),
            draw.choice([200, 304, 404, 503]),
            draw.choice([0, 5, 2**63 - 1]),
            draw.choice(["one", "two", ""]),
        )
        for _ in range(n)
    ]


def test_evidence_equals_a_loop_over_events(spark):
    rows = made_events()
    events = spark.createDataFrame(rows, EVENTS).repartition(3)
    episodes = suspect_episodes(detect_windowed(events, 12))
    got = {(row.ip, row.episode_start): row for row in incident_evidence(events, episodes).collect()}
    spans = episodes.collect()
    assert len(got) == len(spans) > 3
    for span in spans:
        inside = [row for row in rows if row[0] == span.ip and span.episode_start <= row[1] < span.episode_end]
        often = Counter(row[2] for row in inside)
        top = min(often, key=lambda text: (-often[text], text))
        row = got[span.ip, span.episode_start]
        assert row.requests == len(inside) >= span.peak_requests
        assert row.errors == sum(r[3] >= 400 for r in inside)
        assert row.bytes_sent == Decimal(sum(r[4] for r in inside))
        assert (row.distinct_requests, row.distinct_agents) == (len(often), len({r[5] for r in inside}))
        assert row.top_request == top


def test_no_episodes_give_no_evidence(spark):
    events = spark.createDataFrame(made_events(n=5), EVENTS)
    assert incident_evidence(events, suspect_episodes(detect_windowed(events, 12))).count() == 0


def test_periods_are_answered_from_summaries(spark):
    draw = random.Random(8)
    rows = [(f"10.0.{draw.randrange(8)}.{draw.randrange(250)}", at(draw.randrange(3 * 86400))) for _ in range(6000)]
    rows += [("10.9.9.9", at(7190 + i % 20)) for i in range(60)]  # a burst across an hour's end
    events = spark.createDataFrame(rows, "ip string, ts timestamp")
    summaries = source_summaries(interval_counts(events))
    assert summaries.agg(F.max(F.octet_length("clients"))).first()[0] < 50_000
    got = {(row.period, row.period_start): row for row in sources_by_period(summaries).collect()}
    suspects = [(row.ip, row.window_end) for row in detect_windowed(events).collect()]
    assert {ip for ip, _ in suspects} == {"10.9.9.9"}

    def start(period, time):
        seconds = {"hour": 3600, "day": 86400}.get(period)
        return seconds and at((time - at(0)).total_seconds() // seconds * seconds)

    wanted = {(p, start(p, t)) for p in ("hour", "day", "all") for t in [t for _, t in rows + suspects]}
    assert wanted == set(got) and EPOCH.hour == 0
    for (period, begin), row in got.items():
        inside = [ip for ip, time in rows if start(period, time) == begin]
        flagged = {ip for ip, time in suspects if start(period, time) == begin}
        assert row.requests == len(inside)
        assert abs(row.approx_clients - len(set(inside))) <= 0.05 * len(set(inside))
        assert row.approx_suspects == len(flagged)
