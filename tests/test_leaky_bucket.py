"""Leaky buckets with exact fractions, over differently cut streams of made-up requests."""

import random
from fractions import Fraction

import pytest

from floodsense.sources.topics import RECORD_SCHEMA
from floodsense.streaming import jobs
from tests.helpers import at, line


def expected(arrivals):
    """Bursts with refused requests of one client: (start, last, first refused, requests, refused)."""
    level, last, bursts = Fraction(0), None, []
    for now in sorted(arrivals):
        if last is not None:
            level = max(Fraction(0), level - Fraction(40, 30) * (Fraction(now) - Fraction(last)))
        if level == 0:
            bursts.append([now, now, None, 0, 0])
        last = now
        burst = bursts[-1]
        burst[1] = now
        burst[3] += 1
        if level + 1 <= 40:
            level += 1
        else:
            burst[4] += 1
            burst[2] = burst[2] or now
    return [tuple(burst) for burst in bursts if burst[4]]


def requests():
    draw = random.Random(6)
    found = {f"10.0.0.{i}": [] for i in range(4)}
    for ip, rate in zip(found, (90, 45, 39, 60)):
        for start in (0.0, 200.0, 2000.0):
            found[ip] += [start + draw.randrange(30 * 64) / 64 for _ in range(rate)]
    found["10.0.0.9"] = [500.0] * 41 + [530.0]  # exactly full, then exactly empty
    return found


@pytest.mark.parametrize("batches", [1, 3])
def test_bursts_do_not_depend_on_batches_or_restarts(spark, scratch, batches):
    made = requests()
    rows = sorted((second, ip) for ip, seconds in made.items() for second in seconds)
    records = [(None, line(ip=ip).encode(), "weblog.access", 0, i, at(second), 0) for i, (second, ip) in enumerate(rows)]
    random.Random(1).shuffle(records) if batches == 1 else None
    size = -(-len(records) // batches)
    for start in range(0, len(records), size):
        # a few requests of each file come with the one before, ahead of older ones
        part = records[start : start + size]
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        found = jobs.leaky_bucket_detection(spark, f"{scratch}/out", f"{scratch}/state", folder=f"{scratch}/topic")

    def seconds(time):
        return (time - at(0)).total_seconds()

    got = sorted((r.ip, *map(seconds, r[1:4]), r.requests, r.refused) for r in found.collect())
    assert got == sorted((ip, *burst) for ip, arrivals in made.items() for burst in expected(arrivals))
    assert ("10.0.0.9", 500.0, 500.0, 500.0, 41, 1) in got
