"""Attack status of a running stream, and delivery of records, on made-up topics."""

import random
from collections import Counter

import numpy as np

from floodsense.sources.topics import RECORD_SCHEMA
from floodsense.streaming import delivery, jobs
from floodsense.streaming.status import read_attack_status
from tests.helpers import at, line


def publish(spark, folder, records):
    """Append one file of records (partition, offset, second, ip)."""
    made = [
        (None, line(ip=ip).encode(), "weblog.access", partition, offset, at(second), 0)
        for partition, offset, second, ip in records
    ]
    spark.createDataFrame(made, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected(records, limit):
    """(tick, suspects) from each distinct record, by listing every window that holds it."""
    counts = Counter()
    for _, _, second, ip in set(records):
        counts.update((tick, ip) for tick in range(0, 2000, 9) if tick - 30 <= second < tick)
    ticks = [tick for tick, _ in counts]
    suspects = Counter(tick for (tick, _), n in counts.items() if n > limit)
    return [(tick, suspects[tick]) for tick in range(min(ticks), max(ticks) + 1, 9)]


def test_status_over_batches_and_a_restart(spark, scratch):
    draw = random.Random(4)
    offsets = Counter()
    batches = []
    for start in (600, 0, 620, 1500):  # the second batch is older than the first
        batch = []
        for _ in range(40):
            partition = draw.randrange(2)
            batch.append((partition, offsets[partition], start + draw.randrange(60), f"10.0.0.{draw.randrange(3)}"))
            offsets[partition] += 1
        batches.append(batch + (batches[0][:5] if batches else []))  # copies of earlier records

    folder, out = f"{scratch}/records", (f"{scratch}/out", f"{scratch}/state")

    def status():
        found = jobs.live_attack_status(spark, *out, folder=folder, limit=5, files_per_batch=1).collect()
        assert all(row.under_attack == (row.suspects > 0) for row in found)
        return sorted(((row.window_end - at(0)).total_seconds(), row.suspects) for row in found)

    for batch in batches[:2]:
        publish(spark, folder, batch)
    assert status() == expected(batches[0] + batches[1], 5)
    for batch in batches[2:]:
        publish(spark, folder, batch)
    assert status() == expected(sum(batches, []), 5)
    assert status() == expected(sum(batches, []), 5)


def test_no_status_before_the_first_batch(spark, scratch):
    assert read_attack_status(spark, f"{scratch}/none").count() == 0


def test_ranges_cover_the_same_numbers():
    draw = random.Random(2)
    first, last, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    for _ in range(30):
        new = np.array([draw.randrange(60) for _ in range(5)])
        first, last = delivery.merge_ranges(np.append(first, new), np.append(last, new))
        seen |= set(new.tolist())
        assert {n for a, b in zip(first, last) for n in range(a, b + 1)} == seen
        assert (first[1:] > last[:-1] + 1).all()
