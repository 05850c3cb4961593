from datetime import datetime, timezone

from floodsense.operators.traffic import hourly_summary
from floodsense.sources.topics import RECORD_SCHEMA
from floodsense.streaming import jobs

START = 1_800_000_000


def record(partition, offset, second):
    at = datetime.fromtimestamp(START + second, timezone.utc)
    return (None, b"made up", "weblog.access", partition, offset, at, 0)


def test_older_records_and_late_copies_in_later_files(spark, scratch):
    batches = [
        [record(0, i, 7200 + i) for i in range(3)],
        [record(1, i, i) for i in range(5)],
        [record(0, 0, 7200), record(0, 3, 1)],
    ]
    delivered = None
    for batch in batches:
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        delivered = jobs.topic_subscribe(spark, f"{scratch}/out", f"{scratch}/state", folder=f"{scratch}/topic")
    got = sorted((r.partition, r.offset) for r in delivered.collect())
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]


def test_byte_totals_beyond_64_bits_are_null(spark):
    at = datetime.fromtimestamp(START, timezone.utc)
    events = spark.createDataFrame(
        [(at, "10.0.0.1", 200, 2**63 - 1), (at, "10.0.0.1", 200, 1)], "ts timestamp, ip string, status int, bytes long"
    )
    assert hourly_summary(events).first().bytes_sent is None
