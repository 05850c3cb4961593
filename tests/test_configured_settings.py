"""Detector settings with gaps, over several batches of a made-up topic."""

from floodsense.plans.configured_runs import configured_detector_runs
from floodsense.sources.topics import RECORD_SCHEMA
from tests.helpers import at, line

SETTINGS = (
    "detector_id int, name string, kind string, request_limit long, window_seconds int, slide_seconds int, "
    "batch_seconds int, clock string, topic string, output_dir string, checkpoint_dir string, enabled boolean"
)
TOPIC = "weblog.access"
A = "10.0.0.1"


def test_missing_topics_clocks_and_windows(spark, scratch):
    # the line's own time is 0 to 3 s, its arrival 100 s later
    for batch in (0, 2):
        rows = [
            (None, line(ip=A, time=f"01/Jan/2024:00:00:0{s} +0000").encode(), TOPIC, 0, s, at(100 + s), 0)
            for s in (batch, batch + 1)
        ]
        spark.createDataFrame([*rows, rows[0]], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    settings = [
        (1, "no topic", "lifetime", 0, None, None, 3, "event", None, None, None, True),
        (2, "life", " Lifetime ", 3, None, None, 3, None, TOPIC, "/out/2", "/state/2", True),
        (3, "defaults", "WINDOWED", 3, None, None, 3, None, TOPIC, None, None, True),
        (4, "event", "windowed", 3, 9, 9, 3, "event", TOPIC, None, None, True),
        (5, "limit reached", "lifetime", 4, None, None, 3, None, TOPIC, None, None, True),
        (6, "off", "lifetime", 0, None, None, 3, None, TOPIC, None, None, False),
        (7, "silent topic", "windowed", 0, None, None, 3, None, "other", None, None, True),
    ]
    found = configured_detector_runs(
        spark, spark.createDataFrame(settings, SETTINGS), scratch, folder=f"{scratch}/topic", files_per_batch=1
    )
    got = sorted((r.detector_id, r.window_end and (r.window_end - at(0)).total_seconds(), r.ip, r.requests) for r in found.collect())
    # arrivals from 100 to 103 s lie together in the windows that end at 108, 117 and 126 s
    assert got == [(2, None, A, 4), (3, 108, A, 4), (3, 117, A, 4), (3, 126, A, 4), (4, 9, A, 4)]
    assert [r.value for r in spark.read.text(f"{scratch}/out/2/suspects").collect()][-1] == A


def test_no_enabled_setting_finds_nobody(spark, scratch):
    assert configured_detector_runs(spark, spark.createDataFrame([], SETTINGS), scratch, folder=scratch).count() == 0
