"""Streams over small files the test writes: state, late data, update mode, restart, merge."""

import os

from floodsense.streaming import jobs
from tests.helpers import at, line


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _stamp(seconds: float) -> str:
    t = at(seconds)
    return t.strftime("%d/%b/%Y:%H:%M:%S +0000")


IP = {"A": "10.0.0.1", "B": "10.0.0.2"}

BATCHES = [
    [("A", 0), ("A", 1), ("A", 2), ("B", 2)],
    [("B", 100)],
    [("B", 101)],
    [("A", 3)],
]


def _land(spark, folder, batches, first=0):
    """Write one Parquet file per batch, modification times one second apart."""
    paths = []
    for i, batch in enumerate(batches, start=first):
        rows = [(f"/logs/f{i:03d}.log", at(1000 + i), 100 * j, line(ip=IP[k], time=_stamp(s)))
                for j, (k, s) in enumerate(batch)]
        rows.append((f"/logs/f{i:03d}.log", at(1000 + i), 99999, "garbage line"))
        df = spark.createDataFrame(rows, "file_path STRING, file_mtime TIMESTAMP, byte_offset BIGINT, line STRING")
        target = f"{folder}/b{i:03d}"
        df.coalesce(1).write.parquet(target)
        for name in os.listdir(_local(target)):
            if name.endswith(".parquet"):
                t = 1_700_000_000 + i
                os.utime(os.path.join(_local(target), name), (t, t))
        paths.append(target)
    return f"{folder}/b*/*.parquet"


def test_update_mode_reports_only_changed_offenders(spark, scratch):
    glob = _land(spark, f"{scratch}/in", BATCHES)
    got = sorted((r.batch_id, r.ip, r.requests) for r in jobs.lifetime_update_report(spark, glob, f"{scratch}/out", f"{scratch}/chk", limit=2).collect())
    assert got == [(0, IP["A"], 3), (2, IP["B"], 3), (3, IP["A"], 4)]


def test_watermark_drops_the_late_row_from_each_of_its_windows(spark, scratch):
    glob = _land(spark, f"{scratch}/in", BATCHES)
    late = {r.batch_id: r for r in jobs.late_rows_report(spark, glob, f"{scratch}/out", f"{scratch}/chk").collect()}
    assert [late[b].dropped for b in range(4)] == [0, 0, 0, 3]
    assert [late[b].events for b in range(4)] == [4, 1, 1, 1]
    alerts = jobs.windowed_append_detection(spark, glob, f"{scratch}/out2", f"{scratch}/chk2", limit=1, watermark="0 seconds")
    got = sorted((r.ip, r.window_end, r.requests) for r in alerts.collect())
    assert got == [(IP["A"], at(9), 3), (IP["A"], at(18), 3), (IP["A"], at(27), 3)]


def test_restart_resumes_without_recounting(spark, scratch):
    folder = f"{scratch}/in"
    glob = _land(spark, folder, BATCHES[:2])
    first = {(r.ip, r.requests) for r in jobs.lifetime_counts_resumable(spark, glob, f"{scratch}/out", f"{scratch}/chk").collect()}
    assert first == {(IP["A"], 3), (IP["B"], 2)}
    _land(spark, folder, BATCHES[2:], first=2)
    resumed = {(r.ip, r.requests) for r in jobs.lifetime_counts_resumable(spark, glob, f"{scratch}/out", f"{scratch}/chk").collect()}
    assert resumed == {(IP["A"], 4), (IP["B"], 3)}
    fresh = {(r.ip, r.requests) for r in jobs.lifetime_counts_resumable(spark, glob, f"{scratch}/out3", f"{scratch}/chk3").collect()}
    assert fresh == resumed
