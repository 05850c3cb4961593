from pyspark.sql import functions as F

from floodsense import (
    detect_lifetime,
    detect_windowed,
    interval_counts,
    lifetime_counts,
    sliding_counts,
)
from floodsense.operators import reports
from floodsense.plans.batch_jobs import log_events
from tests.helpers import at, line, rows


def _events(spark, pairs):
    return spark.createDataFrame([(ip, at(s)) for ip, s in pairs], "ip STRING, ts TIMESTAMP")


WINDOW_EDGES = [("A", 0), ("A", 8), ("A", 9), ("B", 6), ("B", 35), ("C", 6), ("C", 36), ("D", 100)]


def test_window_ends_fall_on_multiples_of_the_slide(spark):
    counts = {(r.ip, r.window_end): r.requests for r in sliding_counts(_events(spark, WINDOW_EDGES)).collect()}
    assert {k[1]: v for k, v in counts.items() if k[0] == "A"} == {at(9): 2, at(18): 3, at(27): 3, at(36): 2}
    assert counts[("B", at(36))] == 2
    assert [counts[("B", at(e))] for e in (9, 18, 27, 45, 54, 63)] == [1] * 6
    assert sorted(e for (ip, e) in counts if ip == "C") == [at(e) for e in range(9, 64, 9)]
    assert sorted(e for (ip, e) in counts if ip == "D") == [at(108), at(117), at(126)]
    for r in sliding_counts(_events(spark, WINDOW_EDGES)).collect():
        assert (r.window_end - r.window_start).total_seconds() == 30


def test_windowed_limit_one_flags_five_rows(spark):
    got = {(r.ip, r.window_end) for r in detect_windowed(_events(spark, WINDOW_EDGES), 1).collect()}
    assert got == {("A", at(9)), ("A", at(18)), ("A", at(27)), ("A", at(36)), ("B", at(36))}


def test_attack_status_includes_silent_ticks(spark):
    status = reports.attack_status_windowed(_events(spark, WINDOW_EDGES), 1).orderBy("window_end").collect()
    assert [r.window_end for r in status] == [at(e) for e in range(9, 127, 9)]
    assert [r.suspects for r in status[:4]] == [1, 1, 1, 2]
    assert all(r.suspects == 0 and not r.under_attack for r in status[4:])


def test_lifetime_history_at_limit_two(spark):
    hist = reports.lifetime_suspect_history(_events(spark, WINDOW_EDGES), 2).collect()
    assert len(hist) == 31
    assert {(r.ip, r.requests) for r in hist} == {("A", 3)}
    assert sorted(r.tick for r in hist) == [at(t) for t in range(12, 103, 3)]


def test_lifetime_detection_of_repeated_lines(spark):
    # five lines of one batch: the same line three times plus two other clients
    texts = [line(ip="200.4.91.190"), line(), line(ip="209.112.63.162"), line(), line()]
    df = spark.createDataFrame([(t,) for t in texts], "line STRING")
    from floodsense import parse_access_log

    events = parse_access_log(df)
    assert {(r.ip, r.requests) for r in detect_lifetime(events, 2).collect()} == {("209.112.9.34", 3)}
    assert detect_lifetime(events, 3).count() == 0


def test_laws_on_the_log(spark, tables_dir):
    events = log_events(spark, tables_dir).cache()
    n = events.count()
    assert interval_counts(events).agg(F.sum("requests")).first()[0] == n
    assert lifetime_counts(events).agg(F.sum("requests")).first()[0] == n
    low = rows(detect_windowed(events, 5))
    high = rows(detect_windowed(events, 6))
    assert not (high - low)
    windowed_ips = {r.ip for r in detect_windowed(events, 5).collect()}
    lifetime_ips = {r.ip for r in detect_lifetime(events, 5).collect()}
    assert windowed_ips <= lifetime_ips
    again = sliding_counts(events.repartition(3, "ts"))
    assert rows(again) == rows(sliding_counts(events))
    events.unpersist()


def test_episodes_join_consecutive_windows(spark):
    suspects = spark.createDataFrame(
        [("x", at(e - 30), at(e), n) for e, n in [(9, 5), (18, 7), (27, 6), (54, 9), (63, 2)]],
        "ip STRING, window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT",
    )
    got = sorted((r.episode_start, r.episode_end, r.windows, r.peak_requests)
                 for r in reports.suspect_episodes(suspects).collect())
    assert got == [(at(-21), at(27), 3, 7), (at(24), at(63), 2, 9)]


def test_limit_zero_flags_every_client_and_limit_one_none(spark):
    from floodsense import parse_access_log

    # made-up lines: three clients, one agent holding braces and semicolons
    texts = [
        line(ip="198.18.0.1", agent="Mozilla/4.0 (compatible; MSIE 6.0)"),
        line(ip="198.18.0.2", agent="Mozilla/4.0 (compatible; {0F1E2D3C-AAAA-BBBB-CCCC-123456789ABC})"),
        line(ip="198.18.0.3"),
    ]
    events = parse_access_log(spark.createDataFrame([(t,) for t in texts], "line STRING"))
    assert {r.user_agent for r in events.collect()} >= {"Mozilla/4.0 (compatible; {0F1E2D3C-AAAA-BBBB-CCCC-123456789ABC})"}
    assert {r.ip for r in detect_lifetime(events, 0).collect()} == {"198.18.0.1", "198.18.0.2", "198.18.0.3"}
    assert detect_lifetime(events, 1).count() == 0


def test_comparison_and_sweep_laws(spark, tables_dir):
    from floodsense.plans import batch_jobs

    for r in batch_jobs.detector_comparison_job(spark, tables_dir).collect():
        assert r.flagged_lifetime or not r.flagged_windowed
        assert r.peak_window_requests <= r.lifetime_requests
    sweep = sorted(batch_jobs.limit_sweep_job(spark, tables_dir).collect(), key=lambda r: r.request_limit)
    for lower, higher in zip(sweep, sweep[1:]):
        assert higher.windowed_rows <= lower.windowed_rows
        assert higher.windowed_ips <= lower.windowed_ips
        assert higher.lifetime_ips <= lower.lifetime_ips


def test_lifetime_status_never_falls_and_suspects_stay(spark, tables_dir):
    from collections import defaultdict

    from floodsense.plans import batch_jobs

    status = sorted(batch_jobs.attack_status_lifetime_job(spark, tables_dir).collect(), key=lambda r: r.tick)
    assert all(a.suspects <= b.suspects for a, b in zip(status, status[1:]))
    last_tick = status[-1].tick
    ticks = defaultdict(list)
    for r in batch_jobs.lifetime_suspect_history_job(spark, tables_dir).collect():
        ticks[r.ip].append((r.tick, r.requests))
    for ip, seen in ticks.items():
        seen.sort()
        assert seen[-1][0] == last_tick
        assert all((b[0] - a[0]).total_seconds() == 3 and a[1] <= b[1] for a, b in zip(seen, seen[1:]))
