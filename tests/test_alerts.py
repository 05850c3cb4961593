from floodsense.operators.counts import lifetime_history
from floodsense.operators.detectors import detect_windowed
from floodsense.operators.reports import lifetime_alerts, suspect_alerts
from tests.helpers import at


def _events(spark):
    made = [("a", at(s)) for s in (0, 1, 4, 10)] + [("b", at(0))]
    return spark.createDataFrame(made, "ip STRING, ts TIMESTAMP")


def test_lifetime_alerts_carry_the_running_count(spark):
    got = sorted(lifetime_alerts(lifetime_history(_events(spark)), 2).collect())
    assert [(r.tick, r.ip, r.requests) for r in got] == [(at(6), "a", 3), (at(12), "a", 4)]
    assert got[0].message == "a: 3 requests so far, limit 2"


def test_windowed_alerts_name_ip_count_window_and_limit(spark):
    got = sorted(suspect_alerts(detect_windowed(_events(spark), 3), 3).collect())
    assert [(r.window_end, r.ip, r.requests) for r in got] == [(at(18), "a", 4), (at(27), "a", 4)]
    assert got[0].message == "a: 4 requests from 2023-12-31T23:59:48Z to 2024-01-01T00:00:18Z, limit 3"
