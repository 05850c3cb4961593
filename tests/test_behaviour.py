import random

import pandas as pd
from tests.helpers import at


def _made_up_traffic(spark):
    """Made-up events from three kinds of clients over two hours."""
    rnd = random.Random(3)
    rows = []
    for i in range(60):  # browsers: slow, varied paths and agents, few errors
        for _ in range(40):
            rows.append((f"10.0.0.{i}", at(rnd.uniform(0, 7200)), f"GET /p{rnd.randint(0, 500)} HTTP/1.1",
                         200 if rnd.random() > 0.05 else 404, f"browser/{rnd.randint(0, 9)}"))
    for i in range(4):  # flooders: one path, one agent, bursts of server errors
        start = rnd.uniform(0, 7000)
        for _ in range(900):
            rows.append((f"203.0.113.{i}", at(start + rnd.uniform(0, 60)), "POST /login HTTP/1.1", 503, "flood/1"))
    for i in range(3):  # scanners: many paths, mostly 404
        for k in range(300):
            rows.append((f"192.0.2.{i}", at(rnd.uniform(0, 7200)), f"GET /admin{k} HTTP/1.1",
                         404 if rnd.random() > 0.1 else 200, "scanner/0.9"))
    return spark.createDataFrame(rows, "ip STRING, ts TIMESTAMP, request STRING, status INT, user_agent STRING")


def test_custom_detector_run_matches_brute_force(spark, tables_dir):
    from floodsense.plans.batch_jobs import log_events
    from floodsense.plans.detection_job import custom_detector_run_job

    events = log_events(spark, tables_dir).select("ip", "ts", "request").toPandas()
    events["s"] = (events["ts"] - pd.Timestamp("1970-01-01")).dt.total_seconds().astype("int64")
    expanded = []
    for k in range(1, 5):
        end = (events["s"] // 9 + k) * 9
        part = events.assign(end=end)
        expanded.append(part[part["end"] - 30 <= part["s"]])
    pairs = pd.concat(expanded)
    per_path = pairs.groupby(["end", "ip", "request"]).size().rename("n").reset_index()
    per_ip = per_path.groupby(["end", "ip"])["n"].agg(["sum", "max"]).reset_index()
    hits = per_ip[(per_ip["sum"] > 20) & (per_ip["max"] >= per_ip["sum"] * 0.6)]
    expected = {(pd.Timestamp(e, unit="s").to_pydatetime(), ip) for e, ip in zip(hits["end"], hits["ip"])}
    got = {(r.window_end, r.ip) for r in custom_detector_run_job(spark, tables_dir).collect()}
    assert got == expected
