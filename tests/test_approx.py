from collections import Counter

from pyspark.sql import functions as F

from floodsense.operators import approx
from floodsense.operators.counts import sliding_counts
from floodsense.plans.batch_jobs import log_events
from tests.helpers import at


def test_heavy_hitters_bounds_on_skewed_made_up_traffic(spark):
    # made-up stream: one address with a third of the rows, a few medium ones, a long tail
    ips = ["hot"] * 30000 + [f"mid{i}" for i in range(8) for _ in range(1200)] + [f"t{i}" for i in range(50000)]
    ips += ["edge"] * 950
    df = spark.createDataFrame([(ip,) for ip in ips], "ip STRING").repartition(7)
    n = len(ips)
    truth = Counter(ips)
    got = {r.ip: r for r in approx.heavy_hitters(df).collect()}
    for ip, c in truth.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.009 * n:
            assert ip not in got
    for ip, r in got.items():
        assert abs(r.est_requests - truth[ip]) <= 0.001 * n
        assert abs(r.share - r.est_requests / n) < 1e-12


def test_distinct_estimates_within_tolerance(spark, tables_dir):
    events = log_events(spark, tables_dir)
    total = approx.approx_distinct_total(events).first()
    exact = events.select("ip").distinct().count()
    assert abs(total.approx_distinct_ips - exact) <= 0.02 * exact
    assert total.requests == events.count()
    per = approx.approx_distinct_per_window(events)
    exact_per = sliding_counts(events).groupBy("window_end").agg(F.count("*").alias("exact"))
    for r in per.join(exact_per, "window_end").collect():
        assert abs(r.approx_distinct_ips - r.exact) <= 0.05 * r.exact


def test_quantiles_are_actual_values_with_small_rank_error(spark):
    df = spark.createDataFrame([(f"ip{i % 97}", at(i * 0.37)) for i in range(20000)], "ip STRING, ts TIMESTAMP")
    values = sorted(r.requests for r in sliding_counts(df).collect())
    m = len(values)
    for r in approx.approx_window_count_quantiles(df).collect():
        assert r.value in values
        lo = values.index(r.value)
        hi = m - values[::-1].index(r.value)
        target = r.q * m
        assert lo - 0.001 * m <= target <= hi + 0.001 * m
