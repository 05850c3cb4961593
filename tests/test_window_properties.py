"""Sliding counts for several window shapes against a brute-force count."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from floodsense.operators.counts import interval_counts, rollup_windows, sliding_counts
from tests.helpers import at

SHAPES = [(30, 9), (60, 25), (300, 60), (10, 10), (7, 3)]
EVENTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=-200, max_value=2000)),
    min_size=1, max_size=60,
)


def brute_force(events, length, slide):
    out = Counter()
    for ip, s in events:
        first = (s // slide + 1) * slide
        for end in range(first, s + length + 1, slide):
            if end - length <= s < end:
                out[(ip, at(end))] += 1
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(EVENTS)
def test_sliding_counts_match_brute_force(spark, events):
    df = spark.createDataFrame([(ip, at(s)) for ip, s in events], "ip STRING, ts TIMESTAMP")
    for length, slide in SHAPES:
        got = Counter({(r.ip, r.window_end): r.requests for r in sliding_counts(df, length, slide).collect()})
        assert got == brute_force(events, length, slide), (length, slide)
        if length % 3 == 0 and slide % 3 == 0:
            rolled = rollup_windows(interval_counts(df, 3), length, slide)
            assert Counter({(r.ip, r.window_end): r.requests for r in rolled.collect()}) == got
