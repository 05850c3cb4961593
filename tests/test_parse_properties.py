"""Random lines built from the pattern's own pieces: Spark's groups equal a backtracking regex's."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from floodsense.functions.parsing import ACCESS_LOG_PATTERN, with_parse_result

# Made-up fragments: pieces of the accepted format mixed with noise, so that
# lines often match only after backtracking over brackets and quotes.
PIECES = st.sampled_from([
    "1", "2.3", "10.0.0.7", " - - [", "]", "] \"", "\"", "\" ", " 200", " 404 ", "12", " \"-\" \"",
    "\"-\"", "x", "GET /a?b", "\\\"", " ", "[", "-", "é", "\t", "02/Nov/2026:09:10:05 +0000",
])
TEXT = st.lists(PIECES, min_size=0, max_size=6).map("".join)
TIMES = st.sampled_from([
    "02/Nov/2026:09:10:05 +0000", "02/nov/2026:23:59:59 -0500", "31/Feb/2026:00:00:00 +0000",
    "02/Nov/2026:09:10:05 +0000] \"x", "02/Nov/2026:24:00:00 +0100", "-",
])
NUMBERS = st.sampled_from(["200", "404", "0", "2147483648", "99999999999999999999", "x", "-"])


@st.composite
def skeleton_lines(draw):
    return (
        draw(TEXT) + draw(st.sampled_from(["10.0.0.7", "1", "999.1", "a"])) + " - - ["
        + draw(TIMES) + "] \"" + draw(TEXT) + "\" " + draw(NUMBERS) + " " + draw(NUMBERS)
        + " \"-\" \"" + draw(TEXT) + "\"" + draw(TEXT)
    )


LINES = st.lists(st.one_of(skeleton_lines(), skeleton_lines(), TEXT), min_size=80, max_size=150)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(LINES)
def test_groups_equal_a_backtracking_regex(spark, lines):
    pattern = re.compile(ACCESS_LOG_PATTERN)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "n INT, line STRING")
    got = {r.n: r for r in with_parse_result(df).collect()}
    for i, text in enumerate(lines):
        m = pattern.search(text)
        r = got[i]
        if m is None:
            assert r.reason == "no_match", text
            continue
        assert r.reason != "no_match", text
        if r.reason is None:
            assert (r.ip, r.request, r.user_agent) == (m.group(1), m.group(3), m.group(6)), text
            assert (r.status, r.bytes) == (int(m.group(4)), int(m.group(5))), text
