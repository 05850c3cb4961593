from datetime import datetime

from pyspark.sql import functions as F

from floodsense import parse_access_log, rejected_lines
from floodsense.functions.parsing import with_parse_result
from floodsense.sources.tables import log_lines
from tests.helpers import line


def _parse_one(spark, text):
    df = spark.createDataFrame([(1, text)], "n INT, line STRING")
    return with_parse_result(df).collect()[0]


def test_one_line_parses_back_to_its_fields(spark):
    r = _parse_one(spark, line())
    assert (r.ip, r.request, r.status, r.bytes, r.user_agent) == (
        "209.112.9.34", "GET / HTTP/1.0", 200, 3557, "Mozilla/3.01 (compatible;)")
    assert r.ts == datetime(2015, 5, 25, 23, 11, 15)
    assert r.tz_offset == "+0000"
    assert r.reason is None


CASES = [
    ("words before " + line() + " and after", None, "209.112.9.34"),
    (line(ip="999.1"), None, "999.1"),
    (line(ip="2001:db8::1"), None, "1"),
    (line(ip="example.com"), "no_match", None),
    (line(user="alice"), "no_match", None),
    (line(referrer="http://a/"), "no_match", None),
    (line(size="-"), "no_match", None),
    ("", "no_match", None),
    (None, "no_match", None),
    (line(size="2147483648"), None, "209.112.9.34"),
    (line(size="99999999999999999999"), "bad_number", None),
    (line(status="2147483648"), "bad_number", None),
    (line(time="bad"), "bad_timestamp", None),
    (line(time="31/Feb/2015:23:11:15 +0000"), "bad_timestamp", None),
    (line(time="25/May/2015:24:00:00 +0000"), "bad_timestamp", None),
    (line(time="25/May/2015:23:11:15"), "bad_timestamp", None),
    (line(time="25/may/2015:23:11:15 +0000"), None, "209.112.9.34"),
    (line(time=r"25/May/2015:23:11:15 +0000") + "\r", None, "209.112.9.34"),
    ("  " + line() + "  ", None, "209.112.9.34"),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "n INT, line STRING")
    got = {r.n: r for r in with_parse_result(df).collect()}
    for i, (text, reason, ip) in enumerate(CASES):
        assert got[i].reason == reason, text
        if reason is None:
            assert got[i].ip == ip, text


def test_offset_is_applied_and_kept(spark):
    r = _parse_one(spark, line(time="25/May/2015:23:11:15 -0700"))
    assert r.ts == datetime(2015, 5, 26, 6, 11, 15)
    assert r.tz_offset == "-0700"


def test_agent_ends_at_first_quote_even_escaped(spark):
    r = _parse_one(spark, line(agent='a\\"b'))
    assert r.user_agent == "a\\"


def test_valid_and_rejected_partition_the_input(spark, tables_dir):
    lines = log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    events = parse_access_log(lines).count()
    rejects = rejected_lines(lines).count()
    assert events + rejects == lines.count()


def test_fail_mode_stops_at_a_bad_line(spark):
    import pytest

    df = spark.createDataFrame([(line(),), ("garbage",)], "line STRING")
    with pytest.raises(Exception):
        parse_access_log(df, on_error="fail").collect()
    assert parse_access_log(df).count() == 1


def test_parse_runs_without_python_udfs(spark, tables_dir):
    plan = parse_access_log(log_lines(spark, tables_dir))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
