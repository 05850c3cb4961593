"""The combined log format on lines made up for these tests."""

import re

from floodsense.functions.combined import COMBINED_LOG_PATTERN, with_combined_parse
from floodsense.plans.detection_job import load_combined_log
from tests.helpers import at, line

TIME = "01/Jan/2024:00:00:05 +0000"
LINES = [
    line(time=TIME, referrer="https://shop.example/a?b=\\\"c\\\"", user="ann", size="-", status="304"),
    line(ip="2001:db8::7", time=TIME, agent='say \\"hi\\" \\\\'),
    "host syslog: " + line(ip="crawler.example", time=TIME) + ' 0.003 "trailing"\r',
    line(time="31/Feb/2024:00:00:05 +0000"),
    line(time=TIME, status="99999999999"),
    line(time=TIME, size="99999999999999999999"),
    line(time=TIME)[:-10],
    "",
    None,
    "\x00\x01 noise [x] \"",
]


def parsed(spark, lines=LINES):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "n int, line string")
    return {row.n: row for row in with_combined_parse(rows).collect()}


def test_fields_and_reasons(spark):
    got = parsed(spark)
    assert [got[i].reason for i in range(10)] == [None] * 3 + ["bad_timestamp", "bad_number", "bad_number"] + ["no_match"] * 4
    first = got[0]
    assert (first.client, first.user_name, first.ts, first.tz_offset) == ("209.112.9.34", "ann", at(5), "+0000")
    assert (first.status, first.bytes, first.referrer) == (304, None, 'https://shop.example/a?b=\\"c\\"')
    assert (got[1].client, got[1].user_name, got[1].referrer, got[1].user_agent) == ("2001:db8::7", None, None, 'say \\"hi\\" \\\\')
    assert got[2].client == "crawler.example"


def test_groups_are_those_of_the_first_match(spark):
    pattern = re.compile(COMBINED_LOG_PATTERN, re.ASCII)
    twice = [f"{a} {b}" for a in LINES[:7] for b in LINES[:3]]
    for i, row in parsed(spark, twice).items():
        match = pattern.search(twice[i])
        if row.reason is None:
            assert (row.client, row.request, row.user_agent) == (match[1], match[4], match[8])


def test_load_keeps_every_line_once(spark, tables_dir, scratch):
    lines = spark.read.parquet(f"{tables_dir}/log_lines.parquet").select("file_path", "byte_offset", "line")
    for _ in range(2):
        events, rejected = load_combined_log(lines, f"{scratch}/table")
    pattern = re.compile(COMBINED_LOG_PATTERN, re.ASCII)
    texts = [row.line for row in lines.collect()]
    assert events.count() + rejected.count() == len(texts)
    assert rejected.where("reason = 'no_match'").count() == sum(not pattern.search(text) for text in texts)
