from pyspark.sql import functions as F

from floodsense.plans import batch_jobs as jobs
from floodsense.plans.detection_job import publish_log_files
from floodsense.sources.topics import (
    RECORD_SCHEMA,
    decode_records,
    encode_lines,
    read_topic,
    topic_events,
)


def test_publish_small_file_keys_lines_by_number(spark, scratch):
    lines = spark.createDataFrame(
        [("small-file.txt", 0, "foo"), ("small-file.txt", 4, "bar"), ("small-file.txt", 8, "baz")],
        "file_path STRING, byte_offset BIGINT, line STRING",
    )
    published = publish_log_files(lines, topic="test", folder=f"{scratch}/topic").collect()
    got = sorted((bytes(r.key).hex(), bytes(r.value).decode()) for r in published)
    assert got == [("00000000", "foo"), ("00000001", "bar"), ("00000002", "baz")]
    assert {r.topic for r in published} == {"test"}


def test_publish_then_decode_round_trips(spark, tables_dir, scratch):
    from floodsense.sources import tables
    from floodsense.sources.numbering import number_lines

    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    folder = f"{scratch}/topic"
    publish_log_files(lines, folder=folder)
    decoded = decode_records(spark.read.schema(RECORD_SCHEMA).parquet(folder))
    expected = number_lines(lines).select("line_no", "line")
    assert sorted(decoded.select("line_no", "line").collect()) == sorted(expected.collect())


def test_decode_replaces_invalid_utf8_like_python(spark):
    # made-up record values with invalid byte sequences
    values = [b"ok \xff\xfe x", b"\xe2\x82", b"a\xc3(b", b"\xf0\x9f\x98", b"\xed\xa0\x80z", b"\xc0\xafq", None]
    keys = [b"\x00\x00\x00\x05", b"\xff\xff\xff\xff", None, b"\x00\x00\x01\x00", b"\x00\x00\x00\x00", b"\x7f\xff\xff\xff", b"\x00\x00\x00\x01"]
    df = spark.createDataFrame(
        [(k, v, "t", 0, i) for i, (k, v) in enumerate(zip(keys, values))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT",
    )
    got = {r.offset: (r.line_no, r.line) for r in decode_records(df).collect()}
    for i, (k, v) in enumerate(zip(keys, values)):
        assert got[i][0] == (int.from_bytes(k, "big") if k is not None else None)
        assert got[i][1] == (v.decode("utf-8", errors="replace") if v is not None else None)


def test_key_encoding_is_four_bytes_big_endian(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (65536, "c"), (2**31 - 1, "d")], "line_no BIGINT, line STRING")
    got = {r.value.decode(): bytes(r.key) for r in encode_lines(df).collect()}
    assert got == {"a": b"\0\0\0\0", "b": b"\0\0\0\x01", "c": b"\0\x01\0\0", "d": b"\x7f\xff\xff\xff"}


def test_topic_events_brute_force(spark, tables_dir):
    """Delivered access records parsed in Spark equal a plain-Python parse of the same bytes."""
    import re
    from datetime import datetime, timezone

    from floodsense.functions.parsing import ACCESS_LOG_PATTERN

    pattern = re.compile(ACCESS_LOG_PATTERN)
    records = jobs.access_topic_records(spark, tables_dir).collect()
    expected = set()
    for r in records:
        if r.value is None:
            continue
        text = bytes(r.value).decode("utf-8", errors="replace")
        m = pattern.search(text)
        if not m:
            continue
        try:
            ts = datetime.strptime(m.group(2).title(), "%d/%b/%Y:%H:%M:%S %z")
        except ValueError:
            continue
        status, size = int(m.group(4)), int(m.group(5))
        if status >= 2**31 or size >= 2**63:
            continue
        utc = ts.astimezone(timezone.utc).replace(tzinfo=None)
        expected.add((r.partition, r.offset, m.group(1), utc, status, size, m.group(6)))
    got = {
        (r.partition, r.offset, r.ip, r.ts, r.status, r.bytes, r.user_agent)
        for r in jobs.topic_events_job(spark, tables_dir).collect()
    }
    assert got == expected


def test_captured_copies_are_delivered_once(spark, tables_dir):
    from floodsense.sources import tables

    raw = tables.topic_records(spark, tables_dir).filter(F.col("topic") == "weblog.access")
    delivered = read_topic(spark, "weblog.access", records=raw)
    assert delivered.count() == raw.select("partition", "offset").distinct().count()
    assert topic_events(delivered).select("partition", "offset").distinct().count() == topic_events(delivered).count()


def test_topic_quarantine_holds_null_and_unparseable_records(spark, tables_dir, scratch):
    from floodsense.plans.detection_job import load_topic_events

    delivered = jobs.access_topic_records(spark, tables_dir)
    events, quarantine = load_topic_events(delivered, f"{scratch}/events")
    assert events.count() + quarantine.count() == delivered.count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert "no_match" in reasons and reasons <= {"no_match", "bad_timestamp", "bad_number", "null_value"}
    nulls = delivered.filter(F.col("value").isNull()).count()
    assert quarantine.filter(F.col("reason") == "null_value").count() == nulls
