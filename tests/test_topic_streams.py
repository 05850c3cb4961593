import os

import pytest
from floodsense.sources.numbering import refuse_large_line_numbers
from floodsense.sources.logfiles import read_log_files
from floodsense.sources.topics import RECORD_SCHEMA
from tests.helpers import at, line


def _publish(spark, folder, records):
    """Append one file of made-up records (partition, offset, second, ip) of the access topic."""
    made = [
        (None, line(ip=ip).encode(), "weblog.access", partition, offset, at(second), 0)
        for partition, offset, second, ip in records
    ]
    spark.createDataFrame(made, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_line_numbers_beyond_the_key_range_are_refused(spark):
    df = spark.createDataFrame([(2**31 - 1,), (2**31,)], "line_no BIGINT")
    with pytest.raises(Exception):
        refuse_large_line_numbers(df).collect()
    assert refuse_large_line_numbers(df.limit(1)).count() == 1


def test_text_files_keep_carriage_returns_and_blank_lines(spark, scratch):
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, "access.log"), "w", newline="") as f:
        f.write(line() + "\r\n\n" + line(ip="1.2.3.4") + "\n")
    got = [r.line for r in read_log_files(spark, f"{scratch}/access.log").collect()]
    assert got == [line() + "\r", "", line(ip="1.2.3.4")]
