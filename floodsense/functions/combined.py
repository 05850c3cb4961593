"""Parsing of the full combined log format.

The detectors' own format takes anonymous requests without a referrer only.
Here a line may name its client and user, carry a referrer, lack a size and hold
escaped quotes. A line is accepted when it contains the pattern anywhere, its
time is a real date-time, its status fits 32 bits and its size, if any, 64.
Everything else is set aside with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.functions.parsing import ACCESS_LOG_TIME_FORMAT, BAD_NUMBER, BAD_TIMESTAMP, NO_MATCH

# "text", in which a backslash escapes the character after it
_QUOTED = r'"([^"\\]*(?:\\.[^"\\]*)*)"'
# client, identity, user, [time], "request", status, size or -, "referrer", "user agent"
COMBINED_LOG_PATTERN = (
    r"(?:^|\s)(\S+) \S+ (\S+) \[([^\]]*)\] " + _QUOTED + r" (\d+) (\d+|-) " + _QUOTED + " " + _QUOTED
)

COMBINED_FIELDS = ("client", "user_name", "ts", "tz_offset", "request", "status", "bytes", "referrer", "user_agent")


def with_combined_parse(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add COMBINED_FIELDS and ``reason``, which is null for valid lines.

    The first match is found once in the whole line and laid out once in the
    short match, its groups joined by line feeds, which no line holds. The fields come
    from a generator, so that a filter on ``reason`` does not parse again.
    """
    line = F.col(line_col)
    possible = line.contains("] \"")
    matched = F.when(possible, F.regexp_extract(line, COMBINED_LOG_PATTERN, 0)).otherwise("")
    joined = "\n".join(f"${group}" for group in range(1, 9))
    staged = df.select("*", matched.alias("_matched"))
    staged = staged.select("*", F.split(F.regexp_replace("_matched", COMBINED_LOG_PATTERN, joined), "\n").alias("_groups"))

    def group(number: int) -> Column:
        return F.get("_groups", F.lit(number - 1))

    staged = staged.select(
        "*",
        F.try_to_timestamp(group(3), F.lit(ACCESS_LOG_TIME_FORMAT)).alias("_ts"),
        group(5).try_cast("int").alias("_status"),
        group(6).try_cast("bigint").alias("_bytes"),
    )
    has_size = F.col("_bytes").isNotNull() | (group(6) == "-")
    reason = (
        F.when(F.coalesce(F.col("_matched") == "", F.lit(True)), NO_MATCH)
        .when(F.col("_ts").isNull(), BAD_TIMESTAMP)
        .when(F.col("_status").isNull() | ~has_size, BAD_NUMBER)
    )
    values = (
        group(1),
        F.nullif(group(2), F.lit("-")),
        F.col("_ts"),
        F.substring_index(group(3), " ", -1),
        group(4),
        F.col("_status"),
        F.col("_bytes"),
        F.nullif(group(7), F.lit("-")),
        group(8),
    )
    fields = [value.alias(name) for name, value in zip(COMBINED_FIELDS, values, strict=True)]
    return staged.select(*df.columns, F.inline(F.array(F.struct(*fields, reason.alias("reason")))))
