from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def line(ip="209.112.9.34", time="25/May/2015:23:11:15 +0000", request="GET / HTTP/1.0",
         status="200", size="3557", agent="Mozilla/3.01 (compatible;)", referrer="-", user="-") -> str:
    """A made-up access-log line for tests, in the accepted format unless a field is changed."""
    return f'{ip} - {user} [{time}] "{request}" {status} {size} "{referrer}" "{agent}"'


EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """A UTC time ``seconds`` after 2024-01-01 00:00:00 (epoch second 1704067200, a multiple of 9)."""
    from datetime import timedelta

    return (EPOCH + timedelta(seconds=seconds)).replace(tzinfo=None)
