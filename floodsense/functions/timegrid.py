"""Time grids: fixed intervals and sliding windows on epoch-aligned ends.

All arithmetic is on whole microseconds since 1970-01-01 UTC, so results do
not depend on the session time zone and arrival timestamps with
sub-second precision bucket exactly.

A sliding window of ``length`` seconds every ``slide`` seconds is
``[end - length, end)`` where ``end`` is a multiple of ``slide``. Both
bounds are multiples of ``g = gcd(length, slide)``, so every ``g``-second
interval lies wholly inside or wholly outside each window. Counting per
interval first and rolling those counts up into windows gives the same
numbers as expanding every event into its windows, while the expansion
runs on already-aggregated rows.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def seconds_to_micros(seconds: float) -> int:
    micros = round(seconds * MICROS)
    if micros <= 0:
        raise ValueError(f"durations must be positive, got {seconds!r} s")
    return micros


def window_grain(length: float, slide: float) -> float:
    """Largest interval (seconds) that tiles every window of the grid."""
    lu, su = seconds_to_micros(length), seconds_to_micros(slide)
    return gcd(lu, su) / MICROS


def window_ends_micros(start_micros: Column, grain_micros: Column, length: float, slide: float) -> Column:
    """Array of the window ends (microseconds) whose window holds the interval.

    The interval is ``[start, start + grain)``; it lies in the window ending
    at ``e`` when ``e - length <= start`` and ``start + grain <= e``.
    """
    g = grain_micros
    L, S = (F.lit(seconds_to_micros(v)) for v in (length, slide))
    lowest = start_micros + g
    first = lowest + F.pmod(-lowest, S)
    highest = start_micros + L
    last = highest - F.pmod(highest, S)
    return F.when(first <= last, F.sequence(first, last, S)).otherwise(F.array().cast("array<bigint>"))


def window_ends_for_ts(ts: Column, length: float, slide: float) -> Column:
    """Array of window ends (microseconds) of every window holding ``ts``."""
    S, L = F.lit(seconds_to_micros(slide)), F.lit(seconds_to_micros(length))
    micros = F.unix_micros(ts)
    lowest = micros + F.lit(1)
    first = lowest + F.pmod(-lowest, S)
    highest = micros + L
    last = highest - F.pmod(highest, S)
    return F.sequence(first, last, S)
