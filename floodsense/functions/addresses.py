"""Client address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal numbers 0 to 255, without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def is_ipv4(ip: Column) -> Column:
    """True when ``ip`` is a dotted-quad IPv4 address written canonically."""
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def subnet24(ip: Column) -> Column:
    """The /24 network of a canonical IPv4 address, as ``a.b.c.0/24``."""
    return F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
