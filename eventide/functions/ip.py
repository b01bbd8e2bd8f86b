"""IPv4 text to a number."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def ipv4_to_number(c) -> Column:
    """a.b.c.d (1-3 ASCII digits each) to a*2^24 + b*2^16 + c*2^8 + d, each group modulo 256.

    Anything else is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    parts = [F.regexp_extract(c, _IPV4, i).cast("long") % 256 for i in range(1, 5)]
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(c.rlike(_IPV4), number)
