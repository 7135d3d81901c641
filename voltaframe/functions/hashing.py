"""Repeatable pseudo-random numbers from MD5, computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_from_md5(*parts: Column) -> Column:
    """u in [0, 1): the first 8 hex digits of MD5 of the pipe-joined parts,
    read as an unsigned 32-bit integer and divided by 2^32."""
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
