"""Statistics of groups of readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows that have both values, NULL where either never
    changes. (There ``F.corr`` divides by zero, an error under ANSI rules.)"""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
