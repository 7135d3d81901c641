"""Range rules of the field contract as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaframe.contract import Contract, Field


def in_bounds(f: Field) -> Column:
    """True when the value is NULL or inside the inclusive bounds; NaN and
    infinities outside finite bounds fail.

    NaN sorts above every number, so an upper bound rejects it without a test of
    its own, which would keep the bounds from reaching the scan."""
    c = F.col(f.name)
    ok = ~F.isnan(c) if f.max is None else F.lit(True)
    if f.min is not None:
        ok = ok & (c >= F.lit(f.min))
    if f.max is not None:
        ok = ok & (c <= F.lit(f.max))
    return c.isNull() | ok


def violates(f: Field) -> Column:
    """True when a non-NULL value breaks the field's bounds (never NULL)."""
    return ~in_bounds(f)


def below(f: Field) -> Column:
    c = F.col(f.name)
    return F.lit(False) if f.min is None else (c.isNotNull() & (c < F.lit(f.min)))


def above(f: Field) -> Column:
    c = F.col(f.name)
    return F.lit(False) if f.max is None else (c.isNotNull() & ~F.isnan(c) & (c > F.lit(f.max)))


def valid_row(contract: Contract) -> Column:
    """Conjunction of all bounds: one predicate that Catalyst pushes to the scan."""
    cond = F.lit(True)
    for f in contract.bounded:
        cond = cond & in_bounds(f)
    return cond


def failed_fields(contract: Contract) -> Column:
    """Array of the names of fields outside their bounds, in contract order."""
    names = [F.when(violates(f), F.lit(f.name)) for f in contract.bounded]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
