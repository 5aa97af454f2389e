"""Small shared helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def present(c) -> Column:
    """Null for NaN, the value otherwise (NULL is the only missing marker)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def without_sentinel(c, sentinel: float) -> Column:
    """Null for NaN and for the collector's error code, the value otherwise."""
    c = present(c)
    return F.when(c == F.lit(sentinel), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even (banker's rounding), as statistical libraries do."""
    return F.bround(col_of(c), digits)


def clip(c, lo=None, hi=None) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = col_of(c)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def replace_values(c, mapping: dict) -> Column:
    """Whole-value substitution; values not in ``mapping`` are kept."""
    from itertools import chain
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col_of(c)), col_of(c))


def map_values(c, mapping: dict) -> Column:
    """Lookup; values not in ``mapping`` become NULL."""
    from itertools import chain
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, col_of(c))
