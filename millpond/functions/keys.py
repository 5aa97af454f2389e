"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.common import col_of


def key_text(cols, null_text: str = "NULL", sep: str = "_") -> Column:
    """The key columns as text joined by ``sep``, NULL spelled ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit(null_text)) for c in cols])


def surrogate_key(cols, null_text: str = "NULL", sep: str = "_") -> Column:
    """Stable 64-bit key hashed from the columns' text.

    Equal inputs give equal keys on every run and every cluster (xxHash64 with a
    fixed seed).  Past a few billion distinct keys 64 bits start to collide;
    :func:`wide_surrogate_key` gives 128 bits for such tables.
    """
    return F.xxhash64(key_text(cols, null_text, sep))


def wide_surrogate_key(cols, null_text: str = "NULL", sep: str = "_") -> Column:
    """128-bit key as 32 hex digits (MD5 of the key text)."""
    return F.md5(key_text(cols, null_text, sep))
