"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.common import col_of


def trim_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def norm_lower(c) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(trim_ws(c))


def title_case(c) -> Column:
    """Each space-separated word with its first letter upper-case, the rest lower."""
    return F.initcap(F.lower(col_of(c)))


def normalize_label(c) -> Column:
    """Tidy a free-typed label: trim, lower-case, runs of spaces, '_' or '-' become '-'.

    ``' line_a'``, ``'LINE-A'`` and ``'Line A '`` all become ``'line-a'``.
    """
    return F.regexp_replace(norm_lower(c), r"[\s_-]+", "-")


def contains_regex(c, pattern: str) -> Column:
    """Case-sensitive regex search; NULL input gives false."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def full_match_unicode(c, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` with Unicode character classes."""
    body = pattern
    if not body.startswith("^"):
        body = "^" + body
    if not body.endswith("$"):
        body = body + "$"
    return col_of(c).rlike("(?U)" + body)


def split_part(c, sep: str, index: int) -> Column:
    """Element ``index`` (0-based) of the text split on the literal ``sep``; NULL past the end."""
    import re
    return F.get(F.split(col_of(c), re.escape(sep)), index)


def snake_case(name: str) -> str:
    """Column-name style change: ``OrderDate`` and ``orderDate`` become ``order_date``."""
    import re
    step = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    step = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", step)
    return re.sub(r"[\s-]+", "_", step).lower()
