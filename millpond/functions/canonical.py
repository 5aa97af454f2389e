"""Canonical country, status and region labels for the order feeds.

The synonym lists are parameters with these defaults; they are applied with a
single map lookup per row instead of a chain of comparisons.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.common import col_of
from millpond.functions.text import norm_lower, title_case, trim_ws

# Country synonyms: trimmed, lower-cased spellings and the canonical name.
COUNTRY_SYNONYMS = {
    "South Korea": ["korea", "kr", "south korea", "대한민국"],
    "USA": ["usa", "us", "united states"],
    "Japan": ["japan", "jp"],
    "China": ["china", "cn"],
}

# Region groups for trimmed, lower-cased country spellings of the order extract.
REGION_GROUPS = {
    "Asia": ["south korea", "korea", "kr", "japan", "jp", "china", "cn", "대한민국"],
    "Americas": ["usa", "us", "united states", "canada", "mexico"],
    "Europe": ["germany", "france", "spain", "uk", "italy"],
}

# Region groups for the exact (case-sensitive, untrimmed) ship-country names of
# the web shop.
EXACT_REGION_GROUPS = {
    "Europe": ["Germany", "France", "Spain", "UK"],
    "Americas": ["USA", "Canada", "Mexico"],
    "Asia": ["Japan", "Korea", "China"],
}

# Status repairs applied after trimming and lower-casing.
STATUS_SYNONYMS = {"complete": "delivered", "refunded": "returned"}

# Canonical statuses accepted by the exit test of the staged orders.
ACCEPTED_STATUSES = ["pending", "shipped", "delivered", "cancelled", "returned"]

OTHER_REGION = "Other"


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _invert(groups: dict[str, list[str]]) -> dict[str, str]:
    return {alias: name for name, aliases in groups.items() for alias in aliases}


def canonical_country(c, synonyms: dict[str, list[str]] = COUNTRY_SYNONYMS) -> Column:
    """Canonical country: a synonym's name, else the trimmed text in title case."""
    key = norm_lower(c)
    return F.coalesce(F.try_element_at(_lookup(_invert(synonyms)), key), title_case(trim_ws(c)))


def canonical_status(c, synonyms: dict[str, str] = STATUS_SYNONYMS) -> Column:
    """Trimmed, lower-cased status with the synonym repairs applied; NULL stays NULL."""
    key = norm_lower(c)
    return F.coalesce(F.try_element_at(_lookup(synonyms), key), key)


def classify_region(c, groups: dict[str, list[str]] = REGION_GROUPS, normalize: bool = True,
                    default: str = OTHER_REGION) -> Column:
    """Region of a country spelling; anything unlisted, NULL included, is ``default``.

    With ``normalize`` the spelling is trimmed and lower-cased first; without it
    the comparison is exact.
    """
    key = norm_lower(c) if normalize else col_of(c)
    return F.coalesce(F.try_element_at(_lookup(_invert(groups)), key), F.lit(default))
