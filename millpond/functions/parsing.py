"""Parsing untidy text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.common import col_of
from millpond.functions.text import trim_ws

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(c) -> Column:
    """DATE from text that is exactly a valid ``YYYY-MM-DD`` date, else NULL.

    ``2024-13-45``, ``2024/01/02``, ``2024-01-02 00:00:00`` and ``TBD`` are NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_whole_number(c) -> Column:
    """INT from text holding a whole number after trimming (``'29.0'`` gives 29).

    Anything else -- ``'NULL'``, empty text, ``'3O'``, ``'29.5'`` -- gives NULL.
    """
    text = trim_ws(c)
    as_dec = F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text.try_cast("decimal(38,10)"))
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("int"))


def parse_number(c) -> Column:
    """DOUBLE from text; unparseable text and NaN give NULL."""
    v = trim_ws(c).try_cast("double")
    return F.when(~F.isnan(v), v)


def spelling_kind(c) -> Column:
    """Class a value by its spelling after trimming: integer, float, missing or text."""
    text = trim_ws(c)
    return (F.when(col_of(c).isNull(), "missing")
            .when(text.rlike(r"^[+-]?[0-9]+$"), "integer")
            .when(text.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+)$"),
                  "float")
            .otherwise("text"))


def parse_timestamp(c, fmt: str | None = None, strict: bool = False) -> Column:
    """Zone-less timestamp from text; bad text fails when ``strict``, else becomes NULL."""
    c = col_of(c)
    if strict:
        return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") if fmt else c.try_cast("timestamp_ntz")
