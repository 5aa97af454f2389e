"""Data-quality rules, the rule report, the quality gate and exit tests.

Entry rules count offending rows.  All row rules of a suite are evaluated in one
aggregate over the table; each uniqueness rule adds one grouped aggregate.  Only
the report -- one row per rule -- is ever small enough to look at on the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.parsing import iso_date
from millpond.functions.text import full_match_unicode

DIMENSIONS = {
    "not_null": "completeness",
    "unique": "uniqueness",
    "in_set": "validity",
    "between": "timeliness",
    "regex": "consistency",
}


@dataclass(frozen=True)
class Rule:
    """One data-quality rule.

    ``kind`` is not_null, unique, in_set, between or regex.  ``params`` holds
    ``values`` (in_set), ``lo``/``hi`` (between, inclusive, None for open),
    ``pattern`` (regex), ``within`` (extra grouping columns of a unique rule) and
    ``as_date`` (between on text parsed as ISO dates).
    """

    kind: str
    column: str
    severity: str = "error"
    params: dict = field(default_factory=dict)
    reason: str = ""

    @property
    def dimension(self) -> str:
        return DIMENSIONS[self.kind]


def not_null(column, severity="error", reason="") -> Rule:
    return Rule("not_null", column, severity, {}, reason)


def unique(column, within=(), severity="error", reason="") -> Rule:
    return Rule("unique", column, severity, {"within": tuple(within)}, reason)


def in_set(column, values, severity="error", reason="") -> Rule:
    return Rule("in_set", column, severity, {"values": tuple(values)}, reason)


def between(column, lo=None, hi=None, as_date=False, severity="error", reason="") -> Rule:
    return Rule("between", column, severity, {"lo": lo, "hi": hi, "as_date": as_date}, reason)


def regex(column, pattern, severity="warn", reason="") -> Rule:
    return Rule("regex", column, severity, {"pattern": pattern}, reason)


def violation(rule: Rule, df: DataFrame) -> Column:
    """Boolean Column: the row breaks a row-level rule.  NULL never breaks a rule but not_null."""
    c = df[rule.column]
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.params["values"]))
    if rule.kind == "regex":
        return c.isNotNull() & ~full_match_unicode(c, rule.params["pattern"])
    if rule.kind == "between":
        v = iso_date(c) if rule.params.get("as_date") else c
        ok = F.lit(True)
        if rule.params.get("lo") is not None:
            ok = ok & (v >= F.lit(rule.params["lo"]))
        if rule.params.get("hi") is not None:
            ok = ok & (v <= F.lit(rule.params["hi"]))
        # An unparseable value cannot be shown to be in range.
        return c.isNotNull() & F.coalesce(~ok, F.lit(True))
    raise ValueError(f"not a row rule: {rule.kind}")


def _report_row(rule: Rule, violations: Column) -> Column:
    return F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.column).alias("column_name"),
                    F.lit(rule.severity).alias("severity"), F.lit(rule.dimension).alias("dimension"),
                    violations.cast("bigint").alias("violations"))


def validate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, column_name, severity, dimension, violations, success.

    A rule that cannot be evaluated (for example its column is missing) is
    reported with NULL violations and success false.
    """
    spark = df.sparkSession
    row_rules, unusable, unique_rules = [], [], []
    for r in rules:
        try:
            if r.kind == "unique":
                df.select(r.column, *r.params.get("within", ()))
                unique_rules.append(r)
            else:
                df.select(violation(r, df).alias("x"))
                row_rules.append(r)
        except (AnalysisException, KeyError, ValueError):
            unusable.append(r)
    parts = []
    if row_rules:
        agg = df.agg(*[F.count_if(violation(r, df)).alias(f"v{i}") for i, r in enumerate(row_rules)])
        parts.append(agg.select(F.explode(F.array(*[_report_row(r, F.col(f"v{i}"))
                                                    for i, r in enumerate(row_rules)])).alias("r"))
                     .select("r.*"))
    for r in unique_rules:
        keys = [df[r.column]] + [_group_expr(df, w) for w in r.params.get("within", ())]
        counts = (df.where(df[r.column].isNotNull()).groupBy(*keys).count()
                  .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("v")))
        parts.append(counts.select(_report_row(r, F.col("v")).alias("r")).select("r.*"))
    for r in unusable:
        parts.append(spark.range(1).select(_report_row(r, F.lit(None)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.coalesce(F.col("violations") == 0, F.lit(False)))


def _group_expr(df: DataFrame, spec):
    if isinstance(spec, str):
        return df[spec]
    return spec


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: failed error rules, failed warn rules, and whether the load may go on."""
    failed = ~F.col("success")
    return (report.agg(F.count_if(failed & (F.col("severity") == "error")).alias("failed_errors"),
                       F.count_if(failed & (F.col("severity") == "warn")).alias("failed_warnings"))
            .withColumn("proceed", F.col("failed_errors") == 0))


class QualityGateError(RuntimeError):
    """Raised when a failed error-level rule blocks a load."""


def enforce_gate(gate: DataFrame) -> dict:
    """Raise :class:`QualityGateError` unless the gate lets the load proceed."""
    row = gate.first().asDict()
    if not row["proceed"]:
        raise QualityGateError(f"quality gate blocked the load: {row['failed_errors']} error rule(s) failed")
    return row


def duplicate_keys(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Exit test: one row per non-null value occurring more than once, with its count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def unaccepted_values(df: DataFrame, col: str, values, name: str = "rows") -> DataFrame:
    """Exit test: one row per distinct non-null value outside ``values``, with its count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias(name)))


def broken_references(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Exit test: child rows with a non-null foreign key and no parent row."""
    parent_keys = parent.select(F.col(parent_on or on).alias(on)).where(F.col(on).isNotNull())
    return child.where(F.col(on).isNotNull()).join(parent_keys, on, "left_anti")


def future_dates(df: DataFrame, col: str, as_of: dt.date | None = None) -> DataFrame:
    """Exit test: rows dated strictly after ``as_of`` (default: today)."""
    limit = F.lit(as_of) if as_of is not None else F.current_date()
    return df.where(F.col(col) > limit)


def exceeds_column(df: DataFrame, col: str, bound: str) -> DataFrame:
    """Exit test: rows whose ``col`` is greater than ``bound`` (NULL on either side passes)."""
    return df.where(F.col(col) > F.col(bound))
