"""Anomaly rules: sigma bands, IQR fences, control limits, limits and change labels.

Statistics per group are one aggregate joined back after a size check, never a
window over the group, so one dominant machine does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.operators.relational import join_small


def _stats(df: DataFrame, value: Column, by: list[str], with_quartiles: bool = False) -> DataFrame:
    aggs = [F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s")]
    if with_quartiles:
        aggs.append(F.percentile(value, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(*aggs)


def _attach(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    if by:
        return join_small(df, stats, by, "left")
    return df.crossJoin(F.broadcast(stats))


def sigma_flag(value: Column, k: float) -> Column:
    """Strictly outside mean +- k * sample std; false when the value or std is missing."""
    lo, hi = F.col("_m") - k * F.col("_s"), F.col("_m") + k * F.col("_s")
    return F.coalesce((value < lo) | (value > hi), F.lit(False))


def iqr_flag(value: Column, k: float) -> Column:
    """Strictly outside [q1 - k*IQR, q3 + k*IQR]; false when the value is missing."""
    q1, q3 = F.get("_q", 0), F.get("_q", 1)
    return F.coalesce((value < q1 - k * (q3 - q1)) | (value > q3 + k * (q3 - q1)), F.lit(False))


def outlier_flags(df: DataFrame, value: Column, by: list[str] | None = None, k_sigma: float = 3.0,
                  k_iqr: float | None = None, sigma_col: str = "sigma_outlier",
                  iqr_col: str = "iqr_outlier") -> DataFrame:
    """Add sigma (and optionally IQR) outlier flags against table-wide or per-group statistics."""
    by = list(by or [])
    stats = _stats(df, value, by, with_quartiles=k_iqr is not None)
    out = _attach(df.withColumn("_val", value), stats, by)
    out = out.withColumn(sigma_col, sigma_flag(F.col("_val"), k_sigma))
    if k_iqr is not None:
        out = out.withColumn(iqr_col, iqr_flag(F.col("_val"), k_iqr))
    return out.drop("_m", "_s", "_q", "_val")


def control_limits(df: DataFrame, value: Column, by: list[str], k: float = 2.0,
                   label_value: Column | None = None) -> DataFrame:
    """Add lower_limit, upper_limit (mean -+ k std per group) and a NORMAL / ALERT label.

    NORMAL inside or on the limits; a missing value or undefined std is ALERT.
    """
    stats = (df.groupBy(*by).agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"))
             .select(*by, (F.col("_m") - k * F.col("_s")).alias("lower_limit"),
                     (F.col("_m") + k * F.col("_s")).alias("upper_limit")))
    out = join_small(df, stats, by, "left")
    v = label_value if label_value is not None else value
    inside = (v >= F.col("lower_limit")) & (v <= F.col("upper_limit"))
    return out.withColumn("label", F.when(F.coalesce(inside, F.lit(False)), "NORMAL").otherwise("ALERT"))


def step_label(diff: Column, delta: float) -> Column:
    """'rise' when diff >= delta, 'fall' when diff <= -delta, else 'normal'."""
    return F.when(diff >= delta, "rise").when(diff <= -delta, "fall").otherwise("normal")


def rate_report(df: DataFrame, flag: Column, by: list, count_name: str, rate_name: str) -> DataFrame:
    """Flagged count, total and their ratio per group."""
    return (df.groupBy(*by).agg(F.count_if(flag).alias(count_name), F.count(F.lit(1)).alias("total"))
            .withColumn(rate_name, F.col(count_name) / F.col("total")))
