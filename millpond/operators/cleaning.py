"""Cleaning: deduplication, duplicate flags, sentinels, imputation, sparse columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.operators.relational import join_small
from millpond.session import cut_lineage


# Columns whose running value an aggregate can change in place; others make Spark sort every row.
_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def dedupe_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (for example the delivery id).

    Rows of a key that tie must be copies of each other; ``order`` is never NULL.
    Repeated deliveries collapse before the shuffle, and no key is ever held whole
    by a window.  With numbers and times alone this is a hash aggregate; select
    only the columns a job needs, and turn texts into flags first where possible.
    """
    rest = [field for field in df.schema.fields if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH) for field in rest):
        first = [(F.min(order) if field.name == order else F.min_by(field.name, order)).alias(field.name) for field in rest]
        return df.groupBy(*keys).agg(*first).select(*df.columns)
    row = F.min_by(F.struct(*[field.name for field in rest]), order)
    return df.groupBy(*keys).agg(row.alias("_r")).select(*keys, "_r.*").select(*df.columns)


def flag_duplicates(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``later_copy`` (every row but the first of its key) and ``in_set`` (key has several rows).

    Rows get a number that is stored with them.  One aggregate finds the first row
    of each key, and only keys with several rows are joined back; adaptive
    execution splits the rows of a key that was delivered millions of times.
    """
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")
    sets = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]) \
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order, "_row")).alias("_first")).where("_n > 1")
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return rows.join(sets, same_key, "left").select(
        *df.columns, F.coalesce(F.col("_row") != F.col("_first._row"), F.lit(False)).alias("later_copy"),
        F.col("_n").isNotNull().alias("in_set"))


def null_sentinels(df: DataFrame, sentinels: dict[str, float]) -> DataFrame:
    """Turn error codes (and NaN) in the listed columns into NULL."""
    for c, code in sentinels.items():
        df = df.withColumn(c, F.when(~F.isnan(c) & (F.col(c) != F.lit(code)), F.col(c)))
    return df


def fill_group_mean(df: DataFrame, value: Column, by: list[str], out: str, flag: str | None = None) -> DataFrame:
    """Fill missing ``value`` with its group's mean of present values (all-missing groups stay NULL).

    The means are one grouped aggregate joined back after a size check, instead of
    a window over the group, so a dominant group is not one task.
    """
    means = df.groupBy(*by).agg(F.avg(value).alias("_mean"))
    out_df = join_small(df.withColumn("_v", value), means, by, "left")
    out_df = out_df.withColumn(out, F.coalesce(F.col("_v"), F.col("_mean")))
    if flag:
        out_df = out_df.withColumn(flag, F.col("_v").isNull() & F.col("_mean").isNotNull())
    return out_df.drop("_v", "_mean")


def missing_ratios(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: the share of rows that are NULL or NaN."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"m{i}") for i, c in enumerate(columns)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.try_divide(F.col(f"m{i}").cast("double"), F.col("_n")).alias("missing_ratio"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")


def sparse_column_report(df: DataFrame, columns: list[str], threshold: float = 0.5) -> DataFrame:
    """Per column: missing ratio and whether it is dropped (ratio >= threshold)."""
    return missing_ratios(df, columns).withColumn(
        "dropped", F.coalesce(F.col("missing_ratio") >= threshold, F.lit(True)))


def drop_sparse_columns(df: DataFrame, columns: list[str], threshold: float = 0.5) -> tuple[DataFrame, list[str]]:
    """Drop the listed columns that are at least ``threshold`` missing; return the frame and their names.

    The decision needs the ratios, one row with one value per column, on the
    driver; the rows themselves never leave the executors.
    """
    report = sparse_column_report(df, columns, threshold).collect()
    dropped = [r["column_name"] for r in report if r["dropped"]]
    return df.drop(*dropped), dropped


def fill_constant(df: DataFrame, value: float, columns: list[str]) -> DataFrame:
    """Replace NULL and NaN in the listed numeric columns with ``value``."""
    return df.select(*[
        F.when(F.col(c).isNull() | F.isnan(c), F.lit(value)).otherwise(F.col(c)).alias(c) if c in columns
        else F.col(c) for c in df.columns])
