"""Relational helpers: size-checked broadcast joins, self joins, counts, pivots, set operations."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.session import BROADCAST_ROW_LIMIT, cut_lineage


def join_small(df: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a per-key summary onto a large table without shuffling the large side.

    ``small`` is materialised once in the shared checkpoint folder (so its
    upstream is not recomputed for the size check and again for the join) and
    counted; it is broadcast only when it holds at most ``limit`` rows.  Beyond
    that the join shuffles both sides and adaptive execution splits any hot key
    across tasks.
    """
    small = cut_lineage(small)
    if small.count() <= limit:
        return df.join(F.broadcast(small), on, how)
    return df.join(small, on, how)


def same_keys(df: DataFrame, other: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows of ``df`` whose keys occur in ``other`` (``left_semi``) or do not (``left_anti``); NULL equals NULL."""
    found = other.select(*[F.col(key).alias(f"_found_{key}") for key in keys]).distinct()
    return df.join(found, reduce(and_, [F.col(key).eqNullSafe(F.col(f"_found_{key}")) for key in keys]), how)


def self_left_join(df: DataFrame, id_col: str, parent_col: str, name_col: str,
                   default: str | None = "Null", how: str = "left") -> DataFrame:
    """Each row with the ``name_col`` of the row its ``parent_col`` points at.

    NULL or dangling parents give ``default`` with a left join and drop out with
    an inner join.  Repeated names are never merged: the match is on ids.
    """
    parents = df.select(F.col(id_col).alias("_pid"), F.col(name_col).alias("_pname"))
    joined = df.join(parents, df[parent_col] == parents["_pid"], how)
    name = F.col("_pname") if default is None else F.coalesce(F.col("_pname"), F.lit(default))
    return joined.select(df[id_col], df[name_col], df[parent_col], name.alias(f"manager_{name_col}"))


def child_counts(parent: DataFrame, child: DataFrame, on: str, name: str = "headcount") -> DataFrame:
    """Every parent row with the number of child rows pointing at it (0 when none).

    Children are counted per key before the join, so the join sees one row per key.
    """
    counts = child.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias(name))
    return (parent.join(counts, on, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def counts_with_unmatched(child: DataFrame, parent: DataFrame, on: str, label_col: str,
                          unmatched: str = "0", name: str = "headcount") -> DataFrame:
    """Child rows counted per parent label; dangling keys share one bucket, NULL keys excluded."""
    per_key = child.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.join(parent.select(on, label_col), on, "left")
            .groupBy(F.coalesce(F.col(label_col), F.lit(unmatched)).alias(label_col))
            .agg(F.sum("_n").cast("bigint").alias(name)))


def frequent_key_rows(df: DataFrame, key: str, min_count: int = 2, name: str = "reports") -> DataFrame:
    """All rows whose non-null key occurs at least ``min_count`` times, with that count."""
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
              .where(F.col(name) >= min_count))
    return df.join(counts, key, "inner")


def pivot_sum(df: DataFrame, by, pivot_col: str, levels: list[str], value: str) -> DataFrame:
    """One summed column per listed level; absent cells are 0, unlisted levels ignored."""
    by = [by] if isinstance(by, str) else list(by)
    zero = F.lit(0).cast(df.schema[value].dataType)
    return df.groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when(F.col(pivot_col) == lvl, F.col(value))), zero).alias(lvl)
        for lvl in levels])


def crosstab_counts(df: DataFrame, row: str, col: str, name: str = "rows") -> DataFrame:
    """Counts for every (row level, column level) pair of occurring levels, zero cells included.

    Rows are counted once; the levels come from the stored counts.  The dense grid is their product,
    which is bounded by the number of cells the table reports, never by rows.
    """
    counts = cut_lineage(df.groupBy(row, col).agg(F.count(F.lit(1)).alias(name)), "cell_counts")
    rows = counts.select(row).distinct()
    cols = counts.select(col).distinct()
    grid = rows.join(cols, how="cross")
    return (grid.join(counts, [row, col], "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc()))


def top_value_count(df: DataFrame, expr: Column, name: str, count_name: str) -> DataFrame:
    """The largest value of ``expr`` and how many rows reach it (one row).

    Values are counted with a map-side combined aggregate; only the top row is
    kept (a top-1 sort, no global ordering of the counts).
    """
    return (df.where(expr.isNotNull()).groupBy(expr.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(name).desc()).limit(1))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union with repeated rows removed."""
    return a.union(b).distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional bag union."""
    return a.union(b)


def concat_rows(frames: list[DataFrame]) -> DataFrame:
    """Append rows, matching columns by name; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, style: str | None = None) -> DataFrame:
    """Rename by an explicit map, or every column to ``'lower'`` or ``'snake'`` case."""
    from millpond.functions.text import snake_case
    if mapping:
        return df.withColumnsRenamed(mapping)
    if style == "lower":
        return df.toDF(*[c.lower() for c in df.columns])
    if style == "snake":
        return df.toDF(*[snake_case(c) for c in df.columns])
    return df


def slice_rows(df: DataFrame, order_by: list, start: int, stop: int) -> DataFrame:
    """Rows ``start`` to ``stop - 1`` (0-based) in ``order_by`` order.

    The slice is a sorted top-``stop`` with an offset, so only ``stop`` rows per
    task travel to the final merge.
    """
    return df.orderBy(*order_by).offset(start).limit(max(0, stop - start))
