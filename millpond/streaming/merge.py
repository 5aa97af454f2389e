"""Idempotent micro-batch merges into append-only Parquet tables.

A streamed table here is a folder of Parquet files that only grows: each
micro-batch appends its own best row per key, and never reads what is stored.
Readers collapse the table to the best row per key.  So a batch costs what its
own rows cost, a replayed batch adds rows that readers merge away, and the order
in which batches arrive does not change the result.  ``read_collapsed`` is also
the way to write a compacted copy from time to time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first batch."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _rank(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def best_per_key(df: DataFrame, keys: list[str], order: list[str], prefer: str) -> DataFrame:
    """One row per key: the smallest (``prefer='min'``) or largest row in ``order``."""
    pick = F.min_by if prefer == "min" else F.max_by
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(pick(F.struct(*rest), _rank(order)).alias("_b"))
            .select(*keys, "_b.*").select(*df.columns))


def append_best(batch: DataFrame, path: str, keys: list[str], order: list[str], prefer: str,
                partition_by: list[str] | None = None) -> None:
    """Append the best row per key of one micro-batch."""
    best_per_key(batch, keys, order, prefer).write.mode("append").partitionBy(*partition_by or []).parquet(path)


def read_collapsed(spark: SparkSession, path: str, keys: list[str], order: list[str], prefer: str,
                   columns: list[str] | None = None) -> DataFrame | None:
    """The table at ``path`` with one row per key (the best one)."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return None
    if columns:
        stored = stored.select(*columns)
    return best_per_key(stored, keys, order, prefer)
