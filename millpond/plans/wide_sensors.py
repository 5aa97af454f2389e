"""Wide sparse sensor export: drop mostly-missing sensor columns, fill the rest, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millpond.operators.cleaning import drop_sparse_columns, fill_constant, sparse_column_report as _report
from millpond.sources.tables import publish_table, read_table


def sensor_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_wide")


def sensor_columns(df: DataFrame, id_col: str = "id") -> list[str]:
    return [c for c in df.columns if c != id_col]


def sparse_column_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per sensor column: its missing share and whether it is dropped (share >= threshold)."""
    df = sensor_wide(spark, data_dir)
    return _report(df, sensor_columns(df), threshold)


def load_sparse_sensors(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                        table: str = "sensor_wide_clean") -> DataFrame:
    """Drop sensor columns at least ``threshold`` missing, fill remaining gaps with 0, publish the table."""
    df = sensor_wide(spark, data_dir)
    kept, _ = drop_sparse_columns(df, sensor_columns(df), threshold)
    filled = fill_constant(kept, 0.0, sensor_columns(kept))
    return publish_table(filled, table)
