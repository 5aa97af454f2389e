"""Declared schemas of the raw tables, and how to read and publish tables.

Reading with a declared schema avoids an inference pass and pins the types the
jobs rely on (64-bit ids, DECIMAL(18,2) money, zone-less timestamps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millpond.session import new_run_folder, warehouse_root

SENSOR_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("line", T.StringType()),
    T.StructField("plant", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

MACHINES = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("install_year", T.IntegerType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("line", T.StringType()),
    T.StructField("plant", T.StringType()),
])

MONEY = T.DecimalType(18, 2)

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("refund_amount", MONEY),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_city", T.StringType()),
    T.StructField("ship_country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "machines": MACHINES,
    "raw_orders": RAW_ORDERS,
    "shop_orders": SHOP_ORDERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def quoted(name: str) -> str:
    """A table name as it stands in SQL."""
    return "`" + name.replace("`", "``") + "`"


def publish_table(df: DataFrame, name: str, root: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch readers to it.

    The rows go to a fresh folder first; only after the write succeeded is the
    catalog entry pointed at it, so readers never see a half-written table and a
    failed write leaves the previous version in place.  The entry is a view over
    the folder, so a new version may have other columns.
    """
    spark = df.sparkSession
    root = root or warehouse_root(spark)
    path = new_run_folder(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
