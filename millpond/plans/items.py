"""Sales lines with everything known about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.sources.tables import read_table


def order_items_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered item with its order, its customer and the item's name.

    Items of unknown orders, customers or parts stay, with NULL in the columns
    from there.
    """
    items, orders, customers, parts = (read_table(spark, data_dir, name)
                                       for name in ("lineitem", "orders", "customer", "part"))
    return (items.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
            .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
            .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")
            .select(F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").alias("line_number"),
                    F.col("o_custkey").alias("customer_id"), F.col("c_name").alias("customer_name"),
                    F.col("o_orderdate").alias("order_date"), F.col("p_name").alias("item_name"),
                    F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("price")))


ORDER_ITEMS_WITH_CUSTOMERS_SQL = """
SELECT l_orderkey AS order_id, l_linenumber AS line_number, o_custkey AS customer_id, c_name AS customer_name,
       o_orderdate AS order_date, p_name AS item_name, l_quantity AS quantity, l_extendedprice AS price
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN part ON l_partkey = p_partkey"""
