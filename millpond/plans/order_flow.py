"""How orders move: status changes, shipping times, and what the text columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millpond.plans import orders as O
from millpond.plans.orders import STAGED_ORDERS_SQL

TEXT_COLUMNS = ["email", "phone", "country", "status", "order_date", "ship_date"]


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes per month, read from the order history."""
    versions = Window.partitionBy(*O.ORDER_KEY).orderBy("valid_from")
    return (O.order_status_history(spark, data_dir)
            .withColumn("from_status", F.lag("status").over(versions))
            .withColumn("earlier", F.lag("valid_from").over(versions))
            .where(F.col("earlier").isNotNull() & ~F.col("status").eqNullSafe(F.col("from_status")))
            .groupBy(F.trunc("valid_from", "month").alias("month"), "from_status", F.col("status").alias("to_status"))
            .agg(F.count("*").alias("transitions")))


def order_shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to first shipment, and the share of shipped orders, per order month."""
    days = F.datediff("shipped_on", "order_date")
    return (O.staged(spark, data_dir).groupBy(*O.ORDER_KEY).agg(F.min("ship_date").alias("shipped_on"))
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count("*").alias("orders"), F.count("shipped_on").alias("shipped"),
                 (F.count("shipped_on") / F.count("*")).alias("shipped_share"), F.avg(days).alias("mean_days"),
                 F.percentile(days, 0.5).alias("median_days"), F.percentile(days, 0.9).alias("p90_days")))


ORDER_SHIPPING_TIMES_SQL = "WITH " + STAGED_ORDERS_SQL + r""",
o AS (SELECT order_id, customer_id, odate,
             min(CASE WHEN regexp_full_match(ship_date, '\d{4}-\d{2}-\d{2}')
                      THEN CAST(try_strptime(ship_date, '%Y-%m-%d') AS DATE) END) AS shipped
      FROM staged GROUP BY ALL),
d AS (SELECT date_trunc('month', odate)::DATE AS month, shipped - odate AS days FROM o)
SELECT month, count(*) AS orders, count(days) AS shipped, count(days) / count(*) AS shipped_share, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM d GROUP BY 1"""


def describe_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the raw orders: values, different values, and the most frequent one."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
                                for name in TEXT_COLUMNS]))
    counted = O.raw(spark, data_dir).select(pairs.alias("pair")).groupBy("pair.column_name", "pair.value") \
        .agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    # Most rows first; of equally frequent values the first in code-point order.
    first = F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "value")))
    return counted.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("count"),
        F.count("value").alias("distinct_values"), first.alias("top")) \
        .select("column_name", "count", "distinct_values", F.col("top.value").alias("top"),
                F.coalesce(-F.col("top.rank"), F.lit(0)).alias("frequency"))


DESCRIBE_ORDER_TEXT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count({name}), count(DISTINCT {name}),
       (SELECT {name} FROM raw_orders WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {name} LIMIT 1),
       coalesce((SELECT count(*) FROM raw_orders WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY 1 DESC LIMIT 1), 0)
FROM raw_orders""" for name in TEXT_COLUMNS)
