"""Web-shop warehouse jobs: staging, order facts, tests, incremental loads and address history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.canonical import EXACT_REGION_GROUPS, classify_region
from millpond.functions.parsing import iso_date
from millpond.operators import quality as Q
from millpond.operators import warehouse as W
from millpond.operators.incremental import merge_extracts, stored_name
from millpond.operators.relational import join_small
from millpond.sources.tables import publish_table, read_table

# DuckDB text of the shop-order staging step, shared by the equivalent SQL below.
STAGED_SHOP_ORDERS_SQL = r"""
so AS (SELECT order_id, customer_id, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
              ship_city, ship_country, loaded_at
       FROM shop_orders
       WHERE regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL)"""


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customer id, company, city and country, copied unchanged."""
    return raw.select("customer_id", "company_name", "city", "country")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders with a valid ISO order date, the date typed; undated orders dropped."""
    d = iso_date("order_date")
    return raw.where(d.isNotNull()).select("order_id", "customer_id", d.alias("order_date"),
                                           "ship_city", "ship_country", "loaded_at")


def stage_shop_customers(spark: SparkSession, data_dir: str, view_name: str = "stg_shop_customers") -> DataFrame:
    """Staged shop customers, published as a temporary view."""
    stage_customers(customers(spark, data_dir)).createOrReplaceTempView(view_name)
    return spark.table(view_name)


STAGE_SHOP_CUSTOMERS_SQL = "SELECT customer_id, company_name, city, country FROM shop_customers"


def stage_shop_orders(spark: SparkSession, data_dir: str, view_name: str = "stg_shop_orders") -> DataFrame:
    """Staged shop orders, published as a temporary view."""
    stage_orders(orders(spark, data_dir)).createOrReplaceTempView(view_name)
    return spark.table(view_name)


STAGE_SHOP_ORDERS_SQL = "WITH " + STAGED_SHOP_ORDERS_SQL + " SELECT * FROM so"


def fact_orders(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Each staged order with its customer's company and country; orphans kept.

    The customer table is attached with a size-checked broadcast, so a customer
    with a large share of the orders does not become one task.
    """
    cust = staged_customers.select("customer_id", "company_name", F.col("country").alias("customer_country"))
    return join_small(staged_orders, cust, "customer_id", "left").select(
        "order_id", "customer_id", "order_date", "ship_city", "ship_country", "company_name",
        "customer_country", "loaded_at")


def fact_shop_orders(spark: SparkSession, data_dir: str, table: str = "fact_shop_orders") -> DataFrame:
    """Order fact with customer attributes, published as a table."""
    df = fact_orders(stage_orders(orders(spark, data_dir)), stage_customers(customers(spark, data_dir)))
    return publish_table(df, table)


FACT_SHOP_ORDERS_SQL = "WITH " + STAGED_SHOP_ORDERS_SQL + """
SELECT so.order_id, so.customer_id, so.order_date, so.ship_city, so.ship_country, c.company_name,
       c.country AS customer_country, so.loaded_at
FROM so LEFT JOIN shop_customers c ON so.customer_id = c.customer_id"""


def fact_shop_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact with ship city and country defaulted to 'Unknown' and an exact-match region."""
    so = stage_orders(orders(spark, data_dir))
    return so.select("order_id", "customer_id", "order_date",
                     F.coalesce("ship_city", F.lit("Unknown")).alias("ship_city"),
                     F.coalesce("ship_country", F.lit("Unknown")).alias("ship_country"),
                     classify_region("ship_country", EXACT_REGION_GROUPS, normalize=False).alias("region"),
                     "loaded_at")


FACT_SHOP_ORDERS_ENRICHED_SQL = "WITH " + STAGED_SHOP_ORDERS_SQL + """
SELECT order_id, customer_id, order_date, coalesce(ship_city, 'Unknown') AS ship_city,
       coalesce(ship_country, 'Unknown') AS ship_country,
       CASE WHEN ship_country IN ('Germany','France','Spain','UK') THEN 'Europe'
            WHEN ship_country IN ('USA','Canada','Mexico') THEN 'Americas'
            WHEN ship_country IN ('Japan','Korea','China') THEN 'Asia' ELSE 'Other' END AS region, loaded_at
FROM so"""


def orphan_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential test: orders whose non-null customer id matches no customer exactly."""
    return Q.broken_references(orders(spark, data_dir), customers(spark, data_dir), "customer_id").select(
        "order_id", "customer_id", "loaded_at")


ORPHAN_SHOP_ORDERS_SQL = """
SELECT order_id, customer_id, loaded_at FROM shop_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)"""


def future_dated_orders(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Test: orders dated strictly after ``as_of`` (default today); bad dates are not reported."""
    so = orders(spark, data_dir).withColumn("order_date", iso_date("order_date"))
    return Q.future_dates(so.where(F.col("order_date").isNotNull()), "order_date", as_of).select(
        "order_id", "order_date", "loaded_at")


FUTURE_DATED_ORDERS_SQL = "WITH " + STAGED_SHOP_ORDERS_SQL + """
SELECT order_id, order_date, loaded_at FROM so WHERE order_date > current_date"""


def shop_customer_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of customers and order rows on the exact customer id.

    Customer ids are unique, so the full match is the orders with their customer
    attached (a size-checked broadcast left join) plus the customers no order
    names (an anti join against the distinct order customer ids).  Unlike a
    shuffled full outer join, neither part puts a busy customer in one task.
    """
    c = customers(spark, data_dir).select("customer_id", "company_name")
    o = orders(spark, data_dir).select("order_id", F.col("customer_id").alias("order_customer_id"), "loaded_at")
    keyed = c.withColumnRenamed("customer_id", "order_customer_id").withColumn("_matched", F.lit(True))
    with_customer = (join_small(o, keyed, "order_customer_id", "left")
                     .withColumn("customer_id", F.when(F.col("_matched"), F.col("order_customer_id"))))
    matched_ids = o.select(F.col("order_customer_id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    lonely = c.join(matched_ids, "customer_id", "left_anti").select(
        "customer_id", "company_name", F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("order_customer_id"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    cols = ["customer_id", "company_name", "order_id", "order_customer_id", "loaded_at"]
    return with_customer.select(*cols).unionByName(lonely.select(*cols))


SHOP_CUSTOMER_ORDER_COVERAGE_SQL = """
SELECT c.customer_id, c.company_name, o.order_id, o.customer_id AS order_customer_id, o.loaded_at
FROM shop_customers c FULL OUTER JOIN shop_orders o ON c.customer_id = o.customer_id"""


def all_known_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries across customers and order shipments, with how many rows hold each."""
    a = customers(spark, data_dir).select(F.col("country"))
    b = orders(spark, data_dir).select(F.col("ship_country").alias("country"))
    return a.union(b).groupBy("country").agg(F.count(F.lit(1)).alias("occurrences"))


ALL_KNOWN_COUNTRIES_SQL = """
SELECT country, count(*) AS occurrences FROM
  (SELECT country FROM shop_customers UNION ALL SELECT ship_country FROM shop_orders) GROUP BY 1"""


_ADDRESS_ORDER = ["loaded_at", "ship_city", "ship_country"]


def incremental_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order table after day-by-day incremental loads with a high-water mark, merged on order id.

    A later run takes only the load days since the last one; rows of an earlier
    day, or more of the last, move the marks, so all days are then loaded again.
    """
    columns = ["customer_id", "order_date", "ship_city", "ship_country", "loaded_at"]

    def choose(stored: DataFrame | None, new: DataFrame, every: DataFrame | None) -> tuple[DataFrame | None, DataFrame]:
        if every is not None:  # with the stored rows, whose files may be gone
            stored, new = None, every.unionByName(stored)
        return stored, W.incremental_load_days(new, "order_date", "loaded_at", stored)

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if stored is None else stored.unionByName(new.select(*stored.columns))
        return W.latest_per_key(rows, "order_id", _ADDRESS_ORDER, columns)

    return merge_extracts(orders(spark, data_dir), stage_orders, F.to_date("loaded_at"),
                          stored_name("incremental_orders", data_dir), ["order_id"], merge, choose)


INCREMENTAL_SHOP_ORDERS_SQL = "WITH " + STAGED_SHOP_ORDERS_SQL + """,
d AS (SELECT CAST(loaded_at AS DATE) AS day, max(order_date) AS dmax FROM so GROUP BY 1),
m AS (SELECT day, max(dmax) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
             row_number() OVER (ORDER BY day) = 1 AS first_run FROM d),
t AS (SELECT so.* FROM so JOIN m ON CAST(so.loaded_at AS DATE) = m.day WHERE first_run OR order_date > mark)
SELECT order_id, customer_id, order_date, ship_city, ship_country, loaded_at FROM t
QUALIFY row_number() OVER (PARTITION BY order_id
  ORDER BY loaded_at DESC, ship_city DESC NULLS LAST, ship_country DESC NULLS LAST) = 1"""


def shop_order_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each order's ship address (city, country)."""
    how = ("order_id", ["ship_city", "ship_country"], "loaded_at",
           ["ship_city", "ship_country", "order_date", "customer_id"], ["customer_id", "order_date"])

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return W.scd2_history(new, *how) if stored is None else W.scd2_merge(stored, new, *how)

    return merge_extracts(orders(spark, data_dir), stage_orders, F.col("loaded_at"),
                          stored_name("address_history", data_dir), ["order_id"], merge)


SHOP_ORDER_ADDRESS_HISTORY_SQL = "WITH " + STAGED_SHOP_ORDERS_SQL + """,
l AS (SELECT * FROM so QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at
        ORDER BY ship_city DESC NULLS LAST, ship_country DESC NULLS LAST, order_date DESC, customer_id DESC NULLS LAST) = 1),
o AS (SELECT *, lag(ship_city) OVER w AS pc, lag(ship_country) OVER w AS pk, row_number() OVER w AS rn FROM l
      WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at, ship_city NULLS FIRST, ship_country NULLS FIRST)),
v AS (SELECT * FROM o WHERE rn = 1 OR ship_city IS DISTINCT FROM pc OR ship_country IS DISTINCT FROM pk),
h AS (SELECT order_id, customer_id, order_date, ship_city, ship_country, loaded_at AS valid_from,
             lead(loaded_at) OVER (PARTITION BY order_id
                                   ORDER BY loaded_at, ship_city NULLS FIRST, ship_country NULLS FIRST) AS valid_to
      FROM v)
SELECT * FROM h"""
