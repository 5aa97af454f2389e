"""Order warehouse jobs over the daily raw order extracts (``raw_orders``).

Staging keeps rows with both ids, a non-negative total and an ISO order date in
2024-2025, canonicalises country and status, and derives the region.  Marts,
exit tests, the entry rule suite and the daily refresh build on that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.canonical import ACCEPTED_STATUSES, canonical_country, classify_region
from millpond.functions.text import full_match_unicode
from millpond.operators import quality as Q
from millpond.operators import warehouse as W
from millpond.operators.incremental import merge_extracts, stored_name
from millpond.operators.profiling import schema_profile
from millpond.operators.relational import crosstab_counts, join_small, pivot_sum, value_counts
from millpond.sources.tables import publish_table, read_table, table_path

ORDER_KEY = ["original_order_id", "customer_id", "order_date"]
EMAIL_PATTERN = r"^[\w.-]+@[\w.-]+\.\w+$"
PHONE_PATTERN = r"^010-\d{4}-\d{4}$"

# Entry rule suite of the raw extract: exact status and country lists, and the
# earliest order date the load accepts.
ENTRY_STATUSES = ["cancelled", "delivered", "pending", "shipped", "refunded"]
ENTRY_COUNTRIES = ["Japan", "USA", "South Korea", "France", "Germany", "KR", "korea"]
ENTRY_EARLIEST_DATE = dt.date(2024, 12, 1)

# DuckDB text of the staging step, shared by the equivalent SQL below.
STAGED_ORDERS_SQL = r"""
staged AS (
  SELECT *,
    CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS odate,
    CASE lower(trim(status)) WHEN 'complete' THEN 'delivered' WHEN 'refunded' THEN 'returned'
         ELSE lower(trim(status)) END AS cstatus,
    CASE WHEN lower(trim(country)) IN ('south korea','korea','kr','japan','jp','china','cn','대한민국') THEN 'Asia'
         WHEN lower(trim(country)) IN ('usa','us','united states','canada','mexico') THEN 'Americas'
         WHEN lower(trim(country)) IN ('germany','france','spain','uk','italy') THEN 'Europe'
         ELSE 'Other' END AS region
  FROM raw_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount >= 0
    AND regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
    AND CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
)"""


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.stage_dirty_orders(raw(spark, data_dir))


def stage_dirty_orders(spark: SparkSession, data_dir: str, view_name: str = "stg_dirty_orders") -> DataFrame:
    """Staged orders, published as a temporary view over the raw table."""
    df = staged(spark, data_dir)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def net_profit_by_region_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue report: net profit and order rows per (region, canonical status).

    One scan with filter and projection, one aggregate with a map-side partial step.
    """
    fact = W.fact_earnings(staged(spark, data_dir))
    return (fact.groupBy("region", "status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_profit").alias("net_profit")))


NET_PROFIT_BY_REGION_STATUS_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT region, cstatus AS status, count(*) AS orders,
       CAST(sum(total_amount - discount_amount - refund_amount) AS DECIMAL(30,2)) AS net_profit
FROM staged GROUP BY 1, 2"""


def fact_earnings(spark: SparkSession, data_dir: str, table: str = "fact_earnings") -> DataFrame:
    """Earnings fact, rebuilt in full and published as a new table version."""
    return publish_table(W.fact_earnings(staged(spark, data_dir)), table)


FACT_EARNINGS_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT order_id AS original_order_id, customer_id, odate AS order_date, cstatus AS status, region,
       total_amount, discount_amount, refund_amount,
       total_amount - discount_amount - refund_amount AS net_profit, extracted_at
FROM staged"""


def dim_customers_latest(spark: SparkSession, data_dir: str, table: str = "dim_customers") -> DataFrame:
    """Customer dimension, rebuilt in full and published as a new table version."""
    return publish_table(W.dim_customers(staged(spark, data_dir)), table)


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit test: staged order ids occurring in more than one staged row."""
    return Q.duplicate_keys(staged(spark, data_dir), "original_order_id")


DUPLICATE_ORDER_IDS_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT order_id AS original_order_id, count(*) AS occurrences FROM staged GROUP BY 1 HAVING count(*) > 1"""


def unaccepted_order_statuses(spark: SparkSession, data_dir: str, accepted=tuple(ACCEPTED_STATUSES)) -> DataFrame:
    """Exit test: canonical staged statuses outside the accepted list, with counts."""
    return Q.unaccepted_values(staged(spark, data_dir), "status", accepted)


UNACCEPTED_ORDER_STATUSES_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT cstatus AS status, count(*) AS rows FROM staged
WHERE cstatus IS NOT NULL AND cstatus NOT IN ('pending','shipped','delivered','cancelled','returned')
GROUP BY 1"""


def refunds_above_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn test: staged rows whose refund exceeds the order total."""
    return (Q.exceeds_column(staged(spark, data_dir), "refund_amount", "total_amount")
            .select("original_order_id", "total_amount", "refund_amount", "extracted_at"))


REFUNDS_ABOVE_TOTAL_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT order_id AS original_order_id, total_amount, refund_amount, extracted_at
FROM staged WHERE refund_amount > total_amount"""


def discounts_above_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn test: staged rows whose discount exceeds the order total."""
    return (Q.exceeds_column(staged(spark, data_dir), "discount_amount", "total_amount")
            .select("original_order_id", "total_amount", "discount_amount", "extracted_at"))


DISCOUNTS_ABOVE_TOTAL_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT order_id AS original_order_id, total_amount, discount_amount, extracted_at
FROM staged WHERE discount_amount > total_amount"""


def model_tests(stg: DataFrame, dim: DataFrame, accepted=tuple(ACCEPTED_STATUSES)) -> DataFrame:
    """Warehouse model tests with PASS / WARN / ERROR and a failure count each.

    All tests of the staged model come from one aggregate per order id, summed up.
    """
    breaks = {
        "not_null_order_sk": F.col("order_sk").isNull(),
        "not_null_original_order_id": F.col("original_order_id").isNull(),
        "not_null_customer_id": F.col("customer_id").isNull(),
        "not_null_order_date": F.col("order_date").isNull(),
        "not_null_status": F.col("status").isNull(),
        "accepted_values_status": ~F.col("status").isin(list(accepted)),
        "refund_lte_total": F.col("refund_amount") > F.col("total_amount"),
        "discount_lte_total": F.col("discount_amount") > F.col("total_amount"),
    }
    per_order = stg.groupBy("original_order_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken).alias(name) for name, broken in breaks.items()])
    repeated = F.count_if(F.col("original_order_id").isNotNull() & (F.col("_rows") > 1))
    row_tests = per_order.agg(repeated.alias("unique_original_order_id"),
                              *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in breaks])
    names = ["unique_original_order_id", *breaks]
    warn = {"refund_lte_total", "discount_lte_total"}
    rows = row_tests.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("test"), F.lit("stg_orders").alias("model"), F.col(n).alias("failures"),
                 F.lit("warn" if n in warn else "error").alias("severity")) for n in names])).alias("r")).select("r.*")
    uniq_dim = (Q.duplicate_keys(dim, "customer_id").agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit("unique_dim_customer_id").alias("test"), F.lit("dim_customers").alias("model"),
                        "failures", F.lit("error").alias("severity")))
    out = rows.unionByName(uniq_dim)
    status = (F.when(F.col("failures") == 0, "PASS")
              .when(F.col("severity") == "warn", "WARN").otherwise("ERROR"))
    return out.select("test", "model", F.col("failures").cast("bigint").alias("failures"), status.alias("status"))


def model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged-order and customer-dimension tests and report each."""
    stg = staged(spark, data_dir)
    return model_tests(stg, W.dim_customers(stg))


def entry_rules(as_of: dt.date | None = None) -> list[Q.Rule]:
    """The entry rule suite of the raw order extract."""
    as_of = as_of or dt.date.today()
    extract_day = F.to_date("extracted_at")
    return [
        Q.not_null("order_id"), Q.not_null("customer_id"), Q.not_null("status"),
        Q.not_null("total_amount"), Q.not_null("order_date"),
        Q.unique("order_id", within=(extract_day,)),
        Q.in_set("status", ENTRY_STATUSES),
        Q.in_set("country", ENTRY_COUNTRIES),
        Q.between("order_date", ENTRY_EARLIEST_DATE, as_of, as_date=True),
        Q.regex("email", EMAIL_PATTERN, severity="warn"),
        Q.regex("phone", PHONE_PATTERN, severity="warn"),
    ]


def order_rule_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Entry rule report of the raw extract: one row per rule, all row rules in one pass."""
    return Q.validate(raw(spark, data_dir), entry_rules(as_of)).select(
        "rule", "column_name", "severity", "dimension", "violations", "success")


def order_quality_gate(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Failed error and warn rules of the entry suite, and whether the load may proceed."""
    return Q.quality_gate(order_rule_report(spark, data_dir, as_of))


def malformed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and phone values that break their formats, with row counts per value."""
    df = raw(spark, data_dir)
    bad = df.select(F.explode(F.array(
        F.when(F.col("email").isNotNull() & ~full_match_unicode("email", EMAIL_PATTERN),
               F.struct(F.lit("email").alias("field"), F.col("email").alias("value"))),
        F.when(F.col("phone").isNotNull() & ~full_match_unicode("phone", PHONE_PATTERN),
               F.struct(F.lit("phone").alias("field"), F.col("phone").alias("value"))))).alias("b"))
    return bad.where(F.col("b").isNotNull()).groupBy("b.field", "b.value").agg(F.count(F.lit(1)).alias("rows"))


def customers_over_spend(spark: SparkSession, data_dir: str, threshold: float = 25000) -> DataFrame:
    """Customers whose summed order totals exceed ``threshold`` (raw rows, repeats counted)."""
    return (raw(spark, data_dir).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_spent"))
            .where(F.col("total_spent") > F.lit(threshold)))


CUSTOMERS_OVER_SPEND_SQL = """
SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spent
FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING sum(total_amount) > 25000"""


def monthly_revenue_by_status(spark: SparkSession, data_dir: str,
                              statuses=tuple(ACCEPTED_STATUSES)) -> DataFrame:
    """Order month by canonical status pivot of summed totals; empty cells are 0."""
    stg = staged(spark, data_dir).withColumn("month", F.trunc("order_date", "month"))
    return pivot_sum(stg, "month", "status", list(statuses), "total_amount").select(
        "month", *[F.col(s).cast("decimal(28,2)").alias(s) for s in statuses])


MONTHLY_REVENUE_BY_STATUS_SQL = "WITH " + STAGED_ORDERS_SQL + """
SELECT date_trunc('month', odate)::DATE AS month,
  CAST(coalesce(sum(total_amount) FILTER (WHERE cstatus = 'pending'), 0) AS DECIMAL(28,2)) AS pending,
  CAST(coalesce(sum(total_amount) FILTER (WHERE cstatus = 'shipped'), 0) AS DECIMAL(28,2)) AS shipped,
  CAST(coalesce(sum(total_amount) FILTER (WHERE cstatus = 'delivered'), 0) AS DECIMAL(28,2)) AS delivered,
  CAST(coalesce(sum(total_amount) FILTER (WHERE cstatus = 'cancelled'), 0) AS DECIMAL(28,2)) AS cancelled,
  CAST(coalesce(sum(total_amount) FILTER (WHERE cstatus = 'returned'), 0) AS DECIMAL(28,2)) AS returned
FROM staged GROUP BY 1"""


def region_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order counts for every (region, status) pair of occurring levels, zeros included."""
    stg = staged(spark, data_dir).where(F.col("status").isNotNull())
    return crosstab_counts(stg, "region", "status")


REGION_STATUS_CROSSTAB_SQL = "WITH " + STAGED_ORDERS_SQL + """,
s AS (SELECT region, cstatus FROM staged WHERE cstatus IS NOT NULL)
SELECT r.region, c.cstatus AS status,
       (SELECT count(*) FROM s WHERE s.region = r.region AND s.cstatus = c.cstatus) AS rows
FROM (SELECT DISTINCT region FROM s) r, (SELECT DISTINCT cstatus FROM s) c"""


def order_value_vs_customer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total against its customer's mean total.

    The means are one grouped aggregate (partial sums map-side) joined back on
    the customer id through a size-checked broadcast, so a customer with a large
    share of the orders never lands in a single task.
    """
    df = raw(spark, data_dir).where(F.col("customer_id").isNotNull())
    means = df.groupBy("customer_id").agg(F.avg(F.col("total_amount").cast("double")).alias("customer_mean"))
    out = join_small(df, means, "customer_id", "inner")
    ratio = F.when(F.col("customer_mean") != 0,
                   F.col("total_amount").cast("double") / F.col("customer_mean"))
    return out.select("order_id", "customer_id", "total_amount", "customer_mean",
                      ratio.alias("ratio"), "extracted_at")


ORDER_VALUE_VS_CUSTOMER_MEAN_SQL = """
WITH r AS (SELECT * FROM raw_orders WHERE customer_id IS NOT NULL),
m AS (SELECT customer_id, avg(CAST(total_amount AS DOUBLE)) AS customer_mean FROM r GROUP BY 1)
SELECT order_id, r.customer_id, total_amount, customer_mean,
       CASE WHEN customer_mean <> 0 THEN CAST(total_amount AS DOUBLE) / customer_mean END AS ratio, extracted_at
FROM r JOIN m USING (customer_id)"""


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country spelling with its canonical country, region and row count."""
    counts = raw(spark, data_dir).groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_country", canonical_country("raw_country").alias("canonical"),
                         classify_region("raw_country").alias("region"), "rows")


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw status spelling, most frequent first."""
    return value_counts(raw(spark, data_dir), "status")


ORDER_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS rows FROM raw_orders WHERE status IS NOT NULL GROUP BY 1"""


def order_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's type and non-null count, with the row count, as the stored files have them.

    The declared schema is left aside, so a new column or a changed type shows.
    """
    return schema_profile(spark.read.parquet(table_path(data_dir, "raw_orders")))


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct customers per extract day (HyperLogLog++, ~1% error)."""
    return (raw(spark, data_dir).groupBy(F.to_date("extracted_at").alias("extract_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")))


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state order table, brought up to date with the extracts since the last run."""
    columns = ["original_order_id", "customer_id", "status", "total_amount", "discount_amount", "refund_amount",
               "order_date", "extracted_at"]

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.select(*columns)
        return W.current_order_state(rows if stored is None else stored.unionByName(rows)).select(*columns)

    return merge_extracts(raw(spark, data_dir), W.stage_dirty_orders, F.col("extracted_at"),
                          stored_name("current_orders", data_dir), ["original_order_id"], merge)


UPSERT_LATEST_ORDERS_SQL = "WITH " + STAGED_ORDERS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, cstatus DESC NULLS LAST, customer_id DESC,
             discount_amount DESC NULLS LAST, refund_amount DESC NULLS LAST, odate DESC) AS rn FROM staged)
SELECT order_id AS original_order_id, customer_id, cstatus AS status, total_amount, discount_amount,
       refund_amount, odate AS order_date, extracted_at
FROM ranked WHERE rn = 1"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of staged orders on (status, country), continued with the extracts since the last run."""
    how = (ORDER_KEY, ["status", "country"], "extracted_at", ["status", "country"])

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return W.scd2_history(new, *how) if stored is None else W.scd2_merge(stored, new, *how)

    return merge_extracts(raw(spark, data_dir), W.stage_dirty_orders, F.col("extracted_at"),
                          stored_name("order_history", data_dir), ORDER_KEY, merge)


ORDER_STATUS_HISTORY_SQL = "WITH " + STAGED_ORDERS_SQL + """,
c AS (SELECT order_id, customer_id, odate, extracted_at, cstatus AS status,
        CASE WHEN lower(trim(country)) IN ('korea','kr','south korea','대한민국') THEN 'South Korea'
             WHEN lower(trim(country)) IN ('usa','us','united states') THEN 'USA'
             WHEN lower(trim(country)) IN ('japan','jp') THEN 'Japan'
             WHEN lower(trim(country)) IN ('china','cn') THEN 'China'
             ELSE array_to_string(list_transform(string_split(lower(trim(country)), ' '),
                                                 lambda w: upper(w[1:1]) || w[2:]), ' ') END AS country
      FROM staged QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, odate, extracted_at
                                              ORDER BY status DESC NULLS LAST, country DESC NULLS LAST) = 1),
o AS (SELECT *, lag(status) OVER w AS ps, lag(country) OVER w AS pc, row_number() OVER w AS rn FROM c
      WINDOW w AS (PARTITION BY order_id, customer_id, odate ORDER BY extracted_at, status NULLS FIRST, country NULLS FIRST)),
v AS (SELECT * FROM o WHERE rn = 1 OR status IS DISTINCT FROM ps OR country IS DISTINCT FROM pc),
h AS (SELECT order_id AS original_order_id, customer_id, odate AS order_date, status, country, extracted_at AS valid_from,
             lead(extracted_at) OVER (PARTITION BY order_id, customer_id, odate
                                      ORDER BY extracted_at, status NULLS FIRST, country NULLS FIRST) AS valid_to
      FROM v)
SELECT * FROM h"""


def star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return W.star_schema(staged(spark, data_dir))


def order_star_schema(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Order star schema; publishes the dimensions and returns the fact table."""
    parts = star(spark, data_dir)
    if publish:
        for name in ("dim_customer", "dim_date", "dim_region"):
            publish_table(parts[name], name)
        return publish_table(parts["fact_orders"], "fact_orders")
    return parts["fact_orders"]
