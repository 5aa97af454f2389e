"""Reports on the order book: open orders over time, returning customers, rejected rows and daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millpond.functions.parsing import iso_date
from millpond.operators import series as S
from millpond.operators import warehouse as W
from millpond.plans import orders as O
from millpond.plans.orders import ORDER_STATUS_HISTORY_SQL, STAGED_ORDERS_SQL, UPSERT_LATEST_ORDERS_SQL
from millpond.session import cut_lineage
from millpond.sources.tables import publish_table


def order_book_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status at the end of every month.

    A version adds one order to its status in the month that opens it and takes it
    away in the month that closes it, so versions are counted once and never
    copied into the months they last.  Sums up to each month give the book.
    """
    versions = O.order_status_history(spark, data_dir)
    change = F.explode(F.array(F.struct(F.trunc("valid_from", "month").alias("month"), F.lit(1).alias("change")),
                               F.struct(F.trunc("valid_to", "month").alias("month"), F.lit(-1).alias("change"))))
    changes = cut_lineage(versions.select("status", change.alias("c")).where("c.month is not null")
                          .groupBy("c.month", "status").agg(F.sum("c.change").alias("change")), "order_book_changes")
    by_month = Window.partitionBy("status").orderBy("month")
    last = changes.agg(F.add_months(F.max("month"), 1).alias("after_last"))
    months = F.sequence("month", F.add_months(F.coalesce("next", "after_last"), -1), F.expr("INTERVAL 1 MONTH"))
    return changes.withColumn("orders", F.sum("change").over(by_month)).withColumn("next", F.lead("month").over(by_month)) \
        .where("orders > 0").crossJoin(F.broadcast(last)) \
        .select(F.explode(months).alias("month"), "status", "orders")


ORDER_BOOK_AT_MONTH_END_SQL = "WITH history AS (" + ORDER_STATUS_HISTORY_SQL + """),
months AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from))::DATE, date_trunc('month', max(valid_from))::DATE,
                                         INTERVAL 1 MONTH))::DATE AS month FROM history)
SELECT month, status, count(*) AS orders FROM months JOIN history
  ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
GROUP BY 1, 2"""


def order_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, the share that ordered in each later month.

    The months in which a customer ordered are bits of one number.  Customers with
    equal numbers are counted together, so only few rows are left to spread out.
    """
    first = F.lit(W.STAGING_DATE_LO)  # bit 0; staged dates span far fewer than 63 months
    index = (F.year("ordered_on") - F.year(first)) * 12 + F.month("ordered_on") - F.month(first)
    sets = O.staged(spark, data_dir).groupBy("customer_id", "original_order_id").agg(F.min("order_date").alias("ordered_on")) \
        .groupBy("customer_id").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), index.cast("int"))).alias("months")) \
        .groupBy("months").agg(F.count("*").alias("customers"))
    sets = cut_lineage(sets, "active_months") \
        .withColumn("cohort", F.length(F.substring_index(F.reverse(F.bin("months")), "1", 1)))
    latest = sets.agg(F.max(F.length(F.bin("months")) - 1).alias("latest"))
    active = F.expr("shiftright(months, cohort + months_later) & 1") * F.col("customers")
    return sets.crossJoin(F.broadcast(latest)) \
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort")))) \
        .groupBy("cohort", "months_later").agg(F.sum("customers").alias("cohort_size"), F.sum(active).alias("active")) \
        .select(F.add_months(F.trunc(first, "month"), F.col("cohort")).alias("cohort_month"), "months_later", "cohort_size", "active",
                (F.col("active") / F.col("cohort_size")).alias("retention"))


ORDER_COHORT_RETENTION_SQL = "WITH " + STAGED_ORDERS_SQL + """,
o AS (SELECT customer_id, order_id, date_trunc('month', min(odate))::DATE AS month FROM staged GROUP BY 1, 2),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1),
a AS (SELECT cohort, datediff('month', cohort, month) AS later, count(DISTINCT customer_id) AS active
      FROM o JOIN c USING (customer_id) GROUP BY 1, 2),
g AS (SELECT cohort, size, unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS later FROM s)
SELECT cohort AS cohort_month, later::INT AS months_later, size AS cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / size AS retention
FROM g LEFT JOIN a USING (cohort, later)"""


REASONS = ["bad_order_id", "bad_customer_id", "bad_total", "bad_date"]


def quarantine_order_rows(spark: SparkSession, data_dir: str, table: str = "order_quarantine") -> DataFrame:
    """Raw order rows that staging leaves out, as landed, with the reasons.

    They are written as a table, so that the source team can repair them, and a
    second table ``<table>_reasons`` gives the number of rows per reason.
    """
    in_range = iso_date("order_date").between(F.lit(W.STAGING_DATE_LO), F.lit(W.STAGING_DATE_HI))
    reasons = {"bad_order_id": F.col("order_id").isNull(), "bad_customer_id": F.col("customer_id").isNull(),
               "bad_total": ~F.coalesce(F.col("total_amount") >= 0, F.lit(False)), "bad_date": ~F.coalesce(in_range, F.lit(False))}
    rejected = publish_table(O.raw(spark, data_dir).withColumns(reasons).where(" or ".join(REASONS)), table)
    counts = rejected.agg(*[F.count_if(reason).alias(reason) for reason in REASONS])
    publish_table(counts.unpivot([], REASONS, "reason", "rows"), f"{table}_reasons")
    return rejected


QUARANTINE_ORDER_ROWS_SQL = r"""
WITH f AS (SELECT *, order_id IS NULL AS bad_order_id, customer_id IS NULL AS bad_customer_id,
    NOT coalesce(total_amount >= 0, false) AS bad_total,
    NOT coalesce(regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                 AND try_strptime(order_date, '%Y-%m-%d') BETWEEN DATE '2024-01-01' AND DATE '2025-12-31', false) AS bad_date
  FROM raw_orders)
SELECT * FROM f WHERE bad_order_id OR bad_customer_id OR bad_total OR bad_date"""


def daily_extract_monitor(spark: SparkSession, data_dir: str, days_before: int = 28) -> DataFrame:
    """Rows landed and kept per extract day; missing days and unusual sizes are marked.

    A day is unusual when it lies more than three standard deviations from the mean of the
    ``days_before`` calendar days before it.  After one aggregate, a row per day is left.
    """
    raw = O.raw(spark, data_dir)
    counted = raw.groupBy(F.to_date("extracted_at").alias("extract_day")).agg(
        F.count("*").alias("landed_rows"), F.count_if(W.staged_order_filter(raw)).alias("staged_rows"))
    counted = cut_lineage(counted, "extract_days")
    calendar = counted.agg(F.explode(F.sequence(F.min("extract_day"), F.max("extract_day"))).alias("extract_day"))
    days = calendar.join(counted, "extract_day", "left").na.fill(0, ["landed_rows", "staged_rows"])
    before = Window.orderBy("extract_day").rowsBetween(-days_before, -1)
    landed, complete = F.col("landed_rows"), F.count(F.lit(1)).over(before) == days_before
    unusual = F.abs(landed - F.col("usual_rows")) > 3 * F.col("usual_spread")
    return days.select(
        "extract_day", "landed_rows", "staged_rows", F.try_divide("staged_rows", "landed_rows").alias("staged_share"),
        F.when(complete, F.avg(landed).over(before)).alias("usual_rows"),
        F.when(complete, F.stddev_samp(landed).over(before)).alias("usual_spread")) \
        .withColumn("label", F.when(landed == 0, "MISSING").when(unusual, "UNUSUAL").otherwise("NORMAL"))


DAILY_EXTRACT_MONITOR_SQL = "WITH " + STAGED_ORDERS_SQL + """,
c AS (SELECT extracted_at::DATE AS day, count(*) AS landed FROM raw_orders GROUP BY 1),
k AS (SELECT extracted_at::DATE AS day, count(*) AS kept FROM staged GROUP BY 1),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM c),
r AS (SELECT day, coalesce(landed, 0) AS landed, coalesce(kept, 0) AS kept FROM d LEFT JOIN c USING (day) LEFT JOIN k USING (day)),
s AS (SELECT *, CASE WHEN count(*) OVER w = 28 THEN avg(landed) OVER w END AS usual,
             CASE WHEN count(*) OVER w = 28 THEN stddev_samp(landed) OVER w END AS spread
      FROM r WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day AS extract_day, landed AS landed_rows, kept AS staged_rows, kept / nullif(landed, 0) AS staged_share,
       usual AS usual_rows, spread AS usual_spread,
       CASE WHEN landed = 0 THEN 'MISSING' WHEN landed < usual - 3 * spread OR landed > usual + 3 * spread THEN 'UNUSUAL'
            ELSE 'NORMAL' END AS label
FROM s"""


def order_value_page(spark: SparkSession, data_dir: str, start: int | None = None, size: int = 100,
                     target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """One page of all raw orders by value, greatest first; by default from the middle of the list.

    Equal amounts follow by id, customer, extract and status, so pages neither skip
    nor repeat a row.
    """
    raw = O.raw(spark, data_dir)
    start = raw.count() // 2 if start is None else start
    order = [F.desc_nulls_last("total_amount"), "order_id", "customer_id", "extracted_at", "status"]
    columns = ["order_id", "customer_id", "status", "total_amount", "extracted_at"]
    return S.page(raw.select(*columns), order, start, size, target_rows=target_rows).select("position", *columns)


ORDER_VALUE_PAGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id NULLS FIRST, customer_id NULLS FIRST,
                                                 extracted_at NULLS FIRST, status NULLS FIRST) - 1 AS position FROM raw_orders)
SELECT position, order_id, customer_id, status, total_amount, extracted_at FROM r, (SELECT count(*) // 2 AS start FROM raw_orders)
WHERE position >= start AND position < start + 100"""


def customer_revenue_classes(spark: SparkSession, data_dir: str, a_share: str = "0.80", b_share: str = "0.95",
                             target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Customers by revenue, greatest first, in classes: A brings in the first 80%, B goes up to 95%, C is the rest.

    Every order counts once, in its current state.  Sums are exact, and positions and running sums come
    from stretches of ``target_rows`` customers, so no task sorts them all.
    """
    customers = O.upsert_latest_orders(spark, data_dir).groupBy("customer_id") \
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    order = [F.desc("revenue"), "customer_id"]
    cut = S.segment(customers, [], order, target_rows)
    ranked = S.with_running_sum(S.with_position(cut, [], order, "position"), [], order, F.col("revenue"), "running_revenue")
    earlier = F.col("running_revenue") - F.col("revenue")
    below = [earlier < F.col("_all") * F.lit(share).cast("decimal(4,2)") for share in (a_share, b_share)]
    return ranked.crossJoin(F.broadcast(cut.agg(F.sum("revenue").cast("decimal(30,2)").alias("_all")))).select(
        "customer_id", "orders", "revenue", "position", F.col("running_revenue").cast("decimal(38,2)").alias("running_revenue"),
        F.try_divide(F.col("running_revenue").cast("double"), F.col("_all").cast("double")).alias("running_share"),
        F.when(below[0], "A").when(below[1], "B").otherwise("C").alias("class"))


CUSTOMER_REVENUE_CLASSES_SQL = "WITH latest AS (" + UPSERT_LATEST_ORDERS_SQL + """),
c AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue FROM latest GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS running, sum(revenue) OVER () AS total FROM c
      WINDOW w AS (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING))
SELECT customer_id, orders, revenue, position, running AS running_revenue, running::DOUBLE / nullif(total, 0)::DOUBLE AS running_share,
       CASE WHEN 100 * (running - revenue) < 80 * total THEN 'A' WHEN 100 * (running - revenue) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM r"""
