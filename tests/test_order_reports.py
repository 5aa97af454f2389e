"""Order and log reports against equivalent SQL, and the sums they must keep."""

import pytest
from pyspark.sql import functions as F

from millpond.plans import jobs as J
from millpond.plans import logs as L
from millpond.plans import order_reports as R
from millpond.plans import orders as O
from tests.conftest import assert_same

CASES = [
    (R.order_book_at_month_end, R.ORDER_BOOK_AT_MONTH_END_SQL),
    (R.order_cohort_retention, R.ORDER_COHORT_RETENTION_SQL),
    (R.quarantine_order_rows, R.QUARANTINE_ORDER_ROWS_SQL),
    (R.daily_extract_monitor, R.DAILY_EXTRACT_MONITOR_SQL),
    (R.order_value_page, R.ORDER_VALUE_PAGE_SQL),
    (R.customer_revenue_classes, R.CUSTOMER_REVENUE_CLASSES_SQL),
    (J.refresh_shop_warehouse, J.REFRESH_SHOP_WAREHOUSE_SQL),
    (L.log_message_patterns, L.LOG_MESSAGE_PATTERNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_the_last_month_holds_every_order(spark, odd):
    book = R.order_book_at_month_end(spark, odd).groupBy("month").agg(F.sum("orders").alias("n")).orderBy("month").collect()
    sizes = [row.n for row in book]
    assert sizes == sorted(sizes) and sizes[-1] == O.staged(spark, odd).select(*O.ORDER_KEY).distinct().count()


def test_rejected_and_staged_rows_add_up(spark, odd):
    rejected = R.quarantine_order_rows(spark, odd)
    assert rejected.count() + O.staged(spark, odd).count() == O.raw(spark, odd).count()
    reasons = dict(spark.table("order_quarantine_reasons").collect())
    assert set(reasons) == set(R.REASONS) and reasons["bad_total"] == rejected.where("bad_total").count() > 0


def test_every_cohort_starts_whole(spark, sf001):
    start = R.order_cohort_retention(spark, sf001).where("months_later = 0")
    assert start.where("retention <> 1").count() == 0
    assert start.agg(F.sum("cohort_size")).first()[0] == O.staged(spark, sf001).select("customer_id").distinct().count()


def test_pages_follow_each_other(spark, odd):
    whole = [tuple(row) for row in R.order_value_page(spark, odd, 0, 60, target_rows=500).orderBy("position").collect()]
    parts = [tuple(row) for start in (0, 25, 50) for row in
             R.order_value_page(spark, odd, start, 25, target_rows=700).orderBy("position").collect()]
    assert parts[:60] == whole and [row[0] for row in parts] == list(range(75))
    assert R.order_value_page(spark, odd, 10 ** 9).count() == 0


def test_revenue_classes_do_not_depend_on_how_customers_are_cut(spark, odd):
    parts = R.customer_revenue_classes(spark, odd, target_rows=7).orderBy("position").collect()
    assert parts == R.customer_revenue_classes(spark, odd).orderBy("position").collect()
    assert [row.position for row in parts] == list(range(1, len(parts) + 1))
    assert parts[-1].running_revenue == sum(row.revenue for row in parts) and parts[0]["class"] == "A"
