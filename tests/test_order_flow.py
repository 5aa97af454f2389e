"""Order flow, item and segment reports: equivalent SQL, and small tables worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from millpond.plans import items, order_flow, students
from millpond.sources.tables import RAW_ORDERS
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (items.order_items_with_customers, items.ORDER_ITEMS_WITH_CUSTOMERS_SQL),
    (order_flow.order_shipping_times, order_flow.ORDER_SHIPPING_TIMES_SQL),
    (order_flow.describe_order_text, order_flow.DESCRIBE_ORDER_TEXT_SQL),
], ids=["items", "shipping", "text"])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_status_transitions(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    # Made-up order that is shipped, then complete, and spelled 'delivered' later.
    rows = [(1, 7, None, None, country, status, Decimal("5.00"), None, None, "2024-03-01", None, dt.datetime(2024, month, 2))
            for month, status, country in ((3, "shipped", "KR"), (4, "complete", "KR"), (5, " Delivered", "US"), (6, None, "US"))]
    spark.createDataFrame(rows, RAW_ORDERS).write.parquet(os.path.join(folder, "raw_orders.parquet"))
    got = {tuple(r) for r in order_flow.order_status_transitions(spark, folder).collect()}
    assert got == {(dt.date(2024, 4, 1), "shipped", "delivered", 1), (dt.date(2024, 6, 1), "delivered", None, 1)}


def test_conversion_by_device(spark):
    folder = tempfile.mkdtemp(prefix="visits-")
    visits = [("phone", " a", 1)] * 30 + [("phone", "A", 0)] * 70 + [("phone", "b", 1)] * 50 + [("phone", "B", 0)] * 50 \
        + [("tv", "A", 1), ("tv", "control", 1), ("tv", "B", None)]
    spark.createDataFrame(visits, "device string, variant string, converted int") \
        .write.parquet(os.path.join(folder, "ab_visits.parquet"))
    phone, tv = sorted(students.ab_conversion_by_device(spark, folder).collect(), key=lambda r: r.device)
    assert (phone.n_a, phone.conversions_a, phone.n_b, phone.conversions_b) == (100, 30, 100, 50)
    assert phone.z == pytest.approx(-0.2 / (0.4 * 0.6 * 0.02) ** 0.5)
    variance = 100 * 100 * 80 * 120 / (200 * 200 * 199)
    assert phone.pooled_z == tv.pooled_z == pytest.approx(-10 / variance ** 0.5)
    assert (tv.n_a, tv.n_b, tv.rate_b, tv.z, tv.ci_b_low) == (1, 0, None, None, None)


def test_gender_gap(spark, sf001):
    rows = students.gender_gap_by_class(spark, sf001).collect()
    assert {r["class"] for r in rows} == {"A", "B", "C"}
    for row in rows:
        assert row.p_a_higher + row.p_b_higher == pytest.approx(1)
        assert (row.z > 0) == (row.p_a_higher < 0.5)
