"""Order warehouse jobs against equivalent SQL on DuckDB, on the regular and the odd tables."""

import pytest

from millpond.plans import orders as O
from tests.conftest import assert_same

CASES = [
    (O.net_profit_by_region_status, O.NET_PROFIT_BY_REGION_STATUS_SQL),
    (O.duplicate_order_ids, O.DUPLICATE_ORDER_IDS_SQL),
    (O.unaccepted_order_statuses, O.UNACCEPTED_ORDER_STATUSES_SQL),
    (O.refunds_above_total, O.REFUNDS_ABOVE_TOTAL_SQL),
    (O.discounts_above_total, O.DISCOUNTS_ABOVE_TOTAL_SQL),
    (O.customers_over_spend, O.CUSTOMERS_OVER_SPEND_SQL),
    (O.monthly_revenue_by_status, O.MONTHLY_REVENUE_BY_STATUS_SQL),
    (O.region_status_crosstab, O.REGION_STATUS_CROSSTAB_SQL),
    (O.order_value_vs_customer_mean, O.ORDER_VALUE_VS_CUSTOMER_MEAN_SQL),
    (O.order_status_counts, O.ORDER_STATUS_COUNTS_SQL),
    (O.upsert_latest_orders, O.UPSERT_LATEST_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_customer_dimension_takes_a_latest_row(spark, odd):
    stg = O.staged(spark, odd)
    dim = O.dim_customers_latest(spark, odd)
    assert dim.count() == dim.select("customer_id").distinct().count() == stg.select("customer_id").distinct().count()
    from pyspark.sql import functions as F
    top = stg.groupBy("customer_id").agg(F.max(F.struct("order_date", "extracted_at", "original_order_id")).alias("m"))
    tied = (stg.join(top, "customer_id")
            .where(F.struct("order_date", "extracted_at", "original_order_id") == F.col("m"))
            .select("customer_id", "email", "phone", "country", "region"))
    chosen = dim.select("customer_id", "email", "phone", "country", "region")
    assert chosen.join(tied, [chosen[c].eqNullSafe(tied[c]) for c in chosen.columns], "left_anti").count() == 0
    sums = stg.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    bad = dim.join(sums, "customer_id").where((F.col("n") != F.col("order_count")) | (F.col("s") != F.col("total_spent")))
    assert bad.count() == 0


def test_star_schema_keys_resolve(spark, odd):
    parts = O.star(spark, odd)
    fact = parts["fact_orders"]
    assert fact.count() == O.staged(spark, odd).count()
    for dim, key in (("dim_customer", "customer_key"), ("dim_date", "date_key"), ("dim_region", "region_key")):
        d = parts[dim]
        assert d.count() == d.select(key).distinct().count()
        assert fact.join(d, key, "left_anti").count() == 0
