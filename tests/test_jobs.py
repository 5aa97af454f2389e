"""End-to-end jobs: landing, grading, sparse-column loads, CSV export and the warehouse refresh."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.operators.quality import QualityGateError
from millpond.plans import jobs as J
from millpond.plans import orders as O
from millpond.plans import sensors as S
from millpond.plans import shop as SH
from millpond.plans import wide_sensors as WS
from millpond.sources.csv import csv_write
from millpond.sources.landing import land_extracts
from millpond.sources.tables import RAW_ORDERS, publish_table
from tests.conftest import assert_same

def test_land_raw_orders_keeps_every_row_and_type(spark, odd):
    out = J.land_raw_orders(spark, odd)
    assert out.schema == RAW_ORDERS
    assert_same(out, J.LAND_RAW_ORDERS_SQL, odd)


def test_land_csv_sets_bad_rows_aside(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    path = os.path.join(folder, "day1.csv")
    # Made-up extract rows for the test; the third row has text in a numeric id.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_id,customer_id,email,phone,country,status,total_amount,discount_amount,refund_amount,"
                 "order_date,ship_date,extracted_at\n")
        fh.write('1,10,a@x.com,010-1234-5678," KR ",shipped,10.50,0.00,,2024-01-02,TBD,2024-01-03 00:00:00\n')
        fh.write('2,11,,,"Korea, South",Pending ,3.00,1.00,0.00,2024/01/02,,2024-01-03 00:00:00\n')
        fh.write("x3,12,c@x.com,,US,complete,1.00,0.00,0.00,2024-01-05,,2024-01-06 00:00:00\n")
    landed, report = land_extracts(spark, [path], "csv_landing_test", RAW_ORDERS, fmt="csv")
    assert (report.landed, report.rejected) == (2, 1)
    rows = {r["order_id"]: r for r in landed.collect()}
    assert rows[1]["country"] == " KR " and rows[1]["refund_amount"] is None
    assert rows[2]["country"] == "Korea, South" and rows[2]["email"] is None
    assert rows[1]["total_amount"] == Decimal("10.50")


def test_load_sparse_sensors(spark, odd):
    report = {r.column_name: r for r in WS.sparse_column_report(spark, odd).collect()}
    loaded = WS.load_sparse_sensors(spark, odd)
    kept = [c for c, r in report.items() if not r.dropped]
    assert loaded.columns == ["id"] + kept
    assert loaded.count() == spark.read.parquet(f"{odd}/sensor_wide.parquet").count()
    assert loaded.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in kept)).count() == 0
    assert all((r.missing_ratio >= 0.5) == r.dropped for r in report.values())


def test_export_alert_csv_round_trip(spark, odd):
    back = J.export_alert_readings_csv(spark, odd)
    want = S.early_warning(spark, odd).where("label = 'ALERT'").select(*back.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_refresh_loads_history_and_blocks_a_bad_daily_run(spark, odd):
    report = {r.stage: (r.status, r.rows) for r in J.refresh_order_warehouse(spark, odd).collect()}
    staged = O.staged(spark, odd).count()
    assert list(report) == ["validate", "snapshot", "stage_orders", "fact_earnings", "dim_customers", "test"]
    assert report["validate"] == ("WARN", O.raw(spark, odd).count())
    assert report["stage_orders"] == report["fact_earnings"] == ("PASS", staged)
    assert report["snapshot"] == ("PASS", O.order_status_history(spark, odd).count())
    with pytest.raises(QualityGateError):
        J.refresh_order_warehouse(spark, odd, backload=False)


def test_a_daily_run_builds_everything_on_a_clean_extract(spark):
    folder = tempfile.mkdtemp(prefix="clean-extract-")
    # Made-up clean extract: valid ids, statuses, countries, dates, contacts.
    rows = [(i, 100 + i % 3, f"u{i}@example.com", "010-1234-5678", "Japan", "shipped",
             Decimal("10.00"), Decimal("1.00"), Decimal("0.00"), "2024-12-05", "2024-12-06",
             dt.datetime(2024, 12, 6, 1, 0)) for i in range(1, 8)]
    spark.createDataFrame(rows, RAW_ORDERS).write.parquet(os.path.join(folder, "raw_orders.parquet"))
    report = J.refresh_order_warehouse(spark, folder, backload=False, as_of=dt.date(2025, 1, 1)).collect()
    assert {r.status for r in report} == {"PASS"}
    assert spark.table("fact_earnings").count() == 7
    assert spark.table("dim_customers").count() == 3
    assert spark.table("order_status_history").where(F.col("valid_to").isNull()).count() == 7


def test_landing_keeps_values_and_stops_on_other_columns(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DecimalType(18, 2))])
    for name, text in (("fine", "id,price\n1,10.555\n2,10.50\n"), ("swapped", "price,id\n1.00,2\n")):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    landed, report = land_extracts(spark, [f"{folder}/fine.csv"], "landed_prices", schema, fmt="csv")
    assert (report.landed, report.rejected) == (1, 1) and landed.first().price == Decimal("10.50")
    with pytest.raises(Exception, match="(?i)header"):
        land_extracts(spark, [f"{folder}/swapped.csv"], "landed_prices", schema, fmt="csv")
    spark.range(3).write.parquet(f"{folder}/short.parquet")
    with pytest.raises(ValueError, match="price"):
        land_extracts(spark, [f"{folder}/short.parquet"], "landed_prices", schema)


def test_published_tables_take_new_columns_and_csv_keeps_spaces(spark):
    publish_table(spark.createDataFrame([(1, "x")], "id int, a string"), "changing")
    publish_table(spark.createDataFrame([(2, "y")], "id int, b string"), "changing")
    assert [r.asDict() for r in spark.table("changing").collect()] == [{"id": 2, "b": "y"}]
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csv_write(spark.createDataFrame([(" a ",)], "t string"), path)
    assert spark.read.csv(path, header=True).first().t == " a "


def test_stored_tables_resume_from_the_last_extract(spark, odd):
    folder = tempfile.mkdtemp(prefix="growing-")
    raw = spark.read.parquet(f"{odd}/raw_orders.parquet")
    middle = raw.selectExpr("percentile_approx(extracted_at, 0.5)").first()[0]
    raw.where(F.col("extracted_at") <= middle).write.parquet(f"{folder}/raw_orders.parquet")
    for job in (O.upsert_latest_orders, O.order_status_history):
        job(spark, folder)
    raw.where(F.col("extracted_at") > middle).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    for job in (O.upsert_latest_orders, O.order_status_history):
        resumed, whole = job(spark, folder), job(spark, odd)
        assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0


@pytest.mark.parametrize("table, jobs", [
    ("raw_orders", [O.upsert_latest_orders, O.order_status_history]),
    ("shop_orders", [SH.incremental_shop_orders, SH.shop_order_address_history])])
def test_late_and_equal_time_extracts_are_merged(spark, table, jobs):
    """Made-up orders: the second file holds rows from before the first one's last, and more of its last time."""
    first = [(1, 1, "pending"), (1, 3, "pending"), (1, 5, "shipped"), (2, 5, "pending")]
    second = [(1, 2, "delivered"), (1, 5, "shipping"), (2, 4, "shipped"), (2, 5, "returned"), (3, 1, "pending")]
    grown, whole = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="whole-")

    def land(folder, rows):
        at = "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(day)"
        spark.createDataFrame(rows, "id long, day int, state string").coalesce(1).selectExpr(*{
            "raw_orders": ["id order_id", "id customer_id", "'Japan' country", "state status",
                           "cast(day as decimal(18,2)) total_amount", "'2024-03-01' order_date", f"{at} extracted_at"],
            "shop_orders": ["cast(id as string) order_id", "'c' customer_id", "concat('2024-03-0', day) order_date",
                            "state ship_city", "'Japan' ship_country", f"{at} loaded_at"]}[table]) \
            .write.mode("append").parquet(f"{folder}/{table}.parquet")

    land(grown, first)
    land(whole, first + second)
    for job in jobs:
        job(spark, grown)
    land(grown, second)
    for job in jobs:
        assert sorted(map(str, job(spark, grown).collect())) == sorted(map(str, job(spark, whole).collect())), job.__name__
