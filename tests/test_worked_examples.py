"""Jobs on a few made-up rows, with results worked out by hand."""

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal
from urllib.parse import urlparse

import pytest

from millpond.plans import orders as O
from millpond.plans import sensors as S
from millpond.plans import students as ST
from millpond.session import cut_lineage, temporary_copies
from millpond.sources.tables import RAW_ORDERS

DAY_1, DAY_2 = dt.datetime(2024, 12, 6), dt.datetime(2024, 12, 7)
AS_OF = dt.date(2025, 1, 1)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders: each breaks some rules of the entry suite."""
    def order(order_id, customer, email, phone, country, status, total, discount, refund, day, extract):
        money = [None if x is None else Decimal(x) for x in (total, discount, refund)]
        return (order_id, customer, email, phone, country, status, *money, day, None, extract)

    folder = tempfile.mkdtemp(prefix="few-orders-")
    spark.createDataFrame([
        order(1, 10, "a@x.com", "010-1111-2222", "Japan", "shipped", 100, 10, 0, "2024-12-05", DAY_1),
        order(1, 10, "a@x.com", "010-1111-2222", "Japan", "pending", 100, 10, 120, "2024-12-05", DAY_1),
        order(2, None, "bad@@x.com", "01011112222", "korea", "complete", 50, 60, None, "2024/12/05", DAY_1),
        order(None, 11, None, None, " KR ", "refunded", -5, 0, 0, "2024-11-30", DAY_2),
        order(3, 11, "c@x.com", "010-1111-2222", "us", "returned", None, 0, 0, "2099-01-01", DAY_2),
        order(4, 12, "b.c@x.co.kr", "+82 10", None, "lost", 80, 0, 0, "2025-01-01", DAY_2),
        order(2, 13, None, None, "France", None, 70, 0, 0, None, DAY_2),
    ], RAW_ORDERS).write.parquet(f"{folder}/raw_orders.parquet")
    return folder


def test_entry_rules_and_gate(spark, orders):
    report = {(r.rule, r.column_name): r.violations for r in O.order_rule_report(spark, orders, AS_OF).collect()}
    assert report == {
        ("not_null", "order_id"): 1, ("not_null", "customer_id"): 1, ("not_null", "status"): 1,
        ("not_null", "total_amount"): 1, ("not_null", "order_date"): 1, ("unique", "order_id"): 2,
        ("in_set", "status"): 3, ("in_set", "country"): 2, ("between", "order_date"): 3,
        ("regex", "email"): 1, ("regex", "phone"): 2}
    assert rows(O.order_quality_gate(spark, orders, AS_OF)) == [(9, 2, False)]


def test_contacts_countries_and_customers(spark, orders):
    assert rows(O.malformed_contacts(spark, orders)) == [
        ("email", "bad@@x.com", 1), ("phone", "+82 10", 1), ("phone", "01011112222", 1)]
    assert set(rows(O.country_spellings(spark, orders))) == {
        ("Japan", "Japan", "Asia", 2), ("korea", "South Korea", "Asia", 1), (" KR ", "South Korea", "Asia", 1),
        ("us", "USA", "Americas", 1), ("France", "France", "Europe", 1), (None, None, "Other", 1)}
    assert rows(O.approx_daily_distinct_customers(spark, orders)) == [(DAY_1.date(), 3, 1), (DAY_2.date(), 4, 3)]
    profile = {r.column_name: (r.data_type, r.non_null, r.rows) for r in O.order_schema_profile(spark, orders).collect()}
    assert len(profile) == 12 and profile["order_id"] == ("bigint", 6, 7)
    assert profile["total_amount"] == ("decimal(18,2)", 6, 7) and profile["ship_date"] == ("string", 0, 7)


def test_schema_profile_shows_the_stored_columns(spark, tmp_path):
    """A column that no schema declares, and a type that changed, both show."""
    spark.sql("SELECT 'x1' AS order_id, TIMESTAMP_NTZ '2024-12-05 00:00:00' AS extracted_at, CAST(NULL AS INT) AS coupon") \
        .write.parquet(str(tmp_path / "raw_orders.parquet"))
    assert sorted(rows(O.order_schema_profile(spark, str(tmp_path)))) == [
        ("coupon", "int", 0, 1), ("extracted_at", "timestamp_ntz", 1, 1), ("order_id", "string", 1, 1)]


def test_staging_and_model_tests(spark, orders):
    assert rows(O.stage_dirty_orders(spark, orders), "original_order_id", "status", "country", "region", "order_date") == [
        (1, "pending", "Japan", "Asia", dt.date(2024, 12, 5)), (1, "shipped", "Japan", "Asia", dt.date(2024, 12, 5)),
        (4, "lost", None, "Other", dt.date(2025, 1, 1))]
    report = {r.test: (r.failures, r.status) for r in O.model_test_report(spark, orders).collect()}
    assert len(report) == 10
    assert {test: result for test, result in report.items() if result != (0, "PASS")} == {
        "unique_original_order_id": (1, "ERROR"), "accepted_values_status": (1, "ERROR"), "refund_lte_total": (1, "WARN")}


@pytest.fixture(scope="module")
def students(spark):
    """Six made-up students in two classes; hours and scores nearly on a line."""
    folder = tempfile.mkdtemp(prefix="few-students-")
    scores = [("Male", "A", 1.0, 1.0), ("Male", "A", 2.0, 2.0), ("Male", "A", 3.0, 3.0),
              ("Female", "B", 4.0, 11.0), ("Female", "B", 5.0, 15.0), ("Female", "B", None, 19.0)]
    spark.createDataFrame([(i, *row, 50.0 + i, 1, "good") for i, row in enumerate(scores)],
                          "student_id long, gender string, class string, study_hours double, math_score double, "
                          "english_score double, pass int, attendance string").write.parquet(f"{folder}/students.parquet")
    return folder


def two_sided_p(t: float) -> float:
    """Student's t with 4 degrees of freedom, in closed form."""
    angle = math.atan(abs(t) / 2)
    return 1 - math.sin(angle) * (1 + math.cos(angle) ** 2 / 2)


def test_tests_between_two_small_groups(spark, students):
    # Distances from the class medians 2 and 15: 1, 0, 1 and 4, 0, 4.
    f = 6 / (34 / 3 / 4)
    assert ST.levene_math_by_class(spark, students).first() == pytest.approx((2, 6, f, two_sided_p(math.sqrt(f))))
    # Variances 1 and 16, so the pooled one is 8.5.
    t = (2 - 15) / math.sqrt(8.5 * 2 / 3)
    pair = ST.pairwise_class_ttests(spark, students).collect()
    assert len(pair) == 1 and tuple(pair[0])[:2] == ("A", "B")
    assert tuple(pair[0])[2:] == pytest.approx((t, 4, two_sided_p(t)))
    chosen = ST.compare_math_by_gender(spark, students).first()
    assert (chosen.n_a, chosen.n_b, chosen.test) == (3, 3, "student")
    assert (chosen.statistic, chosen.p_value) == pytest.approx((t, two_sided_p(t)))


def test_correlations_and_fit_band(spark, students):
    r = {(row.col_a, row.col_b): (row.n, row.r) for row in ST.score_corr_matrix(spark, students).collect()}
    assert len(r) == 16 and r["study_hours", "math_score"] == r["math_score", "study_hours"]
    assert r["study_hours", "math_score"] == pytest.approx((5, 37 / math.sqrt(10 * 155.2)))
    assert r["math_score", "math_score"] == pytest.approx((6, 1.0)) and r["pass", "math_score"] == (6, None)
    fit = {row.student_id: row for row in ST.regression_fit_band(spark, students).collect()}
    for student, hours in ((0, 1), (2, 3), (4, 5)):
        half = 3.182446305 * math.sqrt(18.3 / 3) * math.sqrt(1 / 5 + (hours - 3) ** 2 / 10)
        line = -4.7 + 3.7 * hours
        assert tuple(fit[student])[2:] == pytest.approx((line, line - half, line + half))
    assert tuple(fit[5])[1:] == (None, None, None, None)


@pytest.fixture(scope="module")
def readings(spark):
    """Eight made-up readings of one machine; the last repeats the one before."""
    folder = tempfile.mkdtemp(prefix="few-readings-")
    temperatures = [(1, 30.0), (2, 10.0), (3, 50.0), (4, 20.0), (5, 40.0), (6, -999.0), (7, math.nan), (7, math.nan)]
    spark.createDataFrame([(i, "M1", dt.datetime(2024, 3, 4, 0, i), t, None if i == 1 else 1.0, 2.0, "line-a", "south", "OK", DAY_1)
                           for i, t in temperatures],
                          "reading_id long, machine_id string, ts timestamp_ntz, temperature double, vibration double, "
                          "pressure double, line string, plant string, status string, ingested_at timestamp_ntz") \
        .write.parquet(f"{folder}/sensor_readings.parquet")
    return folder


def test_reading_profile_quantiles_and_sample(spark, readings):
    profile = {r.column_name: (r.missing, r.rows, r.missing_ratio) for r in S.reading_null_profile(spark, readings).collect()}
    assert len(profile) == 10 and profile["temperature"] == (2, 8, 0.25) and profile["vibration"] == (1, 8, 0.125)
    assert profile["pressure"] == (0, 8, 0.0)
    assert rows(S.approx_temperature_quantiles(spark, readings)) == [("M1", 5, 10.0, 20.0, 30.0, 40.0, 50.0)]
    assert [r[0] for r in rows(S.sample_readings(spark, readings), "reading_id")] == [1, 2, 3, 4, 5, 6, 7]
    some = rows(S.sample_readings(spark, readings, n=3), "reading_id")
    assert len(set(some)) == 3 and some == rows(S.sample_readings(spark, readings, n=3), "reading_id")


def test_temporary_copies_go_with_their_block(spark):
    lasting = cut_lineage(spark.range(3), "lasting")
    with temporary_copies(spark):
        short = cut_lineage(spark.range(3), "short")
        file = urlparse(short.inputFiles()[0]).path
        assert short.count() == 3 and os.path.exists(file)
    assert not os.path.exists(file) and lasting.count() == 3
