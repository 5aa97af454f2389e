"""CSV extracts appended to a growing table: values, numbers, repeats, stops and misfits."""

import os
import tempfile

import pytest

from millpond.plans.jobs import append_order_files
from millpond.sources import appends
from millpond.sources.tables import RAW_ORDERS, quoted

HEADER = ",".join(RAW_ORDERS.names)


def write(folder, day, *records):
    # Made-up order extracts for the test.
    with open(os.path.join(folder, f"orders_{day}.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([HEADER, *records]) + "\n")


def order(number, email="a@example.com", total="5.00"):
    return f'{number},1,{email},,KR,shipped,{total},0.00,NULL,2024-05-01,,2024-05-02 01:02:03.000004'


def numbers(df):
    return [(row.row_id, str(row.file_date), row.order_id) for row in df.orderBy("row_id").collect()]


def test_files_land_once_and_numbers_have_no_gap(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    write(folder, "2024-05-02", order(3), order(4))
    write(folder, "2024-05-01", order(1), order("x"), order(2, total="1.005"), order(2))
    first = numbers(append_order_files(spark, folder, "appended_once"))
    assert [row[:2] for row in first] == [(1, "2024-05-01"), (2, "2024-05-01"), (3, "2024-05-02"), (4, "2024-05-02")]
    assert numbers(append_order_files(spark, folder, "appended_once")) == first
    write(folder, "2024-05-03", order(5))
    write(folder, "2024-05-04")
    assert numbers(append_order_files(spark, folder, "appended_once")) == first + [(5, "2024-05-03", 5)]
    files = spark.table("appended_once_files").orderBy("file_date").collect()
    assert [(row.landed_rows, row.rejected_rows) for row in files] == [(2, 2), (2, 0), (1, 0), (0, 0)]
    assert spark.table("appended_once_rejects").count() == 2


def test_texts_survive_and_only_marks_for_missing_values_become_null(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    texts = [' "a",\r\nb\n', "null", "한국\t", "NA ", "NULL", "NaN", "NA", ""]
    write(folder, "2024-05-01", *[order(i, '"' + text.replace('"', '""') + '"') for i, text in enumerate(texts)])
    rows = append_order_files(spark, folder, "appended_texts").orderBy("row_id").collect()
    assert [row.email for row in rows] == texts[:4] + [None] * 4
    assert rows[0].refund_amount is None and str(rows[0].extracted_at) == "2024-05-02 01:02:03.000004"


def test_a_run_that_stops_leaves_no_trace(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="orders-")
    write(folder, "2024-05-01", order(1))
    append_order_files(spark, folder, "appended_stop")
    write(folder, "2024-05-02", order(2))
    with monkeypatch.context() as stop:
        stop.setattr(appends, "_PARTS", {"": "no such part"})
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            append_order_files(spark, folder, "appended_stop")
    assert spark.sql(f"SELECT * FROM {quoted('appended_stop')}").count() == 1
    assert numbers(append_order_files(spark, folder, "appended_stop")) == [(1, "2024-05-01", 1), (2, "2024-05-02", 2)]


def test_folders_without_files_or_dates_are_named(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    with pytest.raises(FileNotFoundError):
        append_order_files(spark, folder, "appended_none")
    write(folder, "today", order(1))
    with pytest.raises(ValueError, match="orders_today"):
        append_order_files(spark, folder, "appended_none")
