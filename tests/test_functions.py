"""Column helpers and small relational helpers on rows built by the tests (odd values included)."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.functions.canonical import canonical_country, canonical_status, classify_region
from millpond.functions.common import clip, map_values, replace_values, round_half_even
from millpond.functions.keys import surrogate_key
from millpond.functions.parsing import iso_date, parse_number, parse_timestamp, spelling_kind
from millpond.functions.text import normalize_label, snake_case, split_part, title_case, trim_ws
from millpond.operators.relational import rename_columns, slice_rows
from millpond.sources.csv import csv_scan


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_text_helpers(spark):
    assert one(spark, trim_ws, ["  a b\t", None, "\nx"]) == ["a b", None, "x"]
    assert one(spark, title_case, ["viet nam", "JAPAN", None]) == ["Viet Nam", "Japan", None]
    assert one(spark, normalize_label, [" line_a", "LINE-A", "Line A ", "PLANT-SOUTH "]) == \
        ["line-a", "line-a", "line-a", "plant-south"]
    assert one(spark, lambda c: split_part(c, ".", 1), ["a.b.c", "a", None]) == ["b", None, None]
    assert snake_case("OrderDate") == "order_date" and snake_case("shipHTTPCode") == "ship_http_code"


def test_canonical_labels(spark):
    assert one(spark, canonical_country, [" KR ", "korea", "대한민국", "us", "brazil", "", None, "JAPAN"]) == \
        ["South Korea", "South Korea", "South Korea", "USA", "Brazil", "", None, "Japan"]
    assert one(spark, canonical_status, [" Shipped ", "complete", "refunded", None]) == \
        ["shipped", "delivered", "returned", None]
    assert one(spark, classify_region, ["United States ", "uk", "brazil", None]) == \
        ["Americas", "Europe", "Other", "Other"]


def test_parsing(spark):
    assert one(spark, iso_date, ["2024-02-29", "2024-13-45", "2024/01/02", "2024-01-02 00:00:00", "TBD", None]) == \
        [__import__("datetime").date(2024, 2, 29), None, None, None, None, None]
    assert one(spark, parse_number, ["1.5", "x", " 2 ", "NaN", None]) == [1.5, None, 2.0, None, None]
    assert one(spark, spelling_kind, [" 200", "5OO", "", None, "1e3", "-2.5", "+7"]) == \
        ["integer", "text", "text", "missing", "float", "float", "integer"]
    got = one(spark, lambda c: parse_timestamp(c, "yyyy-MM-dd HH:mm"), ["2024-03-04 05:06", "bad"])
    assert got[0].hour == 5 and got[1] is None


def test_numbers_and_lookups(spark):
    assert one(spark, lambda c: round_half_even(c, 0), [0.5, 1.5, 2.5, None], "double") == [0.0, 2.0, 2.0, None]
    assert one(spark, lambda c: clip(c, 0.0, 1.0), [-0.2, 0.4, 1.3, None], "double") == [0.0, 0.4, 1.0, None]
    assert one(spark, lambda c: replace_values(c, {"a": "A"}), ["a", "b", None]) == ["A", "b", None]
    assert one(spark, lambda c: map_values(c, {"a": "A"}), ["a", "b", None]) == ["A", None, None]


def test_surrogate_key_is_stable_and_null_safe(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (1, "NULL", "x"), (2, None, "x")],
                               "a int, b string, c string")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b", "c"])).collect()]
    assert keys[0] == keys[1] and keys[0] == keys[2] and keys[0] != keys[3]


def test_rename_and_slice(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in range(10)], "OrderId int, CustName string")
    assert rename_columns(df, style="snake").columns == ["order_id", "cust_name"]
    assert [r.OrderId for r in slice_rows(df, [F.col("OrderId").desc()], 2, 5).collect()] == [7, 6, 5]


def test_csv_scan_nulls_tokens_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up user rows for the test: a quoted comma, a doubled quote and missing tokens.
    with open(os.path.join(folder, "users.csv"), "w", encoding="utf-8") as fh:
        fh.write('id,name,age,job\n1,"Kim, J",31,"say ""hi"""\n2,Lee,NULL,NA\n3,,NaN,\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.DoubleType()), T.StructField("job", T.StringType())])
    rows = csv_scan(spark, folder, schema).orderBy("id").collect()
    assert tuple(rows[0]) == (1, "Kim, J", 31.0, 'say "hi"')
    assert tuple(rows[1]) == (2, "Lee", None, None)
    assert tuple(rows[2]) == (3, None, None, None)
