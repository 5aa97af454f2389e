"""End-to-end jobs: landing the order extract, exporting alerts, the daily warehouse refresh."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.operators import quality as Q
from millpond.operators import warehouse as W
from millpond.plans import orders as O
from millpond.plans import sensors as S
from millpond.plans import shop as P
from millpond.session import new_run_folder, temporary_copies, warehouse_root
from millpond.sources.appends import append_csv_files
from millpond.sources.landing import land_extracts
from millpond.sources.tables import RAW_ORDERS, publish_table, table_path

LOG = logging.getLogger(__name__)
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
ALERT_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("machine_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("lower_limit", T.DoubleType()), T.StructField("upper_limit", T.DoubleType()),
])


def land_raw_orders(spark: SparkSession, data_dir: str, table: str = "raw_orders_landed") -> DataFrame:
    """Land the order extract files of a data folder into the raw order table and return it.

    The counts of landed and set-aside rows go to the table ``<table>_report``.
    """
    landed, report = land_extracts(spark, [table_path(data_dir, "raw_orders")], table, RAW_ORDERS)
    LOG.info("%s: %d rows landed, %d set aside", table, report.landed, report.rejected)
    publish_table(spark.createDataFrame([(report.table, report.landed, report.rejected)],
                                        "table string, landed long, rejected long"), f"{table}_report")
    return landed


LAND_RAW_ORDERS_SQL = "SELECT * FROM raw_orders"


def append_order_files(spark: SparkSession, folder: str, table: str = "appended_orders") -> DataFrame:
    """Append the daily CSV order extracts below ``folder`` that have not landed yet, and return the whole table.

    Rows are numbered without gaps over all files.  The job can be repeated, or run
    again after a stop: no row is doubled and no number skipped.
    """
    appended = append_csv_files(spark, folder, table, RAW_ORDERS)
    for day in spark.table(f"{table}_files").groupBy("file_date").agg(
            F.sum("landed_rows").alias("landed"), F.sum("rejected_rows").alias("rejected")).orderBy("file_date").collect():
        LOG.info("%s, %s: %d rows landed, %d set aside", table, day.file_date, day.landed, day.rejected)
    return appended


def write_csv_export(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as headered CSV files to a new folder, check the read-back count, publish it.

    The catalog table ``name`` is switched to the new folder only after the files
    read back with the same row count, so readers never see a partial export.
    """
    spark = df.sparkSession
    path = new_run_folder(warehouse_root(spark), f"exports/{name}")
    seen = Observation(name)
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    back = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if back.count() != seen.get["n"]:
        raise RuntimeError(f"export {name}: wrote {seen.get['n']} rows, read back {back.count()}")
    quoted = "`" + name.replace("`", "``") + "`"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quoted}")
    else:
        spark.catalog.createTable(name, path=path, source="csv", schema=schema, **CSV_OPTIONS)
    return back


def export_alert_readings_csv(spark: SparkSession, data_dir: str, name: str = "alert_readings_csv") -> DataFrame:
    """Export the early-warning ALERT readings as headered CSV and return the files read back."""
    with temporary_copies(spark):
        alerts = (S.early_warning(spark, data_dir).where(F.col("label") == "ALERT")
                  .select(*[f.name for f in ALERT_SCHEMA.fields]))
        return write_csv_export(alerts, name, ALERT_SCHEMA)


def refresh_order_warehouse(spark: SparkSession, data_dir: str, backload: bool = True,
                            as_of: dt.date | None = None) -> DataFrame:
    """Order warehouse refresh: one row per stage with its status and row count.

    Validates the raw extracts, writes the status history, publishes staged
    orders, earnings fact and customer dimension, and tests what was built.  With
    ``backload`` all extracts are loaded as history: failed entry rules are
    reported, and staging keeps the sound rows.  A daily run (``backload`` false)
    raises :class:`QualityGateError` on a failed error rule before anything is
    written.  A failed snapshot is a warning; a failed build stops the job.
    """
    stages: list[tuple[str, str, int | None]] = []
    with temporary_copies(spark):
        rules = Q.validate(O.raw(spark, data_dir), O.entry_rules(as_of)).cache()
        if not backload:
            Q.enforce_gate(Q.quality_gate(rules))
        failed = rules.where("NOT success").count()
        rules.unpersist()
        stages.append(("validate", "WARN" if failed else "PASS", O.raw(spark, data_dir).count()))

        try:
            history = O.order_status_history(spark, data_dir)
            publish_table(history, "order_status_history")
            stages.append(("snapshot", "PASS", history.count()))
        except Exception:  # the marts do not depend on the history
            LOG.exception("the order history was not refreshed")
            stages.append(("snapshot", "WARN", None))

        staged = publish_table(O.staged(spark, data_dir), "staged_orders")
        fact = publish_table(W.fact_earnings(staged), "fact_earnings")
        dim = publish_table(W.dim_customers(staged), "dim_customers")
        stages += [(name, "PASS", df.count()) for name, df in
                   (("stage_orders", staged), ("fact_earnings", fact), ("dim_customers", dim))]

        tests = O.model_tests(staged, dim).collect()
        stages.append(("test", "PASS" if all(t["status"] == "PASS" for t in tests) else "WARN", len(tests)))
    return spark.createDataFrame(stages, "stage string, status string, rows long")


def refresh_shop_warehouse(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Web-shop refresh: builds every model, tests the staged tables and the order fact, and reports each step.

    A build gives its rows, a test its failures.  Failed tests stop nothing; a failed build stops the job.
    """
    with temporary_copies(spark):
        built = {
            "stage_shop_customers": P.stage_shop_customers(spark, data_dir),
            "stage_shop_orders": P.stage_shop_orders(spark, data_dir),
            "fact_shop_orders": P.fact_shop_orders(spark, data_dir),
            "fact_shop_orders_enriched": publish_table(P.fact_shop_orders_enriched(spark, data_dir), "fact_shop_orders_enriched"),
            "incremental_shop_orders": P.incremental_shop_orders(spark, data_dir),
            "shop_order_address_history": P.shop_order_address_history(spark, data_dir),
        }
        customers, orders, fact = list(built.values())[:3]
        unique = {("stage_shop_customers", "customer_id"), ("stage_shop_orders", "order_id"), ("fact_shop_orders", "order_id")}
        filled = {"stage_shop_customers": ["customer_id", "company_name"], "stage_shop_orders": ["order_id", "customer_id"],
                  "fact_shop_orders": ["order_id", "customer_id"]}
        report = []
        for model, df in built.items():
            missing = [F.count_if(F.col(column).isNull()).alias(column) for column in filled.get(model, [])]
            counts = df.agg(F.count("*").alias("rows"), *missing).first().asDict()
            report.append((model, "build", counts.pop("rows"), "PASS"))
            report += [_test(model, f"not_null_{column}", failures) for column, failures in counts.items()]
        report += [_test(model, f"unique_{column}", Q.duplicate_keys(built[model], column).count()) for model, column in sorted(unique)]
        report += [_test("stage_shop_orders", "order_date_not_future", Q.future_dates(orders, "order_date", as_of).count()),
                   _test("fact_shop_orders", "known_customer_id", Q.broken_references(fact, customers, "customer_id").count())]
    return spark.createDataFrame(report, "model string, step string, result long, status string")


def _test(model: str, step: str, failures: int) -> tuple[str, str, int, str]:
    return model, step, failures, "ERROR" if failures else "PASS"


REFRESH_SHOP_WAREHOUSE_SQL = f"""
WITH c AS ({P.STAGE_SHOP_CUSTOMERS_SQL}), o AS ({P.STAGE_SHOP_ORDERS_SQL}), f AS ({P.FACT_SHOP_ORDERS_SQL}),
b(model, result) AS (
  SELECT 'stage_shop_customers', count(*) FROM c UNION ALL SELECT 'stage_shop_orders', count(*) FROM o
  UNION ALL SELECT 'fact_shop_orders', count(*) FROM f
  UNION ALL SELECT 'fact_shop_orders_enriched', count(*) FROM ({P.FACT_SHOP_ORDERS_ENRICHED_SQL})
  UNION ALL SELECT 'incremental_shop_orders', count(*) FROM ({P.INCREMENTAL_SHOP_ORDERS_SQL})
  UNION ALL SELECT 'shop_order_address_history', count(*) FROM ({P.SHOP_ORDER_ADDRESS_HISTORY_SQL})),
t(model, step, result) AS (
  SELECT 'stage_shop_customers', 'unique_customer_id', count(*) FROM (SELECT customer_id FROM c GROUP BY 1 HAVING count(customer_id) > 1)
  UNION ALL SELECT 'stage_shop_orders', 'unique_order_id', count(*) FROM (SELECT order_id FROM o GROUP BY 1 HAVING count(order_id) > 1)
  UNION ALL SELECT 'fact_shop_orders', 'unique_order_id', count(*) FROM (SELECT order_id FROM f GROUP BY 1 HAVING count(order_id) > 1)
  UNION ALL SELECT 'stage_shop_customers', 'not_null_customer_id', count(*) FROM c WHERE customer_id IS NULL
  UNION ALL SELECT 'stage_shop_customers', 'not_null_company_name', count(*) FROM c WHERE company_name IS NULL
  UNION ALL SELECT 'stage_shop_orders', 'not_null_order_id', count(*) FROM o WHERE order_id IS NULL
  UNION ALL SELECT 'stage_shop_orders', 'not_null_customer_id', count(*) FROM o WHERE customer_id IS NULL
  UNION ALL SELECT 'stage_shop_orders', 'order_date_not_future', count(*) FROM o WHERE order_date > current_date
  UNION ALL SELECT 'fact_shop_orders', 'not_null_order_id', count(*) FROM f WHERE order_id IS NULL
  UNION ALL SELECT 'fact_shop_orders', 'not_null_customer_id', count(*) FROM f WHERE customer_id IS NULL
  UNION ALL SELECT 'fact_shop_orders', 'known_customer_id', count(*) FROM f
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL))
SELECT model, 'build' AS step, result, 'PASS' AS status FROM b
UNION ALL SELECT model, step, result, CASE WHEN result = 0 THEN 'PASS' ELSE 'ERROR' END FROM t"""
