"""Application-log jobs: level extraction, status descriptions and a type census of codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.text import trim_ws
from millpond.operators.profiling import type_census
from millpond.sources.tables import read_table

# Exact status codes and their descriptions.
STATUS_DESCRIPTIONS = {"200": "Success", "404": "Client Error", "500": "Server Error"}
ESCALATE_CODE = "500"


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def parse_logs(df: DataFrame) -> DataFrame:
    """Bracketed level, status description, 500 escalated to CRITICAL; the junk column dropped."""
    level = F.replace(F.substring_index("raw_msg", "]", 1), F.lit("["), F.lit(""))
    lookup = F.create_map(*[F.lit(x) for kv in STATUS_DESCRIPTIONS.items() for x in kv])
    desc = F.try_element_at(lookup, F.col("status_code"))
    level = F.when(F.col("status_code") == ESCALATE_CODE, F.lit("CRITICAL")).otherwise(level)
    return df.select("log_id", "raw_msg", "status_code", level.alias("level"), desc.alias("status_desc"))


def parse_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed application log lines."""
    return parse_logs(app_logs(spark, data_dir))


PARSE_APP_LOGS_SQL = """
SELECT log_id, raw_msg, status_code,
  CASE WHEN status_code = '500' THEN 'CRITICAL'
       ELSE replace(CASE WHEN strpos(raw_msg, ']') > 0 THEN substr(raw_msg, 1, strpos(raw_msg, ']') - 1)
                         ELSE raw_msg END, '[', '') END AS level,
  CASE status_code WHEN '200' THEN 'Success' WHEN '404' THEN 'Client Error' WHEN '500' THEN 'Server Error' END
    AS status_desc
FROM app_logs"""


def status_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many status codes spell an integer, a decimal number, other text, or are missing."""
    return type_census(app_logs(spark, data_dir), "status_code")


STATUS_CODE_CENSUS_SQL = r"""
SELECT CASE WHEN status_code IS NULL THEN 'missing'
            WHEN regexp_full_match(trim(status_code), '[+-]?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(trim(status_code), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+)') THEN 'float'
            ELSE 'text' END AS kind, count(*) AS rows
FROM app_logs GROUP BY 1"""


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that differ only in their numbers, counted per level.

    Each task counts its patterns before the shuffle, so a message that was logged
    millions of times travels once per task, however long it is.
    """
    leveled = F.col("raw_msg").startswith("[") & F.col("raw_msg").contains("]")
    level = F.when(leveled, F.upper(trim_ws(F.substring_index(F.expr("substr(raw_msg, 2)"), "]", 1))))
    message = F.when(leveled, F.expr("substr(raw_msg, instr(raw_msg, ']') + 1)")).otherwise(F.col("raw_msg"))
    return app_logs(spark, data_dir).groupBy(
        level.alias("level"), F.regexp_replace(trim_ws(message), "[0-9]+", "#").alias("pattern")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("status_code") == ESCALATE_CODE).alias("server_errors"),
        F.min("log_id").alias("first_log_id"))


LOG_MESSAGE_PATTERNS_SQL = r"""
WITH m AS (SELECT *, raw_msg LIKE '[%]%' AS leveled FROM app_logs)
SELECT CASE WHEN leveled THEN upper(trim(substr(raw_msg, 2, strpos(raw_msg, ']') - 2))) END AS level,
       regexp_replace(trim(CASE WHEN leveled THEN substr(raw_msg, strpos(raw_msg, ']') + 1) ELSE raw_msg END), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS messages, count(*) FILTER (WHERE status_code = '500') AS server_errors, min(log_id) AS first_log_id
FROM m GROUP BY 1, 2"""
