"""What maintenance looks at: overheating incidents, warnings before them, and daily health per machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.common import present
from millpond.functions.text import normalize_label
from millpond.operators import anomaly as A
from millpond.operators import series as S
from millpond.operators.relational import join_small
from millpond.plans import sensors
from millpond.plans.sensors import DEDUP_SQL, KEY, TEMP_SENTINEL, VIBRATION_SENTINEL
from millpond.session import cut_lineage
from millpond.sources.tables import publish_table


def overheat_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Readings above a machine's limit, gathered into incidents that lie more than ``gap_minutes`` apart."""
    breaches = sensors.temperature_limit_breaches(spark, data_dir).where("breach")
    owners = sensors.machines(spark, data_dir).select("machine_id", "max_temp", "owner_team")
    return S.sessions(breaches, KEY, "ts", gap_minutes * 60, "temperature").join(owners, "machine_id").select(
        "machine_id", F.col("session_start").alias("started_at"), F.col("session_end").alias("ended_at"),
        F.col("readings").alias("breaches"), "peak_temperature", "max_temp", "owner_team")


OVERHEAT_INCIDENTS_SQL = "WITH " + DEDUP_SQL + """,
b AS (SELECT d.machine_id, ts, temperature, max_temp, owner_team FROM dedup d JOIN machines m ON m.machine_id = d.machine_id
      WHERE NOT isnan(temperature) AND temperature > max_temp),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS opens
      FROM b WINDOW w AS (PARTITION BY machine_id ORDER BY ts)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM s)
SELECT machine_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS breaches, max(temperature) AS peak_temperature,
       any_value(max_temp) AS max_temp, any_value(owner_team) AS owner_team
FROM n GROUP BY machine_id, incident"""


def machine_health_daily(spark: SparkSession, data_dir: str, table: str = "machine_health_daily") -> DataFrame:
    """Daily health per machine, written as a table: readings, bad values, anomalies, breaches and uptime.

    Uptime is the length of the machine's run sessions, cut at midnight.
    """
    df = sensors.deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature", "vibration"], store=True)
    flagged = A.outlier_flags(df, present("vibration"), KEY, k_sigma=3.0, k_iqr=1.5)
    limits = sensors.machines(spark, data_dir).select("machine_id", "max_temp")
    missing = present("temperature").isNull() | present("vibration").isNull()
    sentinel = F.coalesce(F.col("temperature") == TEMP_SENTINEL, F.lit(False)) \
        | F.coalesce(F.col("vibration") == VIBRATION_SENTINEL, F.lit(False))
    days = join_small(flagged, limits, "machine_id", "left").groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(missing.cast("int")).alias("missing_share"),
        F.avg(sentinel.cast("int")).alias("sentinel_share"), F.count_if("sigma_outlier").alias("sigma_anomalies"),
        F.count_if("iqr_outlier").alias("iqr_anomalies"),
        F.count_if(present("temperature") > F.col("max_temp")).alias("limit_breaches"))

    one_day = F.expr("INTERVAL 1 DAY")
    spans = S.sessions(df, KEY, "ts", 30 * 60) \
        .withColumn("day", F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"), one_day)))
    midnight = F.col("day").cast("timestamp_ntz")
    seconds = F.timestamp_diff("MICROSECOND", F.greatest("session_start", midnight),
                               F.least("session_end", midnight + one_day)) / 1e6
    uptime = spans.groupBy("machine_id", "day").agg(F.sum(seconds).alias("uptime_seconds"))
    return publish_table(days.join(uptime, ["machine_id", "day"]), table)


MACHINE_HEALTH_DAILY_SQL = "WITH " + DEDUP_SQL + """,
v AS (SELECT *, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vv,
             CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS tv,
             lead(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS later FROM dedup),
s AS (SELECT machine_id, avg(vv) AS m, stddev_samp(vv) AS sd, quantile_cont(vv, 0.25) AS q1, quantile_cont(vv, 0.75) AS q3
      FROM v GROUP BY 1),
-- Short silences count as running; one across midnight belongs to both days.
u AS (SELECT machine_id, ts::DATE AS day, epoch(least(later, ts::DATE + INTERVAL 1 DAY) - ts) AS up FROM v
      WHERE later - ts <= INTERVAL 30 MINUTE
      UNION ALL
      SELECT machine_id, later::DATE, epoch(later - later::DATE) FROM v
      WHERE later - ts <= INTERVAL 30 MINUTE AND later::DATE > ts::DATE),
d AS (SELECT v.machine_id, ts::DATE AS day, count(*) AS readings, avg((tv IS NULL OR vv IS NULL)::INT) AS missing_share,
             avg((coalesce(tv = -999, false) OR coalesce(vv = 99.99, false))::INT) AS sentinel_share,
             count(*) FILTER (WHERE vv < m - 3 * sd OR vv > m + 3 * sd) AS sigma_anomalies,
             count(*) FILTER (WHERE vv < q1 - 1.5 * (q3 - q1) OR vv > q3 + 1.5 * (q3 - q1)) AS iqr_anomalies,
             count(*) FILTER (WHERE tv > max_temp) AS limit_breaches
      FROM v JOIN s ON s.machine_id = v.machine_id LEFT JOIN machines r ON r.machine_id = v.machine_id GROUP BY 1, 2)
SELECT d.*, coalesce((SELECT sum(up) FROM u WHERE u.machine_id = d.machine_id AND u.day = d.day), 0) AS uptime_seconds FROM d"""


def line_hourly_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-sigma vibration anomalies per plant, line and hour of day; a machine is judged by its own readings."""
    df = sensors.deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "vibration", "line", "plant"], store=True)
    flagged = A.outlier_flags(df, present("vibration"), KEY, k_sigma=3.0)
    groups = [normalize_label("plant").alias("plant"), normalize_label("line").alias("line"), F.hour("ts").alias("hour")]
    return A.rate_report(flagged, F.col("sigma_outlier"), groups, "anomalies", "anomaly_rate")


LINE_HOURLY_ANOMALY_RATE_SQL = "WITH " + DEDUP_SQL + r""",
v AS (SELECT *, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vv FROM dedup),
s AS (SELECT machine_id, avg(vv) AS m, stddev_samp(vv) AS sd FROM v GROUP BY 1)
SELECT regexp_replace(lower(trim(plant)), '[ _-]+', '-', 'g') AS plant, regexp_replace(lower(trim(line)), '[ _-]+', '-', 'g') AS line,
       hour(ts)::INT AS hour, count(*) FILTER (WHERE vv < m - 3 * sd OR vv > m + 3 * sd) AS anomalies, count(*) AS total,
       count(*) FILTER (WHERE vv < m - 3 * sd OR vv > m + 3 * sd) / count(*) AS anomaly_rate
FROM v JOIN s USING (machine_id) GROUP BY 1, 2, 3"""


def vibration_before_overheat(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Per overheating incident, the unusual vibrations in the ``window_hours`` before it and the lead time they gave.

    Warnings and incidents meet in time slots as long as the window, so an incident
    sees the warnings of two slots and never those of a whole machine.
    """
    vibration = F.when(F.col("vibration") != VIBRATION_SENTINEL, present("vibration"))
    df = sensors.deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "vibration"], store=True)
    width = window_hours * 3_600_000_000

    def slot(ts: str):
        return F.floor(S.epoch_micros(ts) / width)

    warnings = A.outlier_flags(df, vibration, KEY, k_sigma=3.0).where("sigma_outlier") \
        .select("machine_id", F.col("ts").alias("warned_at"), slot("ts").alias("slot"))
    incidents = cut_lineage(overheat_incidents(spark, data_dir).select("machine_id", "started_at"), "incidents")
    before = F.timestamp_diff("MICROSECOND", F.col("warned_at"), F.col("started_at"))
    seen = incidents.withColumn("slot", F.explode(F.array(slot("started_at"), slot("started_at") - 1))) \
        .join(warnings, ["machine_id", "slot"]).where((before > 0) & (before <= width)) \
        .groupBy("machine_id", "started_at").agg(F.count("*").alias("warnings"), F.max("warned_at").alias("last_warning_at"))
    return incidents.join(seen, ["machine_id", "started_at"], "left").select(
        "machine_id", "started_at", F.coalesce("warnings", F.lit(0)).cast("bigint").alias("warnings"), "last_warning_at",
        (F.timestamp_diff("MICROSECOND", F.col("last_warning_at"), F.col("started_at")) / 1e6).alias("lead_seconds"))


VIBRATION_BEFORE_OVERHEAT_SQL = "WITH incidents AS (" + OVERHEAT_INCIDENTS_SQL + "), " + DEDUP_SQL + """,
v AS (SELECT machine_id, ts, CASE WHEN NOT isnan(vibration) AND vibration <> 99.99 THEN vibration END AS vv FROM dedup),
s AS (SELECT machine_id, avg(vv) AS m, stddev_samp(vv) AS sd FROM v GROUP BY 1),
w AS (SELECT machine_id, ts FROM v JOIN s USING (machine_id) WHERE vv < m - 3 * sd OR vv > m + 3 * sd)
SELECT i.machine_id, started_at, count(ts) AS warnings, max(ts) AS last_warning_at, epoch(started_at - max(ts)) AS lead_seconds
FROM incidents i LEFT JOIN w ON w.machine_id = i.machine_id AND ts < started_at AND ts >= started_at - INTERVAL 24 HOUR
GROUP BY 1, 2"""
