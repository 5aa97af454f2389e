"""Machine-sensor jobs over ``sensor_readings`` and the ``machines`` register.

Readings are landed as the collector delivers them: repeated deliveries share a
``reading_id``, re-sent readings repeat ``(machine_id, ts)`` under a new id, and
the collector writes sentinels (-999 temperature, 99.99 vibration) and NaN.
Most jobs first keep one reading per ``(machine_id, ts)`` -- the smallest
``reading_id`` -- and treat NULL, NaN (and, where stated, the sentinel) as missing.

Ordered per-machine work goes through :mod:`millpond.operators.series`, which
splits a dense machine's series into segments so that no task holds a whole
machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millpond.functions.common import present, without_sentinel
from millpond.functions.text import norm_lower, normalize_label
from millpond.operators import anomaly as A
from millpond.operators import series as S
from millpond.operators.cleaning import dedupe_first, fill_group_mean, flag_duplicates
from millpond.operators.profiling import box_summary, describe, histogram, key_profile, null_profile
from millpond.operators.relational import join_small
from millpond.session import cut_lineage
from millpond.sources.tables import read_table

TEMP_SENTINEL = -999.0
VIBRATION_SENTINEL = 99.99
KEY = ["machine_id"]

# DuckDB text of the deduplication step, shared by the equivalent SQL below.
DEDUP_SQL = """
dedup AS (
  SELECT * FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY machine_id, ts ORDER BY reading_id) = 1
)"""
CLEAN_TEMP_SQL = "CASE WHEN isnan(temperature) OR temperature = -999 THEN NULL ELSE temperature END"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machines")


def dedupe(df: DataFrame) -> DataFrame:
    """One reading per (machine_id, ts): the smallest reading_id."""
    return dedupe_first(df, ["machine_id", "ts"], "reading_id")


def deduped(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
            store: bool = False) -> DataFrame:
    """Deduplicated readings, narrowed to ``columns`` first.

    ``store`` writes the result once to the checkpoint folder for jobs that read
    it twice (statistics first, then a label per reading), so the
    deduplication shuffle runs once and a lost executor restarts from the copy.
    """
    df = readings(spark, data_dir)
    if columns:
        df = df.select(*columns)
    out = dedupe(df)
    return cut_lineage(out, "deduplicated_readings") if store else out


def clean_temperature(c="temperature") -> Column:
    """Temperature with NULL, NaN and the -999 error code all missing."""
    return without_sentinel(c, TEMP_SENTINEL)


def _segmented(df: DataFrame, target_rows: int, raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cut each machine's series into segments, stored once; the raw table tells how many."""
    return S.segment(df.select(*columns) if columns else df, KEY, ["ts"], target_rows, sized_by=raw)


# ---------------------------------------------------------------- outliers

def vibration_sigma_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Vibration outside the table-wide mean +- k sample standard deviations."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "vibration"], store=True)
    out = A.outlier_flags(df, present("vibration"), None, k_sigma=k, sigma_col="is_outlier")
    return out.select("reading_id", "machine_id", "ts", "vibration", "is_outlier")


VIBRATION_SIGMA_OUTLIERS_SQL = "WITH " + DEDUP_SQL + """,
v AS (SELECT *, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vv FROM dedup),
s AS (SELECT avg(vv) AS m, stddev_samp(vv) AS sd FROM v)
SELECT reading_id, machine_id, ts, vibration,
       coalesce(vv < m - 3 * sd OR vv > m + 3 * sd, false) AS is_outlier
FROM v, s"""


def vibration_outliers_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vibration against each machine's own 3-sigma band and 1.5-IQR fences."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "vibration"], store=True)
    out = A.outlier_flags(df, present("vibration"), KEY, k_sigma=3.0, k_iqr=1.5)
    return out.select("reading_id", "machine_id", "ts", "vibration", "sigma_outlier", "iqr_outlier")


VIBRATION_OUTLIERS_BY_MACHINE_SQL = "WITH " + DEDUP_SQL + """,
v AS (SELECT *, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vv FROM dedup),
s AS (SELECT machine_id, avg(vv) AS m, stddev_samp(vv) AS sd,
             quantile_cont(vv, 0.25) AS q1, quantile_cont(vv, 0.75) AS q3 FROM v GROUP BY 1)
SELECT reading_id, machine_id, ts, vibration,
       coalesce(vv < m - 3 * sd OR vv > m + 3 * sd, false) AS sigma_outlier,
       coalesce(vv < q1 - 1.5 * (q3 - q1) OR vv > q3 + 1.5 * (q3 - q1), false) AS iqr_outlier
FROM v JOIN s USING (machine_id)"""


def anomaly_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-sigma vibration anomalies per machine and hour of day, with their rate."""
    df = A.outlier_flags(deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "vibration"], store=True), present("vibration"), KEY, k_sigma=3.0)
    return (A.rate_report(df, F.col("sigma_outlier"), ["machine_id", F.hour("ts").alias("hour")],
                          "anomalies", "anomaly_rate")
            .select("machine_id", "hour", "anomalies", "total", "anomaly_rate"))


ANOMALY_RATE_BY_HOUR_SQL = "WITH " + DEDUP_SQL + """,
v AS (SELECT *, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vv FROM dedup),
s AS (SELECT machine_id, avg(vv) AS m, stddev_samp(vv) AS sd FROM v GROUP BY 1),
f AS (SELECT machine_id, hour(ts) AS hour,
             coalesce(vv < m - 3 * sd OR vv > m + 3 * sd, false) AS a FROM v JOIN s USING (machine_id))
SELECT machine_id, CAST(hour AS INT) AS hour, count(*) FILTER (WHERE a) AS anomalies, count(*) AS total,
       count(*) FILTER (WHERE a) / count(*) AS anomaly_rate
FROM f GROUP BY 1, 2"""


def sensor_anomaly_audit(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Per machine: sigma and IQR vibration anomalies and the sigma rate, with machine attributes.

    Line and plant labels are standardised first.  With ``publish`` the
    per-machine report and the per-machine, per-hour report are written as tables.
    """
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "vibration", "line", "plant"], store=True) \
        .withColumn("line", normalize_label("line")).withColumn("plant", normalize_label("plant"))
    flagged = A.outlier_flags(df, present("vibration"), KEY, k_sigma=3.0, k_iqr=1.5)
    per_machine = (flagged.groupBy("machine_id")
                   .agg(F.count(F.lit(1)).alias("total"),
                        F.count_if("sigma_outlier").alias("sigma_anomalies"),
                        F.count_if("iqr_outlier").alias("iqr_anomalies"))
                   .withColumn("sigma_rate", F.col("sigma_anomalies") / F.col("total")))
    report = per_machine.join(machines(spark, data_dir).select("machine_id", "model", "install_year", "owner_team"),
                              "machine_id", "inner")
    if publish:
        from millpond.sources.tables import publish_table
        publish_table(report, "sensor_anomaly_report")
        hourly = A.rate_report(flagged, F.col("sigma_outlier"), ["machine_id", F.hour("ts").alias("hour")],
                               "anomalies", "anomaly_rate")
        publish_table(hourly, "sensor_anomaly_hourly")
    return report.select("machine_id", "total", "sigma_anomalies", "iqr_anomalies", "sigma_rate",
                         "model", "install_year", "owner_team")


SENSOR_ANOMALY_AUDIT_SQL = "WITH " + DEDUP_SQL + """,
v AS (SELECT *, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vv FROM dedup),
s AS (SELECT machine_id, avg(vv) AS m, stddev_samp(vv) AS sd,
             quantile_cont(vv, 0.25) AS q1, quantile_cont(vv, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT machine_id,
             coalesce(vv < m - 3 * sd OR vv > m + 3 * sd, false) AS sa,
             coalesce(vv < q1 - 1.5 * (q3 - q1) OR vv > q3 + 1.5 * (q3 - q1), false) AS ia
      FROM v JOIN s USING (machine_id)),
r AS (SELECT machine_id, count(*) AS total, count(*) FILTER (WHERE sa) AS sigma_anomalies,
             count(*) FILTER (WHERE ia) AS iqr_anomalies FROM f GROUP BY 1)
SELECT r.machine_id, total, sigma_anomalies, iqr_anomalies, sigma_anomalies / total AS sigma_rate,
       model, install_year, owner_team
FROM r JOIN machines m ON m.machine_id = r.machine_id"""


def temperature_control_labels(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """Per-machine control limits (mean -+ k std over raw rows) and a label for every raw row."""
    df = readings(spark, data_dir)
    out = A.control_limits(df, present("temperature"), KEY, k, label_value=present("temperature"))
    return out.select("reading_id", "machine_id", "ts", "temperature", "lower_limit", "upper_limit", "label")


TEMPERATURE_CONTROL_LABELS_SQL = """
WITH v AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS tv FROM sensor_readings),
s AS (SELECT machine_id, avg(tv) - 2 * stddev_samp(tv) AS lo, avg(tv) + 2 * stddev_samp(tv) AS hi FROM v GROUP BY 1)
SELECT reading_id, machine_id, ts, temperature, lo AS lower_limit, hi AS upper_limit,
       CASE WHEN coalesce(tv >= lo AND tv <= hi, false) THEN 'NORMAL' ELSE 'ALERT' END AS label
FROM v JOIN s USING (machine_id)"""


# ---------------------------------------------------------------- limits

def temperature_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly above their machine's registered limit (missing values are safe)."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"])
    limits = machines(spark, data_dir).select("machine_id", "max_temp")
    out = join_small(df, limits, "machine_id", "left")
    breach = F.coalesce(present("temperature") > F.col("max_temp"), F.lit(False))
    return out.select("reading_id", "machine_id", "ts", "temperature", "max_temp", breach.alias("breach"))


TEMPERATURE_LIMIT_BREACHES_SQL = "WITH " + DEDUP_SQL + """
SELECT reading_id, d.machine_id, ts, temperature, max_temp,
       coalesce(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END > max_temp, false) AS breach
FROM dedup d LEFT JOIN machines m ON d.machine_id = m.machine_id"""


def near_capacity_readings(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """All readings of machines whose mean temperature exceeds ``ratio`` of their limit."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"], store=True)
    means = df.groupBy("machine_id").agg(F.avg(clean_temperature()).alias("mean_temperature"))
    qualifying = (means.join(machines(spark, data_dir).select("machine_id", "max_temp"), "machine_id")
                  .where(F.col("max_temp").isNotNull() & (F.col("mean_temperature") > ratio * F.col("max_temp"))))
    return (join_small(df, qualifying, "machine_id", "inner")
            .select("reading_id", "machine_id", "ts", "temperature", "mean_temperature", "max_temp"))


NEAR_CAPACITY_READINGS_SQL = "WITH " + DEDUP_SQL + """,
m AS (SELECT machine_id, avg(""" + CLEAN_TEMP_SQL + """) AS mean_temperature FROM dedup GROUP BY 1),
q AS (SELECT m.machine_id, mean_temperature, max_temp FROM m JOIN machines USING (machine_id)
      WHERE max_temp IS NOT NULL AND mean_temperature > 0.8 * max_temp)
SELECT reading_id, machine_id, ts, temperature, mean_temperature, max_temp FROM dedup JOIN q USING (machine_id)"""


def machine_instability_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines ranked by temperature standard deviation, least stable first."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"]).withColumn("t", clean_temperature())
    stats = (df.where(F.col("t").isNotNull()).groupBy("machine_id")
             .agg(F.count("t").alias("n"), F.avg("t").alias("mean"), F.stddev_samp("t").alias("std"),
                  F.min("t").alias("min"), F.max("t").alias("max")))
    # A machine with one reading has no deviation and comes last, next to those with none.
    order = [F.col("std").desc_nulls_last(), F.col("machine_id")]
    return S.with_position(S.segment(cut_lineage(stats, "machine_stability"), [], order), [], order, "rank") \
        .select("machine_id", "n", "mean", "std", "min", "max", F.col("rank").cast("int").alias("rank"))


MACHINE_INSTABILITY_RANK_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT machine_id, """ + CLEAN_TEMP_SQL + """ AS t FROM dedup),
s AS (SELECT machine_id, count(t) AS n, avg(t) AS mean, stddev_samp(t) AS std, min(t) AS min, max(t) AS max
      FROM t WHERE t IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY std DESC NULLS LAST, machine_id) AS INT) AS rank FROM s"""


def machine_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine register with each machine's reading count and mean clean temperature."""
    per = (readings(spark, data_dir).groupBy("machine_id")
           .agg(F.count(F.lit(1)).alias("readings"), F.avg(clean_temperature()).alias("avg_temperature")))
    return (machines(spark, data_dir).join(per, "machine_id", "left")
            .select("machine_id", "model", "line", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
                    "avg_temperature"))


MACHINE_READING_COUNTS_SQL = """
WITH p AS (SELECT machine_id, count(*) AS readings, avg(""" + CLEAN_TEMP_SQL + """) AS avg_temperature
           FROM sensor_readings GROUP BY 1)
SELECT m.machine_id, model, line, coalesce(readings, 0) AS readings, avg_temperature
FROM machines m LEFT JOIN p ON m.machine_id = p.machine_id"""


def machines_high_pressure(spark: SparkSession, data_dir: str, min_avg: float = 100.0,
                           inclusive: bool = False) -> DataFrame:
    """Machines whose mean present pressure is above ``min_avg`` (at least, when inclusive)."""
    p = present("pressure")
    means = (readings(spark, data_dir).where(p.isNotNull()).groupBy("machine_id")
             .agg(F.avg(p).alias("avg_pressure")))
    cond = F.col("avg_pressure") >= min_avg if inclusive else F.col("avg_pressure") > min_avg
    return means.where(cond)


MACHINES_HIGH_PRESSURE_SQL = """
SELECT machine_id, avg(pressure) AS avg_pressure FROM sensor_readings
WHERE pressure IS NOT NULL AND NOT isnan(pressure) GROUP BY 1 HAVING avg(pressure) > 100"""


# ---------------------------------------------------------------- profiles

def reading_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the readings (NaN counts as missing for doubles)."""
    return null_profile(readings(spark, data_dir))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of temperature, vibration and pressure."""
    df = readings(spark, data_dir)
    return describe(df, {m: present(m) for m in ("temperature", "vibration", "pressure")})


DESCRIBE_READINGS_SQL = """
WITH v AS (SELECT CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
                  CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration,
                  CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM sensor_readings),
u AS (UNPIVOT v ON temperature, vibration, pressure INTO NAME measure VALUE x)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM u GROUP BY 1"""


def reading_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, distinct and repeated delivery ids, and the rows the repeats cover."""
    return key_profile(readings(spark, data_dir), "reading_id")


READING_KEY_PROFILE_SQL = """
WITH c AS (SELECT reading_id, count(*) AS n FROM sensor_readings WHERE reading_id IS NOT NULL GROUP BY 1)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS non_null, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_rows FROM c"""


def temperature_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of plausible temperatures between their minimum and maximum."""
    return histogram(readings(spark, data_dir), clean_temperature(), bins)


TEMPERATURE_HISTOGRAM_SQL = """
WITH v AS (SELECT """ + CLEAN_TEMP_SQL + """ AS t FROM sensor_readings),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((t - lo) / ((hi - lo) / 10)), 9) END::INT AS bin
      FROM v, r WHERE t IS NOT NULL),
g AS (SELECT range::INT AS bin FROM range(10))
SELECT g.bin, lo + g.bin * (hi - lo) / 10 AS lower,
       CASE WHEN g.bin = 9 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 10 END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS rows
FROM g, r"""


def temperature_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of temperature per machine (-999 kept as a value)."""
    return box_summary(readings(spark, data_dir), "machine_id", present("temperature"))


TEMPERATURE_BOX_SUMMARY_SQL = """
WITH v AS (SELECT machine_id, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t
           FROM sensor_readings),
q AS (SELECT machine_id, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median,
             quantile_cont(t, 0.75) AS q3 FROM v WHERE t IS NOT NULL GROUP BY 1)
SELECT q.machine_id, q1, median, q3,
       min(t) FILTER (WHERE t >= q1 - 1.5 * (q3 - q1) AND t <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(t) FILTER (WHERE t >= q1 - 1.5 * (q3 - q1) AND t <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE t < q1 - 1.5 * (q3 - q1) OR t > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (machine_id) WHERE t IS NOT NULL GROUP BY 1, 2, 3, 4"""


# ---------------------------------------------------------------- duplicates and gaps

def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (machine_id, ts): the first delivery (smallest reading_id)."""
    return deduped(spark, data_dir)


DEDUPE_READINGS_SQL = "WITH " + DEDUP_SQL + " SELECT * FROM dedup"


def flag_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark later copies of a (machine_id, ts) and every member of a repeated set."""
    df = readings(spark, data_dir).select("reading_id", "machine_id", "ts", "ingested_at")
    return (flag_duplicates(df, ["machine_id", "ts"], ["reading_id", "ingested_at"])
            .select("reading_id", "machine_id", "ts", "later_copy", "in_set"))


FLAG_DUPLICATE_READINGS_SQL = """
SELECT reading_id, machine_id, ts,
       row_number() OVER (PARTITION BY machine_id, ts ORDER BY reading_id, ingested_at) > 1 AS later_copy,
       count(*) OVER (PARTITION BY machine_id, ts) > 1 AS in_set
FROM sensor_readings"""


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered reading, whether a later delivery of its machine and time replaces it, and the value that holds.

    Only times delivered more than once are joined back to the readings.
    """
    rows = cut_lineage(readings(spark, data_dir).select("reading_id", "machine_id", "ts", "temperature")
                       .withColumn("_row", F.monotonically_increasing_id()), "numbered_readings")
    latest = F.max_by(F.struct("reading_id", "temperature", "_row"), F.struct("reading_id", "_row"))
    repeated = rows.groupBy("machine_id", "ts").agg(F.count("*").alias("n"), latest.alias("latest")).where("n > 1").drop("n")
    replaced = F.col("latest").isNotNull()
    return rows.join(repeated, ["machine_id", "ts"], "left").select(
        "reading_id", "machine_id", "ts", "temperature", (replaced & (F.col("_row") != F.coalesce("latest._row", "_row"))).alias("superseded"),
        F.coalesce("latest.reading_id", "reading_id").alias("latest_reading_id"),
        F.when(replaced, F.col("latest.temperature")).otherwise(F.col("temperature")).alias("latest_temperature"))


READING_CORRECTIONS_SQL = """
SELECT reading_id, machine_id, ts, temperature,
       row_number() OVER (PARTITION BY machine_id, ts ORDER BY reading_id DESC) > 1 AS superseded,
       first_value(reading_id) OVER w AS latest_reading_id, first_value(temperature) OVER w AS latest_temperature
FROM sensor_readings WINDOW w AS (PARTITION BY machine_id, ts ORDER BY reading_id DESC)"""


def fill_temperature_by_machine_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) temperatures filled with the machine's mean of present values."""
    df = readings(spark, data_dir)
    out = fill_group_mean(df, present("temperature"), KEY, "_filled", flag="filled")
    return out.select("reading_id", "machine_id", "ts", F.col("_filled").alias("temperature"), "filled")


FILL_TEMPERATURE_BY_MACHINE_MEAN_SQL = """
WITH v AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS tv FROM sensor_readings),
m AS (SELECT machine_id, avg(tv) AS mt FROM v GROUP BY 1)
SELECT reading_id, machine_id, ts, coalesce(tv, mt) AS temperature, (tv IS NULL AND mt IS NOT NULL) AS filled
FROM v JOIN m USING (machine_id)"""


# ---------------------------------------------------------------- ordered series

def temperature_step_changes(spark: SparkSession, data_dir: str, delta: float = 2.0,
                             target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Change from the machine's previous reading, labelled rise, fall or normal."""
    df = _segmented(deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"]).withColumn("_t", clean_temperature()), target_rows,
                    readings(spark, data_dir), ["reading_id", "machine_id", "ts", "temperature", "_t"])
    out = S.lag_diff(df, KEY, ["ts"], "_t", "diff")
    return out.select("reading_id", "machine_id", "ts", "temperature", "diff",
                      A.step_label(F.col("diff"), delta).alias("change"))


TEMPERATURE_STEP_CHANGES_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT *, """ + CLEAN_TEMP_SQL + """ AS tc FROM dedup),
d AS (SELECT *, coalesce(tc - lag(tc) OVER (PARTITION BY machine_id ORDER BY ts), 0) AS diff FROM t)
SELECT reading_id, machine_id, ts, temperature, diff,
       CASE WHEN diff >= 2 THEN 'rise' WHEN diff <= -2 THEN 'fall' ELSE 'normal' END AS change FROM d"""


def temperature_jump_counts(spark: SparkSession, data_dir: str, delta: float = 5.0,
                            target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Per machine, the number of consecutive temperature changes of at least ``delta``."""
    df = _segmented(deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"]).withColumn("_t", clean_temperature()), target_rows,
                    readings(spark, data_dir), ["machine_id", "ts", "_t"])
    out = S.lag_diff(df, KEY, ["ts"], "_t", "diff")
    return (out.where(F.abs("diff") >= delta).groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("jumps")))


TEMPERATURE_JUMP_COUNTS_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT *, """ + CLEAN_TEMP_SQL + """ AS tc FROM dedup),
d AS (SELECT machine_id, coalesce(tc - lag(tc) OVER (PARTITION BY machine_id ORDER BY ts), 0) AS diff FROM t)
SELECT machine_id, count(*) AS jumps FROM d WHERE abs(diff) >= 5 GROUP BY 1"""


def repair_sensor_readings(spark: SparkSession, data_dir: str,
                           target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Dedupe, treat bad values as missing, interpolate by row position, mark error rows -999."""
    raw = readings(spark, data_dir)
    is_error = F.coalesce(norm_lower("status") == "error", F.lit(False))
    df = dedupe(raw.select("reading_id", "machine_id", "ts", clean_temperature().alias("_t"), is_error.alias("is_error")))
    out = S.interpolate(_segmented(df, target_rows, raw), KEY, ["ts"], "_t", "_fixed")
    return out.select("reading_id", "machine_id", "ts",
                      F.when(F.col("is_error"), F.lit(TEMP_SENTINEL)).otherwise(F.col("_fixed")).alias("temperature"))


REPAIR_SENSOR_READINGS_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT *, """ + CLEAN_TEMP_SQL + """ AS tc,
             row_number() OVER (PARTITION BY machine_id ORDER BY ts) AS pos FROM dedup),
n AS (SELECT *,
        last_value(CASE WHEN tc IS NOT NULL THEN pos END IGNORE NULLS) OVER w1 AS pp,
        last_value(tc IGNORE NULLS) OVER w1 AS pv,
        first_value(CASE WHEN tc IS NOT NULL THEN pos END IGNORE NULLS) OVER w2 AS np,
        first_value(tc IGNORE NULLS) OVER w2 AS nv
      FROM t
      WINDOW w1 AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT reading_id, machine_id, ts,
  CASE WHEN lower(trim(status)) = 'error' THEN -999
       WHEN tc IS NOT NULL THEN tc
       WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
       WHEN pv IS NOT NULL THEN pv END AS temperature
FROM n"""


def early_warning(spark: SparkSession, data_dir: str, k: float = 2.0,
                  target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Cleaned temperatures with per-machine 2-sigma limits and a NORMAL / ALERT label.

    In order: drop NULL and NaN temperatures, dedupe, turn -999 into missing,
    interpolate by row position within each machine, then label.  The series stays
    cut into its segments for jobs that go on with it.
    """
    raw = readings(spark, data_dir)
    df = dedupe(raw.where(present("temperature").isNotNull()).select("reading_id", "machine_id", "ts", "temperature")).withColumn("_t", clean_temperature())
    df = S.interpolate(_segmented(df, target_rows, raw, ["reading_id", "machine_id", "ts", "_t"]),
                       KEY, ["ts"], "_t", "_fixed")
    # The repaired series feeds both the limits and the labels: store it once.
    df = cut_lineage(df.withColumn("temperature", F.col("_fixed")).drop("_fixed", "_t"))
    return A.control_limits(df, F.col("temperature"), KEY, k)


def early_warning_labels(spark: SparkSession, data_dir: str, publish: bool = True,
                         target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Early-warning labels; with ``publish`` also writes the hourly, peak and jump side reports."""
    labelled = early_warning(spark, data_dir, target_rows=target_rows)
    if publish:
        from millpond.sources.tables import publish_table
        publish_table(_hourly_means(labelled.select("machine_id", "ts", "temperature")), "early_warning_hourly")
        publish_table(_first_peak(labelled), "early_warning_peaks")
        series = labelled.select("machine_id", "ts", "temperature", S.SEG)
        jumps = (S.lag_diff(series, KEY, ["ts"], "temperature", "diff").where(F.abs("diff") >= 5.0)
                 .groupBy("machine_id").agg(F.count(F.lit(1)).alias("jumps")))
        publish_table(jumps, "early_warning_jumps")
    return labelled.select("reading_id", "machine_id", "ts", "temperature", "lower_limit", "upper_limit", "label")


EARLY_WARNING_LABELS_SQL = """
WITH base AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
dedup AS (SELECT * FROM base QUALIFY row_number() OVER (PARTITION BY machine_id, ts ORDER BY reading_id) = 1),
t AS (SELECT *, CASE WHEN temperature = -999 THEN NULL ELSE temperature END AS tc,
             row_number() OVER (PARTITION BY machine_id ORDER BY ts) AS pos FROM dedup),
n AS (SELECT *,
        last_value(CASE WHEN tc IS NOT NULL THEN pos END IGNORE NULLS) OVER w1 AS pp,
        last_value(tc IGNORE NULLS) OVER w1 AS pv,
        first_value(CASE WHEN tc IS NOT NULL THEN pos END IGNORE NULLS) OVER w2 AS np,
        first_value(tc IGNORE NULLS) OVER w2 AS nv
      FROM t
      WINDOW w1 AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT reading_id, machine_id, ts,
        CASE WHEN tc IS NOT NULL THEN tc
             WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
             WHEN pv IS NOT NULL THEN pv END AS temperature FROM n),
s AS (SELECT machine_id, avg(temperature) - 2 * stddev_samp(temperature) AS lo,
             avg(temperature) + 2 * stddev_samp(temperature) AS hi FROM f GROUP BY 1)
SELECT reading_id, machine_id, ts, temperature, lo AS lower_limit, hi AS upper_limit,
       CASE WHEN coalesce(temperature >= lo AND temperature <= hi, false) THEN 'NORMAL' ELSE 'ALERT' END AS label
FROM f JOIN s USING (machine_id)"""


def rolling_temperature_mean(spark: SparkSession, data_dir: str, n: int = 3, min_periods: int = 2,
                             target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Trailing mean of the last ``n`` readings per machine, needing ``min_periods`` present values."""
    df = _segmented(deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"]).withColumn("_t", clean_temperature()), target_rows,
                    readings(spark, data_dir), ["reading_id", "machine_id", "ts", "temperature", "_t"])
    out = S.rolling_mean(df, KEY, ["ts"], "_t", n, min_periods, "rolling_mean", target_rows)
    return out.select("reading_id", "machine_id", "ts", "temperature", "rolling_mean")


ROLLING_TEMPERATURE_MEAN_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT *, """ + CLEAN_TEMP_SQL + """ AS tc FROM dedup)
SELECT reading_id, machine_id, ts, temperature,
       CASE WHEN count(tc) OVER w >= 2 THEN avg(tc) OVER w END AS rolling_mean
FROM t WINDOW w AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""


def fill_pressure_gaps(spark: SparkSession, data_dir: str,
                       target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Missing pressure filled forward, backward and by time-weighted interpolation."""
    df = _segmented(deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "pressure"]).withColumn("_p", present("pressure"))
                    .withColumn("_micros", S.epoch_micros("ts")), target_rows, readings(spark, data_dir),
                    ["reading_id", "machine_id", "ts", "pressure", "_p", "_micros"])
    df = S.with_neighbours(df, KEY, ["ts"], "_p", axis="_micros")
    return df.select("reading_id", "machine_id", "ts", "pressure", F.col("_prev.y").alias("ffill"),
                     F.col("_next.y").alias("bfill"), F.coalesce("_p", S.between_neighbours()).alias("time_interp"))


FILL_PRESSURE_GAPS_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT *, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pc, epoch_us(ts) AS x FROM dedup),
n AS (SELECT *,
        last_value(CASE WHEN pc IS NOT NULL THEN x END IGNORE NULLS) OVER w1 AS px,
        last_value(pc IGNORE NULLS) OVER w1 AS pv,
        first_value(CASE WHEN pc IS NOT NULL THEN x END IGNORE NULLS) OVER w2 AS nx,
        first_value(pc IGNORE NULLS) OVER w2 AS nv
      FROM t
      WINDOW w1 AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY machine_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT reading_id, machine_id, ts, pressure, pv AS ffill, nv AS bfill,
       CASE WHEN pc IS NOT NULL THEN pc
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (x - px) / (nx - px) END AS time_interp
FROM n"""


def error_context_rows(spark: SparkSession, data_dir: str, k: int = 2,
                       target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """For each collector error reading, the readings up to ``k`` positions before and after it."""
    df = _segmented(deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature", "status"]), target_rows, readings(spark, data_dir),
                    ["reading_id", "machine_id", "ts", "temperature", "status"])
    flag = F.coalesce(norm_lower("status") == "error", F.lit(False))
    return S.context_rows(df, KEY, ["ts"], flag, k,
                          ["reading_id", "machine_id", "ts", "temperature", "status"])


ERROR_CONTEXT_ROWS_SQL = "WITH " + DEDUP_SQL + """,
p AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY ts) AS pos FROM dedup),
f AS (SELECT machine_id, reading_id AS flag_reading_id, pos AS fpos FROM p WHERE lower(trim(status)) = 'error'),
o AS (SELECT f.*, r.range::INT AS "offset" FROM f, range(-2, 3) r)
SELECT flag_reading_id, "offset", p.reading_id, p.machine_id, p.ts, p.temperature, p.status
FROM o JOIN p ON p.machine_id = o.machine_id AND p.pos = o.fpos + o."offset\""""


def machine_run_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Run sessions per machine, split at silences longer than ``gap_minutes``."""
    times = readings(spark, data_dir).select("machine_id", "ts").distinct()
    return S.sessions(times, KEY, "ts", gap_minutes * 60).select("machine_id", "session_start", "session_end", "readings")


MACHINE_RUN_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT machine_id, ts FROM sensor_readings),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY machine_id ORDER BY ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY machine_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT machine_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings FROM n GROUP BY machine_id, sid"""


# ---------------------------------------------------------------- time buckets

def _hourly_means(df: DataFrame) -> DataFrame:
    return (df.groupBy("machine_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.avg("temperature").alias("avg_temperature")))


def _first_peak(df: DataFrame) -> DataFrame:
    # The peaks are a hash aggregate; only readings at their machine's peak are sorted.
    peaks = df.groupBy(F.col("machine_id").alias("_machine")).agg(F.max("temperature").alias("_max"))
    at_peak = join_small(df, peaks, F.col("machine_id").eqNullSafe(F.col("_machine"))).where(F.col("temperature") == F.col("_max"))
    pick = F.min_by(F.struct("reading_id", "ts", "temperature"), F.struct("ts", "reading_id"))
    return (at_peak.groupBy("machine_id").agg(pick.alias("_p"))
            .select("machine_id", "_p.reading_id", "_p.ts", "_p.temperature"))


def resample_temperature_10min(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Mean temperature per machine on a regular 10-minute grid, empty buckets included.

    The grid of each machine runs from its first to its last bucket; it is built
    with ``sequence`` per machine (bounded by the time span, not by row count) and
    met with the bucket aggregate on (machine, bucket).
    """
    width = f"{minutes} minutes"
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"])
    bucket = F.window("ts", width).start.cast("timestamp_ntz")
    agg = (df.groupBy("machine_id", bucket.alias("bucket_start"))
           .agg(F.avg(clean_temperature()).alias("avg_temperature"), F.count(F.lit(1)).alias("readings")))
    bounds = agg.groupBy("machine_id").agg(F.min("bucket_start").alias("_lo"), F.max("bucket_start").alias("_hi"))
    grid = bounds.select("machine_id", F.explode(
        F.sequence("_lo", "_hi", F.expr(f"INTERVAL {minutes} MINUTES"))).alias("bucket_start"))
    return (grid.join(agg, ["machine_id", "bucket_start"], "left")
            .select("machine_id", "bucket_start", "avg_temperature",
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))


RESAMPLE_TEMPERATURE_10MIN_SQL = "WITH " + DEDUP_SQL + """,
a AS (SELECT machine_id, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket_start,
             avg(""" + CLEAN_TEMP_SQL + """) AS avg_temperature, count(*) AS readings FROM dedup GROUP BY 1, 2),
b AS (SELECT machine_id, min(bucket_start) AS lo, max(bucket_start) AS hi FROM a GROUP BY 1),
g AS (SELECT machine_id, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS bucket_start FROM b)
SELECT g.machine_id, g.bucket_start, avg_temperature, coalesce(readings, 0) AS readings
FROM g LEFT JOIN a ON a.machine_id = g.machine_id AND a.bucket_start = g.bucket_start"""


def hourly_means_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of each measure per machine, for hours with readings."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature", "vibration", "pressure"])
    return (df.groupBy("machine_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.avg(clean_temperature()).alias("avg_temperature"),
                 F.avg(without_sentinel("vibration", VIBRATION_SENTINEL)).alias("avg_vibration"),
                 F.avg(present("pressure")).alias("avg_pressure")))


HOURLY_MEANS_BY_MACHINE_SQL = "WITH " + DEDUP_SQL + """
SELECT machine_id, date_trunc('hour', ts) AS hour_start, avg(""" + CLEAN_TEMP_SQL + """) AS avg_temperature,
       avg(CASE WHEN isnan(vibration) OR vibration = 99.99 THEN NULL ELSE vibration END) AS avg_vibration,
       avg(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END) AS avg_pressure
FROM dedup GROUP BY 1, 2"""


def hourly_means_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperature per standardised production line and plant."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature", "line", "plant"])
    return (df.groupBy(normalize_label("plant").alias("plant"), normalize_label("line").alias("line"),
                       F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.avg(clean_temperature()).alias("avg_temperature"), F.count(F.lit(1)).alias("readings")))


HOURLY_MEANS_BY_LINE_SQL = "WITH " + DEDUP_SQL + """
SELECT regexp_replace(lower(trim(plant)), '[\\s_-]+', '-', 'g') AS plant,
       regexp_replace(lower(trim(line)), '[\\s_-]+', '-', 'g') AS line,
       date_trunc('hour', ts) AS hour_start, avg(""" + CLEAN_TEMP_SQL + """) AS avg_temperature, count(*) AS readings
FROM dedup GROUP BY 1, 2, 3"""


def bucket_mean_on_rows(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Each reading with its machine's 15-minute bucket mean, and that mean on bucket-start rows only."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"])
    start = F.window("ts", f"{minutes} minutes").start.cast("timestamp_ntz")
    df = df.withColumn("_b", start)
    # A machine has at most a few readings a second, so its buckets are small.
    out = df.withColumn("bucket_mean", F.avg(clean_temperature()).over(Window.partitionBy("machine_id", "_b")))
    return out.select("reading_id", "machine_id", "ts", "bucket_mean",
                      F.when(F.col("ts") == F.col("_b"), F.col("bucket_mean")).alias("aligned_mean"))


BUCKET_MEAN_ON_ROWS_SQL = "WITH " + DEDUP_SQL + """,
b AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS bs FROM dedup),
m AS (SELECT machine_id, bs, avg(""" + CLEAN_TEMP_SQL + """) AS bucket_mean FROM b GROUP BY 1, 2)
SELECT reading_id, machine_id, ts, bucket_mean, CASE WHEN ts = bs THEN bucket_mean END AS aligned_mean
FROM b JOIN m USING (machine_id, bs)"""


def peak_hour_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day with the highest mean temperature per machine (ties: the earliest hour)."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"])
    by_hour = (df.groupBy("machine_id", F.hour("ts").alias("hour"))
               .agg(F.avg(clean_temperature()).alias("avg_temperature"))
               .where(F.col("avg_temperature").isNotNull()))
    pick = F.min_by(F.struct("hour", "avg_temperature"),
                    F.struct((-F.col("avg_temperature")).alias("n"), "hour"))
    return (by_hour.groupBy("machine_id").agg(pick.alias("_p"))
            .select("machine_id", F.col("_p.hour").alias("peak_hour"), F.col("_p.avg_temperature").alias("avg_temperature")))


PEAK_HOUR_PER_MACHINE_SQL = "WITH " + DEDUP_SQL + """,
h AS (SELECT machine_id, hour(ts) AS hour, avg(""" + CLEAN_TEMP_SQL + """) AS a FROM dedup GROUP BY 1, 2)
SELECT machine_id, CAST(hour AS INT) AS peak_hour, a AS avg_temperature FROM h WHERE a IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY a DESC, hour) = 1"""


def peak_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows at their machine's maximum temperature, repeats included."""
    df = readings(spark, data_dir).withColumn("_t", present("temperature"))
    peaks = df.groupBy("machine_id").agg(F.max("_t").alias("_max"))
    return (join_small(df, peaks, "machine_id", "inner").where(F.col("_t") == F.col("_max"))
            .select("reading_id", "machine_id", "ts", "temperature"))


PEAK_READINGS_SQL = """
WITH v AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS tv FROM sensor_readings)
SELECT reading_id, machine_id, ts, temperature FROM v
WHERE tv = (SELECT max(tv) FROM v v2 WHERE v2.machine_id = v.machine_id)"""


def first_peak_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest reading at each machine's maximum temperature."""
    df = readings(spark, data_dir).withColumn("temperature", present("temperature"))
    return _first_peak(df)


FIRST_PEAK_READING_SQL = """
WITH v AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS tv FROM sensor_readings)
SELECT machine_id, reading_id, ts, tv AS temperature FROM v WHERE tv IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY tv DESC, ts, reading_id) = 1"""


# ---------------------------------------------------------------- sketches, samples, top-k

def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate temperature percentiles per machine (rank error at most n / accuracy).

    ``percentile_approx`` keeps a mergeable sketch per machine, combined map-side,
    so a machine with billions of readings costs a fixed amount of memory.
    """
    t = clean_temperature()
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    df = readings(spark, data_dir).where(t.isNotNull())
    q = F.percentile_approx(t, probs, accuracy)
    out = df.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("machine_id", "n", *[F.get("_q", i).alias(f"q{int(p * 100):02d}") for i, p in enumerate(probs)])


def sample_readings(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ``n`` distinct readings, every reading equally likely.

    Ids are ranked by a seeded hash and the lowest ``n`` kept (a top-n per
    partition, merged once); only the rows of these ids are read in full.
    """
    df = readings(spark, data_dir).select("reading_id", "machine_id", "ts", "temperature", "vibration",
                                          "pressure", "status")
    chosen = df.select("reading_id").distinct() \
        .orderBy(F.xxhash64(F.lit(seed), F.col("reading_id")), "reading_id").limit(n)
    return df.join(F.broadcast(chosen), "reading_id", "left_semi").dropDuplicates(["reading_id"])


def hottest_readings_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest plausible readings across all machines, numbered 1 to k."""
    df = deduped(spark, data_dir, ["reading_id", "machine_id", "ts", "temperature"]).withColumn("_t", clean_temperature()).where(F.col("_t").isNotNull())
    top = df.orderBy(F.col("_t").desc(), "ts", "reading_id").limit(k)
    w = Window.orderBy(F.col("_t").desc(), "ts", "reading_id")
    return top.select(F.row_number().over(w).alias("position"), "reading_id", "machine_id", "ts",
                      F.col("_t").alias("temperature"))


HOTTEST_READINGS_TOP_K_SQL = "WITH " + DEDUP_SQL + """,
t AS (SELECT *, """ + CLEAN_TEMP_SQL + """ AS tc FROM dedup WHERE """ + CLEAN_TEMP_SQL + """ IS NOT NULL)
SELECT row_number() OVER (ORDER BY tc DESC, ts, reading_id)::INT AS position, reading_id, machine_id, ts,
       tc AS temperature FROM t ORDER BY tc DESC, ts, reading_id LIMIT 10"""
