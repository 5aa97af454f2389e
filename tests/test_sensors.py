"""Sensor jobs against equivalent SQL on DuckDB, on the regular and the odd tables."""

import functools

import pytest
from pyspark.sql import functions as F

from millpond.operators import series
from millpond.operators.series import segment
from millpond.plans import sensors as S
from millpond.session import small_tasks
from tests.conftest import assert_same

CASES = [
    (S.vibration_sigma_outliers, S.VIBRATION_SIGMA_OUTLIERS_SQL),
    (S.vibration_outliers_by_machine, S.VIBRATION_OUTLIERS_BY_MACHINE_SQL),
    (S.anomaly_rate_by_hour, S.ANOMALY_RATE_BY_HOUR_SQL),
    (S.sensor_anomaly_audit, S.SENSOR_ANOMALY_AUDIT_SQL),
    (S.temperature_control_labels, S.TEMPERATURE_CONTROL_LABELS_SQL),
    (S.temperature_limit_breaches, S.TEMPERATURE_LIMIT_BREACHES_SQL),
    (S.near_capacity_readings, S.NEAR_CAPACITY_READINGS_SQL),
    (S.machine_instability_rank, S.MACHINE_INSTABILITY_RANK_SQL),
    (S.machine_reading_counts, S.MACHINE_READING_COUNTS_SQL),
    (S.machines_high_pressure, S.MACHINES_HIGH_PRESSURE_SQL),
    (S.describe_readings, S.DESCRIBE_READINGS_SQL),
    (S.reading_key_profile, S.READING_KEY_PROFILE_SQL),
    (S.temperature_histogram, S.TEMPERATURE_HISTOGRAM_SQL),
    (S.temperature_box_summary, S.TEMPERATURE_BOX_SUMMARY_SQL),
    (S.dedupe_readings, S.DEDUPE_READINGS_SQL),
    (S.flag_duplicate_readings, S.FLAG_DUPLICATE_READINGS_SQL),
    (S.reading_corrections, S.READING_CORRECTIONS_SQL),
    (S.fill_temperature_by_machine_mean, S.FILL_TEMPERATURE_BY_MACHINE_MEAN_SQL),
    (S.temperature_step_changes, S.TEMPERATURE_STEP_CHANGES_SQL),
    (S.temperature_jump_counts, S.TEMPERATURE_JUMP_COUNTS_SQL),
    (S.repair_sensor_readings, S.REPAIR_SENSOR_READINGS_SQL),
    (S.early_warning_labels, S.EARLY_WARNING_LABELS_SQL),
    (S.rolling_temperature_mean, S.ROLLING_TEMPERATURE_MEAN_SQL),
    (S.fill_pressure_gaps, S.FILL_PRESSURE_GAPS_SQL),
    (S.error_context_rows, S.ERROR_CONTEXT_ROWS_SQL),
    (S.machine_run_sessions, S.MACHINE_RUN_SESSIONS_SQL),
    (S.resample_temperature_10min, S.RESAMPLE_TEMPERATURE_10MIN_SQL),
    (S.hourly_means_by_machine, S.HOURLY_MEANS_BY_MACHINE_SQL),
    (S.hourly_means_by_line, S.HOURLY_MEANS_BY_LINE_SQL),
    (S.bucket_mean_on_rows, S.BUCKET_MEAN_ON_ROWS_SQL),
    (S.peak_hour_per_machine, S.PEAK_HOUR_PER_MACHINE_SQL),
    (S.peak_readings, S.PEAK_READINGS_SQL),
    (S.first_peak_reading, S.FIRST_PEAK_READING_SQL),
    (S.hottest_readings_top_k, S.HOTTEST_READINGS_TOP_K_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


SEGMENTED = [
    (S.temperature_step_changes, S.TEMPERATURE_STEP_CHANGES_SQL),
    (S.temperature_jump_counts, S.TEMPERATURE_JUMP_COUNTS_SQL),
    (S.repair_sensor_readings, S.REPAIR_SENSOR_READINGS_SQL),
    (S.early_warning_labels, S.EARLY_WARNING_LABELS_SQL),
    (S.rolling_temperature_mean, S.ROLLING_TEMPERATURE_MEAN_SQL),
    (S.fill_pressure_gaps, S.FILL_PRESSURE_GAPS_SQL),
    (S.error_context_rows, S.ERROR_CONTEXT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", SEGMENTED, ids=[c[0].__name__ for c in SEGMENTED])
def test_many_small_segments_give_the_same_result(spark, odd, job, sql):
    """Cutting every machine's series into segments of a few hundred rows must not change any result."""
    assert_same(functools.partial(job, target_rows=400)(spark, odd), sql, odd)


def test_segments_follow_the_rows_not_the_clock(spark):
    """A burst, and one timestamp far away, leave no segment much larger than asked for."""
    rows = spark.range(20_000).selectExpr("'busy' machine_id", "timestamp_ntz'2024-01-01' + make_interval(0,0,0,0,0,0, id * 0.001) ts")
    far = spark.sql("SELECT 'busy' machine_id, timestamp_ntz'1970-01-01' ts UNION ALL SELECT 'idle', timestamp_ntz'2024-01-01'")
    cut = segment(rows.unionByName(far), ["machine_id"], ["ts"], 1000)
    sizes = [row["count"] for row in cut.groupBy("_seg").count().collect()]
    assert len(sizes) > 15 and max(sizes) < 3000


def test_a_task_sorts_few_segments_of_a_long_series(spark):
    rows = spark.range(20_000).selectExpr("'M1' AS machine_id", "id AS ts", "IF(id % 3 = 0, id, NULL) AS value")
    cut = series.segment(rows, ["machine_id"], ["ts"], target_rows=500)
    for out in (series.with_neighbours(cut, ["machine_id"], ["ts"], "value"), series.with_lag(cut, ["machine_id"], ["ts"], "value", "before")):
        largest = out.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
        assert largest < 5_000


def test_small_tasks_raise_the_partitions_only_inside(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    with small_tasks(spark, 1_000):
        assert spark.conf.get(setting) == "1000"
    assert spark.conf.get(setting) == before


def test_first_peak_sorts_only_readings_at_the_peak(spark, odd):
    plan = S.first_peak_reading(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "_max" in plan and "Join" in plan
