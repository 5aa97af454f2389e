"""Incidents, warnings and daily health against equivalent SQL, and against the jobs they must add up to."""

import pytest
from pyspark.sql import functions as F

from millpond.plans import machine_health as M
from millpond.plans import sensors as S
from tests.conftest import assert_same

CASES = [
    (M.overheat_incidents, M.OVERHEAT_INCIDENTS_SQL),
    (M.machine_health_daily, M.MACHINE_HEALTH_DAILY_SQL),
    (M.line_hourly_anomaly_rate, M.LINE_HOURLY_ANOMALY_RATE_SQL),
    (M.vibration_before_overheat, M.VIBRATION_BEFORE_OVERHEAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def test_totals_agree_with_the_readings(spark, sf001):
    breaches = S.temperature_limit_breaches(spark, sf001).where("breach").count()
    assert M.overheat_incidents(spark, sf001).agg(F.sum("breaches")).first()[0] == breaches > 0
    daily = M.machine_health_daily(spark, sf001)
    assert daily.agg(F.sum("limit_breaches")).first()[0] == breaches
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1e6
    sessions = dict(S.machine_run_sessions(spark, sf001).groupBy("machine_id").agg(F.sum(length)).collect())
    assert dict(daily.groupBy("machine_id").agg(F.sum("uptime_seconds")).collect()) == pytest.approx(sessions)


def test_sessions_join_at_exactly_the_gap(spark):
    from millpond.operators.series import sessions
    times = ["1969-12-31 23:50:00", "1970-01-01 00:20:00", "1970-01-01 00:50:00.000001", "1970-01-01 00:59:59"]
    df = spark.createDataFrame([("a", t) for t in times], "k string, t string").selectExpr("k", "cast(t as timestamp_ntz) t")
    assert sorted(row.readings for row in sessions(df, ["k"], "t", 1800).collect()) == [2, 2]
