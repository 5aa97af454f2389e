"""Multiple regression against a direct least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millpond.operators.stats import multiple_regression
from millpond.plans import students as S


def direct(x, y):
    x = np.column_stack([np.ones(len(y)), x])
    estimate = np.linalg.lstsq(x, y, rcond=None)[0]
    rest = ((y - x @ estimate) ** 2).sum()
    error = np.sqrt(rest / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    return estimate, error, 1 - rest / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_math_drivers_match_a_direct_solution(spark, request, folder):
    path = request.getfixturevalue(folder)
    p = S.students(spark, path).toPandas()
    p = p[p.gender.isin(["Male", "Female"]) & p["class"].isin(["A", "B", "C"])].dropna(subset=["math_score", "study_hours", "english_score"])
    x = np.column_stack([p.study_hours, p.english_score, p.gender == "Male", p["class"] == "B", p["class"] == "C"]).astype(float)
    estimate, error, r2 = direct(x, p.math_score.to_numpy(float))
    rows = S.math_score_drivers(spark, path).collect()
    assert [row.term for row in rows] == ["intercept", "study_hours", "english_score", "male", "class_b", "class_c"]
    np.testing.assert_allclose([row.estimate for row in rows], estimate, rtol=1e-8, atol=1e-9)
    np.testing.assert_allclose([row.std_error for row in rows], error, rtol=1e-8)
    np.testing.assert_allclose([row.t for row in rows], estimate / error, rtol=1e-7, atol=1e-8)
    assert all(row.n == len(p) and abs(row.r2 - r2) < 1e-9 and row.ci_low < row.estimate < row.ci_high for row in rows)


def test_fits_that_are_not_determined_stay_empty(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i * i)) for i in range(9)] + [(None, 1.0, 1.0)], "a double, b double, y double")
    same = multiple_regression(df, F.col("y"), {"a": F.col("a"), "b": F.col("b")}).collect()
    few = multiple_regression(df.limit(2), F.col("y"), {"a": F.col("a")}).collect()
    none = multiple_regression(df.limit(0), F.col("y"), {"a": F.col("a")}).collect()
    assert [tuple(row) for row in same] == [(t, None, None, None, None, None, 9, None) for t in ("intercept", "a", "b")]
    assert [row.n for row in few + none] == [2, 2, 0, 0] and all(row.estimate is None for row in few + none)
