"""Statistics jobs: statistics against DuckDB, p-values against independent formulas,
rank tests and Shapiro-Wilk against brute-force NumPy versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millpond.functions.distributions import t_quantile, t_two_sided_p
from millpond.operators import stats as ST
from millpond.plans import students as P
from tests.conftest import assert_same, duck


def t_p(t, dof):
    row = SparkSession.getActiveSession().range(1).select(t_two_sided_p(F.lit(float(t)), F.lit(float(dof))))
    return row.first()[0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summaries_match_duckdb(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(P.attendance_pass_chi2(spark, path).select("attendance", "pass", "observed", "expected"),
                P.ATTENDANCE_PASS_CHI2_CELLS_SQL, path)
    assert_same(P.math_anova_by_class(spark, path).select("groups", "n", "ssb", "ssw"),
                P.MATH_ANOVA_BY_CLASS_STATS_SQL, path)
    assert_same(P.hours_math_pearson(spark, path).select("n", "r"), P.HOURS_MATH_PEARSON_R_SQL, path)
    assert_same(P.math_on_hours_regression(spark, path).select("n", "slope", "intercept", "r", "r2"),
                P.MATH_ON_HOURS_REGRESSION_FIT_SQL, path)
    assert_same(P.top_decile_hours_pass_test(spark, path).select("threshold", "n_top", "x_top", "n_rest", "x_rest"),
                P.TOP_DECILE_HOURS_COUNTS_SQL, path)
    assert_same(P.math_ttests_by_gender(spark, path).select("n_a", "n_b", "mean_a", "mean_b"),
                P.MATH_TTESTS_MOMENTS_SQL, path)
    assert_same(P.conversion_ab_report(spark, path).select("n_a", "conversions_a", "n_b", "conversions_b"),
                P.CONVERSION_AB_COUNTS_SQL, path)


@pytest.mark.parametrize("xa,na,xb,nb,z,p", [
    (64, 89, 284, 802, 6.695888, 2.14365e-11),
    (5100, 10000, 5000, 10000, 1.414284, 0.157278),
    (14, 20, 10, 20, 1.290994, 0.196706),
])
def test_two_proportion_z_matches_worked_values(spark, xa, na, xb, nb, z, p):
    rows = [("a", 1)] * xa + [("a", 0)] * (na - xa) + [("b", 1)] * xb + [("b", 0)] * (nb - xb)
    df = spark.createDataFrame(rows, "g string, y int")
    got = ST.proportion_ztest(df, F.col("g"), "y", "a", "b").first()
    assert got["z"] == pytest.approx(z, rel=1e-6)
    assert got["p_value"] == pytest.approx(p, rel=1e-4)


def test_wald_interval_of_14_in_20(spark):
    rows = [("k", 1)] * 14 + [("k", 0)] * 6
    got = ST.proportion_ci(spark.createDataFrame(rows, "c string, y int"), "c", "y").first()
    assert (got["ci_low"], got["ci_high"]) == (pytest.approx(0.4992, abs=1e-4), pytest.approx(0.9008, abs=1e-4))


def test_t_tests_and_correlation_p_values(spark, sf001):
    s = duck(sf001).execute("SELECT gender, math_score FROM students WHERE math_score IS NOT NULL "
                            "AND gender IN ('Male','Female')").df()
    a = s[s.gender == "Male"].math_score.to_numpy()
    b = s[s.gender == "Female"].math_score.to_numpy()
    got = P.math_ttests_by_gender(spark, sf001).first()
    na, nb, va, vb = len(a), len(b), a.var(ddof=1), b.var(ddof=1)
    sp2 = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / na + 1 / nb))
    assert got["t_student"] == pytest.approx(t, rel=1e-9)
    assert got["p_student"] == pytest.approx(t_p(t, na + nb - 2), rel=1e-6)
    se2 = va / na + vb / nb
    dfw = se2 ** 2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
    assert got["df_welch"] == pytest.approx(dfw, rel=1e-9)
    assert got["p_welch"] == pytest.approx(t_p(got["t_welch"], dfw), rel=1e-6)
    r = P.hours_math_pearson(spark, sf001).first()
    assert r["p_value"] == pytest.approx(t_p(r["t"], r["n"] - 2), rel=1e-6)


def test_anova_equals_t_squared_for_two_groups(spark):
    rows = [("a", float(x)) for x in (1, 2, 3, 4, 9)] + [("b", float(x)) for x in (2, 5, 6, 8, 8, 10)]
    df = spark.createDataFrame(rows, "g string, x double")
    f = ST.anova_oneway(df, "g", F.col("x")).first()
    t = ST.ttests(df, F.col("g"), "x", "a", "b").first()
    assert f["f"] == pytest.approx(t["t_student"] ** 2, rel=1e-9)
    assert f["p_value"] == pytest.approx(t["p_student"], rel=1e-6)


def test_chi2_p_value_matches_closed_form_for_two_dof(spark):
    # With two degrees of freedom the chi-square upper tail is exp(-x/2).
    rows = [("x", 0)] * 10 + [("x", 1)] * 20 + [("y", 0)] * 30 + [("y", 1)] * 5 + [("z", 0)] * 7 + [("z", 1)] * 9
    got = ST.chi2_independence(spark.createDataFrame(rows, "r string, c int"), "r", "c").first()
    assert got["dof"] == 2
    assert got["p_value"] == pytest.approx(math.exp(-got["chi2"] / 2), rel=1e-9)


def test_t_quantile_inverts_the_tail(spark):
    for dof in (1, 5, 38, 398):
        q, lower = spark.range(1).select(t_quantile(F.lit(0.975), F.lit(dof)), t_quantile(F.lit(0.025), F.lit(dof))).first()
        assert t_p(q, dof) == pytest.approx(0.05, rel=1e-8)
        assert lower == pytest.approx(-q, rel=1e-8)


def test_groups_without_variance_and_large_ties(spark):
    constant = spark.createDataFrame([("A", 1.0), ("A", 1.0), ("B", 1.0), ("B", 1.0)], "g string, v double")
    row = ST.ttests(constant, F.col("g"), "v", "A", "B").first()
    assert row.t_student is None and row.p_welch is None
    assert ST.anova_oneway(constant.where("g = 'A'"), "g", F.col("v")).first().f is None
    tied = spark.range(3_000_000).select(F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("g"), F.lit(5.0).alias("v"))
    assert ST.mann_whitney(tied, F.col("g"), "v", "A", "B").first().u_a == pytest.approx(1_500_000 ** 2 / 2)


def brute_mann_whitney(a, b):
    pooled = pd.Series(np.concatenate([a, b]))
    ranks = pooled.rank(method="average").to_numpy()
    u = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    n = len(a) + len(b)
    _, t = np.unique(pooled, return_counts=True)
    var = len(a) * len(b) / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1)))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / math.sqrt(var)
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


@pytest.mark.parametrize("target_rows", [500_000, 7])
def test_mann_whitney_matches_brute_force(spark, sf001, target_rows):
    s = duck(sf001).execute("SELECT gender, study_hours FROM students WHERE study_hours IS NOT NULL "
                            "AND gender IN ('Male','Female')").df()
    u, p = brute_mann_whitney(s[s.gender == "Male"].study_hours.to_numpy(),
                              s[s.gender == "Female"].study_hours.to_numpy())
    df = P.students(spark, sf001)
    got = ST.mann_whitney(df, F.col("gender"), "study_hours", "Male", "Female", target_rows).first()
    assert got["u_a"] == pytest.approx(u, rel=1e-12)
    assert got["p_value"] == pytest.approx(p, rel=1e-6)


def test_mann_whitney_exact_small_samples(spark):
    # Exact two-sided p for samples of 3 and 4 without ties, by enumerating all splits.
    from itertools import combinations
    a, b = [1.0, 4.0, 6.0], [2.0, 3.0, 5.0, 7.0]
    pooled = sorted(a + b)
    u_obs = sum(1 for x in a for y in b if x > y)
    us = [sum(1 for x in c for y in pooled if y not in c and x > y) for c in combinations(pooled, 3)]
    big = max(u_obs, 12 - u_obs)
    p = min(1.0, 2 * sum(1 for u in us if u >= big) / len(us))
    df = spark.createDataFrame([("a", x) for x in a] + [("b", x) for x in b], "g string, v double")
    got = ST.mann_whitney(df, F.col("g"), "v", "a", "b").first()
    assert got["u_a"] == u_obs
    assert got["p_value"] == pytest.approx(p, rel=1e-12)


def royston_numpy(x):
    """Plain NumPy version of Royston's Shapiro-Wilk for one sample (test baseline)."""
    from statistics import NormalDist
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    summ2 = (m ** 2).sum()
    u = 1 / math.sqrt(n)
    poly = lambda c, v: sum(ci * v ** k for k, ci in enumerate(c))
    a = -m / math.sqrt(summ2)
    a1 = poly(ST.SW_C1, u) - m[0] / math.sqrt(summ2)
    if n > 5:
        a2 = poly(ST.SW_C2, u) - m[1] / math.sqrt(summ2)
        fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
        a = -m / fac
        a[0], a[1] = a1, a2
    else:
        fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
        a = -m / fac
        a[0] = a1
    if n == 3:
        a = np.array([math.sqrt(0.5), 0, -math.sqrt(0.5)])
    coef = np.zeros(n)
    for i in range(n // 2):
        coef[n - 1 - i] = a[i]
        coef[i] = -a[i]
    w = (coef @ x) ** 2 / ((x - x.mean()) ** 2).sum()
    y = math.log(1 - w)
    if n == 3:
        p = max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    elif n <= 11:
        gamma = poly(ST.SW_G, n)
        z = (-math.log(gamma - y) - poly(ST.SW_C3, n)) / math.exp(poly(ST.SW_C4, n))
        p = 1 - nd.cdf(z)
    else:
        ln = math.log(n)
        z = (y - poly(ST.SW_C5, ln)) / math.exp(poly(ST.SW_C6, ln))
        p = 1 - nd.cdf(z)
    return w, p


@pytest.mark.parametrize("values", [
    [2.1, 3.4, 1.9],
    [5.0, 3.0, 4.0, 8.0, 1.0],
    [1.0, 2.0, 2.5, 3.0, 3.1, 4.5, 7.0, 8.0, 9.5],
    list(np.random.default_rng(7).normal(50, 10, 40)),
    list(np.random.default_rng(8).exponential(3, 200)),
])
def test_shapiro_matches_numpy_version(spark, values):
    df = spark.createDataFrame([("g", float(v)) for v in values], "k string, v double")
    got = ST.shapiro_wilk(df, "k", "v").first()
    w, p = royston_numpy(values)
    assert got["w"] == pytest.approx(w, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)


def test_shapiro_by_class_runs_on_segments(spark, odd):
    whole = {r["class"]: r for r in P.shapiro_math_by_class(spark, odd).collect()}
    df = P.students(spark, odd).where(F.col("class").isNotNull() & F.col("math_score").isNotNull())
    small = {r["class"]: r for r in ST.shapiro_wilk(df, "class", "math_score", target_rows=9).collect()}
    for k, r in whole.items():
        assert small[k]["w"] == pytest.approx(r["w"], rel=1e-12)
        vals = duck(odd).execute(f"SELECT math_score FROM students WHERE class = '{k}' "
                                 "AND math_score IS NOT NULL").df().math_score.to_numpy()
        assert r["w"] == pytest.approx(royston_numpy(vals)[0], rel=1e-9)


def test_constant_group_gives_w_one(spark):
    df = spark.createDataFrame([("g", 4.0)] * 6 + [("h", 1.0), ("h", 2.0)], "k string, v double")
    got = {r["k"]: r for r in ST.shapiro_wilk(df, "k", "v").collect()}
    assert got["g"]["w"] == 1.0 and got["g"]["p_value"] == 1.0
    assert got["h"]["w"] is None


def test_every_student_job_runs(spark, odd):
    for job in (P.pairwise_class_ttests, P.score_corr_matrix, P.regression_fit_band, P.pass_rate_ztest_by_gender,
                P.pass_rate_ci_by_class, P.levene_math_by_class, P.compare_math_by_gender):
        job(spark, odd).collect()
    assert P.score_corr_matrix(spark, odd).count() == 16
