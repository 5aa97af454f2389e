"""Hypothesis tests, intervals, correlation and regression as table operators.

Each test first reduces the table to sufficient statistics with Spark
aggregates (counts, sums, moments, value counts); the test itself is Column
arithmetic on those few rows, with tail probabilities from
:mod:`millpond.functions.distributions`.  Samples are never collected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.functions.distributions import (chi2_upper_p, f_upper_p, normal_quantile, normal_two_sided_p,
                                              normal_upper_p, t_quantile, t_two_sided_p)
from millpond.operators import series as S


def _one_row(df: DataFrame, other: DataFrame) -> DataFrame:
    """Attach a one-row summary to every row of a small frame."""
    return df.crossJoin(F.broadcast(other))


# ---------------------------------------------------------------- proportions

def two_proportion_z(xa: Column, na: Column, xb: Column, nb: Column) -> tuple[Column, Column]:
    """Pooled two-proportion z (a minus b, no continuity correction) and its two-sided p."""
    p0 = F.try_divide(xa + xb, na + nb)
    den = F.sqrt(p0 * (1 - p0) * (F.try_divide(F.lit(1), na) + F.try_divide(F.lit(1), nb)))
    z = F.try_divide(F.try_divide(xa, na) - F.try_divide(xb, nb), den)
    return z, normal_two_sided_p(z)


def wald_interval(x: Column, n: Column, alpha: float = 0.05) -> tuple[Column, Column]:
    """Wald interval of a proportion, clipped to [0, 1]."""
    rate = F.try_divide(x, n)
    half = normal_quantile(F.lit(1 - alpha / 2)) * F.sqrt(F.try_divide(rate * (1 - rate), n))
    return F.when(n > 0, F.greatest(F.lit(0.0), rate - half)), F.when(n > 0, F.least(F.lit(1.0), rate + half))


def proportion_ci(df: DataFrame, group: str, outcome: str, alpha: float = 0.05) -> DataFrame:
    """Per group: n, successes, rate and its Wald interval."""
    g = (df.where(F.col(group).isNotNull()).groupBy(group)
         .agg(F.count(F.lit(1)).alias("n"), F.sum(outcome).cast("bigint").alias("x")))
    lo, hi = wald_interval(F.col("x"), F.col("n"), alpha)
    return g.select(group, "n", "x", (F.col("x") / F.col("n")).alias("rate"), lo.alias("ci_low"), hi.alias("ci_high"))


def group_counts(df: DataFrame, group: Column, outcome: str, a: str, b: str) -> DataFrame:
    """One row: n and successes of groups a and b."""
    return df.agg(F.count_if(group == a).alias("n_a"), F.sum(F.when(group == a, F.col(outcome))).cast("bigint").alias("x_a"),
                  F.count_if(group == b).alias("n_b"), F.sum(F.when(group == b, F.col(outcome))).cast("bigint").alias("x_b"))


def proportion_ztest(df: DataFrame, group: Column, outcome: str, a: str, b: str) -> DataFrame:
    """Two-proportion z-test of ``outcome`` between groups a and b (one row)."""
    c = group_counts(df, group, outcome, a, b)
    z, p = two_proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"))
    return c.select("n_a", "x_a", "n_b", "x_b", z.alias("z"), p.alias("p_value"))


# ---------------------------------------------------------------- means

def two_group_moments(df: DataFrame, group: Column, value: str, a: str, b: str) -> DataFrame:
    """One row: n, mean and sample variance of groups a and b."""
    va, vb = F.when(group == a, F.col(value)), F.when(group == b, F.col(value))
    return df.agg(F.count(va).alias("n_a"), F.count(vb).alias("n_b"), F.avg(va).alias("mean_a"),
                  F.avg(vb).alias("mean_b"), F.var_samp(va).alias("v_a"), F.var_samp(vb).alias("v_b"))


def student_t(n_a, n_b, mean_a, mean_b, v_a, v_b) -> tuple[Column, Column, Column]:
    """Pooled-variance t, its degrees of freedom and two-sided p."""
    dof = n_a + n_b - 2
    sp2 = F.try_divide((n_a - 1) * v_a + (n_b - 1) * v_b, dof)
    t = F.try_divide(mean_a - mean_b, F.sqrt(sp2 * (F.try_divide(F.lit(1), n_a) + F.try_divide(F.lit(1), n_b))))
    return t, dof, t_two_sided_p(t, dof)


def welch_t(n_a, n_b, mean_a, mean_b, v_a, v_b) -> tuple[Column, Column, Column]:
    """Unequal-variance t with Welch-Satterthwaite degrees of freedom and two-sided p."""
    se_a, se_b = F.try_divide(v_a, n_a), F.try_divide(v_b, n_b)
    t = F.try_divide(mean_a - mean_b, F.sqrt(se_a + se_b))
    dof = F.try_divide((se_a + se_b) * (se_a + se_b),
                       F.try_divide(se_a * se_a, n_a - 1) + F.try_divide(se_b * se_b, n_b - 1))
    return t, dof, t_two_sided_p(t, dof)


def ttests(df: DataFrame, group: Column, value: str, a: str, b: str) -> DataFrame:
    """Student and Welch two-sample t-tests of ``value`` between groups a and b (one row)."""
    m = two_group_moments(df.where(F.col(value).isNotNull()), group, value, a, b)
    args = [F.col(c) for c in ("n_a", "n_b", "mean_a", "mean_b", "v_a", "v_b")]
    ts, ds, ps = student_t(*args)
    tw, dw, pw = welch_t(*args)
    return m.select("n_a", "n_b", "mean_a", "mean_b", (F.col("mean_a") - F.col("mean_b")).alias("diff"),
                    ts.alias("t_student"), ds.cast("double").alias("df_student"), ps.alias("p_student"),
                    tw.alias("t_welch"), dw.alias("df_welch"), pw.alias("p_welch"))


def group_moments(df: DataFrame, group: str, value: Column) -> DataFrame:
    """Per group: n, mean and the sum of squared deviations from the group mean."""
    return (df.groupBy(group).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                  (F.var_pop(value) * F.count(value)).alias("ss")))


def anova_oneway(df: DataFrame, group: str, value: Column) -> DataFrame:
    """One-way ANOVA: groups, n, SSB, SSW, F and its upper-tail p (one row)."""
    g = group_moments(df, group, value)
    tot = g.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
                (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_g"), F.sum("ss").alias("ssw"))
    ssb = (_one_row(g.select("n", "mean"), tot.select("_g"))
           .agg(F.sum(F.col("n") * (F.col("mean") - F.col("_g")) * (F.col("mean") - F.col("_g"))).alias("ssb")))
    out = _one_row(tot, ssb)
    f = F.try_divide(F.try_divide(F.col("ssb"), F.col("groups") - 1),
                     F.try_divide(F.col("ssw"), F.col("n") - F.col("groups")))
    return out.select("groups", F.col("n").cast("bigint").alias("n"), "ssb", "ssw", f.alias("f"),
                      f_upper_p(f, F.col("groups") - 1, F.col("n") - F.col("groups")).alias("p_value"))


def pairwise_ttests(df: DataFrame, group: str, value: Column, alpha: float = 0.05) -> DataFrame:
    """Uncorrected Student t-tests for every pair of groups, only when the ANOVA p is below alpha."""
    g = df.groupBy(group).agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("v"))
    a = g.select(*[F.col(c).alias(f"{c}_a") for c in (group, "n", "mean", "v")])
    b = g.select(*[F.col(c).alias(f"{c}_b") for c in (group, "n", "mean", "v")])
    # Pairs of group summaries: k groups give k(k-1)/2 rows, independent of the row count.
    pairs = a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"))
    t, dof, p = student_t(F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"), F.col("v_a"), F.col("v_b"))
    gate = anova_oneway(df, group, value).select(F.col("p_value").alias("_anova_p"))
    out = _one_row(pairs, gate).where(F.col("_anova_p") < alpha)
    return out.select(F.col(f"{group}_a").alias("class_a"), F.col(f"{group}_b").alias("class_b"),
                      t.alias("t"), dof.cast("bigint").alias("df"), p.alias("p_value"))


def levene(df: DataFrame, group: str, value: Column) -> DataFrame:
    """Median-centred Levene test: the ANOVA F of |x - group median| (one row)."""
    vals = df.select(group, value.alias("_x"))
    med = vals.groupBy(group).agg(F.percentile("_x", 0.5).alias("_med"))
    from millpond.operators.relational import join_small
    dev = join_small(vals, med, group, "inner").select(group, F.abs(F.col("_x") - F.col("_med")).alias("_d"))
    a = anova_oneway(dev, group, F.col("_d"))
    return a.select("groups", "n", F.col("f").alias("statistic"), "p_value")


# ---------------------------------------------------------------- correlation and regression

def pearson(x: str, y: str) -> list[Column]:
    """Aggregates over complete (x, y) pairs: n, Sxx, Syy, Sxy, means."""
    return [F.regr_count(F.col(y), F.col(x)).alias("n"), F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
            F.regr_syy(F.col(y), F.col(x)).alias("syy"), F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
            F.regr_avgx(F.col(y), F.col(x)).alias("mean_x"), F.regr_avgy(F.col(y), F.col(x)).alias("mean_y")]


def _r() -> Column:
    return F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r over complete pairs with t and two-sided p (one row)."""
    s = df.agg(*pearson(x, y)).withColumn("r", _r())
    r = F.col("r")
    t = F.when(F.abs(r) < 1, r * F.sqrt((F.col("n") - 2) / (1 - r * r)))
    p = F.when(F.abs(r) == 1, F.lit(0.0)).otherwise(t_two_sided_p(t, F.col("n") - 2))
    return s.select(F.col("n").cast("bigint").alias("n"), "r", t.alias("t"), p.alias("p_value"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of columns, in one aggregate."""
    aggs, structs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            k = f"{i}_{j}"
            aggs += [F.regr_count(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"n{k}"),
                     F.regr_sxx(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"xx{k}"),
                     F.regr_syy(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"yy{k}"),
                     F.regr_sxy(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"xy{k}")]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            k = f"{min(i, j)}_{max(i, j)}"
            r = F.when((F.col(f"xx{k}") > 0) & (F.col(f"yy{k}") > 0),
                       F.col(f"xy{k}") / F.sqrt(F.col(f"xx{k}") * F.col(f"yy{k}")))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"n{k}").cast("bigint").alias("n"), r.alias("r")))
    return df.agg(*aggs).select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def linear_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x over complete pairs: slope, intercept, r, r2, stderr, p (one row)."""
    s = df.agg(*pearson(x, y)).withColumn("r", _r())
    slope = F.try_divide("sxy", "sxx")
    stderr = F.sqrt(F.try_divide(F.try_divide((1 - F.col("r") * F.col("r")) * F.col("syy"), "sxx"), F.col("n") - 2))
    t = F.try_divide(slope, stderr)
    return s.select(F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
                    (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"), "r",
                    (F.col("r") * F.col("r")).alias("r2"), stderr.alias("stderr"),
                    F.when(stderr == 0, F.lit(0.0)).otherwise(t_two_sided_p(t, F.col("n") - 2)).alias("p_value"))


def regression_fit(df: DataFrame, x: str, y: str, level: float = 0.95) -> DataFrame:
    """Fitted value and confidence band of the mean for every row (NULL where x is NULL)."""
    s = df.agg(*pearson(x, y))
    model = s.select("n", "mean_x", "sxx", F.try_divide("sxy", "sxx").alias("_slope"),
                     (F.col("mean_y") - F.try_divide("sxy", "sxx") * F.col("mean_x")).alias("_icpt"),
                     F.sqrt(F.try_divide(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), "sxx"), F.col("n") - 2)).alias("_s"),
                     t_quantile(F.lit(1 - (1 - level) / 2), F.col("n") - 2).alias("_tq"))
    out = df.crossJoin(F.broadcast(model))
    fitted = F.col("_icpt") + F.col("_slope") * F.col(x)
    half = F.col("_tq") * F.col("_s") * F.sqrt(F.try_divide(F.lit(1), "n") + F.try_divide((F.col(x) - F.col("mean_x")) ** 2, "sxx"))
    return out.select(*df.columns, fitted.alias("fitted"), (fitted - half).alias("lower"), (fitted + half).alias("upper"))


def multiple_regression(df: DataFrame, y: Column, predictors: dict[str, Column], level: float = 0.95) -> DataFrame:
    """Least-squares fit of ``y`` on a constant and ``predictors``: one row per term, over rows where all have a value.

    One aggregate gives means and covariances; the small system they form is solved from
    that single row.  With too few rows, or predictors that determine no single fit, only
    ``term`` and ``n`` are filled.
    """
    names = [*predictors, "y"]
    values = df.select(*[c.cast("double").alias(name) for name, c in (predictors | {"y": y}).items()]).dropna()
    moments = values.agg(F.count("*").alias("n"), F.array(*[F.avg(a) for a in names]).alias("means"),
                         F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("covariances"))
    terms = ["intercept", *predictors]

    def solve(frames):
        for frame in frames:
            for n, means, covariances in frame.itertuples(index=False):
                yield _fit(terms, n, means, covariances)

    fit = moments.mapInPandas(solve, "term string, estimate double, std_error double, n long, r2 double")
    half = t_quantile(F.lit(1 - (1 - level) / 2), F.col("n") - len(terms)) * F.col("std_error")
    return fit.select("term", "estimate", "std_error", F.try_divide("estimate", "std_error").alias("t"),
                      F.when(F.col("std_error").isNotNull(), F.col("estimate") - half).alias("ci_low"),
                      F.when(F.col("std_error").isNotNull(), F.col("estimate") + half).alias("ci_high"), "n", "r2")


def _fit(terms: list[str], n: int, means, covariances) -> pd.DataFrame:
    k = len(terms) - 1
    out = pd.DataFrame({"term": terms, "estimate": None, "std_error": None, "n": n, "r2": None}).astype(
        {"estimate": "Float64", "std_error": "Float64", "r2": "Float64"})
    if n <= k + 1:
        return out
    means, squares = np.array(means, float), np.array(covariances, float).reshape(k + 1, k + 1) * n
    spread = np.sqrt(np.diag(squares)[:k])
    if not spread.all():
        return out
    correlation = squares[:k, :k] / np.outer(spread, spread)  # free of the predictors' units
    if np.linalg.eigvalsh(correlation)[0] < 1e-10:
        return out
    inverse = np.linalg.inv(correlation) / np.outer(spread, spread)
    slopes, total = inverse @ squares[:k, k], squares[k, k]
    rest = max(total - slopes @ squares[:k, k], 0.0)
    variance = rest / (n - k - 1)
    out["estimate"] = np.concatenate([[means[k] - slopes @ means[:k]], slopes])
    out["std_error"] = np.sqrt(variance * np.concatenate([[1 / n + means[:k] @ inverse @ means[:k]], np.diag(inverse)]))
    if total > 0:
        out["r2"] = 1 - rest / total
    return out


# ---------------------------------------------------------------- contingency tables

def chi2_independence(df: DataFrame, row: str, col: str) -> DataFrame:
    """Chi-square test of independence with expected counts; Yates' correction at one degree of freedom."""
    from millpond.operators.relational import crosstab_counts
    cells = crosstab_counts(df, row, col, "observed")
    # The cell table has one row per pair of levels; its margins are tiny windows.
    rt = F.sum("observed").over(Window.partitionBy(row))
    ct = F.sum("observed").over(Window.partitionBy(col))
    tot = F.sum("observed").over(Window.partitionBy())
    cells = cells.withColumn("expected", rt.cast("double") * ct / tot)
    levels = cells.agg(((F.count_distinct(row) - 1) * (F.count_distinct(col) - 1)).cast("bigint").alias("dof"))
    cells = _one_row(cells, levels)
    dev = F.abs(F.col("observed") - F.col("expected"))
    c = F.when(F.col("dof") == 1, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
    cells = cells.withColumn("_term", (dev - c) * (dev - c) / F.col("expected"))
    stat = cells.agg(F.sum("_term").alias("chi2"))
    out = _one_row(cells.drop("_term"), stat)
    return out.select(row, col, "observed", "expected", "chi2", "dof", chi2_upper_p(F.col("chi2"), F.col("dof")).alias("p_value"))


# ---------------------------------------------------------------- rank tests

def _mw_exact_sf(u: float, m: int, n: int) -> float:
    """P(U >= u) for the Mann-Whitney U of samples of sizes m and n without ties."""
    counts = np.zeros(m * n + 1)
    counts[0] = 1.0
    # Coefficients of the product of (1 - q^(n+i)) / (1 - q^i), up to degree m * n.
    for i in range(1, m + 1):
        counts[n + i:] -= counts[:max(0, m * n + 1 - n - i)].copy()
        for at in range(i):
            counts[at::i] = np.cumsum(counts[at::i])
    total = counts.sum()
    k = int(math.ceil(u - 1e-9))
    return float(counts[k:].sum() / total) if k <= m * n else 0.0


@F.pandas_udf(T.DoubleType())
def _mw_exact_p(u: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for uu, mm, nn in zip(u, m, n):
        if pd.isna(uu) or pd.isna(mm) or pd.isna(nn):
            out.append(np.nan)
            continue
        mm, nn = int(mm), int(nn)
        big = max(uu, mm * nn - uu)
        out.append(min(1.0, 2.0 * _mw_exact_sf(big, mm, nn)))
    return pd.Series(out, dtype="float64")


def mann_whitney(df: DataFrame, group: Column, value: str, a: str, b: str,
                 target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Mann-Whitney U of group a against b with mid-ranks for ties (one row).

    Ranks come from value counts: each distinct value's mid-rank is the number of
    smaller values plus the mean position inside its tie block.  The running
    count over distinct values goes through the segmented prefix sum, so a very
    large sample is ranked in parallel.
    """
    vals = df.where(F.col(value).isNotNull() & group.isin(a, b)).select(
        F.col(value).cast("double").alias("_v"), (group == a).alias("_is_a"))
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_t"), F.count_if("_is_a").alias("_ta"))
    seg = S.segment(counts, [], ["_v"], target_rows)
    ranked = S.with_running_sum(seg, [], ["_v"], F.col("_t"), "_cum")
    midrank = F.col("_cum") - F.col("_t") + (F.col("_t") + 1) / 2.0
    s = ranked.agg(F.sum(F.col("_ta") * midrank).alias("r_a"), F.sum("_ta").alias("n_a"),
                   F.sum(F.col("_t") - F.col("_ta")).alias("n_b"),
                   F.sum(F.pow("_t", F.lit(3)) - F.col("_t")).alias("_ties"),
                   F.max("_t").alias("_max_t"))
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = n_a + n_b
    u_a = F.col("r_a") - n_a * (n_a + 1) / 2.0
    mu = n_a * n_b / 2.0
    var = n_a * n_b / 12.0 * ((big_n + 1) - F.try_divide("_ties", big_n * (big_n - 1)))
    z = F.try_divide(F.abs(u_a - mu) - 0.5, F.sqrt(var))
    p_norm = F.least(F.lit(1.0), 2.0 * normal_upper_p(z))
    exact = (F.least(n_a, n_b) <= 8) & (F.col("_max_t") == 1)
    # Python UDFs are evaluated before the CASE chooses a branch, so the exact
    # distribution only receives arguments when it is the branch that counts.
    p_exact = _mw_exact_p(F.when(exact, u_a), F.when(exact, n_a), F.when(exact, n_b))
    p = F.when(exact, p_exact).otherwise(p_norm)
    return s.select(n_a.cast("bigint").alias("n_a"), n_b.cast("bigint").alias("n_b"), u_a.alias("u_a"),
                    p.alias("p_value"))


# ---------------------------------------------------------------- Shapiro-Wilk (Royston 1995)

# Polynomial coefficients of Royston's approximation (Applied Statistics, AS R94):
# corrections of the two outermost weights, and the mean and log standard
# deviation of the normalising transform for 4 <= n <= 11 and for n >= 12.
SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]
SW_CALIBRATED_MAX_N = 5000


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def shapiro_wilk(df: DataFrame, group: str, value: str, target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Shapiro-Wilk W and p per group (Royston's approximation); groups below 3 values give NULL.

    Each value gets its rank in the group (segmented positions) and its normal
    score.  Royston's weights depend only on the group size and the two
    outermost scores, so the numerator of W splits into per-group sums -- the
    two outer differences and the score-weighted sum of the inner values --
    and the whole test is one aggregate after ranking.  ``calibrated`` is false
    above 5000 values, beyond the method's range.
    """
    vals = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).cast("double").alias("_x"), F.monotonically_increasing_id().alias("_tie"))
    # Ties among equal values are broken by an arbitrary id: W only depends on the sorted values.
    seg = S.segment(vals, [group], ["_x", "_tie"], target_rows)
    rows = S.with_position(seg, [group], ["_x", "_tie"], "_r", total_out="_n")
    n = F.col("_n").cast("double")
    low_i = F.least(F.col("_r"), F.col("_n") + 1 - F.col("_r"))
    sign = (F.when(F.col("_r") * 2 == F.col("_n") + 1, 0.0)
            .when(F.col("_r") * 2 > F.col("_n"), 1.0).otherwise(-1.0))
    m = normal_quantile((low_i.cast("double") - 0.375) / (n + 0.25))
    rows = rows.select(group, "_x", "_n", low_i.alias("_i"), sign.alias("_sg"), m.alias("_m"))
    sx = F.col("_sg") * F.col("_x")
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("_mean"),
        (F.var_pop("_x") * F.count(F.lit(1))).alias("_ss"),
        F.sum(F.col("_m") * F.col("_m")).alias("_summ2"),
        F.sum(F.when(F.col("_i") == 1, sx)).alias("_d1"),
        F.sum(F.when(F.col("_i") == 2, sx)).alias("_d2"),
        F.sum(F.when(F.col("_i") == 2, -F.col("_m") * sx)).alias("_r2"),
        F.sum(F.when(F.col("_i") >= 3, -F.col("_m") * sx)).alias("_r3"))
    nn = F.col("n").cast("double")
    u = 1.0 / F.sqrt(nn)
    m1 = normal_quantile((F.lit(1.0) - 0.375) / (nn + 0.25))
    m2 = normal_quantile((F.lit(2.0) - 0.375) / (nn + 0.25))
    a1 = _poly(SW_C1, u) - m1 / F.sqrt(F.col("_summ2"))
    a2 = _poly(SW_C2, u) - m2 / F.sqrt(F.col("_summ2"))
    fac_big = F.sqrt((F.col("_summ2") - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
    fac_small = F.sqrt((F.col("_summ2") - 2 * m1 * m1) / (1 - 2 * a1 * a1))
    r3 = F.coalesce(F.col("_r3"), F.lit(0.0))
    num = (F.when(F.col("n") == 3, F.lit(math.sqrt(0.5)) * F.col("_d1"))
           .when(F.col("n") > 5, a1 * F.col("_d1") + a2 * F.col("_d2") + r3 / fac_big)
           .otherwise(a1 * F.col("_d1") + (F.coalesce(F.col("_r2"), F.lit(0.0)) + r3) / fac_small))
    w = F.when(F.col("_ss") == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), num * num / F.col("_ss")))
    out = agg.withColumn("w", F.when(F.col("n") >= 3, w))
    y = F.log(1 - F.col("w"))
    gamma = _poly(SW_G, nn)
    small_z = (-F.log(gamma - y) - _poly(SW_C3, nn)) / F.exp(_poly(SW_C4, nn))
    ln = F.log(nn)
    large_z = (y - _poly(SW_C5, ln)) / F.exp(_poly(SW_C6, ln))
    p = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
         .when(F.col("w") >= 1, F.lit(1.0))
         .when(F.col("n") == 3, F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt("w")) - math.pi / 3)))
         .when(F.col("n") <= 11, F.when(y >= gamma, F.lit(1e-99)).otherwise(normal_upper_p(small_z)))
         .otherwise(normal_upper_p(large_z)))
    return out.select(group, F.col("n").cast("bigint").alias("n"), "w", p.alias("p_value"),
                      (F.col("n") <= SW_CALIBRATED_MAX_N).alias("calibrated"))
