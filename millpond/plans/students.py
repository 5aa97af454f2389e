"""Statistics jobs over exam results (``students``) and A/B test visits (``ab_visits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.text import trim_ws
from millpond.operators import stats as ST
from millpond.sources.tables import read_table

MALE, FEMALE = "Male", "Female"
SCORE_COLUMNS = ["study_hours", "math_score", "english_score", "pass"]


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def _math_by_class(spark, data_dir):
    return students(spark, data_dir).where(F.col("class").isNotNull() & F.col("math_score").isNotNull())


def attendance_pass_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence between attendance (exact text) and passing."""
    df = students(spark, data_dir).where(F.col("attendance").isNotNull())
    return ST.chi2_independence(df, "attendance", "pass")


ATTENDANCE_PASS_CHI2_CELLS_SQL = """
WITH s AS (SELECT attendance, pass FROM students WHERE attendance IS NOT NULL),
c AS (SELECT a.attendance, p.pass, (SELECT count(*) FROM s WHERE s.attendance = a.attendance AND s.pass = p.pass) AS observed
      FROM (SELECT DISTINCT attendance FROM s) a, (SELECT DISTINCT pass FROM s) p)
SELECT attendance, pass, observed,
       sum(observed) OVER (PARTITION BY attendance) * sum(observed) OVER (PARTITION BY pass) / sum(observed) OVER () AS expected
FROM c"""


def math_anova_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of math scores across classes."""
    return ST.anova_oneway(_math_by_class(spark, data_dir), "class", F.col("math_score"))


MATH_ANOVA_BY_CLASS_STATS_SQL = """
WITH s AS (SELECT class, math_score AS x FROM students WHERE class IS NOT NULL AND math_score IS NOT NULL),
g AS (SELECT class, count(*) AS n, avg(x) AS m FROM s GROUP BY 1),
t AS (SELECT avg(x) AS gm, count(*) AS n FROM s)
SELECT (SELECT count(*) FROM g) AS groups, t.n,
       (SELECT sum(g.n * (m - gm) * (m - gm)) FROM g, t) AS ssb,
       (SELECT sum((x - m) * (x - m)) FROM s JOIN g USING (class)) AS ssw
FROM t"""


def pairwise_class_ttests(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pairwise Student t-tests of math scores between classes, when the ANOVA is significant."""
    return ST.pairwise_ttests(_math_by_class(spark, data_dir), "class", F.col("math_score"), alpha)


def hours_math_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of study hours and math score with its two-sided p."""
    return ST.pearson_test(students(spark, data_dir), "study_hours", "math_score")


HOURS_MATH_PEARSON_R_SQL = """
SELECT count(*) AS n, corr(study_hours, math_score) AS r FROM students
WHERE study_hours IS NOT NULL AND math_score IS NOT NULL"""


def score_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r between the numeric student columns (16 ordered pairs)."""
    return ST.corr_matrix(students(spark, data_dir), SCORE_COLUMNS)


def math_on_hours_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of math score on study hours."""
    return ST.linear_regression(students(spark, data_dir), "study_hours", "math_score")


MATH_ON_HOURS_REGRESSION_FIT_SQL = """
SELECT count(*) AS n, regr_slope(math_score, study_hours) AS slope, regr_intercept(math_score, study_hours) AS intercept,
       corr(study_hours, math_score) AS r, regr_r2(math_score, study_hours) AS r2
FROM students WHERE study_hours IS NOT NULL AND math_score IS NOT NULL"""


def regression_fit_band(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Fitted math score and 95% confidence band of the mean for every student."""
    df = students(spark, data_dir).select("student_id", "study_hours", "math_score")
    return ST.regression_fit(df, "study_hours", "math_score", level).select(
        "student_id", "study_hours", "fitted", "lower", "upper")


def top_decile_hours_pass_test(spark: SparkSession, data_dir: str, q: float = 0.9,
                               inclusive: bool = True) -> DataFrame:
    """Two-proportion z-test of pass rates: the top tenth by study hours against the rest."""
    df = students(spark, data_dir).where(F.col("study_hours").isNotNull())
    cut = df.agg(F.percentile("study_hours", q).alias("threshold"))
    tagged = df.crossJoin(F.broadcast(cut))
    top = F.col("study_hours") >= F.col("threshold") if inclusive else F.col("study_hours") > F.col("threshold")
    s = tagged.groupBy("threshold").agg(
        F.count_if(top).alias("n_top"), F.sum(F.when(top, F.col("pass"))).cast("bigint").alias("x_top"),
        F.count_if(~top).alias("n_rest"), F.sum(F.when(~top, F.col("pass"))).cast("bigint").alias("x_rest"))
    s = s.withColumn("x_top", F.coalesce("x_top", F.lit(0))).withColumn("x_rest", F.coalesce("x_rest", F.lit(0)))
    z, p = ST.two_proportion_z(F.col("x_top"), F.col("n_top"), F.col("x_rest"), F.col("n_rest"))
    return s.select("threshold", "n_top", "x_top", "n_rest", "x_rest", z.alias("z"), p.alias("p_value"))


TOP_DECILE_HOURS_COUNTS_SQL = """
WITH s AS (SELECT * FROM students WHERE study_hours IS NOT NULL),
t AS (SELECT quantile_cont(study_hours, 0.9) AS threshold FROM s)
SELECT threshold, count(*) FILTER (WHERE study_hours >= threshold) AS n_top,
       coalesce(sum(pass) FILTER (WHERE study_hours >= threshold), 0) AS x_top,
       count(*) FILTER (WHERE study_hours < threshold) AS n_rest,
       coalesce(sum(pass) FILTER (WHERE study_hours < threshold), 0) AS x_rest
FROM s, t GROUP BY threshold"""


def pass_rate_ztest_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test of pass rates between male and female students."""
    return ST.proportion_ztest(students(spark, data_dir), F.col("gender"), "pass", MALE, FEMALE)


def pass_rate_ci_by_class(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pass rate per class with its Wald confidence interval."""
    return ST.proportion_ci(students(spark, data_dir), "class", "pass", alpha)


def math_ttests_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student and Welch t-tests of math scores between male and female students."""
    return ST.ttests(students(spark, data_dir), F.col("gender"), "math_score", MALE, FEMALE)


MATH_TTESTS_MOMENTS_SQL = """
SELECT count(*) FILTER (WHERE gender = 'Male') AS n_a, count(*) FILTER (WHERE gender = 'Female') AS n_b,
       avg(math_score) FILTER (WHERE gender = 'Male') AS mean_a, avg(math_score) FILTER (WHERE gender = 'Female') AS mean_b
FROM students WHERE math_score IS NOT NULL"""


def levene_math_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene test of equal math-score variances across classes."""
    return ST.levene(_math_by_class(spark, data_dir), "class", F.col("math_score"))


def shapiro_math_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality test of math scores within each class."""
    return ST.shapiro_wilk(_math_by_class(spark, data_dir), "class", "math_score").select(
        "class", "n", "w", "p_value", "calibrated")


def mann_whitney_hours_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U test of study hours between male and female students."""
    return ST.mann_whitney(students(spark, data_dir), F.col("gender"), "study_hours", MALE, FEMALE)


def compare_math_by_gender(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pick and run the fitting two-sample test of math scores between genders.

    In order: both groups of at least 30 gives Student's t; both normal
    (Shapiro-Wilk) and equal variances (median Levene) gives Student's t; both
    normal gives Welch's t; otherwise Mann-Whitney.  The other tests run only for
    small groups.
    """
    df = students(spark, data_dir).where(F.col("math_score").isNotNull() & F.col("gender").isin(MALE, FEMALE))
    tt = ST.ttests(df, F.col("gender"), "math_score", MALE, FEMALE)
    sizes = df.agg(F.count_if(F.col("gender") == MALE), F.count_if(F.col("gender") == FEMALE)).first()
    if min(sizes) >= 30:
        return tt.select("n_a", "n_b", F.lit("student").alias("test"), F.col("t_student").alias("statistic"),
                         F.col("p_student").alias("p_value"))
    sw = ST.shapiro_wilk(df, "gender", "math_score")
    normal = sw.agg(F.coalesce(F.min(F.col("p_value") > alpha), F.lit(False)).alias("_both_normal"),
                    F.count(F.lit(1)).alias("_groups"))
    lev = ST.levene(df, "gender", F.col("math_score")).select((F.col("p_value") > alpha).alias("_equal_var"))
    mw = ST.mann_whitney(df, F.col("gender"), "math_score", MALE, FEMALE).select(
        F.col("u_a").alias("_u"), F.col("p_value").alias("_p_mw"))
    one = tt.crossJoin(normal).crossJoin(lev).crossJoin(mw)
    both_normal = F.col("_both_normal") & (F.col("_groups") == 2)
    test = (F.when(both_normal & F.coalesce(F.col("_equal_var"), F.lit(False)), "student")
            .when(both_normal, "welch").otherwise("mann_whitney"))
    one = one.withColumn("test", test)
    stat = (F.when(F.col("test") == "student", F.col("t_student")).when(F.col("test") == "welch", F.col("t_welch"))
            .otherwise(F.col("_u")))
    p = (F.when(F.col("test") == "student", F.col("p_student")).when(F.col("test") == "welch", F.col("p_welch"))
         .otherwise(F.col("_p_mw")))
    return one.select("n_a", "n_b", "test", stat.alias("statistic"), p.alias("p_value"))


# ---------------------------------------------------------------- A/B test

def ab_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_visits")


def ab_report(df: DataFrame, variant, outcome: str, a: str = "A", b: str = "B", alpha: float = 0.05) -> DataFrame:
    """Sizes, rates, Wald intervals, rate difference, z, p and the verdict of an A/B test (one row)."""
    c = ST.group_counts(df.where(F.col(outcome).isNotNull()), variant, outcome, a, b)
    ra, rb = F.try_divide("x_a", "n_a"), F.try_divide("x_b", "n_b")
    a_lo, a_hi = ST.wald_interval(F.col("x_a"), F.col("n_a"), alpha)
    b_lo, b_hi = ST.wald_interval(F.col("x_b"), F.col("n_b"), alpha)
    z, p = ST.two_proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"))
    return c.select(F.col("n_a"), F.col("x_a").alias("conversions_a"), ra.alias("rate_a"), a_lo.alias("ci_a_low"),
                    a_hi.alias("ci_a_high"), F.col("n_b"), F.col("x_b").alias("conversions_b"), rb.alias("rate_b"),
                    b_lo.alias("ci_b_low"), b_hi.alias("ci_b_high"), (rb - ra).alias("effect"), z.alias("z"),
                    p.alias("p_value"), (p < alpha).alias("significant"))


def conversion_ab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B report on visit conversion; variant labels trimmed and upper-cased, others dropped."""
    return ab_report(ab_visits(spark, data_dir), F.upper(trim_ws("variant")), "converted")


CONVERSION_AB_COUNTS_SQL = """
WITH v AS (SELECT upper(trim(variant)) AS g, converted FROM ab_visits WHERE converted IS NOT NULL)
SELECT count(*) FILTER (WHERE g = 'A') AS n_a, sum(converted) FILTER (WHERE g = 'A') AS conversions_a,
       count(*) FILTER (WHERE g = 'B') AS n_b, sum(converted) FILTER (WHERE g = 'B') AS conversions_b FROM v"""


def ab_conversion_by_device(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """A/B report per device, with one Cochran-Mantel-Haenszel test across all devices on every row."""
    variant = F.upper(trim_ws("variant"))
    counts = (ab_visits(spark, data_dir).where(F.col("converted").isNotNull() & variant.isin("A", "B"))
              .groupBy("device").agg(*[column for v in ("a", "b") for column in (
                  F.count_if(variant == v.upper()).alias(f"n_{v}"),
                  F.coalesce(F.sum(F.when(variant == v.upper(), F.col("converted"))), F.lit(0)).cast("bigint")
                  .alias(f"conversions_{v}"))]))
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n, x = n_a + n_b, F.col("conversions_a") + F.col("conversions_b")
    pooled = counts.where(n > 1).agg(
        F.sum(F.col("conversions_a") - n_a * x / n).alias("_difference"),
        F.sum(n_a * n_b * x * (n - x) / (n * n * (n - 1))).alias("_variance"))
    pooled_z = F.try_divide("_difference", F.sqrt("_variance"))
    rate_a, rate_b = F.try_divide("conversions_a", "n_a"), F.try_divide("conversions_b", "n_b")
    (a_low, a_high), (b_low, b_high) = (ST.wald_interval(F.col(f"conversions_{v}"), F.col(f"n_{v}"), alpha) for v in "ab")
    z, p = ST.two_proportion_z(F.col("conversions_a"), F.col("n_a"), F.col("conversions_b"), F.col("n_b"))
    return counts.crossJoin(F.broadcast(pooled)).select(
        "device", "n_a", "conversions_a", rate_a.alias("rate_a"), a_low.alias("ci_a_low"), a_high.alias("ci_a_high"),
        "n_b", "conversions_b", rate_b.alias("rate_b"), b_low.alias("ci_b_low"), b_high.alias("ci_b_high"),
        (rate_b - rate_a).alias("effect"), z.alias("z"), p.alias("p_value"), (p < alpha).alias("significant"),
        pooled_z.alias("pooled_z"), ST.normal_two_sided_p(pooled_z).alias("pooled_p_value"))


def gender_gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: one-sided tests of pass rates and t-tests of math scores, male against female students."""
    def of(gender: str, column: str):
        return F.when(F.col("gender") == gender, F.col(column))

    sides = (("a", MALE), ("b", FEMALE))
    counts = students(spark, data_dir).where(F.col("gender").isin(MALE, FEMALE)).groupBy("class").agg(
        *[column for side, gender in sides for column in (
            F.count_if(F.col("gender") == gender).alias(f"n_{side}"),
            F.coalesce(F.sum(of(gender, "pass")), F.lit(0)).cast("bigint").alias(f"x_{side}"),
            F.count(of(gender, "math_score")).alias(f"m_{side}"), F.avg(of(gender, "math_score")).alias(f"mean_{side}"),
            F.var_samp(of(gender, "math_score")).alias(f"v_{side}"))])
    z, _ = ST.two_proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"))
    moments = [F.col(name) for name in ("m_a", "m_b", "mean_a", "mean_b", "v_a", "v_b")]
    (t_student, _, p_student), (t_welch, _, p_welch) = ST.student_t(*moments), ST.welch_t(*moments)
    return counts.select("class", "n_a", "x_a", "n_b", "x_b", z.alias("z"), ST.normal_upper_p(z).alias("p_a_higher"),
                         ST.normal_upper_p(-z).alias("p_b_higher"), t_student.alias("t_student"),
                         p_student.alias("p_student"), t_welch.alias("t_welch"), p_welch.alias("p_welch"))


def math_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression of math scores on study hours, English score, gender and class, each with the others held equal."""
    df = students(spark, data_dir).where(F.col("gender").isin("Male", "Female") & F.col("class").isin("A", "B", "C"))
    return ST.multiple_regression(df, F.col("math_score"), {
        "study_hours": F.col("study_hours"), "english_score": F.col("english_score"), "male": (F.col("gender") == "Male").cast("int"),
        "class_b": (F.col("class") == "B").cast("int"), "class_c": (F.col("class") == "C").cast("int")})
