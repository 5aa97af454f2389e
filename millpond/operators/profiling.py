"""Profiles of a table: missing values, numeric summaries, schema, keys, histograms.

Each profile is one aggregate over the table (plus one grouped aggregate where
keys are counted), unpivoted into rows with ``explode`` on the single result
row, so the whole table is scanned once per profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.functions.parsing import spelling_kind


def _missing(df: DataFrame, name: str) -> Column:
    c = df[name]
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: missing count (NaN counts for floating columns), row count, ratio."""
    cols = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    out = agg.select(_rows([F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"),
                                     F.col("_rows").alias("rows")) for i, c in enumerate(cols)])).select("r.*")
    return out.withColumn("missing_ratio", F.try_divide(F.col("missing").cast("double"), F.col("rows")))


def describe(df: DataFrame, measures: dict[str, Column] | list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Numeric summary per measure: count, mean, std, min, quartiles, max.

    Quartiles interpolate linearly between order statistics (position
    ``p * (n - 1)``), using Spark's exact ``percentile``, which combines value
    counts map-side.
    """
    if isinstance(measures, list):
        measures = {m: F.col(m) for m in measures}
    aggs = []
    for i, (name, c) in enumerate(measures.items()):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"a{i}"), F.stddev_samp(c).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                 F.percentile(c, F.array(*[F.lit(p) for p in probs])).alias(f"q{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, name in enumerate(measures):
        fields = [F.lit(name).alias("measure"), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                  F.col(f"s{i}").alias("std"), F.col(f"lo{i}").cast("double").alias("min")]
        fields += [F.get(F.col(f"q{i}"), j).alias(f"q{int(round(p * 100)):02d}") for j, p in enumerate(probs)]
        fields += [F.col(f"hi{i}").cast("double").alias("max")]
        structs.append(F.struct(*fields))
    return agg.select(_rows(structs)).select("r.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: its Spark type name, non-null count, and the table's row count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(df[c]).alias(f"n{i}") for i, c in enumerate(cols)])
    return agg.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("non_null"), F.col("_rows").alias("rows"))
        for i, c in enumerate(cols)])).select("r.*")


def type_census(df: DataFrame, col: str) -> DataFrame:
    """Count values of a text column by spelling: integer, float, missing or text."""
    return df.groupBy(spelling_kind(col).alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Non-null, distinct and repeated keys, and the rows the repeated keys cover."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("repeated_rows"))


def histogram(df: DataFrame, value: Column | str, bins: int = 10) -> DataFrame:
    """Equal-width histogram between the minimum and the maximum, every bin listed.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds the
    maximum.  Two aggregates: the range, then the counts; the bin list is built
    from ``sequence`` on the one-row range, so empty bins appear with 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bucket = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    counts = (vals.crossJoin(F.broadcast(rng)).groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select("bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                       F.when(F.col("bin") == bins - 1, F.col("hi"))
                       .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def box_summary(df: DataFrame, by: str, value: Column | str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values inside the 1.5-IQR fences, outlier count.

    The quartiles are one grouped aggregate; joining them back and taking
    conditional min/max is a second one.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(by, v.alias("v")).where(F.col("v").isNotNull())
    q = (vals.groupBy(by).agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
         .select(by, F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3")))
    q = q.withColumn("_lf", F.col("q1") - k * (F.col("q3") - F.col("q1"))) \
         .withColumn("_uf", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    inside = (F.col("v") >= F.col("_lf")) & (F.col("v") <= F.col("_uf"))
    return (vals.join(q, by)
            .groupBy(by, "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
                 F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
                 F.count_if(~inside).alias("outliers")))
