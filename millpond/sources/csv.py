"""Headered CSV files: reading with missing-value tokens, and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that means "missing" in hand-made CSV files.
NULL_TOKENS = ("", "NULL", "NA", "NaN")

READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false"}


def csv_scan(spark: SparkSession, paths, schema: T.StructType | None = None,
             null_tokens=NULL_TOKENS, infer: bool = False) -> DataFrame:
    """Read headered CSV files, turning every missing-value token into NULL.

    Fields are read as text first (Spark's ``nullValue`` takes one token only),
    the tokens are nulled, and then each column is cast to ``schema`` -- a value
    that does not fit fails the job (ANSI cast).  Without a schema the columns
    stay text, unless ``infer`` asks for one more pass to infer types.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.options(**READ_OPTIONS).csv(paths)
    tokens = list(null_tokens)
    cleaned = text.select(*[F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c)
                            for c in text.columns])
    if schema is not None:
        return cleaned.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if infer:
        inferred = spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(paths).schema
        return cleaned.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in inferred.fields])
    return cleaned


def csv_write(df: DataFrame, path: str) -> None:
    """Write headered CSV with doubled-quote escaping and empty fields for NULL to a new folder."""
    df.write.options(header="true", escape='"', quote='"', nullValue="",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").mode("errorifexists").csv(path)
