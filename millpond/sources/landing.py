"""Landing extract files into a raw table with a declared schema.

The rows are counted while they are written (an ``Observation``), so the report
needs no second pass.  Rows that do not fit the schema are never altered: CSV
rows that fail to parse, or hold money with more decimals than its column, are
set aside in a rejects folder and counted; a file whose header lacks or reorders
columns, or a Parquet file that contradicts the schema, stops the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.session import new_run_folder, warehouse_root
from millpond.sources.tables import publish_table

CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class LandingReport:
    """What a landing run wrote."""

    table: str
    landed: int
    rejected: int
    rejects_path: str | None


def read_extract(spark: SparkSession, paths: list[str], schema: T.StructType, fmt: str = "parquet",
                 null_texts: tuple[str, ...] = (), multiline: bool = False) -> DataFrame:
    """Read extract files with a declared schema; CSV keeps rows that do not fit in ``_corrupt_record``.

    In CSV files, empty values and ``null_texts`` are missing values, and ``multiline`` allows line breaks in texts.
    """
    if fmt == "parquet":
        for path in paths:
            missing = set(schema.names) - set(spark.read.parquet(path).columns)
            if missing:
                raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
        return spark.read.schema(schema).parquet(*paths)
    if fmt == "csv":
        # Values are read as text: the CSV reader would round decimals to the declared scale.
        as_text = T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, CORRUPT]])
        text = (spark.read.schema(as_text)
                .option("header", True).option("enforceSchema", False).option("escape", '"').option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT).option("multiLine", multiline).csv(paths))
        row = F.to_json(F.struct(*schema.names))
        if null_texts:
            text = text.withColumns({name: F.when(~F.col(name).isin(*null_texts), F.col(name)) for name in schema.names})
        typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields if f.dataType != T.StringType()}
        misfit = F.lit(False)
        for name, value in typed.items():
            fits = value.isNotNull()
            if isinstance(schema[name].dataType, T.DecimalType):
                fits = F.coalesce(F.col(name).try_cast("decimal(38, 18)") == value, F.lit(False))
            misfit |= F.col(name).isNotNull() & ~fits
        return text.withColumn(CORRUPT, F.coalesce(CORRUPT, F.when(misfit, row))).withColumns(typed)
    raise ValueError(f"unsupported extract format: {fmt}")


def land_extracts(spark: SparkSession, paths: list[str], table: str, schema: T.StructType,
                  fmt: str = "parquet") -> tuple[DataFrame, LandingReport]:
    """Land extract files into ``table``, replacing it as one switch, and report the counts."""
    df = read_extract(spark, paths, schema, fmt)
    rejects_path = None
    rejected = 0
    if fmt == "csv":
        bad = df.where(F.col(CORRUPT).isNotNull())
        rejects_path = new_run_folder(warehouse_root(spark), f"{table}_rejects")
        seen = Observation("rejects")
        bad.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(rejects_path)
        rejected = seen.get["n"]
        df = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    seen = Observation("landed")
    landed_df = publish_table(df.observe(seen, F.count(F.lit(1)).alias("n")), table)
    return landed_df, LandingReport(table, seen.get["n"], rejected, rejects_path)
