"""Raw tables that grow by one delivery of CSV files after another, with rows numbered 1, 2, 3 and so on.

Each run writes its rows, the list of files they come from and the records it set
aside below one new folder.  The view that readers use names the folders of all
finished runs, so replacing it takes in a run's rows and files at once.  A run that
stops before leaves no trace in the table: the next one takes the same files and
gives the same numbers.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpond.operators.relational import join_small
from millpond.session import cut_lineage, temporary_copies, warehouse_root
from millpond.sources.landing import CORRUPT, read_extract
from millpond.sources.tables import quoted

NULL_TEXTS = ("NULL", "NA", "NaN")

# Views over the parts of every run: the name's ending and the folder.  The first one decides which runs count.
_PARTS = {"": "rows", "_files": "files", "_rejects": "rejects"}


def append_csv_files(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                     null_texts: tuple[str, ...] = NULL_TEXTS) -> DataFrame:
    """Append the CSV files below ``folder`` that are not in ``table`` yet, oldest date first, and return the table.

    A file's date is the last ``YYYY-MM-DD`` in its path.  ``row_id`` has no gap, and
    follows the files' dates within a run; files that arrive late are added at the end.
    Records that do not fit ``schema`` go to ``<table>_rejects``; ``<table>_files`` gives the
    landed and rejected rows of every file.  Texts may hold line breaks, so a file is read by one
    task: deliver large days as several files.
    """
    root, runs = f"{warehouse_root(spark)}/{table}", _finished_runs(spark, table)
    with temporary_copies(spark):
        files = _files_below(spark, folder)
        if runs:
            files = files.join(_read(spark, root, runs, "files"), "path", "left_anti")
        files = cut_lineage(files, "new_files")
        new = files.select("path", "file_date").collect()
        if not new:
            if not runs:
                raise FileNotFoundError(f"{folder} holds no CSV files")
            return spark.table(table)
        if undated := [row.path for row in new if row.file_date is None]:
            raise ValueError(f"no date in the path of {undated[0]}")

        run = f"{root}/run-{uuid.uuid4().hex}"
        records = read_extract(spark, [row.path for row in new], schema, "csv", null_texts, multiline=True) \
            .select("*", F.col("_metadata.file_path").alias("_file"))
        records.where(F.col(CORRUPT).isNotNull()).select("_file", F.col(CORRUPT).alias("record")).write.parquet(f"{run}/rejects")
        # Within a task rows are numbered as they come, so those of one file follow each other.
        rows = cut_lineage(records.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
                           .withColumns({"_place": F.monotonically_increasing_id(), "_task": F.spark_partition_id()}), "new_rows")
        pieces = rows.groupBy("_file", "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows")) \
            .join(F.broadcast(files.select("_file", "file_date")), "_file")
        landed = _read(spark, root, runs, "files").agg(F.sum("landed_rows")).first()[0] if runs else 0
        before = F.sum("_rows").over(Window.orderBy("file_date", "_file", "_task")) - F.col("_rows")  # one row per file
        starts = pieces.withColumn("_start", before + F.lit(landed + 1)).drop("_rows")
        join_small(rows, starts, ["_file", "_task"]) \
            .select((F.col("_start") + F.col("_place") - F.col("_first")).alias("row_id"), "file_date", *schema.names) \
            .write.parquet(f"{run}/rows")

        counts = pieces.groupBy("_file").agg(F.sum("_rows").alias("landed_rows"))
        rejected = spark.read.parquet(f"{run}/rejects").groupBy("_file").agg(F.count("*").alias("rejected_rows"))
        files.join(counts, "_file", "left").join(rejected, "_file", "left").na.fill(0) \
            .select("path", "file_date", "landed_rows", "rejected_rows").write.parquet(f"{run}/files")
    runs.append(run.rsplit("/", 1)[1])
    for ending, part in _PARTS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(table + ending)} AS SELECT * FROM parquet.`{_path(root, runs, part)}`")
    return spark.table(table)


def _files_below(spark: SparkSession, folder: str) -> DataFrame:
    """Path and date of every CSV file; contents are not read."""
    day = F.regexp_extract("path", r".*(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder) \
        .select("path", F.col("_metadata.file_path").alias("_file"), day.alias("file_date"))


def _finished_runs(spark: SparkSession, table: str) -> list[str]:
    if not spark.catalog.tableExists(table):
        return []
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").where("col_name = 'View Text'").first().data_type
    return re.search(r"/\{([^{}]*)\}/rows", text)[1].split(",")


def _path(root: str, runs: list[str], part: str) -> str:
    return f"{root}/{{{','.join(runs)}}}/{part}"


def _read(spark: SparkSession, root: str, runs: list[str], part: str) -> DataFrame:
    return spark.read.parquet(_path(root, runs, part))
