"""Stored tables in key buckets, so that a merge rewrites only the buckets it touches.

Rows are dealt out by a hash of their keys, and each bucket is one folder.  New
states go to fresh folders; the view that readers use names the current folder of
every bucket, so replacing the view switches all of them at once.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.session import warehouse_root
from millpond.sources.tables import quoted

BUCKET_ROWS = 1_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 8, 1024


class BucketedTable:
    """The table ``name``, whose rows are dealt out by ``keys``."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str]):
        self.spark, self.name, self.keys = spark, name, keys
        self.root = f"{warehouse_root(spark)}/{name}"
        self.exists = spark.catalog.tableExists(name)
        self.buckets = FEWEST_BUCKETS
        self.folders: dict[int, str] = {}  # below the root
        if self.exists:
            text = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").where("col_name = 'View Text'").first().data_type
            for folder, buckets, bucket in re.findall(r"(run-\w+/of-(\d+)/bucket=(\d+))", text):
                self.folders[int(bucket)], self.buckets = folder, int(buckets)

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """Buckets that hold the keys of ``rows``."""
        return {row.bucket for row in rows.select(self.bucket().alias("bucket")).distinct().collect()}

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The stored rows, of all buckets or of some."""
        whole = self.spark.table(self.name)
        if buckets is None:
            return whole
        folders = [f"{self.root}/{self.folders[bucket]}" for bucket in sorted(buckets & self.folders.keys())]
        return self.spark.read.schema(whole.schema).parquet(*folders) if folders else whole.limit(0)

    def replace(self, rows: DataFrame, buckets: set[int] | None = None, expected_rows: int = 0) -> DataFrame:
        """Make ``rows`` the content of ``buckets`` and switch readers to it.

        When it is that of the whole table (None), the number of buckets follows ``expected_rows``.
        """
        if buckets is None:
            self.buckets = min(max(expected_rows // BUCKET_ROWS, FEWEST_BUCKETS), MOST_BUCKETS)
        run = f"run-{uuid.uuid4().hex}"
        part = f"{run}/of-{self.buckets}"
        # Rebalancing gives small buckets one file and splits large ones over several tasks.
        rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket") \
            .write.partitionBy("bucket").parquet(f"{self.root}/{part}")
        files = self.spark.read.schema("bucket int").parquet(f"{self.root}/{part}").inputFiles()
        kept = {} if buckets is None else {bucket: at for bucket, at in self.folders.items() if bucket not in buckets}
        self.folders = kept | {int(bucket): f"{part}/bucket={bucket}" for bucket in re.findall(r"/bucket=(\d+)/", "\n".join(files))}
        folders = [self.folders[bucket] for bucket in sorted(self.folders)]
        if not folders:  # readers still see the columns
            rows.limit(0).write.parquet(f"{self.root}/{run}/no-rows")
            folders = [f"{run}/no-rows"]
        self.spark.sql(f"CREATE OR REPLACE VIEW {quoted(self.name)} AS SELECT * FROM parquet.`{self.root}/{{{','.join(folders)}}}`")
        self.exists = True
        return self.spark.table(self.name)
