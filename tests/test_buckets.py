"""Merges into bucketed tables rewrite only what they touch, also after a run that stopped halfway."""

import tempfile

import pytest
from pyspark.sql import functions as F

from millpond.operators import incremental
from millpond.operators.incremental import merge_extracts
from millpond.sources import buckets
from millpond.sources.buckets import BucketedTable

SCHEMA = "id long, value string, at timestamp_ntz"


def newest(stored, new):
    rows = new if stored is None else stored.unionByName(new)
    return rows.groupBy("id").agg(F.max_by(F.struct("value", "at"), F.struct("at", "value")).alias("last")).select("id", "last.*")


def extract(spark, folder, rows, mode="append"):
    """Made-up rows of one extract."""
    spark.createDataFrame(rows, "id long, value string, at string").withColumn("at", F.col("at").cast("timestamp_ntz")) \
        .coalesce(1).write.mode(mode).parquet(folder)


def merged(spark, folder, name):
    return merge_extracts(spark.read.schema(SCHEMA).parquet(folder), lambda raw: raw, F.col("at"), name, ["id"], newest)


def bag(df):
    return sorted((row.id, row.value) for row in df.collect())


def test_a_small_merge_leaves_other_buckets_alone(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 8)
    folder = tempfile.mkdtemp(prefix="buckets-")
    extract(spark, folder, [(i, "old", "2024-01-01") for i in range(500)], "overwrite")
    assert merged(spark, folder, "bucket_test").count() == 500
    before = BucketedTable(spark, "bucket_test", ["id"]).folders
    extract(spark, folder, [(7, "new", "2024-01-02"), (7, "newer", "2024-01-03"), (9000, "added", "2024-01-02")])
    result = dict(bag(merged(spark, folder, "bucket_test")))
    after = BucketedTable(spark, "bucket_test", ["id"]).folders
    assert len(result) == 501 and result[7] == "newer" and result[9000] == "added" and result[8] == "old"
    changed = {bucket for bucket in after if before.get(bucket) != after[bucket]}
    assert 1 <= len(changed) <= 2 and len(before) > 50
    extract(spark, folder, [(8, "late", "2023-12-31")])
    assert dict(bag(merged(spark, folder, "bucket_test")))[8] == "old"


def test_a_run_that_stopped_halfway_is_repeated(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="buckets-")
    extract(spark, folder, [(i, "old", "2024-01-01") for i in range(20)], "overwrite")
    merged(spark, folder, "stopped_test")
    extract(spark, folder, [(3, "new", "2024-01-02")])

    def stop(*_):
        raise OSError("made-up failure while the files are noted")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "publish_table", stop)
        with pytest.raises(OSError):
            merged(spark, folder, "stopped_test")
    assert bag(merged(spark, folder, "stopped_test")) == sorted((i, "new" if i == 3 else "old") for i in range(20))


def test_a_table_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="buckets-")
    extract(spark, folder, [], "overwrite")
    assert merged(spark, folder, "empty_test").columns == ["id", "value", "at"]
    extract(spark, folder, [(1, None, None), (None, "x", "2024-01-01")])
    assert merged(spark, folder, "empty_test").count() == 2
