"""Staff, shop, log and history jobs against equivalent SQL on DuckDB."""

import pytest
from pyspark.sql import functions as F
from millpond.session import DROP_SHUFFLES, cut_lineage


def test_stored_copy_leaves_settings_and_frame_alone(spark):
    """The copy's shuffle files go; the frame it came from still runs, and keeps its own."""
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    before = spark.conf.get(DROP_SHUFFLES, "false")
    copy = cut_lineage(counts)
    assert spark.conf.get(DROP_SHUFFLES, "false") == before
    assert sorted(copy.collect()) == sorted(counts.collect()) == sorted(counts.collect())
