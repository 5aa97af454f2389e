"""Stored tables that take in one extract after another and remember which files they hold."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.operators.relational import same_keys
from millpond.sources.buckets import BucketedTable
from millpond.sources.tables import publish_table

# What tells a source file from others, and from an earlier file of its name.
_FILE = ["file_path", "file_size", "file_modification_time"]


def stored_name(name: str, data_dir: str) -> str:
    """Name of the stored table for one source folder."""
    return f"{name}_{zlib.crc32(data_dir.encode()):08x}"


Merge = Callable[[DataFrame | None, DataFrame], DataFrame]
Choice = Callable[[DataFrame | None, DataFrame, DataFrame | None], tuple[DataFrame | None, DataFrame]]


def merge_extracts(raw: DataFrame, stage: Callable[[DataFrame], DataFrame], time: Column, table: str, keys: list[str],
                   merge: Merge, choose: Choice | None = None) -> DataFrame:
    """Merge the files of ``raw`` that are not in ``table`` yet, whatever times their rows have.

    The table is kept in buckets by ``keys``; ``merge`` gets the stored rows of the
    buckets that the new rows touch (None before the first run) and the new rows,
    and only these buckets are written anew.  When some rows are not later in
    ``time`` than all merged before, it gets all rows of the new rows' keys: a late
    row can bring back rows that the stored table no longer shows.

    ``choose`` may take that choice over.  From the whole stored table, the new
    rows, and all rows if late ones are among them, it returns the stored table
    (None to build it anew) and the rows to merge.

    The new state is written first, then readers are switched to it, and last the
    files are noted.  A run that stops in between merges the same files again, as
    does a file that was rewritten, so ``merge`` must not mind seeing a row twice.
    """
    spark, progress, stored = raw.sparkSession, f"{table}_files", BucketedTable(raw.sparkSession, table, keys)
    files = raw.select(*[f"_metadata.{part}" for part in _FILE]).distinct()
    merged = every = None
    new = stage(raw)
    if stored.exists and spark.catalog.tableExists(progress):
        merged = spark.table(progress)
        files = files.join(merged, _FILE, "left_anti")
        paths = [row.file_path for row in files.collect()]
        if not paths:
            return spark.table(table)
        new = stage(raw.where(F.col("_metadata.file_path").isin(paths)))
        reached = F.lit(merged.agg(F.max("merged_up_to")).first()[0])
        if not new.where(F.coalesce(time <= reached, F.lit(True))).isEmpty():
            every = stage(raw)
    noted = files.join(F.broadcast(new.agg(F.max(time).alias("merged_up_to"))))
    known = None if merged is None else stored.read()
    known, rows = choose(known, new, every) if choose else (known, _rows_of_touched_keys(new, every, keys))
    touched = None if known is None else stored.touched(rows)
    if touched is None or touched >= stored.folders.keys():
        result = stored.replace(merge(known, rows), expected_rows=raw.count())
    else:
        result = stored.replace(merge(stored.read(touched), rows), touched)
    publish_table(noted if merged is None else merged.unionByName(noted), progress)
    return result


def _rows_of_touched_keys(new: DataFrame, every: DataFrame | None, keys: list[str]) -> DataFrame:
    """The new rows, or all rows of their keys when late ones are among them."""
    return new if every is None else same_keys(every, new, keys, "left_semi")
