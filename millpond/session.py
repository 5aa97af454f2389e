"""Session settings and shared storage locations.

Jobs never invent machine-local folders: lineage is cut in the folder named by
``spark.checkpoint.dir`` and published tables live under
``spark.sql.warehouse.dir``.  Both are read from the running session.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps, ANSI
# arithmetic, adaptive execution with skew splitting for joins on hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Batches of long texts stay small in Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16777216",
    "spark.ui.enabled": "false",
}

# Largest per-key summary (rows) that a job will broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str | None = None, app_name: str = "millpond",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Raises when ``spark.checkpoint.dir`` is unset: a job that must survive the
    loss of an executor needs a folder every node can read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage "
                           "or keep streaming state need a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which published tables are written."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(root: str, name: str) -> str:
    """A fresh, unique folder below ``root`` for one run of one job."""
    return f"{root}/{name}/run-{uuid.uuid4().hex}"


# Spark deletes a query's shuffle files when the query ends, not at some later garbage collection.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that cut_lineage made inside the current ``temporary_copies`` block.
_made: ContextVar[list[str] | None] = ContextVar("stored_copies", default=None)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[list[str]]:
    """Delete, at the end of the block, the copies that ``cut_lineage`` stored inside it.

    For jobs that have written their result elsewhere by then: a DataFrame that
    still reads such a copy no longer works after the block.  Gives the list of
    their folders; those taken off it are kept.
    """
    folders: list[str] = []
    token = _made.set(folders)
    try:
        yield folders
    finally:
        _made.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Jobs that run inside the block read and shuffle a few megabytes per task, however large their input.

    Sorts and hash tables of well-compressed rows take many times their size on disk.  ``partitions``
    is the least number that a shuffle starts with.
    """
    conf = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
            "spark.sql.shuffle.partitions": str(max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))))}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later stages restart from the stored files, not from the source scan, when
    an executor is lost, and every branch of a plan that reads the copy reads
    only the columns it needs.  Each call writes to a fresh folder, which stays
    until the caller removes it or the surrounding ``temporary_copies`` block ends.
    """
    spark = df.sparkSession
    path = new_run_folder(checkpoint_root(spark) + "/tables", name)
    if (made := _made.get()) is not None:
        made.append(path)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        # The setting counts when a frame is made, and only this one runs under it: ``df`` may run again.
        df.select("*").write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def store_result(spark: SparkSession, build: Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """Store what ``build`` returns as ``cut_lineage`` does, then delete the copies made on the way to it.

    The result stays until the caller removes it or a surrounding ``temporary_copies`` block ends.
    """
    outer = _made.get()
    with temporary_copies(spark) as made:
        result = cut_lineage(build(), name)
        path = made.pop()
    if outer is not None:
        outer.append(path)
    return result
