"""Streaming jobs over folders of landed files.

Each job reads its source folder as a file stream with a declared schema (files
are taken oldest first, so the stream follows landing order), appends what every
micro-batch gives to a table that readers collapse, and keeps its progress in a
checkpoint folder.  ``trigger(availableNow=True)`` drains what
has landed and stops; a later run with the same checkpoint resumes with the
files that arrived since.  All files of a run form one micro-batch, however many
there are; ``max_files_per_trigger`` cuts a long backlog into several.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.common import present, without_sentinel
from millpond.operators import warehouse as W
from millpond.operators.series import epoch_micros
from millpond.sources.tables import MACHINES, RAW_ORDERS, SENSOR_READINGS
from millpond.streaming.merge import append_best, read_collapsed, read_if_exists

READING_KEY = ["machine_id", "ts"]
READING_COLUMNS = [f.name for f in SENSOR_READINGS.fields]
LATE_AFTER_HOURS = 24


def _run(stream_df: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream_df.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _source(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    # Landing zones often nest files in per-day folders; take every file below the folder.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("ts_date", F.to_date("ts"))


def land_readings(spark: SparkSession, feed: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the sensor feed into a clean table: one row per (machine_id, ts), smallest reading_id.

    Repeated deliveries and re-sent readings never add a second row for a key;
    late readings are kept however late.  The table is partitioned by reading date.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_best(_with_day(batch), table, READING_KEY, ["reading_id"], "min", ["ts_date"])

    _run(_source(spark, feed, SENSOR_READINGS, max_files_per_trigger), handle, checkpoint)
    return clean_readings(spark, table)


def clean_readings(spark: SparkSession, table: str) -> DataFrame:
    """The landed clean reading table, one row per (machine_id, ts)."""
    return read_collapsed(spark, table, READING_KEY, ["reading_id"], "min", READING_COLUMNS)


def limit_alerts(spark: SparkSession, feed: str, machines_path: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every streamed reading above its machine's limit, once per reading_id.

    The machine register is a static lookup joined to each micro-batch.
    """
    limits = spark.read.schema(MACHINES).parquet(machines_path).select("machine_id", "max_temp")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        t = present("temperature")
        hits = (batch.join(limits, "machine_id")
                .where(t.isNotNull() & F.col("max_temp").isNotNull() & (t > F.col("max_temp")))
                .select("reading_id", "machine_id", "ts", "temperature", "max_temp",
                        (F.col("temperature") - F.col("max_temp")).alias("excess")))
        append_best(hits, table, ["reading_id"], ["reading_id"], "min")

    _run(_source(spark, feed, SENSOR_READINGS, max_files_per_trigger), handle, checkpoint)
    return alerts(spark, table)


def alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alert table, one row per reading_id."""
    cols = ["reading_id", "machine_id", "ts", "temperature", "max_temp", "excess"]
    out = read_collapsed(spark, table, ["reading_id"], ["reading_id"], "min", cols)
    return out if out is not None else spark.createDataFrame([], "reading_id bigint, machine_id string, "
                                                             "ts timestamp_ntz, temperature double, "
                                                             "max_temp double, excess double")


def hourly_machine_means(spark: SparkSession, feed: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, late_after_hours: int = LATE_AFTER_HOURS,
                         feed_disorder: str = "1 day") -> DataFrame:
    """Maintain hourly mean temperature per machine, ignoring readings landing over a day late.

    Of every machine and hour, Spark's state store holds the accepted readings (one per
    time, smallest reading_id) until no reading of that hour can be on time any more;
    then it drops them.  Each micro-batch appends the hours that it touched, stamped
    with the batch id.  The files of one micro-batch may hold readings in any order;
    ``feed_disorder`` says how far micro-batches may depart from landing order.
    """
    late = F.expr(f"INTERVAL {late_after_hours} HOURS")

    def append(cells: DataFrame, epoch_id: int) -> None:
        cells.withColumn("batch_id", F.lit(epoch_id).cast("long")).write.mode("append").parquet(f"{table}/hours")

    def update(key, batches, state):
        return _update_hour(key, batches, state, late_after_hours)

    readings = _source(spark, feed, SENSOR_READINGS, max_files_per_trigger) \
        .where(F.col("ingested_at") <= F.col("ts") + late) \
        .select("machine_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"), epoch_micros("ts").alias("time"),
                "reading_id", without_sentinel("temperature", -999.0).alias("temperature"),
                F.col("ingested_at").cast("timestamp").alias("landed")) \
        .withWatermark("landed", feed_disorder)
    cells = readings.groupBy("machine_id", "hour_start").applyInPandasWithState(
        update, "machine_id string, hour_start timestamp_ntz, avg_temperature double, readings long",
        "time array<long>, reading_id array<long>, temperature array<double>", "update", "EventTimeTimeout")
    _run(cells, append, checkpoint, "update")
    return hourly_means(spark, table)


def _update_hour(key, batches, state, late_after_hours: int):
    """Take new readings of one machine and hour into its state and give its current mean."""
    if state.hasTimedOut:
        state.remove()
        return
    columns = ["time", "reading_id", "temperature"]
    kept = pd.DataFrame(dict(zip(columns, state.get))) if state.exists else None
    for batch in batches:
        kept = pd.concat([kept, batch[columns]]).sort_values("reading_id").drop_duplicates("time")
    kept = kept.astype({"temperature": float})
    state.update(tuple(kept[column].tolist() for column in columns))
    closes = pd.Timestamp(key[1], tz="UTC") + pd.Timedelta(hours=1 + late_after_hours)
    # Readings that are behind the watermark, yet within the last step it took, still count.
    state.setTimeoutTimestamp(max(int(closes.timestamp() * 1000), state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"machine_id": [key[0]], "hour_start": [key[1]], "avg_temperature": [kept["temperature"].mean()],
                        "readings": [len(kept)]})


def hourly_means(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly means: per (machine, hour) the cell written by the latest batch."""
    cells = read_if_exists(spark, f"{table}/hours")
    if cells is None:
        return spark.createDataFrame([], "machine_id string, hour_start timestamp_ntz, avg_temperature double, "
                                         "readings bigint")
    return (W.latest_per_key(cells, ["machine_id", "hour_start"], ["batch_id", "readings"],
                             ["avg_temperature", "readings"])
            .select("machine_id", "hour_start", "avg_temperature", "readings"))


ORDER_STATE_ORDER = ["extracted_at", "total_amount", "status", "customer_id", "discount_amount",
                     "refund_amount", "order_date"]
ORDER_STATE_COLUMNS = ["original_order_id", "customer_id", "status", "total_amount", "discount_amount",
                       "refund_amount", "order_date", "extracted_at"]


def order_current_state(spark: SparkSession, feed: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply order extracts as they land to a current-state table merged on order id.

    Each micro-batch is staged and merged: an order's row is replaced only by a
    later one (extract time, then total, then status, nulls first), so a replayed
    or reordered batch leaves the table unchanged.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        staged = W.stage_dirty_orders(batch).select(*ORDER_STATE_COLUMNS)
        append_best(staged, table, ["original_order_id"], ORDER_STATE_ORDER, "max")

    _run(_source(spark, feed, RAW_ORDERS, max_files_per_trigger), handle, checkpoint)
    return current_orders(spark, table)


def current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current-state order table, one row per order id."""
    return read_collapsed(spark, table, ["original_order_id"], ORDER_STATE_ORDER, "max", ORDER_STATE_COLUMNS)
