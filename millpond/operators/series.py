"""Ordered per-key series operations that stay parallel when one key is huge.

A window partitioned only by the series key (say ``machine_id``) puts the whole
series in one task; with one machine holding a third of all rows that task would
hold a third of the table.  These operators therefore cut every series into
segments of about ``target_rows`` rows, run the window per (key, segment), and
stitch the segments together with small per-segment tables:

* the last row / last present value of each segment, carried to the next one
  (lag, forward fill, backward fill, interpolation),
* per-segment row counts and sums, accumulated over the preceding segments
  (global row positions, running sums).

The per-segment tables hold one row per segment, so their windows -- still
partitioned by key -- see ``rows / target_rows`` rows for a busy key.

Every operator expects the frame produced by :func:`segment` and requires that
the order columns form a total order within the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.session import cut_lineage, small_tasks

SEG = "_seg"
TARGET_SEGMENT_ROWS = 200_000
MOST_SEGMENTS = 20_000  # beyond, segments grow
_EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def segment(df: DataFrame, by: list[str], order: list, target_rows: int = TARGET_SEGMENT_ROWS,
            sized_by: DataFrame | None = None) -> DataFrame:
    """Add ``_seg``, which numbers stretches of about ``target_rows`` rows in (key, series) order, and store the result.

    Spark's range partitioning places the borders at quantiles of a sample, so bursts
    and far-off timestamps do not matter: a dense series is cut often, and many
    sparse ones share a segment.  Rows equal in all of ``order`` stay together.  The
    copy in the checkpoint folder serves all windows and per-segment tables that
    follow.  ``sized_by`` may name a frame with about as many rows that is cheaper to count.
    """
    parts = min((df if sized_by is None else sized_by).count() // target_rows + 1, MOST_SEGMENTS)
    if parts == 1:
        return cut_lineage(df.withColumn(SEG, F.lit(0)), "segments")
    with small_tasks(df.sparkSession, parts):
        return cut_lineage(df.repartitionByRange(parts, *by, *order).withColumn(SEG, F.spark_partition_id()), "segments")


def _spread(df: DataFrame, by) -> DataFrame:
    """Deal the segments to twice as many tasks, so what a task sorts does not grow with the table."""
    last = df.agg(F.max(SEG)).first()[0]
    return df.repartition(2 * (last + 1), *by, SEG) if last else df


def page(df: DataFrame, order: list, start: int, size: int, out: str = "position",
         target_rows: int = TARGET_SEGMENT_ROWS) -> DataFrame:
    """Rows ``start`` to ``start + size`` (exclusive, from 0) of the whole frame in ``order``.

    Row counts per segment show where the page lies; only segments that reach into
    it are sorted.
    """
    cut = segment(df, [], order, target_rows)
    before = F.sum("_n").over(Window.orderBy(SEG)) - F.col("_n")
    wanted = cut.groupBy(SEG).agg(F.count("*").alias("_n")).withColumn("_before", before) \
        .where((F.col("_before") < start + size) & (F.col("_before") + F.col("_n") > start)).drop("_n")
    position = F.col("_before") + F.row_number().over(_local([], order)) - 1
    return cut.join(F.broadcast(wanted), SEG).withColumn(out, position) \
        .where((F.col(out) >= start) & (F.col(out) < start + size)).drop(SEG, "_before")


def _order(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _local(by, order) -> Window:
    return Window.partitionBy(*by, SEG).orderBy(*_order(order))


def _over_segments(by) -> Window:
    return Window.partitionBy(*by).orderBy(SEG)


def _order_struct(order) -> Column:
    # A single order column is compared directly, which keeps aggregates hash-based.
    cols = _order(order)
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def _attach(df: DataFrame, seg_table: DataFrame, by) -> DataFrame:
    # Both sides are partitioned by (key, segment): the big side keeps its layout.
    return df.join(seg_table, [*by, SEG], "left")


def with_lag(df: DataFrame, by, order, value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row of the key's series (NULL on the first row)."""
    wl = _local(by, order)
    seg_last = (df.groupBy(*by, SEG).agg(F.max_by(F.col(value), _order_struct(order)).alias("_last"))
                .withColumn("_carry", F.lag("_last").over(_over_segments(by))).drop("_last"))
    local = _spread(df, by).withColumn("_rn", F.row_number().over(wl)).withColumn("_lag", F.lag(value).over(wl))
    return (_attach(local, seg_last, by)
            .withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_rn", "_lag", "_carry"))


def with_lead(df: DataFrame, by, order, value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the next row of the key's series (NULL on the last row)."""
    wl = _local(by, order)
    seg_first = (df.groupBy(*by, SEG).agg(F.min_by(F.col(value), _order_struct(order)).alias("_first"))
                 .withColumn("_carry", F.lead("_first").over(_over_segments(by))).drop("_first"))
    local = (_spread(df, by).withColumn("_is_last", F.lead(F.lit(1)).over(wl).isNull())
             .withColumn("_lead", F.lead(value).over(wl)))
    return (_attach(local, seg_first, by)
            .withColumn(out, F.when(F.col("_is_last"), F.col("_carry")).otherwise(F.col("_lead")))
            .drop("_is_last", "_lead", "_carry"))


def with_position(df: DataFrame, by, order, out: str = "pos", total_out: str | None = None) -> DataFrame:
    """``out`` = 1-based position of the row in its key's series; ``total_out`` = the series length."""
    wl = _local(by, order)
    offsets = (df.groupBy(*by, SEG).agg(F.count(F.lit(1)).alias("_c"))
               .withColumn("_off", F.coalesce(F.sum("_c").over(
                   _over_segments(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    if total_out:
        offsets = offsets.withColumn(total_out, F.sum("_c").over(Window.partitionBy(*by)))
    offsets = offsets.drop("_c")
    local = _spread(df, by).withColumn("_rn", F.row_number().over(wl))
    return (_attach(local, offsets, by).withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off"))


def with_running_sum(df: DataFrame, by, order, value: Column, out: str) -> DataFrame:
    """``out`` = running sum of ``value`` over the key's series up to and including the row."""
    wl = _local(by, order).rowsBetween(Window.unboundedPreceding, 0)
    seg_sum = (df.groupBy(*by, SEG).agg(F.sum(value).alias("_s"))
               .withColumn("_prior", F.coalesce(F.sum("_s").over(
                   _over_segments(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_s"))
    local = _spread(df, by).withColumn("_run", F.sum(value).over(wl))
    return (_attach(local, seg_sum, by).withColumn(out, F.col("_prior") + F.col("_run"))
            .drop("_run", "_prior"))


def lag_diff(df: DataFrame, by, order, value: str, out: str = "diff", fill: float = 0.0) -> DataFrame:
    """Current minus previous value in the key's series; ``fill`` on the first row or a missing side."""
    lagged = with_lag(df, by, order, value, "_prev")
    return lagged.withColumn(out, F.coalesce(F.col(value) - F.col("_prev"), F.lit(fill))).drop("_prev")


def with_neighbours(df: DataFrame, by, order, value: str, axis: str | None = None) -> DataFrame:
    """Add ``_prev`` and ``_next``: the nearest present ``value`` at or before, and at or after, each row.

    Both are structs of a place ``x`` and the value ``y``; ``_x`` is the row's own
    place.  Places are those of ``axis``, or row positions in the series.  One
    small table with a row per segment carries positions and both neighbours.
    """
    df = _spread(df, by).withColumn("_rn", F.row_number().over(_local(by, order)))
    place = F.col(axis or "_rn").cast("double")
    point = F.when(F.col(value).isNotNull(), F.struct(place.alias("x"), F.col(value).alias("y")))
    when_present = F.when(F.col(value).isNotNull(), _order_struct(order))
    earlier = _over_segments(by).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*by).orderBy(F.col(SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)

    def moved(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct((F.col(f"{c}.x") + F.col("_off")).alias("x"), F.col(f"{c}.y").alias("y")))

    offset = F.lit(0) if axis else F.coalesce(F.sum("_c").over(earlier), F.lit(0))
    segments = df.groupBy(*by, SEG).agg(F.count(F.lit(1)).alias("_c"), F.min_by(point, when_present).alias("_first"),
                                        F.max_by(point, when_present).alias("_last")) \
        .withColumn("_off", offset) \
        .select(*by, SEG, "_off", F.last(moved("_last"), ignorenulls=True).over(earlier).alias("_before"),
                F.last(moved("_first"), ignorenulls=True).over(later).alias("_after"))
    back = Window.partitionBy(*by, SEG).orderBy(*[c.desc() for c in _order(order)])
    local = df.withColumn("_x", place) \
        .withColumn("_prev", F.last(point, ignorenulls=True).over(_local(by, order).rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_next", F.last(point, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    return _attach(local, segments, by) \
        .withColumn("_x", F.col("_x") + F.col("_off")) \
        .withColumn("_prev", F.coalesce(moved("_prev"), F.col("_before"))) \
        .withColumn("_next", F.coalesce(moved("_next"), F.col("_after"))) \
        .drop("_rn", "_off", "_before", "_after")


def between_neighbours() -> Column:
    """The value on the line between ``_prev`` and ``_next``; NULL where one of them is missing."""
    share = F.try_divide(F.col("_x") - F.col("_prev.x"), F.col("_next.x") - F.col("_prev.x"))
    return F.col("_prev.y") + (F.col("_next.y") - F.col("_prev.y")) * share


def interpolate(df: DataFrame, by, order, value: str, out: str) -> DataFrame:
    """Linear interpolation of missing ``value`` by row position between its present neighbours.

    Leading gaps stay NULL; trailing gaps repeat the last present value.
    """
    return with_neighbours(df, by, order, value) \
        .withColumn(out, F.coalesce(F.col(value), between_neighbours(), F.col("_prev.y"))) \
        .drop("_prev", "_next", "_x")


def rolling_mean(df: DataFrame, by, order, value: str, n: int, min_periods: int, out: str,
                 block_rows: int = TARGET_SEGMENT_ROWS) -> DataFrame:
    """Mean of the present values among the current and ``n - 1`` previous rows.

    NULL unless at least ``min_periods`` values are present.  A series is cut by
    position into blocks of ``block_rows``; the last ``n - 1`` rows of a block also
    open the next one, so a plain row window inside each block sees all it needs.
    """
    width = max(block_rows, n)
    pos = F.col("_pos")
    blocks = F.sequence(F.floor(pos / width), F.floor((pos + n - 1) / width))
    rows = Window.partitionBy(*by, "_block").orderBy("_pos").rowsBetween(1 - n, 0)
    return with_position(df, by, order, "_pos").withColumn("_block", F.explode(blocks)) \
        .withColumn(out, F.when(F.count(value).over(rows) >= min_periods, F.avg(value).over(rows))) \
        .where(F.col("_block") == F.floor(pos / width)).drop("_pos", "_block")


def context_rows(df: DataFrame, by, order, flag: Column, k: int, keep: list[str]) -> DataFrame:
    """For every flagged row, the rows ``-k .. +k`` positions away in the same series.

    Positions past either end of the series produce no row.  Flagged rows fan out
    to their ``2k + 1`` target positions and meet the series on (key, position).
    """
    df = with_position(df, by, order, "_pos").withColumn("_flag", flag)
    hits = (df.where(F.col("_flag"))
            .select(*by, F.col("reading_id").alias("flag_reading_id"), F.col("_pos").alias("_fpos"),
                    F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("offset"))
            .withColumn("_pos", F.col("_fpos") + F.col("offset")))
    return (hits.join(df.select(*by, "_pos", *[c for c in keep if c not in by]), [*by, "_pos"], "inner")
            .select("flag_reading_id", F.col("offset").cast("int").alias("offset"), *keep))


def sessions(df: DataFrame, by, ts: str, gap_seconds: int, peak: str | None = None) -> DataFrame:
    """Sessions per key: a new one at the first row and after every silence longer than the gap.

    One row per session with its first and last timestamp, the row count and, if
    asked for, the greatest ``peak``.  Rows within one slot of the gap's length always share
    a session, so they are combined before the shuffle; what is left per key grows
    with the time covered, not with the density of its series.
    """
    gap, micros = gap_seconds * 1_000_000, epoch_micros(ts)
    top = [] if peak is None else [F.max(peak).alias(f"peak_{peak}")]
    slots = df.groupBy(*by, (micros - F.pmod(micros, F.lit(gap))).alias("_slot")) \
        .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("readings"), *top)
    order = Window.partitionBy(*by).orderBy("_slot")
    silence = F.timestamp_diff("MICROSECOND", F.lag("session_end").over(order), F.col("session_start"))
    starts = slots.withColumn("_start", F.coalesce(silence > gap, F.lit(True)).cast("long"))
    return starts.withColumn("_session", F.sum("_start").over(order)).groupBy(*by, "_session") \
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("readings").alias("readings"), *[F.max(c).alias(c) for c in slots.columns if c.startswith("peak_")]) \
        .drop("_session")
