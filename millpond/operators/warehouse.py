"""Warehouse modelling: staging, facts, dimensions, merges and change history.

Every model is a pure function from input DataFrames to an output DataFrame;
publishing is separate (:func:`millpond.sources.tables.publish_table`).  Merges
and histories are written so that the result of processing the extracts one at
a time equals the result of processing them together, which lets the batch
query compute the final state in one aggregate instead of a driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.canonical import canonical_country, canonical_status, classify_region
from millpond.functions.common import col_of
from millpond.functions.keys import surrogate_key
from millpond.functions.parsing import iso_date
from millpond.operators import series as S
from millpond.operators.relational import join_small, same_keys
from millpond.session import cut_lineage

STAGING_DATE_LO = dt.date(2024, 1, 1)
STAGING_DATE_HI = dt.date(2025, 12, 31)


def staged_order_filter(raw: DataFrame, date_lo=STAGING_DATE_LO, date_hi=STAGING_DATE_HI) -> Column:
    """Rows kept by staging: both ids, non-negative total, ISO order date in range."""
    d = iso_date(raw["order_date"])
    return (raw["order_id"].isNotNull() & raw["customer_id"].isNotNull()
            & (raw["total_amount"] >= 0)
            & d.between(F.lit(date_lo), F.lit(date_hi)))


def stage_dirty_orders(raw: DataFrame, date_lo=STAGING_DATE_LO, date_hi=STAGING_DATE_HI) -> DataFrame:
    """Stage raw order extracts (no deduplication; one row per kept raw row).

    Adds a surrogate key over (order id, customer id, raw order date), types the
    ids and dates, canonicalises country and status and derives the region from
    the raw country.  A single filter and projection: no shuffle.
    """
    return (raw.where(staged_order_filter(raw, date_lo, date_hi))
            .select(
                surrogate_key(["order_id", "customer_id", "order_date"]).alias("order_sk"),
                F.col("order_id").alias("original_order_id"),
                "customer_id", "email", "phone",
                canonical_country("country").alias("country"),
                canonical_status("status").alias("status"),
                "total_amount", "discount_amount", "refund_amount",
                iso_date("order_date").alias("order_date"),
                iso_date("ship_date").alias("ship_date"),
                classify_region("country").alias("region"),
                "extracted_at"))


def net_profit(total, discount, refund) -> Column:
    """total - discount - refund in exact decimals; NULL if any term is NULL."""
    return col_of(total) - col_of(discount) - col_of(refund)


def fact_earnings(staged: DataFrame) -> DataFrame:
    """Earnings fact: net profit for every staged row and status."""
    return staged.select(
        "original_order_id", "customer_id", "order_date", "status", "region",
        "total_amount", "discount_amount", "refund_amount",
        net_profit("total_amount", "discount_amount", "refund_amount").alias("net_profit"),
        "extracted_at")


def dim_customers(staged: DataFrame) -> DataFrame:
    """Customer dimension from the staged orders, in one aggregate.

    Contact, country and region come from the customer's latest row (greatest
    order date, then extract time, then order id); ``max_by`` keeps the partial
    aggregation map-side, so a customer with millions of orders is no hot spot.
    """
    latest = F.max_by(F.struct("email", "phone", "country", "region"),
                      F.struct("order_date", "extracted_at", "original_order_id"))
    return (staged.groupBy("customer_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").alias("total_spent"))
            .select("customer_id", "_l.email", "_l.phone", "_l.country", "_l.region",
                    "order_count", "total_spent"))


def latest_per_key(df: DataFrame, key, order_cols, value_cols) -> DataFrame:
    """One row per key: the row that is last in ``order_cols`` order (nulls first).

    Expressed as ``max_by`` over structs, an aggregate with a map-side partial
    step, so a hot key is combined before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (df.where(_all_not_null(keys))
            .groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*"))


def _all_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def upsert(target: DataFrame, batch: DataFrame, key, order_cols) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``: matches replaced, new keys inserted.

    Rows with a NULL key never match and are not stored.  Several batch rows for
    one key resolve to the last in ``order_cols`` order.  Re-applying the same
    batch leaves the result unchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = target.columns
    newest = latest_per_key(batch.select(*cols), keys, order_cols, [c for c in cols if c not in keys])
    kept = target.where(_all_not_null(keys)).join(newest.select(*keys), keys, "left_anti")
    return kept.unionByName(newest.select(*cols))


def current_order_state(staged: DataFrame) -> DataFrame:
    """Current state of each order after merging every extract in time order.

    The merge is associative: folding the extracts one by one gives the row with
    the greatest extract time per order id (ties: total amount, then status,
    nulls first, last wins), so the final state is one aggregate.
    """
    cols = ["customer_id", "status", "total_amount", "discount_amount", "refund_amount",
            "order_date", "extracted_at"]
    # The remaining columns only make the choice among full ties repeatable.
    order = ["extracted_at", "total_amount", "status", "customer_id", "discount_amount",
             "refund_amount", "order_date"]
    return latest_per_key(staged, "original_order_id", order, cols)


def scd2_history(df: DataFrame, key, check_cols, order_col: str, tie_cols=(), carry_cols=(),
                 target_rows: int = S.TARGET_SEGMENT_ROWS) -> DataFrame:
    """Type-2 history: a new version whenever a checked column changes.

    Rows of one key are taken in ``order_col`` order; of rows with equal time only
    the last by ``tie_cols`` (nulls first) counts.  The first row opens a version; a
    row whose checked columns differ null-safely from the open version closes it
    and opens another.  Versions carry ``valid_from`` (the opening row's time) and
    ``valid_to`` (the time that closed it, NULL while open), so each key has one
    open version, none has zero length, and neighbours differ.

    Keys are split by size: a key with more than ``target_rows`` rows (there are
    at most rows / target_rows of them) goes through segmented windows
    (:mod:`millpond.operators.series`), every other key through plain windows
    partitioned by key, which are bounded by the same limit.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_col]
    out_cols = keys + [c for c in list(carry_cols) + list(check_cols) if c not in keys]
    values = [c for c in dict.fromkeys(out_cols + list(tie_cols)) if c not in keys + order]
    ties = list(tie_cols) or values
    base = (df.groupBy(*keys, order_col).agg(F.max_by(F.struct(*values), F.struct(*ties)).alias("_last"))
            .select(*keys, order_col, "_last.*").withColumn("_chk", F.struct(*[F.col(c) for c in check_cols])))
    heavy = (base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows)
             .select(*keys))
    heavy = cut_lineage(heavy, "heavy_keys")
    if heavy.isEmpty():
        light_part, heavy_part = base, None
    else:
        light_part = join_small(base, heavy, keys, "left_anti")
        heavy_part = join_small(base, heavy, keys, "left_semi")
    versions = _scd2_windows(light_part, keys, order)
    if heavy_part is not None:
        versions = versions.unionByName(_scd2_segmented(heavy_part, keys, order, order_col, target_rows))
    return versions.select(*out_cols, F.col(order_col).alias("valid_from"), "valid_to")


def _scd2_windows(base: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    opens = (base.withColumn("_prev", F.lag("_chk").over(w))
             .where(F.col("_prev").isNull() | ~F.col("_chk").eqNullSafe(F.col("_prev"))))
    return opens.withColumn("valid_to", F.lead(order[0]).over(w)).drop("_prev")


def _scd2_segmented(base: DataFrame, keys, order, order_col: str, target_rows: int) -> DataFrame:
    seg = S.segment(base, keys, order, target_rows)
    lagged = S.with_lag(seg, keys, order, "_chk", "_prev")
    opens = lagged.where(F.col("_prev").isNull() | ~F.col("_chk").eqNullSafe(F.col("_prev")))
    return S.with_lead(opens, keys, order, order_col, "valid_to").drop("_prev", S.SEG)


def scd2_merge(history: DataFrame, batch: DataFrame, key, check_cols, time_col: str,
               tie_cols=(), carry_cols=()) -> DataFrame:
    """Apply one snapshot run to a stored history (pure function of old state and batch).

    The batch's rows are appended to the open versions' state and the history is
    recomputed only for the keys the batch touches; closed versions of other
    keys pass through untouched.  Running the same batch twice changes nothing.
    A late row opens its version between the stored ones; as these leave out rows
    that changed nothing, a batch with late rows must hold all rows of their keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hist_cols = history.columns
    untouched = same_keys(history, batch, keys, "left_anti")
    touched_hist = same_keys(history, batch, keys, "left_semi")
    # Versions become rows again: one row per version start, then the batch rows.
    as_rows = touched_hist.select(*keys, *[c for c in hist_cols if c not in keys + ["valid_from", "valid_to"]],
                                  F.col("valid_from").alias(time_col))
    rows = as_rows.unionByName(batch.select(*as_rows.columns))
    rebuilt = scd2_history(rows, keys, check_cols, time_col, tie_cols, carry_cols)
    return untouched.unionByName(rebuilt.select(*hist_cols))


def incremental_load_days(staged: DataFrame, date_col: str, load_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Rows a day-by-day incremental load with a high-water mark would take.

    ``stored`` is the table that earlier runs left, with its own greatest date.

    Runs are the load dates in order.  The first run takes everything it sees; a
    later run takes only rows dated strictly after the greatest date already in
    the table.  That mark before run ``d`` is the greatest date loaded before
    ``d``, so every run's choice follows from a small per-day aggregate -- no
    sequential loop over the days is needed.
    """
    day = F.to_date(F.col(load_col))
    per_day = (staged.groupBy(day.alias("_day")).agg(F.max(date_col).alias("_day_max")))
    w = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    reached = None if stored is None else stored.agg(F.max(date_col)).first()[0]
    first_run = F.lit(False) if reached else F.row_number().over(Window.orderBy("_day")) == 1
    marks = per_day.select("_day", F.greatest(F.max("_day_max").over(w), F.lit(reached).cast("date")).alias("_mark"),
                           first_run.alias("_first_run"))
    taken = (staged.withColumn("_day", day).join(F.broadcast(marks), "_day")
             .where(F.col("_first_run") | (F.col(date_col) > F.col("_mark"))))
    return taken.drop("_day", "_mark", "_first_run")


def incremental_rows(source: DataFrame, target: DataFrame | None, col: str) -> DataFrame:
    """Rows of ``source`` newer than the target's high-water mark on ``col``.

    An absent or empty target counts as a first run and takes everything.  The
    mark is read as one value and applied as a literal filter, so the source scan
    can prune files and row groups by it.
    """
    if target is None:
        return source
    mark = target.agg(F.max(col)).first()[0]
    return source if mark is None else source.where(F.col(col) > F.lit(mark))


def star_schema(staged: DataFrame) -> dict[str, DataFrame]:
    """Order star schema: a fact of measures and keys with customer, date and region dimensions.

    Dimension keys are hashes of their natural keys, so the fact is built with the
    same projection and never joins back to the dimensions.
    """
    fact = staged.select(
        "order_sk",
        surrogate_key(["customer_id"]).alias("customer_key"),
        (F.year("order_date") * 10000 + F.month("order_date") * 100
         + F.dayofmonth("order_date")).cast("int").alias("date_key"),
        surrogate_key(["region"]).alias("region_key"),
        "original_order_id", "status",
        "total_amount", "discount_amount", "refund_amount",
        net_profit("total_amount", "discount_amount", "refund_amount").alias("net_profit"),
        "extracted_at")
    customers = dim_customers(staged).withColumn("customer_key", surrogate_key(["customer_id"]))
    dates = (staged.select("order_date").distinct()
             .select((F.year("order_date") * 10000 + F.month("order_date") * 100
                      + F.dayofmonth("order_date")).cast("int").alias("date_key"),
                     F.col("order_date").alias("date"),
                     F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                     F.month("order_date").alias("month"), F.dayofmonth("order_date").alias("day"),
                     F.dayofweek("order_date").alias("day_of_week")))
    regions = (staged.select("region").distinct()
               .select(surrogate_key(["region"]).alias("region_key"), "region"))
    return {"fact_orders": fact, "dim_customer": customers, "dim_date": dates, "dim_region": regions}
