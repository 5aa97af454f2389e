"""Type-2 history and merges: one run per extract gives the same table as one pass."""

from pyspark.sql import functions as F

from millpond.operators import warehouse as W
from millpond.plans import orders as O
from millpond.plans import shop as SH
from millpond.session import cut_lineage

KEY = ["original_order_id", "customer_id", "order_date"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _fold_history(staged, key, checks, time_col, ties, carry, chunks):
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    lo, hi = staged.agg(F.min(t), F.max(t)).first()
    step = (hi - lo) // chunks + 1
    history = None
    for i in range(chunks):
        batch = staged.where((t >= lo + i * step) & (t < lo + (i + 1) * step))
        if history is None:
            history = W.scd2_history(batch, key, checks, time_col, ties, carry)
        else:
            history = W.scd2_merge(history, batch, key, checks, time_col, ties, carry)
        # Each run's history is stored, as the per-extract job stores its table.
        history = cut_lineage(history)
    return history


def test_order_history_replayed_per_extract_equals_one_pass(spark, odd):
    staged = O.staged(spark, odd)
    once = O.order_status_history(spark, odd)
    folded = _fold_history(staged, KEY, ["status", "country"], "extracted_at", ["status", "country"], [], 5)
    assert _rows(folded.select(*once.columns)) == _rows(once)


def test_address_history_replayed_per_load_equals_one_pass(spark, odd):
    staged = SH.stage_orders(SH.orders(spark, odd))
    once = SH.shop_order_address_history(spark, odd)
    folded = _fold_history(staged, ["order_id"], ["ship_city", "ship_country"], "loaded_at",
                           ["ship_city", "ship_country"], ["customer_id", "order_date"], 4)
    assert _rows(folded.select(*once.columns)) == _rows(once)


def test_history_has_one_open_version_and_no_overlap(spark, odd):
    h = O.order_status_history(spark, odd)
    assert h.where("valid_to IS NULL").groupBy(*KEY).count().where("count > 1").count() == 0
    assert h.groupBy(*KEY).count().count() == h.where("valid_to IS NULL").count()
    assert h.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0


def test_rerunning_a_merge_changes_nothing(spark, odd):
    staged = O.staged(spark, odd)
    once = O.order_status_history(spark, odd)
    last_day = staged.agg(F.max(F.to_date("extracted_at"))).first()[0]
    again = W.scd2_merge(once, staged.where(F.to_date("extracted_at") == last_day), KEY,
                         ["status", "country"], "extracted_at", ["status", "country"])
    assert _rows(again.select(*once.columns)) == _rows(once)


def test_upsert_is_idempotent_and_replaces_matches(spark):
    t = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "z", 1)], "k int, v string, ts int")
    b = spark.createDataFrame([(2, "B", 2), (3, "c", 2), (3, "C", 3)], "k int, v string, ts int")
    once = W.upsert(t, b, "k", ["ts"])
    assert _rows(once) == [(1, "a", 1), (2, "B", 2), (3, "C", 3)]
    assert _rows(W.upsert(once, b, "k", ["ts"])) == _rows(once)


def test_history_is_the_same_when_every_entity_is_cut_into_segments(spark, odd):
    staged = SH.stage_orders(SH.orders(spark, odd))
    args = (["order_id"], ["ship_city", "ship_country"], "loaded_at", ["ship_city", "ship_country"],
            ["customer_id", "order_date"])
    whole = W.scd2_history(staged, *args)
    cut = W.scd2_history(staged, *args, target_rows=1)
    assert _rows(cut) == _rows(whole)
