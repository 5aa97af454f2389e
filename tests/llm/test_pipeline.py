"""Each stage of the corpus pipeline on awkward rows."""

import os

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def rows(spark, awkward):
    """Documents with missing values, copies and a repeated row, and an extra column."""
    return awkward.selectExpr("doc_id", "text", "lang", "'s' as source", "cast(char_length(text) as bigint) as n_chars")


def test_repeated_rows_stay_as_they_are(spark, rows):
    repeated = rows.unionByName(rows.where("doc_id in (1, 2)"))
    cut = corpus_pipeline.cut_repeated_passages(spark, repeated, "")
    assert cut.columns == rows.columns
    assert sorted(row.doc_id for row in cut.collect()) == sorted(row.doc_id for row in repeated.collect())
    assert cut.where("n_chars <> char_length(text)").count() == 0


def test_one_of_each_group_stays(spark, rows):
    kept = sorted(row.doc_id for row in corpus_pipeline.keep_one_of_near_duplicates(spark, rows, "").collect())
    texts = {row.doc_id: row.text for row in rows.collect()}
    assert 3 in kept and 4 not in kept  # exact copies
    assert not set(kept) & set(range(5, 11))  # near copies of text 3
    assert {doc_id for doc_id, text in texts.items() if not text} <= set(kept)


def test_all_stages(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
