"""Text quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.session import cut_lineage

_SYMBOLS = b"#*$%&|<>"
_NO_CHARACTER = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, and bytes that continue a character
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNT_SCHEMA = "doc_id long, stratum string, n_lines long, " + ", ".join(f"{name} long" for name in COUNTS)

# One cutoff tightened a step, from loose to strict: first those that running text hardly
# reaches, last those that lists and refrains come near.  A setting is a number of steps.
STEPS = [
    ("symbols_per_word", 1.0), ("word_length", 15.0), ("repeated_line_share", 0.7),
    ("symbols_per_word", 0.5), ("word_length", 12.0), ("repeated_line_share", 0.5),
    ("symbols_per_word", 0.3), ("word_length", 10.0), ("repeated_line_share", 0.4),
    ("symbols_per_word", 0.2), ("symbols_per_word", 0.15), ("symbols_per_word", 0.1),
    ("symbols_per_word", 0.05), ("symbols_per_word", 0.02),
    ("repeated_word_share", 0.4), ("word_length", 9.0), ("repeated_line_share", 0.3),
    ("repeated_word_share", 0.3), ("word_length", 8.0), ("repeated_line_share", 0.2),
    ("repeated_word_share", 0.25), ("word_length", 7.0), ("repeated_line_share", 0.1),
    ("repeated_word_share", 0.2), ("word_length", 6.0), ("repeated_line_share", 0.05),
    ("repeated_word_share", 0.15), ("repeated_word_share", 0.1), ("repeated_word_share", 0.05),
]


def count_features(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """Lines with words, words, characters in words, symbols, repeated lines, words in repeated 3-word windows."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        units = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = (units[:-2] * np.uint64(0x9E3779B97F4A7C15) + units[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + units[2:]
        order = np.argsort(windows)
        equal = windows[order[1:]] == windows[order[:-1]]
        starts = order[np.append(equal, False) | np.append(False, equal)]
        covered = np.zeros(len(words), bool)
        for at in range(3):
            covered[starts + at] = True
        repeated = int(covered.sum())
    return (len(lines), len(words), len(text.translate(None, _NO_CHARACTER)),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated)


def _scores() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeated_line_share": F.col("n_dup_lines") / lines,
            "repeated_word_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def tail_probability(n: int, k: int, rate: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``rate``."""
    log_odds, term, total = math.log(rate) - math.log1p(-rate), n * math.log1p(-rate), 0.0
    for i in range(k + 1):
        total += math.exp(term)
        term += math.log(n - i) - math.log(i + 1) + log_odds if i < n else -math.inf
    return min(1.0, total)


def _first_step() -> Column:
    """The first step whose cutoff a document exceeds, NULL if none: every setting from there on rejects it."""
    scores = _scores()
    return F.coalesce(*[F.when(scores[rule] > cutoff, F.lit(step)) for step, (rule, cutoff) in enumerate(STEPS, 1)])


def certified_steps(n: int, rejected: Sequence[int], risk: float, chance: float) -> int:
    """How many steps pass, one after the other, when they reject so many of ``n`` good documents."""
    for step, k in enumerate(rejected):
        if k >= n * risk or tail_probability(n, k, risk) > chance:
            return step
    return len(rejected)


def certified_settings(features: DataFrame, labels: DataFrame, *, risk: float, confidence: float) -> DataFrame:
    """The strictest setting per stratum (``last_step``) that is certain enough to spare good documents.

    A setting rejects a document that exceeds any of its cutoffs.  It passes
    when, if it did reject more than ``risk`` of a stratum's good documents, so
    few rejections among the labelled ones would have a probability below
    ``1 - confidence``, divided by the number of strata with labels (Bonferroni).
    Settings are tested in the order of ``STEPS`` up to the first that fails, so
    trying many needs no further correction.  The settings then reject at most
    ``risk`` of the good documents, with the given confidence for all strata at
    once.  A stratum with too few labels rejects nothing: with a risk of 0.02, a
    confidence of 0.95 and four strata, each needs 217 good documents.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    counted = features.join(good, "doc_id", "left_semi").select("stratum", _first_step().alias("step")) \
        .groupBy("stratum").agg(F.count("*").alias("n"), F.array(*[
            F.count_if(F.col("step") <= step) for step in range(1, len(STEPS) + 1)]).alias("rejected"))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["last_step"] = [certified_steps(n, rejected, risk, (1 - confidence) / strata)
                                  for n, rejected, strata in zip(batch.n, batch.rejected, batch.n_strata)]
            yield batch[["stratum", "last_step"]]

    n_strata = counted.agg(F.count("*").alias("n_strata"))
    return counted.join(F.broadcast(n_strata)).mapInPandas(test, "stratum string, last_step int")


def judge_quality(docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", risk: float = 0.02,
                  confidence: float = 0.95, least_words: int = 50, repeat_percent: int = 50) -> DataFrame:
    """Count features of every text and say which documents to keep.

    A document fails the base rules with fewer than ``least_words`` words, or
    with more than ``repeat_percent`` of its words in 3-word windows that occur
    twice.  Others are rejected when a score exceeds a cutoff of the setting
    certified for their stratum (see ``certified_settings``).  Returns ``doc_id``, the counts,
    ``base_failed`` and ``kept``.

    A NULL text has no words; documents without a stratum form one of their own;
    repeated rows are all returned; labels that are NULL, or of unknown
    documents, do not count.  Other columns are ignored; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(count_features, batch.column(2).to_pylist()))) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["doc_id", "stratum", "n_lines", *COUNTS])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        F.col("text").cast("binary").alias("text"))
    features = cut_lineage(texts.mapInArrow(count, COUNT_SCHEMA), "text_counts")
    settings = certified_settings(features, labels, risk=risk, confidence=confidence)
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    rejected = F.coalesce(_first_step() <= F.col("last_step"), F.lit(False))
    return features.join(settings, "stratum", "left") \
        .withColumn("base_failed", base_failed) \
        .withColumn("kept", ~base_failed & ~rejected) \
        .select("doc_id", *COUNTS, "base_failed", "kept")
