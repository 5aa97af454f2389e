"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.llm.shared_windows import covered_spans, list_slices, repeated_windows
from millpond.llm.word_hashes import hash_words

# The white space that bytes.split() cuts at: space, tab, line feed, vertical tab, form feed, return.
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
TEXT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def _units(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts.to_pylist():
        yield hash_words((text or b"").split())


def _pack(text: bytes):
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def first_word_windows(table: pa.Table, k: int) -> pa.RecordBatch:
    """Windows of a bucket that no document with a smaller id holds, compared exactly by sorting."""
    strings = [string.split() for string in table.column("packed").to_pylist()]
    docs = table.column("doc_id").to_numpy()
    sizes = np.array([len(words) for words in strings])
    first = np.cumsum(sizes) - sizes
    # Number words, then pairs, fours, ... so that equal numbers mean equal sequences.
    known: dict[bytes, int] = {}
    rank = np.fromiter((known.setdefault(word, len(known)) for words in strings for word in words),
                       np.int64, int(sizes.sum()))
    reach = 1
    while reach < k:
        step = min(reach, k - reach)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        reach += step
    string = np.repeat(np.arange(len(sizes)), sizes - k + 1)
    at = np.arange(len(string)) - np.repeat(np.cumsum(sizes - k + 1) - (sizes - k + 1), sizes - k + 1)
    kind, owner = rank[first[string] + at], docs[string]
    lowest = np.full(int(kind.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, kind, owner)
    is_first = owner == lowest[kind]
    fresh = is_first & ~(np.append(False, is_first[:-1]) & (at > 0))
    begins = np.flatnonzero(fresh)
    counts = np.add.reduceat(is_first.astype(np.int64), begins) if len(begins) else begins
    starts = table.column("starts").to_pylist()
    rows = [(int(docs[string[b]]), start + int(at[b]), int(n)) for b, n in zip(begins, counts)
            for start in starts[string[b]]]
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                      names=["doc_id", "start", "n"])


def remove_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Cut each word that lies in ``window`` words which a document with a smaller id also holds.

    Returns ``doc_id, text, n_words, n_removed``: the text without the removed
    words (the rest keeps its white space), the words it had and the words
    removed.  Windows are judged on the texts as given, not on what is left.  A
    NULL text stays NULL and has no words; repeated rows are all returned; other
    columns are ignored; an empty table gives no rows.  ``doc_id`` names one text.
    """

    def windows(string: bytes) -> list[bytes]:
        words = string.split()
        return [b" ".join(words[at:at + window]) for at in range(len(words) - window + 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, runs, firsts in zip(batch.column(1).to_pylist(), list_slices(batch.column(2), "start", "n"),
                                          list_slices(batch.column(3), "start", "n")):
                count = len(text.split()) if text else 0
                spans = covered_spans(runs, firsts, window, count)
                if spans:
                    places = [word.span() for word in _WORD.finditer(text)]
                    ends = [*(place[0] for place in places), len(text)]
                    kept = [0, *(ends[edge] for span in spans for edge in span), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(kept[::2], kept[1::2]))
                texts.append(text)
                n_words.append(count)
                n_removed.append(sum(end - start for start, end in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    present = repeated_windows(texts, k=window, m=8, units=_units, pack=_pack, windows=windows,
                               first_windows=lambda table: first_word_windows(table, window), across_documents=True)
    return present.select("doc_id", "text", "runs", "firsts").mapInArrow(cut, TEXT_SCHEMA)
