"""Removal of byte strings that also start earlier, compared on a Burrows-Wheeler transform."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.llm.shared_windows import covered_spans, list_slices, repeated_windows

TEXT_SCHEMA = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"
_BYTE_HASHES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


def _units(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts.to_pylist():
        yield _BYTE_HASHES[np.frombuffer(text or b"", np.uint8)]


def _pack(text: bytes):
    return lambda start, end: text[start:end]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the last symbol is smaller than all others.

    Suffixes are ranked by their first 7 symbols (below 512), then 14, 28, ...
    """
    n = len(symbols)
    padded = np.append(symbols, np.zeros(7, np.int64)).astype(np.int64)
    keys, reach = np.zeros(n, np.int64), 7
    for at in range(reach):
        keys = keys * 512 + padded[at:at + n]
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks_in_order = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if ranks_in_order[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = ranks_in_order
        keys = rank * (n + 1)
        keys[:-reach] += rank[reach:] + 1
        reach *= 2


def common_prefix_borders(symbols: np.ndarray, suffixes: np.ndarray, minimum: int) -> np.ndarray:
    """Marks the places in a suffix array where neighbours share fewer than ``minimum`` symbols.

    Starts with the interval of all suffixes and extends intervals by one symbol
    to the left at a time, all of one length together.  The extensions of an
    interval of suffixes that share a string of ``length`` symbols share one more;
    where such an interval ends first, neighbours share exactly ``length``.  So
    common prefixes are found by increasing length, and the search stops at
    ``minimum`` without looking at longer ones.
    """
    n = len(symbols)
    before = symbols[suffixes - 1]
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)  # where the suffix lies that starts one symbol earlier
    extended[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)  # nearest places with the same symbol before
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]

    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(minimum):
        sizes = high - low
        own = np.repeat(np.arange(len(sizes)), sizes)
        places = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        starts = np.sort(extended[places[preceding[places] < low[own]]])
        ends = np.sort(extended[places[following[places] >= high[own]]]) + 1
        new = ~border[ends]
        low, high = starts[new], ends[new]
        border[high] = True
        if not len(low):
            break
    return border[:n]


def first_byte_windows(table: pa.Table, k: int) -> pa.RecordBatch:
    """The earliest occurrence of each different ``k``-byte window of a bucket."""
    strings = table.column("packed").to_pylist()
    docs = table.column("doc_id").to_numpy()
    places = np.array([starts[0] for starts in table.column("starts").to_pylist()], np.int64)
    # Bytes become symbols from 2; each string ends with 1 and the whole text with 0.
    sizes = np.array([len(string) + 1 for string in strings])
    first = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(strings) + b"\0\0", np.uint8).astype(np.int64) + 2
    symbols[first + sizes - 1] = 1
    symbols[-1] = 0

    suffixes = suffix_array(symbols)
    kinds = np.cumsum(common_prefix_borders(symbols, suffixes, k))
    string = np.repeat(np.arange(len(sizes)), sizes - k)
    at = np.arange(len(string)) - np.repeat(np.cumsum(sizes - k) - (sizes - k), sizes - k)
    kind_of = np.empty(len(symbols), np.int64)
    kind_of[suffixes] = kinds
    kind, owner, place = kind_of[first[string] + at], docs[string], places[string] + at

    order = np.lexsort((place, owner, kind))
    leads = np.append(True, kind[order][1:] != kind[order][:-1])
    is_first = np.zeros(len(order), bool)
    is_first[order[leads]] = True
    begins = np.flatnonzero(is_first & ~(np.append(False, is_first[:-1]) & (at > 0)))
    counts = np.add.reduceat(is_first.astype(np.int32), begins)
    return pa.RecordBatch.from_arrays(
        [pa.array(owner[begins]), pa.array(place[begins].astype(np.int32)), pa.array(counts.astype(np.int32))],
        names=["doc_id", "start", "n"])


def remove_repeated_strings(docs: DataFrame, *, window: int = 100) -> DataFrame:
    """Remove each byte covered by ``window`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one; occurrences may overlap, and never cross documents.  Returns ``doc_id``,
    ``kept`` (the remaining UTF-8 bytes; a cut may fall inside a character),
    ``n_bytes``, ``n_removed`` and the removed ``spans``.  Strings are judged on
    the texts as given.  A NULL text counts as empty; repeated rows are all
    returned; other columns are ignored; an empty table gives no rows.
    ``doc_id`` names one text.
    """

    def windows(string: bytes) -> list[bytes]:
        return [string[at:at + window] for at in range(len(string) - window + 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_bytes, all_spans = [], [], []
            for text, runs, firsts in zip(batch.column(1).to_pylist(), list_slices(batch.column(2), "start", "n"),
                                          list_slices(batch.column(3), "start", "n")):
                text = text or b""
                spans = covered_spans(runs, firsts, window, len(text))
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                n_bytes.append(len(text))
                all_spans.append([{"start": start, "end": end} for start, end in spans])
            removed = [sum(span["end"] - span["start"] for span in spans) for spans in all_spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(n_bytes, pa.int64()),
                 pa.array(removed, pa.int64()),
                 pa.array(all_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    present = repeated_windows(texts, k=window, m=32, units=_units, pack=_pack, windows=windows,
                               first_windows=lambda table: first_byte_windows(table, window), across_documents=False,
                               context=True)
    return present.select("doc_id", "text", "runs", "firsts").mapInArrow(cut, TEXT_SCHEMA)
