"""Finding windows of text that occur more than once, by partitioning on minimisers.

A *window* is ``k`` consecutive units (words or bytes) of one document, and its
*minimiser* is the smallest hash among its runs of ``m`` units.  Equal windows
have equal minimisers, and neighbouring windows mostly share theirs.  So

1. each document is cut into runs of consecutive windows with one minimiser;
2. minimisers seen only once cannot belong to a repeated window, and their runs
   stop here, before any text moves;
3. each other run travels as one packed string to the bucket of its minimiser.
   Equal strings are merged on the way, keeping the first place they occur, so
   thousands of copies of a passage count once;
4. a bucket compares its windows exactly and reports the first occurrences.

Every window of step 3 that is no first occurrence is a repeat.  A minimiser
left with one string needs no comparison: all windows of a string differ, as the
minimiser lies elsewhere in each.  Minimisers with very many different strings
are cut into single windows, which are spread and merged on their own, so no
bucket grows with the most common passage.

Short minimisers recur by chance in texts that share no window, and the more
text there is, the more do.  With ``context`` the runs are also cut where the
minimiser passes the middle of the window, and the bucket is named by the
minimiser together with the half window on its longer side.  Equal windows still
meet, but far fewer strings travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.session import cut_lineage, store_result

RUN_SCHEMA = "doc_id long, start int, n int, minimiser long"
PACKED_SCHEMA = "minimiser long, packed binary, doc_id long, start int, n int"
FIRST_SCHEMA = "doc_id long, start int, n int"

# Units hashed at once, so that the working arrays stay in a core's cache.
CHUNK_UNITS = 1 << 16
_PLACE = np.uint64((1 << 18) - 1)
# Text compared in one bucket.
BUCKET_BYTES = 2_000_000
# Different strings of one minimiser, above which its windows are spread singly.
STRINGS_PER_MINIMISER = 5_000

_MULTIPLIERS = np.random.default_rng(20240117).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def window_minimisers(units: np.ndarray, k: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``k`` units has its smallest hash of ``m`` units, and the hash at every place.

    ``m`` is a power of two.  Of equal hashes the leftmost counts, so a text that
    repeats itself gets a new minimiser for each repetition.
    """
    hashes, reach, level = units, 1, 0
    while reach < m:
        hashes = hashes[:-reach] * _MULTIPLIERS[level] + hashes[reach:]
        reach, level = 2 * reach, level + 1
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MULTIPLIERS[15]
    hashes ^= hashes >> np.uint64(29)
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = k - m + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    return np.minimum(lowest[:len(lowest) - (width - reach)], lowest[width - reach:]) & _PLACE, hashes


def _chunks(documents: Iterable[tuple[int, np.ndarray]], k: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """(id, offset, units) in groups of about CHUNK_UNITS; long documents in overlapping parts."""
    group, held = [], 0
    for doc_id, units in documents:
        for at in range(0, len(units) - k + 1, CHUNK_UNITS):
            part = units[at:at + CHUNK_UNITS + k - 1]
            group.append((doc_id, at, part))
            held += len(part)
            if held >= CHUNK_UNITS:
                yield group
                group, held = [], 0
    if group:
        yield group


def minimiser_runs(documents: Iterable[tuple[int, np.ndarray]], k: int, m: int,
                   context: bool = False) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one minimiser: document, first window, number of windows, minimiser (with its context)."""
    half = (k - m + 1) // 2  # one side of the minimiser holds at least as many units of a window
    for group in _chunks(documents, k):
        place, hashes = window_minimisers(np.concatenate([units for _, _, units in group]), k, m)
        sizes = np.array([len(units) for _, _, units in group])
        first = np.cumsum(sizes) - sizes
        past = first + sizes - k + 1
        late = place - np.arange(len(place), dtype=np.uint64) > k - m - half
        changed = place[1:] != place[:-1]
        changes = np.flatnonzero(changed | (late[1:] != late[:-1]) if context else changed) + 1
        cuts = np.unique(np.concatenate([changes, first, past]))
        part = np.searchsorted(first, cuts, "right") - 1
        real = cuts < past[part]
        counts = np.diff(cuts, append=cuts[-1])[real]
        part, cuts = part[real], cuts[real]
        lowest = place[cuts].astype(np.int64)
        keys = hashes[lowest]
        if context:
            keys = keys * _MULTIPLIERS[14] + hashes[np.where(late[cuts], lowest - half, lowest + half)] + late[cuts]
        ids, offsets = (np.array([piece[at] for piece in group], np.int64) for at in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[part]), pa.array((cuts - first[part] + offsets[part]).astype(np.int32)),
             pa.array(counts.astype(np.int32)), pa.array(keys.view(np.int64))],
            names=["doc_id", "start", "n", "minimiser"])


def list_slices(column: pa.ListArray, *fields: str) -> Iterator[list[np.ndarray]]:
    """For each row of an array of structs, its fields as numpy arrays; empty for NULL."""
    values, offsets = column.values, column.offsets.to_pylist()
    flat = [values.field(name).to_numpy(zero_copy_only=False) for name in fields]
    for start, end in zip(offsets, offsets[1:]):
        yield [field[start:end] for field in flat]


def covered_spans(runs: list[np.ndarray], firsts: list[np.ndarray], k: int, n_units: int) -> list[tuple[int, int]]:
    """Spans of units (start, end) covered by repeated windows: all of ``runs`` but ``firsts`` (starts, counts)."""
    if not len(runs[0]):
        return []

    def inside(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        size = n_units + 1
        return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + counts, minlength=size)) > 0

    edges = np.flatnonzero(np.diff(inside(*runs) & ~inside(*firsts), prepend=False, append=False))
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        end += k - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def _by_document(runs: DataFrame, name: str, *fields: str) -> DataFrame:
    """One row per document with its runs; a document has no more of them than units."""
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias(name))


def repeated_windows(docs: DataFrame, *, k: int, m: int, units: Callable[[list], Iterable[np.ndarray]],
                     pack: Callable[[bytes], Callable[[int, int], bytes]],
                     windows: Callable[[bytes], Iterable[bytes]],
                     first_windows: Callable[[pa.Table], pa.RecordBatch], across_documents: bool,
                     context: bool = False) -> DataFrame:
    """``doc_id, text`` with ``runs`` and ``firsts``: its repeated windows are those of runs not in firsts.

    ``docs`` holds ``doc_id`` and ``text`` (binary).  ``units`` hashes the units
    of texts, ``pack`` cuts strings from a text, ``windows`` cuts a packed string
    into windows, ``first_windows`` compares the windows of one bucket.  With
    ``across_documents`` every occurrence in the first document counts as first,
    else only the earliest one.  ``context`` names buckets by more than the minimiser.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from minimiser_runs(zip(batch.column(0).to_pylist(), units(batch.column(1))), k, m, context)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         list_slices(batch.column(2), "minimiser", "start", "n")):
                cut = pack(text)
                rows += [(minimiser, cut(start, start + n + k - 1), doc_id, start, n)
                         for minimiser, start, n in zip(*(field.tolist() for field in own))]
            yield _batch(rows, PACKED_SCHEMA)

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(0, window, doc_id, start + at, 1)
                          for string, doc_id, starts in zip(*(column.to_pylist() for column in batch.columns))
                          for at, window in enumerate(windows(string)) for start in starts], PACKED_SCHEMA)

    def earliest(strings: DataFrame) -> DataFrame:
        """Each different string with the first document that holds it, and where."""
        place = F.struct("doc_id", F.array("start").alias("starts"))
        if across_documents:
            strings = strings.groupBy("minimiser", "packed", "n", "doc_id").agg(F.collect_list("start").alias("starts"))
            place = F.struct("doc_id", "starts")
        return strings.groupBy("minimiser", "packed", "n").agg(F.min(place).alias("first")) \
            .select("minimiser", "packed", "n", "first.*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        _, own, counts = np.unique(table.column("minimiser").to_numpy(), return_inverse=True, return_counts=True)
        alone = counts[own] == 1
        yield _batch([(doc_id, start, n) for doc_id, starts, n in
                      zip(*(table.column(name).filter(pa.array(alone)).to_pylist() for name in ("doc_id", "starts", "n")))
                      for start in starts], FIRST_SCHEMA)
        if not alone.all():
            yield first_windows(table.filter(pa.array(~alone)))

    all_runs = docs.mapInArrow(runs, RUN_SCHEMA)
    if across_documents:
        repeated = all_runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
            .where("low < high").select("minimiser")
    else:
        repeated = all_runs.groupBy("minimiser").count().where("count > 1").select("minimiser")
    candidates = cut_lineage(_by_document(all_runs.join(repeated, "minimiser", "left_semi"),
                                          "runs", "start", "n", "minimiser"), "candidate_runs")

    def first_occurrences() -> DataFrame:
        # Packed strings are stored before they are merged, so their shuffle and that of the texts never coexist.
        strings = store_result(docs.sparkSession, lambda: earliest(cut_lineage(
            docs.join(candidates, "doc_id").mapInArrow(packed, PACKED_SCHEMA), "packed_runs")), "strings")
        size = strings.agg(F.sum(F.octet_length("packed"))).first()[0] or 0
        busy = strings.groupBy("minimiser").count().where(F.col("count") > STRINGS_PER_MINIMISER).select("minimiser")
        any_busy = not busy.isEmpty()  # without one, no string needs to move for this
        ordinary = strings.join(busy, "minimiser", "left_anti") if any_busy else strings
        found = ordinary.repartition(1 + size // BUCKET_BYTES, "minimiser").mapInArrow(compare, FIRST_SCHEMA)
        if any_busy:
            found = found.unionByName(
                earliest(strings.join(busy, "minimiser", "left_semi").select("packed", "doc_id", "starts")
                         .mapInArrow(single_windows, PACKED_SCHEMA))
                .select("doc_id", F.explode("starts").alias("start"), "n"))
        return _by_document(found, "firsts", "start", "n")

    firsts = store_result(docs.sparkSession, first_occurrences, "first_windows")
    return docs.join(candidates, "doc_id", "left").join(firsts, "doc_id", "left")


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of a flat Spark schema."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, _ARROW_TYPES[kind]) for column, (_, kind) in
                                       zip(columns, fields)], names=[name for name, _ in fields])
