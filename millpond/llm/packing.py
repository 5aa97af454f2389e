"""Packing documents into as few fixed-length training sequences as possible.

Only piece *lengths* decide how full a sequence gets, and there are at most
``length`` different ones.  So the packing is planned on the count of pieces per
length, whatever the number of documents:

1. lengths above ``length / 3`` are sorted into groups of about equal size, and
   each is rounded up to the largest of its group;
2. with these few sizes, the fullest mix of sizes is found again and again and
   used as often as the counts allow;
3. the real pieces take the places of the rounded ones, which frees some room;
4. the short pieces, longest first, go where they fit best.

The plan says how many sequences repeat each mix, so its size does not grow with
the data.  Each piece then finds its place from its length and its number among
the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.llm.encoding import plain_words, text_encoder
from millpond.session import cut_lineage

SIZE_GROUPS = 256
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "task int, nth long")
PLACED_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                 "sequence_id long, offset long")


class Run(NamedTuple):
    """Pieces number ``first`` to ``first + count`` of one length: one in each of ``count`` sequences."""

    first: int
    count: int
    sequence: int
    offset: int


def _size_groups(counts: dict[int, int], smallest: int) -> list[tuple[int, list[list[int]]]]:
    """Large lengths in groups of equal cardinality: (rounded length, [[length, count], ...])."""
    large = sorted((size, n) for size, n in counts.items() if size >= smallest)
    share = -(-sum(n for _, n in large) // SIZE_GROUPS)
    groups, members, room = [], [], share
    for size, n in large:
        while n:
            take = min(n, room)
            members.append([size, take])
            n, room = n - take, room - take
            if not room:
                groups.append((size, members))
                members, room = [], share
    if members:
        groups.append((members[-1][0], members))
    return groups


def _fullest_mix(sizes: list[int], left: list[int], length: int) -> list[int]:
    """How many of each size together come closest to ``length``: a bounded knapsack."""
    reach = {0: ()}
    for k in sorted((k for k in range(len(sizes)) if left[k]), key=lambda k: -sizes[k]):
        for total, used in list(reach.items()):
            for n in range(1, min(left[k], (length - total) // sizes[k]) + 1):
                reach.setdefault(total + n * sizes[k], (*used, (k, n)))
        if length in reach:
            break
    mix = [0] * len(sizes)
    for k, n in reach[max(reach)]:
        mix[k] = n
    return mix


def plan_packing(counts: dict[int, int], length: int) -> tuple[dict[int, list[Run]], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts`` holds the number of pieces per length; no piece is longer than
    ``length``.  The work depends on the number of different lengths alone.
    """
    placed, used = defaultdict(list), defaultdict(int)
    n_sequences = 0
    room = defaultdict(list)  # free places at the end of a sequence -> [first sequence, count]

    def put(size: int, count: int, sequence: int, offset: int) -> None:
        placed[size].append(Run(used[size], count, sequence, offset))
        used[size] += count

    smallest = length // 3 + 1
    groups = _size_groups(counts, smallest)
    sizes = [size for size, _ in groups]
    left = [sum(n for _, n in members) for _, members in groups]
    while any(left):
        mix = _fullest_mix(sizes, left, length)
        times = min(left[k] // n for k, n in enumerate(mix) if n)
        open_runs = [(n_sequences, times, 0)]
        for k, n in enumerate(mix):
            left[k] -= n * times
            for _ in range(n):  # real pieces, longest first, take the places of the rounded ones
                filled, members = [], groups[k][1]
                for first, count, offset in open_runs:
                    while count:
                        size, have = members[-1]
                        take = min(count, have)
                        put(size, take, first, offset)
                        filled.append((first, take, offset + size))
                        first, count = first + take, count - take
                        members[-1][1] -= take
                        if not members[-1][1]:
                            members.pop()
                open_runs = filled
        for first, count, offset in open_runs:
            room[length - offset].append((first, count))
        n_sequences += times

    free = sorted(room)
    for size in sorted((s for s in counts if s < smallest), reverse=True):
        n = counts[size]
        while n:
            at = bisect.bisect_left(free, size)
            if at == len(free):  # no room anywhere: open as many new sequences as these pieces need
                new = -(-n // (length // size))
                room[length].append((n_sequences, new))
                n_sequences += new
                free.append(length)
            space = free[at]
            first, count = room[space].pop()
            each = min(space // size, n)
            take = min(count, n // each)
            for k in range(each):
                put(size, take, first, length - space + k * size)
            n -= take * each
            for rest, run in ((space - each * size, (first, take)), (space, (first + take, count - take))):
                if run[1]:
                    if not room[rest]:
                        bisect.insort(free, rest) if rest not in free else None
                    room[rest].append(run)
            if not room[space]:
                free.remove(space)
    return dict(placed), n_sequences


def cut_pieces(docs: DataFrame, tokenizer_path: str, *, length: int, end_id: int) -> DataFrame:
    """Encode ``doc_id, text`` and cut only documents of more than ``length`` tokens.

    ``task`` and ``nth`` number the pieces of one length within the task that made them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer_path, plain_words), TaskContext.get().partitionId()
        end, made = np.array([end_id], "<u4").tobytes(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    size = len(part) // 4
                    rows.append((doc_id, piece, at // 4, size, zlib.crc32(part), task, made[size]))
                    made[size] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, *, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document in training sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  The pieces of a sequence follow each other without
    gaps from offset 0.  A NULL or empty text is its end id alone.  Repeated rows
    are packed as often as they occur; other columns are ignored; an empty table
    gives no rows.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer_path, length=length, end_id=end_id), "pieces")
    per_task = cut_lineage(pieces.groupBy("length", "task").count(), "piece_counts")
    # At most ``length`` rows reach the driver, whatever the number of documents.
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan, _ = plan_packing(counts, length)
    runs = {size: np.array(placed, np.int64) for size, placed in plan.items()}

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
            for size in np.unique(sizes):
                own, table = sizes == size, runs[size]
                run = table[np.searchsorted(table[:, 0], numbers[own], "right") - 1]
                sequence[own], offset[own] = run[:, 2] + numbers[own] - run[:, 0], run[:, 3]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(place, PLACED_SCHEMA)
