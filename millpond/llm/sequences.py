"""Token ids on disk as Arrow files of equal-length sequences, and reading them back.

``write_token_files`` encodes documents in ascending id order and writes one
pair of Arrow files per task:

* ``<name>.arrow``: record batches with two fixed-size-list columns, ``ids``
  (``length`` token ids) and ``mask`` (true for a token, false for padding).
  Lists of a fixed size lie back to back, so sequence *i* is found by arithmetic
  and read from a memory map without copying;
* ``<name>.documents.arrow``: each document's id, its first token's place in the
  file and its number of tokens.

Only the last sequence of a file is padded.  A task writes under a name of its
own and reports it, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.llm.encoding import spaced_pieces, text_encoder
from millpond.session import checkpoint_root, cut_lineage, new_run_folder

SEQUENCES_PER_BATCH = 256
FILE_SCHEMA = "path string, first_id long, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that every executor can reach; local files are memory-mapped."""
    system, path = pafs.FileSystem.from_uri(folder)
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(system, pafs.LocalFileSystem) else system), path


class _SequenceFile:
    """Collects token ids and writes them as fixed-size lists."""

    def __init__(self, system: pafs.FileSystem, path: str, length: int, id_type: pa.DataType):
        self.length, self.dtype = length, id_type.to_pandas_dtype()
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.waiting, self.n_waiting, self.n_tokens = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        full_batches = self.n_waiting // (SEQUENCES_PER_BATCH * self.length)
        if full_batches:
            self._flush(full_batches * SEQUENCES_PER_BATCH)

    def _flush(self, n_sequences: int) -> None:
        ids, size = np.concatenate(self.waiting), n_sequences * self.length
        padding = max(0, size - len(ids))
        mask = np.arange(size) < len(ids)
        now, later = np.pad(ids[:size], (0, padding)), ids[size:].copy()
        for at in range(0, size, SEQUENCES_PER_BATCH * self.length):
            part = slice(at, at + SEQUENCES_PER_BATCH * self.length)
            self.writer.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(now[part]), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), self.length)], schema=self.schema))
        self.waiting, self.n_waiting = [later], len(later)

    def close(self) -> None:
        if self.n_waiting:
            self._flush(-(-self.n_waiting // self.length))
        self.writer.close()
        self.stream.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, *,
                      length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``doc_id, text`` in ascending id order into Arrow files and return the list of files.

    ``folder`` is a place that every executor can reach; by default a fresh one
    below ``spark.checkpoint.dir``.  ``end_id`` ends each document; a NULL or
    empty text is this one id.  Other columns are ignored.  Documents of equal id
    all stay, ordered by text.  An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or new_run_folder(checkpoint_root(spark), "tokens")
    system, path = pafs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, spaced_pieces)
        id_type = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        end, index, out = np.array([end_id], "<u4").tobytes(), [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system, root = _open(folder)
                name = uuid.uuid4().hex
                out = _SequenceFile(system, f"{root}/{name}.arrow", length, id_type)
            doc_ids, starts = batch.column(0), []
            for ids in encoder.encode(batch.column(1).to_pylist()):
                starts.append(out.n_tokens)
                out.add(np.frombuffer(ids + end, "<u4"))
            counts = np.diff([*starts, out.n_tokens])
            index.append(pa.record_batch([doc_ids, pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
                                         schema=_INDEX))
        if out is None:
            return
        out.close()
        with system.open_output_stream(f"{root}/{name}.documents.arrow") as stream, \
                pa.ipc.new_file(stream, _INDEX) as writer:
            for batch in index:
                writer.write_batch(batch)
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_id": index[0].column(0)[0].as_py(),
                                           "n_documents": sum(b.num_rows for b in index),
                                           "n_tokens": out.n_tokens}])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return cut_lineage(ordered.mapInArrow(write, FILE_SCHEMA), "token_files")


def read_sequences(path: str, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences ``first`` to ``first + count`` of one file with their masks, without reading the rest.

    There are fewer where the file ends, and none past its end.
    """
    system, root = _open(path)
    with pa.ipc.open_file(system.open_input_file(f"{root}.arrow")) as reader:
        size = reader.schema.field("ids").type.list_size
        ids, masks = [], []
        while count > 0 and first < reader.num_record_batches * SEQUENCES_PER_BATCH:
            part = reader.get_batch(first // SEQUENCES_PER_BATCH).slice(first % SEQUENCES_PER_BATCH, count)
            if not part.num_rows:
                break
            ids.append(part.column(0).flatten().to_numpy().reshape(-1, size))
            masks.append(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
            first, count = first + part.num_rows, count - part.num_rows
    if not ids:
        return np.empty((0, size), np.uint32), np.empty((0, size), bool)
    return (ids[0], masks[0]) if len(ids) == 1 else (np.concatenate(ids), np.concatenate(masks))


def read_token_documents(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (tokens before it in all files) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    # One row per file: this window orders a list of files, not their contents.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, root = _open(row["path"])
            with pa.ipc.open_file(system.open_input_file(f"{root}.arrow")) as sequences, \
                    pa.ipc.open_file(system.open_input_file(f"{root}.documents.arrow")) as index:
                held, held_from, next_batch = np.empty(0, "<u4"), 0, 0
                for k in range(index.num_record_batches):
                    for part in _slices(index.get_batch(k)):
                        starts, counts = part.column(1).to_numpy(), part.column(2).to_numpy()
                        end = int(starts[-1] + counts[-1])
                        pieces = [held[int(starts[0]) - held_from:]]
                        got = int(starts[0]) + len(pieces[0])
                        while got < end:
                            pieces.append(sequences.get_batch(next_batch).column(0).flatten().to_numpy())
                            got, next_batch = got + len(pieces[-1]), next_batch + 1
                        held, held_from = np.concatenate(pieces).astype("<u4"), int(starts[0])
                        offsets = np.append(starts, end) - held_from
                        ids = pa.Array.from_buffers(pa.binary(), len(starts), [
                            None, pa.py_buffer((offsets * 4).astype("<i4")), pa.py_buffer(held)])
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), pa.array(starts + row["base"]), ids], names=["doc_id", "start", "ids"])

    n_files = max(1, files.count())
    return placed.repartition(n_files).mapInArrow(read, DOCUMENT_SCHEMA)


def _slices(batch: pa.RecordBatch, tokens: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive documents of about ``tokens`` tokens in all."""
    counts, at = batch.column(2).to_numpy().cumsum(), 0
    while at < batch.num_rows:
        done = counts[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(counts, done + tokens, "right")))
        yield batch.slice(at, upto - at)
        at = upto
