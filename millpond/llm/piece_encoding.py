"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

BPE merges the best pair of neighbours again and again.  The same result is
found from left to right: take the longest piece that fits, as long as BPE would
leave it next to the piece before it; otherwise try the next shorter one, and
when none fits, give up the piece before.  Places from which no encoding goes on
are marked in a bit field, so each is tried once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_PAIRS = 300_000
LONGEST_REMEMBERED = 64
# No piece goes on from a letter to a space or across a line end, so chunks are encoded apart.
_CHUNKS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
ENCODED_SCHEMA = "doc_id long, ids array<int>, decoded string"


class PieceEncoder:
    """Encodes and decodes like a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)} | set(self.bytes.values())
        self.ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {i: bytes([value]) for value, i in self.bytes.items()}
        self.surface |= {i: b"" for i in special - set(self.bytes.values())}
        # Only pieces that merging can produce from their own letters take part.
        reachable = [piece for piece in self.ids if len(piece) == 1 or self.merge(piece) == [piece]]
        self.automaton = ahocorasick.Automaton()
        for piece in reachable:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.reachable = set(reachable)
        self.together: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: merge the best-scored pair of neighbours, leftmost first, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[pair], at) for at in range(len(parts) - 1)
                     if (pair := parts[at] + parts[at + 1]) in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stays_apart(self, one: str, other: str) -> bool:
        """Would BPE leave these two neighbours as they are?"""
        key = (one, other)
        if key not in self.together:
            if len(self.together) >= REMEMBERED_PAIRS:
                self.together.clear()
            self.together[key] = self.merge(one + other) == [one, other]
        return self.together[key]

    def _longest_at(self, text: str) -> list[int]:
        """Length of the longest piece at each place; 0 for letters outside the vocabulary."""
        longest = [0] * len(text)
        for end, size in self.automaton.iter(text):  # ends ascend, so the longest piece of a place comes last
            longest[end - size + 1] = size
        return longest

    def _split(self, text: str) -> list[str]:
        longest, n = self._longest_at(text), len(text)
        failed = bytearray((n >> 3) + 1)  # one bit for each place from which no encoding goes on
        pieces: list[str] = []
        at, size = 0, longest[0]
        while at < n:
            unknown = longest[at] == 0
            while size > 0 or unknown:
                piece = text[at:at + (size or 1)]
                end = at + size
                if unknown or (piece in self.reachable and not failed[end >> 3] >> (end & 7) & 1
                               and (not pieces or pieces[-1] not in self.reachable
                                    or self.stays_apart(pieces[-1], piece))):
                    break
                size -= 1
            if size or unknown:
                pieces.append(piece)
                at += len(piece)
                size = longest[at] if at < n else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                size = len(pieces[-1]) - 1
                at -= len(pieces.pop())
        return pieces

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self._split(chunk):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[value] for value in piece.encode())
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED_CHUNKS:
                self.known.clear()
            self.known[chunk] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, without begin and end ids; none for NULL and empty texts."""
        ids: list[int] = []
        if text:
            for chunk in _CHUNKS(SPACE + text.replace(" ", SPACE)):
                ids += self.known.get(chunk) or self._encode_chunk(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids: pieces joined, without the space that encoding put in front."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(model_path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if model_path not in _encoders:
        _encoders[model_path] = PieceEncoder(model_path)
    return _encoders[model_path]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: token ids of every whole text, and the text they decode to.

    A NULL text counts as empty and has no ids; repeated rows are all returned;
    other columns are ignored; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED_SCHEMA)
