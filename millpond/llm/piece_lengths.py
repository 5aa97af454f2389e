"""Counting greedy word pieces with a longest-match automaton.

A trie of the vocabulary gets failure links as in Aho-Corasick search, with one
difference: following a link *pops* the pieces that longest-match-first would
have cut off by then.  Only their number is stored, so a word is counted in one
pass over its characters, without going back and without building a piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED_WORDS = 1_000_000


class PieceCounter(dict):
    """Maps words to their number of greedy pieces; unmatched words count as one unknown token.

    ``starts`` are pieces that begin a word, ``rest`` those that continue one.
    """

    def __init__(self, starts: Iterable[str], rest: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}, {}]  # node 0 begins a word, node 1 continues it
        ends = [False, False]
        for root, pieces in enumerate((starts, rest)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    node = self.next[node][letter]
                ends[node] = ends[node] or bool(piece)
        self._link(ends)

    def _link(self, ends: list[bool]) -> None:
        """Failure link of each node, and how many pieces are popped on the way; -1 if there is none."""
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        waiting = deque([0, 1])
        while waiting:
            parent = waiting.popleft()
            for letter, node in self.next[parent].items():
                waiting.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 1, 1
                    continue
                back, popped = self.link[parent], self.popped[parent]
                while back >= 0 and letter not in self.next[back]:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[node], self.popped[node] = self.next[back][letter], popped

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self._count(word)
        return count

    def _count(self, word: str) -> int:
        node, count = 0, 0
        for letter in word:
            while letter not in self.next[node]:
                count += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][letter]
        while node != 1:
            count += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return count


_counters: dict[str, PieceCounter] = {}


def sentencepiece_counter(model_path: str) -> PieceCounter:
    """A counter over the pieces of a SentencePiece model, kept by this Python worker."""
    if model_path not in _counters:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        _counters[model_path] = PieceCounter((piece[1:] for piece in pieces if piece.startswith("▁")),
                                             (piece for piece in pieces if not piece.startswith("▁")))
    return _counters[model_path]


def count_word_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_words, n_pieces``: words between white space, and their greedy word pieces.

    A word that the vocabulary cannot spell is one unknown token.  NULL and empty
    texts have none; repeated rows are all returned; other columns are ignored;
    an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = sentencepiece_counter(model_path)
        for batch in batches:
            words, pieces = [], []
            for text in batch.column(1).to_pylist():
                found = (text or "").split()
                words.append(len(found))
                pieces.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                                             names=["doc_id", "n_words", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(count, "doc_id long, n_words long, n_pieces long")
