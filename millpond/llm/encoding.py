"""Token ids of whole texts with the ``tokenizers`` library, each distinct word encoded once.

A corpus repeats its words, and a BPE tokenizer never merges across the pieces
that its pre-tokenizer cuts.  So texts are cut at white space first, the distinct
pieces of a group of texts are encoded unless the Python worker still knows them,
and the ids of a text are the ids of its pieces joined.  The result equals
encoding the text in one call.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Distinct pieces that one Python worker remembers from recent groups, and again as many from before.
REMEMBERED_PIECES = 500_000
LONGEST_REMEMBERED = 64

# Texts are cut into pieces in groups of about this many characters.
GROUP_CHARACTERS = 8_000_000

# Python and the tokenizers disagree on some of these separators; a text that
# holds one is encoded in a single call.
_UNUSUAL_SPACE = ("[\\x0b\\x0c\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                  "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
_IS_SPACE = np.isin(np.arange(256), list(b" \n\t\r"))


def spaced_pieces(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Marks where pieces for byte-level BPE begin: a word takes the one space before it along.

    ``data`` holds the UTF-8 bytes of all texts; ``begins`` marks where texts begin, and the end of the last.
    """
    space = _IS_SPACE[data]
    starts = begins[:-1].copy()
    starts[1:] |= space[1:] & ~space[:-1]
    starts[1:] |= ~space[1:] & space[:-1] & (data[:-1] != ord(" "))
    starts[:-1] |= space[:-1] & ~space[1:] & ~begins[1:-1]
    return starts


def plain_words(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Marks where pieces begin for tokenizers that drop white space: a word takes all of it before it along."""
    space = _IS_SPACE[data]
    starts = begins[:-1].copy()
    starts[1:] |= space[1:] & ~space[:-1]
    return starts


class TextEncoder:
    """Encodes texts to unsigned 32-bit token ids, little-endian as on all common processors."""

    def __init__(self, tokenizer_path: str, pieces: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.pieces = pieces
        # Added tokens such as <|endoftext|> take white space and neighbours along; a text that holds one is not cut.
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([_UNUSUAL_SPACE, *added])
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known, self.known_before = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = []
        for at, ids in enumerate(found):
            if ids is None:
                piece = pieces[at]
                if (ids := self.known_before.get(piece)) is None:
                    missing.append(at)
                else:
                    found[at] = self.known[piece] = ids
        encoded = self.tokenizer.encode_batch_fast([pieces[at] for at in missing], add_special_tokens=False)
        for at, encoding in zip(missing, encoded):
            found[at] = ids = array("I", encoding.ids).tobytes()
            if len(pieces[at]) <= LONGEST_REMEMBERED:
                self.known[pieces[at]] = ids
        return found

    def _encode_group(self, group: list[str]) -> list[bytes]:
        texts = pa.array(group, pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        if not bounds[-1]:
            return [b""] * len(group)
        begins = np.zeros(bounds[-1] + 1, bool)
        begins[bounds] = True
        starts = self.pieces(np.frombuffer(data, np.uint8, bounds[-1]), begins)
        for at in np.flatnonzero(pc.match_substring_regex(texts, self.uncut)):
            starts[bounds[at] + 1:bounds[at + 1]] = False
        starts = np.append(np.flatnonzero(starts), bounds[-1])
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(starts))[np.searchsorted(starts, bounds)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(group), [None, pa.py_buffer(bounds), data]).to_pylist()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, in order; none for NULL and for empty texts."""
        group, characters = [], 0
        for text in texts:
            group.append(text or "")
            characters += len(group[-1])
            if characters >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, characters = [], 0
        if group:
            yield from self._encode_group(group)


_encoders: dict[tuple[str, str], TextEncoder] = {}


def text_encoder(tokenizer_path: str, pieces: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = (tokenizer_path, pieces.__name__)
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_path, pieces)
    return _encoders[key]
