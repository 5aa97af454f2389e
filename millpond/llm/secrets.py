"""Passwords, keys and tokens in texts.

Fixed patterns find the usual forms.  Other values that follow a word such as
``pwd`` or ``Bearer`` are judged by how many guesses they would take: the cheapest way to
put a value together from frequent words, dates, repeated characters, keyboard
walks and characters tried one by one.  ``changeme2024`` is cheap and stays; a
generated password is not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.llm.spelling_variants import count_words

KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS, _HEX = re.compile("AKIA[A-Z0-9]{16,}"), re.compile("[0-9a-f]{24,}")

# Words that announce a credential, and the value after them: in quotes, or up to white space.
_CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|private|access|account|client)[_-]?key|auth(?:orization)?
    |credentials?|login)["']?\x20*(?:=>?|:)\x20*(?:bearer\x20+)?|bearer\x20+)
    (?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s"'<>]*[^\s"'<>.,;:!?)\]}]))""",
    re.IGNORECASE | re.ASCII | re.VERBOSE)
# One of these is in every text that either pattern matches.
_ANNOUNCED = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "login", "bearer")

DICTIONARY_WORDS = 30_000
SHORTEST_VALUE = 6

_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)[01]?\d\1[0-3]?\d|[0-3]?\d([-/._]?)[01]?\d\2(?:19|20)\d\d")
_YEAR = re.compile(r"(?:19|20)\d\d")
_DATE_COST, _YEAR_COST = math.log10(366 * 200), math.log10(200)
_PATTERN_COST = math.log10(4)  # which of the four patterns comes next
_REPEATED_UNITS = range(1, 5)
_LOOKALIKES = str.maketrans("@0134578$!", "aoleastbsi")

_KEYS = {key: (row, column + row / 2) for row, keys in enumerate(("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"))
         for column, key in enumerate(keys)}
# From any key, a walk goes on to one of up to eight keys around it, or stays.
_NEXT_TO = {(one, other) for one, (row, at) in _KEYS.items() for other, (other_row, other_at) in _KEYS.items()
            if one != other and abs(row - other_row) <= 1 and abs(at - other_at) <= 1}
_FIRST_KEY, _NEXT_KEY = math.log10(len(_KEYS)), math.log10(3)


def _character_cost(letter: str) -> float:
    """Guesses, as a power of ten, for one character tried out of its kind."""
    if letter.isdigit():
        return 1.0
    return math.log10(26 if letter.isalpha() and letter.isascii() else 33 if letter.isascii() else 200)


def _reach(values: Iterable[bool]) -> list[int]:
    """For each place, how many true values follow without a gap, itself included."""
    found, n = [], 0
    for value in reversed(list(values)):
        n = n + 1 if value else 0
        found.append(n)
    return found[::-1]


def patterns(value: str, ranks: dict[str, int], longest: int) -> Iterator[list[tuple[int, float]]]:
    """For each place of a value, the spans that begin there: their end, and their guesses as a power of ten."""
    folded = value.lower()
    plain = folded.translate(_LOOKALIKES)
    single = [_character_cost(letter) for letter in value]
    repeats = {unit: _reach(a == b for a, b in zip(value, value[unit:])) for unit in _REPEATED_UNITS}
    walks = _reach((a, b) in _NEXT_TO for a, b in zip(folded, folded[1:]))
    for at, letter in enumerate(value):
        spans = [(at + 1, single[at])]
        for end in range(at + 3, min(at + longest, len(value)) + 1):
            rank = ranks.get(plain[at:end])
            if rank:
                # Changed letters double the guesses for each way to write the word.
                written = (value[at:end] != folded[at:end]) + (folded[at:end] != plain[at:end])
                spans.append((end, _PATTERN_COST + math.log10(rank * 10 ** written)))
        for unit, reach in repeats.items():
            again = reach[at] // unit if at < len(reach) else 0
            if again and unit * (again + 1) > 2:
                spans.append((at + unit * (again + 1), _PATTERN_COST + sum(single[at:at + unit]) + math.log10(again + 1)))
        if at < len(walks) and walks[at] > 1:
            spans.append((at + walks[at] + 1, _PATTERN_COST + _FIRST_KEY + _NEXT_KEY * walks[at]))
        if letter.isdigit():
            for pattern, cost in ((_DATE, _DATE_COST), (_YEAR, _YEAR_COST)):
                if found := pattern.match(value, at):
                    spans.append((found.end(), _PATTERN_COST + cost))
        yield spans


def guess_cost(value: str, ranks: dict[str, int], longest: int) -> float:
    """Fewest guesses, as a power of ten, over all ways to cut a value into patterns."""
    cost = [0.0] + [math.inf] * len(value)
    for at, spans in enumerate(patterns(value, ranks, longest)):
        for end, more in spans:
            cost[end] = min(cost[end], cost[at] + more)
    return cost[-1]


def secret_spans(text: str, ranks: dict[str, int], longest: int, least_cost: float) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of all secrets, in order."""
    spans = [(found.start(), kind, found.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for found in pattern.finditer(text)]
    folded = text.lower()
    if any(word in folded for word in _ANNOUNCED):
        spans += [(found.start(), 0, found.end()) for found in _ASSIGN.finditer(text) if len(found[2]) >= 6]
        for found in _CONTEXT.finditer(text):
            start, end = found.span(found.lastgroup)
            if end - start >= SHORTEST_VALUE and not any(a <= start and end <= b for a, _, b in spans) \
                    and guess_cost(text[start:end], ranks, longest) >= least_cost:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, *, least_cost: float = 12.0) -> DataFrame:
    """Find credentials in every text.

    Returns ``doc_id, secrets``, an array of ``kind, start, end`` in code points (end
    exclusive), by start, then kind.  ``assign`` is a credential word with a value of
    6 characters or more, ``access`` an AKIA key id, ``hex`` 24 or more hexadecimal
    digits, each as its whole match.  ``guess`` is the value after a credential word,
    in no other span, that takes at least ``10 ** least_cost`` guesses.  Words of the
    guesses are the DICTIONARY_WORDS most frequent ones of all texts.

    NULL and empty texts have no secrets; repeated rows are all returned; other
    columns are ignored; an empty table gives no rows.
    """
    frequent = count_words(docs, min_letters=3, min_count=2).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()
    ranks = {row.word: rank for rank, row in enumerate(frequent, 1) if len(row.word) <= 40}
    longest = max(map(len, ranks), default=0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets = [[{"kind": KINDS[kind], "start": start, "end": end}
                        for start, kind, end in secret_spans(text, ranks, longest, least_cost)] if text else []
                       for text in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(scan, "doc_id long, secrets array<struct<kind string, start int, end int>>")
