"""Words that differ from a more frequent word by one letter.

Words are arranged in a trie by how often they hold the letters of group 0, of
group 1, and so on.  One inserted, deleted or replaced letter raises at most one
of these counts by one and lowers at most one other by one.  So a search walks down
the trie with one surplus and one deficit to spend, and only the words it ends at
are compared.  Of two near words only one finds the other: the deficit can be
spent only after the surplus.  The first counts of a word choose the task that
holds its part of the trie; every search is sent to the parts that it can reach.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.session import cut_lineage

GROUPS = 12  # letter groups: code points with equal remainder
SPREAD_GROUPS = 5  # their counts name the part of the trie
PART_WORDS = 20_000  # words of one trie in memory
HELD_COUNTS = 200_000  # counts that one task holds at a time

_RUN = "[A-Za-zÀ-ÿ]"


def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group a word holds."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return tuple(counts)


def within_budget(counts: tuple[int, ...]) -> list[tuple[tuple[int, ...], int]]:
    """All counts with at most one more and then at most one fewer, and which of both were spent: 0, 1 or 2."""
    reached = [(counts, 0)]
    for up in range(len(counts)):
        more = (*counts[:up], counts[up] + 1, *counts[up + 1:])
        reached.append((more, 1))
        reached += [((*more[:down], more[down] - 1, *more[down + 1:]), 2) for down in range(up + 1, len(counts)) if more[down]]
    return reached


def one_letter_apart(one: str, other: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(one) > len(other):
        one, other = other, one
    if len(other) - len(one) > 1 or one == other:
        return False
    at = 0
    while at < len(one) and one[at] == other[at]:
        at += 1
    return one[at + (len(one) == len(other)):] == other[at + 1:]


class CountTrie:
    """Words by the counts of the letter groups from ``SPREAD_GROUPS`` on."""

    def __init__(self, words: Iterable[tuple[str, int]]):
        self.root: dict = {}
        for word, n in words:
            node, counts = self.root, letter_counts(word)
            for count in counts[SPREAD_GROUPS:-1]:
                node = node.setdefault(count, {})
            node.setdefault(counts[-1], []).append((word, n))

    def near(self, word: str, spent: int) -> list[tuple[str, int]]:
        """Words one letter apart; ``spent`` as in :func:`within_budget`.  Of words with equal counts only later ones."""
        counts = letter_counts(word)
        waiting, found = [(self.root, SPREAD_GROUPS, spent)], []
        while waiting:
            node, group, spent = waiting.pop()
            if group == GROUPS:
                found += [other for other in node if (spent or other[0] > word) and one_letter_apart(word, other[0])]
                continue
            count = counts[group]
            if count in node:
                waiting.append((node[count], group + 1, spent))
            if spent < 2 and (other := count - 1 if spent else count + 1) in node:
                waiting.append((node[other], group + 1, spent + 1))
        return found


def count_words(docs: DataFrame, *, min_letters: int, min_count: int, drop_letter_in: int | None = None) -> DataFrame:
    """``word, n`` for all runs of letters (to U+00FF, A-Z as a-z) that are long and frequent enough.

    With ``drop_letter_in`` a checksum of document and word picks one in so many
    words, which lose one letter: spelling mistakes that every run makes alike.
    """
    find = re.compile(f"{_RUN}{{{min_letters},}}").findall

    def misspelt(word: str, seed: int) -> str:
        chosen = zlib.crc32(word.encode(), seed)
        if chosen % drop_letter_in:
            return word
        at = chosen % len(word)
        return word[:at] + word[at + 1:]

    def rows(counts: Counter) -> pa.RecordBatch:
        held = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array([word for word, _ in held], pa.string()),
                                           pa.array([n for _, n in held], pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = find(text.lower().decode()) if text else []  # bytes: only A-Z change
                if drop_letter_in:
                    seed = zlib.crc32(f"{doc_id}:".encode())
                    for word, n in Counter(words).items():
                        counts[misspelt(word, seed)] += n
                else:
                    counts.update(words)
                if len(counts) > HELD_COUNTS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many words are one letter apart, and the most frequent of them.

    Words without near words are left out; of equally frequent ones the first in
    code-point order counts.  Parts of the trie beyond PART_WORDS are dealt out
    into several tries, each of which sees all searches, so memory stays bounded.
    """

    part_type = pa.list_(pa.int32())

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = [letter_counts(word)[:SPREAD_GROUPS] for word in batch.column("word").to_pylist()]
            reached = [[{"part": part, "spent": spent} for part, spent in within_budget(first)] for first in firsts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(firsts, part_type),
                 pa.array(reached, pa.list_(pa.struct([("part", part_type), ("spent", pa.int32())])))],
                names=["word", "n", "part", "reached"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, stored, trie = None, [], None
        for batch in batches:
            best: dict[str, tuple[int, int, str]] = {}  # number of near words; the most frequent one

            def note(word: str, near: str, n: int) -> None:
                known, *order = best.get(word, (0, 0, ""))
                best[word] = (known + 1, *min(order, [-n, near])) if known else (1, -n, near)

            for word, n, part, block, spent in zip(*(column.to_pylist() for column in batch.columns)):
                if place != (part, block):
                    place, stored, trie = (part, block), [], None
                if spent is None:
                    stored.append((word, n))
                    continue
                trie = trie or CountTrie(stored)
                for other, other_n in trie.near(word, spent):
                    note(word, other, other_n)
                    note(other, word, n)
            columns = list(zip(*((word, *found) for word, found in best.items()))) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                names=["word", "n_near", "order", "near"])

    placed = cut_lineage(words.mapInArrow(
        parts, "word string, n long, part array<int>, reached array<struct<part array<int>, spent int>>"), "placed_words")
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("blocks"))
    own = placed.join(blocks, "part").select("word", "n", "part", F.pmod(F.xxhash64("word"), "blocks").cast("int").alias("block"),
                                             F.lit(None).cast("int").alias("spent"))
    searches = placed.select("word", "n", F.inline("reached")).join(blocks, "part") \
        .select("word", "n", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "spent")
    # Sorted with nulls first, the words of a trie come first and its searches stream past.
    found = own.unionByName(searches).repartition("part", "block").sortWithinPartitions("part", "block", "spent") \
        .mapInArrow(search, "word string, n_near long, order long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "near")).alias("best")) \
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word ends.

    Each pass joins the chains found so far to each other, so they double; a form
    is several times as frequent as its word, which keeps chains short.
    """
    chains = cut_lineage(forms.select("word", F.col("form").alias("root")), "chains")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(chains.join(ahead, "root", "left"), "chains")
        if longer.where("further is not null").isEmpty():
            return chains
        chains = longer.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, *, min_letters: int = 6, min_count: int = 5, times: int = 5,
                    drop_letter_in: int | None = None) -> DataFrame:
    """Trace rare spellings to the frequent word one letter away.

    Returns ``word, form, root, n, n_near, form_n`` for every word of at least
    ``min_letters`` letters that occurs ``min_count`` times or more.  ``form`` is the
    most frequent word one letter apart, if it occurs at least ``times`` as often,
    and ``root`` is where following forms ends (the word itself without a form).

    NULL and empty texts hold no words; repeated rows count again; other columns
    are ignored; an empty table gives no rows.  Of equally frequent near words the
    first in code-point order is taken.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its word, or chains of forms could run in circles")
    words = cut_lineage(count_words(docs, min_letters=min_letters, min_count=min_count, drop_letter_in=drop_letter_in), "words")
    known = words.join(near_words(words), "word", "left").withColumn("much_rarer", F.col("near_n") >= times * F.col("n"))
    known = cut_lineage(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(F.col("much_rarer"), F.col("near")).alias("form"),
                                     F.when(F.col("much_rarer"), F.col("near_n")).alias("form_n")), "near_words")
    return known.join(_roots(known.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
