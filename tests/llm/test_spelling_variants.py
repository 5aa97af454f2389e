"""Spelling groups against comparing all words, on made-up texts."""

import random
import re
import zlib
from collections import Counter

import pytest

from millpond.llm import spelling_variants
from millpond.llm.spelling_variants import group_spellings, one_letter_apart, within_budget

SCHEMA = "doc_id long, text string, word string, n int, part string"


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def expected(rows, times, drop):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            chosen = zlib.crc32(f"{doc_id}:{word}".encode())
            if drop and chosen % drop == 0:
                word = word[:chosen % len(word)] + word[chosen % len(word) + 1:]
            counts[word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 2}
    near = {word: [other for other in counts if distance(word, other) == 1] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((word, form[word] or "", root(word), n, len(near[word]), counts.get(form[word], 0))
                  for word, n in counts.items())


def made_up_rows():
    choose = random.Random(3)
    bases = ["".join(choose.choice("abcdéÿ") for _ in range(choose.randint(5, 9))) for _ in range(12)]

    def word():
        base = choose.choice(bases)
        for _ in range(choose.choice([0, 0, 0, 1, 1, 2])):
            at = choose.randrange(len(base))
            base = base[:at] + choose.choice(["", "a", "É", "Xy"]) + base[at + choose.randint(0, 1):]
        return base

    rows = [(i, choose.choice([" ", ", ", "1"]).join(word() for _ in range(60)), "x", 1, "y") for i in range(60)]
    return rows + [(100, None, "x", 1, "y"), (101, "", None, None, None), (102, "listen silent " * 4 + "ſtrasse Straße straße", "x", 1, "y"),
                   (103, "wordword" * 3000 + " " + "wordword" * 3000, "x", 1, "y")] + rows[:3]


@pytest.mark.parametrize("part_words, drop", [(20_000, None), (3, 7)])
def test_equals_comparing_all_words(spark, monkeypatch, part_words, drop):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    rows = made_up_rows()
    got = group_spellings(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=2, times=2, drop_letter_in=drop)
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect())
    short = lambda rows: [row for row in rows if len(row[0]) < 1000]  # the slow distance leaves these out
    assert short(got) == expected([row for row in rows if row[0] != 103], 2, drop)
    assert len(got) - len(short(got)) == 1 or drop
    assert any(root != form for _, form, root, *_ in got if form)


def test_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_helpers():
    assert within_budget((1, 1)) == [((1, 1), 0), ((2, 1), 1), ((2, 0), 2), ((1, 2), 1)]
    assert one_letter_apart("colour", "color") and one_letter_apart("grey", "gray") and one_letter_apart("ab", "abb")
    assert not one_letter_apart("listen", "silent") and not one_letter_apart("same", "same")
