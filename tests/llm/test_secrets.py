"""Secret scans on made-up credentials."""

import random
import re
import string

import pytest

from millpond.llm.secrets import find_secrets, guess_cost, patterns

RANKS = {"the": 1, "password": 2, "change": 3, "dragon": 4, "summer": 5}
# All credentials here are made up for the test.
RANDOM_PASSWORD = "v7$Qz!m2#Lw9"


@pytest.mark.parametrize("value", ["summer2023", "p@ssw0rd", "qwertyuiop", "aaaaaaaaaaaaaaaa", "abcabcabcabc", "ChangeDragon1",
                                   "2023-11-05", "dragonsummer"])
def test_guessable(value):
    assert guess_cost(value, RANKS, 8) < 8


def test_not_guessable():
    assert guess_cost(RANDOM_PASSWORD, RANKS, 8) > 14
    assert guess_cost("aaaa" * 20_000, RANKS, 8) < 12


def test_cheapest_of_all_cuts():
    choose = random.Random(2)
    for _ in range(60):
        value = "".join(choose.choice(["the", "dragon", "19", "99", "1", "q", "we", "zz", "X", "!"]) for _ in range(5))
        spans = list(patterns(value, RANKS, 8))

        def cheapest(at):
            return min((cost + cheapest(end) for end, cost in spans[at]), default=0) if at < len(value) else 0

        assert guess_cost(value, RANKS, 8) == pytest.approx(cheapest(0))


def base_spans(text):
    """The three fixed patterns, matched in full and filtered by length afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) > 5]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return [span for *_, span in sorted(found)]


def made_up_texts():
    choose, digits = random.Random(4), "0123456789abcdef"
    parts = ['token = "', "API_KEY:", "secret=token:abcdefgh ", "Passwd' :  '", " AKIA", "AKIAAKIA", "é漢 ", "\n", '" ', "ſecret=", ": ", "="]
    texts = ["".join(choose.choice(parts) + "".join(choose.choices(choose.choice([digits, string.ascii_uppercase, "xyz"]),
                                                                    k=choose.choice([0, 3, 6, 16, 24, 40]))) for _ in range(12))
             for _ in range(80)]
    return [*texts, None, "", "plain text " * 3000]


def test_fixed_patterns(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, start int, kind string").repartition(4)
    got = sorted((r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets if s.kind != "guess"]) for r in find_secrets(docs).collect())
    assert got == sorted((i, base_spans(text or "")) for i, text, *_ in rows + rows[:2])
    assert sum(len(spans) for _, spans in got) > 200


def test_guessed_values(spark):
    texts = [f"pwd: {RANDOM_PASSWORD}, and more", f'login => "{RANDOM_PASSWORD}"', f"Authorization: Bearer {RANDOM_PASSWORD}x",
             "pwd: summersummer and more", "login: everybody", f"password = {RANDOM_PASSWORD}", f"just {RANDOM_PASSWORD}",
             "summer everybody " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {0: [RANDOM_PASSWORD], 1: [RANDOM_PASSWORD], 2: [RANDOM_PASSWORD + "x"], 3: [], 4: [], 5: [RANDOM_PASSWORD], 6: [], 7: []}


def test_no_rows(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
