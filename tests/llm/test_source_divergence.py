"""The source audit against counting everything, on made-up rows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from millpond.llm import source_divergence
from millpond.llm.source_divergence import audit_sources, common_terms, terms_of

SCHEMA = "doc_id long, text string, lang string, source string, prefix string, n int"


def expected(rows, min_docs, top):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = []
    for lang in {row[2] or "" for row in rows}:
        docs = [(row[3] or "", terms(row[1])) for row in rows if (row[2] or "") == lang]
        held = Counter(term for _, found in docs for term in set(found))
        kept = [term for term, n in held.items() if n >= min_docs]
        groups = {source: Counter() for source, _ in docs}
        for source, found in docs:
            groups[source].update(term for term in found if term in set(kept))

        def share(counts):
            total = sum(counts.values())
            return {term: 1 + 10 ** 9 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}

        whole, shares = share(sum(groups.values(), Counter())), {source: share(counts) for source, counts in groups.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in shares.items():
            pairs = [(other, sum(far(p[t], q[t]) for t in kept)) for other, q in shares.items() if other != source]
            own = [(t, far(p[t], whole[t])) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", own, top)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


def made_up_rows():
    choose = random.Random(5)
    words = ["".join(choose.choice("abcé") for _ in range(choose.choice([1, 2, 5, 6, 7, 11, 12, 13, 30]))) for _ in range(150)]
    rows = [(i, " ".join(choose.choices(words, range(len(words), 0, -1), k=choose.randint(0, 60))) + ". " + choose.choice(words).upper(),
             choose.choice(["en", "de", None]), choose.choice(["a", "b", "ß", None]), "x", 1) for i in range(120)]
    odd = [(200, None, "en", "silent", "x", 1), (201, "", "fr", "only", "x", 1), (202, "rare words", "fr", "z", "x", 1),
           (203, "漢字" * 5000 + " \x00 Ab[cd`ef{gh", "en", "a", None, None)]
    return rows + odd + rows[:5]


@pytest.mark.parametrize("min_docs", [1, 4])
def test_equals_counting_everything(spark, min_docs):
    rows = made_up_rows()
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), min_docs=min_docs, top=3)
    assert sorted(map(tuple, got.collect())) == expected(rows, min_docs, 3)


@pytest.mark.parametrize("held", [5, 7])  # the made-up rows hold six pairs of language and term
def test_counts_are_summed_or_passed_on_when_many_are_held(held):
    docs = pa.table({"text": [b"a b%d c" % i for i in range(3000)], "lang": ["en", "de"] * 1500, "source": ["s"] * 3000})
    count = source_divergence.counter(["lang", "source"], False, source_divergence.Level(None), held)
    batches = list(count(iter(docs.to_batches(max_chunksize=100))))
    got = Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        got[row["lang"], row["source"], row["prefix"]] += row["n"]
    assert got == Counter((lang, "s", term + b" ") for text, lang in zip(docs["text"].to_pylist(), docs["lang"].to_pylist())
                          for term in terms_of(text))
    assert (sum(batch.num_rows for batch in batches) == len(got)) == (held == 7)


def test_terms_of_many_texts_are_cut_together():
    terms, numbers = source_divergence._ended_terms([b"Ab, c", None, b"", b"..", b"d", b"e f "])
    assert terms.to_pylist() == [b"ab ", b"c ", b"d ", b"e ", b"f "] and numbers.tolist() == [2, 0, 0, 0, 1, 2]


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prefixes_grow_to_whole_terms(spark):
    long = "x" * 50
    docs = spark.createDataFrame([(f"{long} {long}a short".encode(), "en")] * 3 + [(b"shorter", "en")], "text binary, lang string")
    assert {bytes(row.prefix) for row in common_terms(docs, 2).collect()} == {f"{long} ".encode(), f"{long}a ".encode(), b"short "}


def test_terms():
    assert terms_of("Ça va-T-il? X1y_z".encode()) == ["Ça".encode(), b"va", b"t", b"il", b"x", b"y", b"z"]
