"""Deduplication operators against brute force on awkward rows."""

import numpy as np
import pytest

from millpond.llm import near_duplicates, near_vectors, repeated_passages, repeated_strings, shared_windows
from millpond.operators.components import connected_components


def bags(df):
    return sorted(map(tuple, df.collect()), key=repr)


def roots(links: set[tuple[int, int]], ids) -> dict[int, int]:
    """Smallest id that links reach."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def texts_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda row: row[0])


def covered(marks, k):
    out = np.zeros(len(marks) + k - 1 if len(marks) else 0, bool)
    for at in np.flatnonzero(marks):
        out[at:at + k] = True
    return out


@pytest.mark.parametrize("strings_per_minimiser", [5_000, 1])
def test_passages(awkward, no_rows, monkeypatch, strings_per_minimiser):
    monkeypatch.setattr(shared_windows, "STRINGS_PER_MINIMISER", strings_per_minimiser)
    first: dict[tuple, int] = {}
    rows = [(doc_id, (text or "").encode().split()) for doc_id, text in texts_of(awkward)]
    for doc_id, words in rows:
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), doc_id)
    want = []
    for doc_id, words in rows:
        cut = covered([first[tuple(words[at:at + 50])] < doc_id for at in range(len(words) - 49)], 50)
        kept = [word for at, word in enumerate(words) if at >= len(cut) or not cut[at]]
        want.append((doc_id, b" ".join(kept).decode(), len(words), int(cut.sum())))
    got = repeated_passages.remove_repeated_passages(awkward)
    assert sorted((r.doc_id, " ".join(w.decode() for w in (r.text or "").encode().split()), r.n_words, r.n_removed)
                  for r in got.collect()) == sorted(want)
    assert sum(row[3] for row in want) > 300
    assert repeated_passages.remove_repeated_passages(no_rows).count() == 0


@pytest.mark.parametrize("strings_per_minimiser", [5_000, 1])
def test_strings(awkward, no_rows, monkeypatch, strings_per_minimiser):
    monkeypatch.setattr(shared_windows, "STRINGS_PER_MINIMISER", strings_per_minimiser)
    docs = awkward.dropDuplicates(["doc_id"])
    seen, want = set(), []
    for doc_id, text in texts_of(docs):
        text, marks = (text or "").encode(), []
        for at in range(len(text) - 99):
            marks.append(text[at:at + 100] in seen)
            seen.add(text[at:at + 100])
        cut = covered(marks, 100)
        want.append((doc_id, bytes(b for at, b in enumerate(text) if at >= len(cut) or not cut[at]), len(text)))
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes) for r in got) == want
    assert all(r.n_bytes - len(r.kept) == r.n_removed == sum(s.end - s.start for s in r.spans) for r in got)
    assert repeated_strings.remove_repeated_strings(no_rows).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(awkward, no_rows, words):
    sets = {}
    for doc_id, text in texts_of(awkward):
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets[doc_id] = {tuple(found[at:at + size]) for at in range(len(found) - size + 1)} if found else set()
    links = {(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    root = roots(links, sets)
    want = [(i, len(sets[i]), root[i], root[i] == i) for i, _ in texts_of(awkward)]
    assert bags(near_duplicates.find_near_duplicates(awkward, shingle_words=words)) == sorted(want, key=repr)
    assert near_duplicates.find_near_duplicates(no_rows).count() == 0


def test_groups_that_the_first_document_does_not_join(spark):
    """Made-up family around one text: neighbours differ little, distant members too much to link."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:i * 6] + [f"v{j}" for j in range(i * 6, i * 6 + 24)] + words[i * 6 + 24:]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    links = {(a, b) for a in range(40) for b in range(a + 1, 40) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    root = roots(links, range(40))
    got = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs, shingle_words=2).collect()}
    assert got == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (150, 200)], "low long, high long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 150: 100, 200: 100}


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 16)
    draw = np.random.default_rng(4)
    centre = draw.normal(size=(6, 32))
    rows = [(i, (centre[i % 6] + draw.normal(size=32) * 0.25 * (i % 5)).tolist(), i % 2) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, rows[0][1], None), (92, None, 0), (93, [0.0] * 32, 0), (94, [float("nan")] * 32, 0),
             (95, [None] * 32, 0), (96, [1.0, 2.0], 0), (97, [2.0, 4.0], 0), (98, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = {i: np.array(v, np.float32).astype(float) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: kind for i, _, kind in rows}
    links = {(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] >= 0.93 * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])}
    root = roots(links, label)
    want = [(i, sum(i in link for link in links), root[i], root[i] == i) for i in label]
    assert bags(near_vectors.link_near_vectors(vectors)) == sorted(want, key=repr)
    assert near_vectors.link_near_vectors(vectors.limit(0)).count() == 0
