"""Quality rules, chat examples and the shape of their results on awkward rows."""

import pytest

from millpond.llm import chat, quality


def test_feature_counts():
    text = "a b c x a b c\na b c x a b c\n\n##$ é\n \n \n".encode()
    assert quality.count_features(text) == (3, 16, 18, 3, 1, 14)
    assert quality.count_features(None) == quality.count_features(b"") == (0, 0, 0, 0, 0, 0)


def test_binomial_tail():
    assert quality.tail_probability(10, 0, 0.1) == pytest.approx(0.9 ** 10)
    assert quality.tail_probability(10, 10, 0.1) == pytest.approx(1)
    assert quality.tail_probability(4, 1, 0.5) == pytest.approx(5 / 16)


def test_cutoffs_spare_good_documents(spark):
    """Made-up documents: good ones without symbols, bad ones full of them, and a language with few labels."""
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(i, words + " ###" * (20 if i % 10 == 0 else 0), "en" if i < 4000 else "xx") for i in range(4040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(4040)] + [(None, 1), (99999, 1)],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    assert all(kept[i] == (i % 10 > 0 or i >= 4000) for i in range(4040))


def test_languages_with_few_hundred_labels_lose_bad_documents(spark):
    """Made-up documents in four languages; 217 good labels in each are just enough, 216 are not."""
    words = " ".join(f"word{i}" for i in range(60))
    good = {"en": 900, "de": 217, "fr": 217, "es": 216}
    rows = [(lang, label) for lang, n in good.items() for label in [1] * n + [0] * 5]
    docs = spark.createDataFrame([(i, words + " ###" * (20 * (1 - label)), lang) for i, (lang, label) in enumerate(rows)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    assert all(kept[i] == (label == 1 or lang == "es") for i, (lang, label) in enumerate(rows))


def test_settings_pass_up_to_the_first_failure():
    assert quality.certified_steps(1000, [0, 2, 5, 30, 30], 0.02, 0.0125) == 3
    assert quality.certified_steps(1000, [0, 0], 0.02, 0.0125) == 2
    assert quality.certified_steps(1000, [40, 40], 0.02, 0.0125) == quality.certified_steps(0, [0], 0.02, 0.0125) == 0


def test_awkward_documents(awkward, no_rows, spark):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    rows = quality.judge_quality(awkward, labels).collect()
    assert len(rows) == awkward.count()
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept == (not r.base_failed) for r in rows)
    assert quality.judge_quality(no_rows, labels).count() == 0
    assert quality.judge_quality(awkward, labels.limit(0)).count() == len(rows)


def test_chat_round_trip(spark):
    """Made-up turns that hold the template's own marks and escapes."""
    rows = [(1, 0, "system", "be\nkind"), (1, 1, "user", "<|end|> \\<|turn|>"), (1, 2, "assistant", "a\\|b <|text|> é"),
            (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, None, None, "x"), (3, 0, "assistant", "\\")]
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    examples = chat.format_examples(talks).orderBy("conv_id", "example")
    assert [(r.conv_id, r.example) for r in examples.collect()] == [(1, 2), (1, 4), (1, 5), (2, 0), (3, 0)]
    assert [r[0] for r in examples.select(chat.read_loss(examples)).collect()] == ["a\\|b <|text|> é", "", "", "", "\\"]
    back = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in chat.read_conversations(examples).collect()}
    assert back == {conv: ([(role or "", text or "") for c, _, role, text in rows if c == conv],
                           "".join(text or "" for c, _, role, text in rows if c == conv and role == "assistant"))
                    for conv in (1, 2, 3)}
    assert chat.conversation_digests(talks.limit(0)).count() == 0
