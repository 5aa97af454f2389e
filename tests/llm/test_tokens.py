"""Token files, packing, piece encoding and counting against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from millpond.llm import encoding, packing, piece_encoding, piece_lengths, sequences
from millpond.llm.encoding import plain_words, spaced_pieces, text_encoder
from millpond.llm.jobs import tokenizer_file


def encode(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sequences_that_fill_whole_batches(spark):
    docs = spark.createDataFrame([(1, " a" * (sequences.SEQUENCES_PER_BATCH * 4 - 1))], "doc_id long, text string")
    first = sequences.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), length=4).first()
    assert first.n_tokens == sequences.SEQUENCES_PER_BATCH * 4
    ids, mask = sequences.read_sequences(first.path, 1, 10 ** 6)
    assert ids.shape == (sequences.SEQUENCES_PER_BATCH - 1, 4) and mask.all()
    assert sequences.read_sequences(first.path, 10 ** 6, 1)[0].shape == (0, 4)


@pytest.mark.parametrize("name, pieces", [("byte_bpe_50k.json", spaced_pieces), ("word_bpe_49k.json", plain_words)])
def test_pieces_encode_like_whole_texts(name, pieces):
    choose, encoder = random.Random(1), text_encoder(tokenizer_file(name), pieces)
    texts = ["".join(choose.choice([" ", "\n", "\t", "a", "B", "é", "1", ".", "'s", "中", "\r", "  ", "\xa0", "\x1d", "́", "<|endoftext|>", "<unk>"])
                     for _ in range(choose.choice([5, 30]))) for _ in range(800)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name, pieces", [("byte_bpe_50k.json", spaced_pieces), ("word_bpe_49k.json", plain_words)])
def test_common_words_stay_known_when_rare_ones_fill_the_memory(monkeypatch, name, pieces):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 50)
    encoder, asked = encoding.TextEncoder(tokenizer_file(name), pieces), []
    tokenizer = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, pieces, **settings):
            asked.extend(piece.strip() for piece in pieces)
            return tokenizer.encode_batch_fast(pieces, **settings)

    encoder.tokenizer = Recorder()
    for k in range(20):
        text = " common " + " ".join(f"rare{k}x{n}" for n in range(20))
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert asked.count("common") == 1 and len(encoder.known) + len(encoder.known_before) <= 150


def test_token_files_round_trip(awkward, no_rows):
    files = sequences.write_token_files(awkward, tokenizer_file("byte_bpe_50k.json"), length=64)
    got = sorted((r.doc_id, r.start, np.frombuffer(bytes(r.ids), "<u4").tolist())
                 for r in sequences.read_token_documents(files).collect())
    start = 0
    for (doc_id, at, ids), row in zip(got, sorted(awkward.collect(), key=lambda r: r.doc_id), strict=True):
        assert (doc_id, at, ids) == (row.doc_id, start, encode("byte_bpe_50k.json", row.text) + [0])
        start += len(ids)
    first = files.orderBy("first_id").first()
    ids, mask = sequences.read_sequences(first.path, 0, 10 ** 6)
    assert ids.shape == mask.shape == (-(-first.n_tokens // 64), 64) and mask.sum() == first.n_tokens
    assert (sequences.read_sequences(first.path, 1, 1)[0] == ids[1:2]).all()
    assert sequences.read_token_documents(sequences.write_token_files(no_rows, tokenizer_file("byte_bpe_50k.json"))).count() == 0


def test_packing_places_every_piece_once(awkward, no_rows):
    rows = packing.pack_documents(awkward, tokenizer_file("word_bpe_49k.json"), length=256).collect()
    want = sorted((r.doc_id, at // 256, at, min(256, n - at)) for r in awkward.collect()
                  for n in [len(encode("word_bpe_49k.json", r.text)) + 1] for at in range(0, n, 256))
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in rows) == want
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(no_rows, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_plans_are_close_to_full():
    draw = np.random.default_rng(0)
    sizes = np.minimum(2048, draw.lognormal(6, 1, 50_000).astype(int) + 1)
    counts = dict(zip(*(column.tolist() for column in np.unique(sizes, return_counts=True))))
    plan, n_sequences = packing.plan_packing(counts, 2048)
    assert {size: sum(run.count for run in runs) for size, runs in plan.items()} == counts
    assert n_sequences <= 1.01 * sizes.sum() / 2048 + 1


def test_piece_encoding_equals_the_library(awkward, no_rows):
    path = tokenizer_file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.PieceEncoder(path)
    choose = random.Random(2)
    parts = [*"aeiou nthsr  \n\t▁é中ß１01.,'</s>\x00😀", "the", "ing", "<s>", "<0x41>", "▁▁", "    "]
    for text in ("".join(choose.choice(parts) for _ in range(choose.randint(0, 40))) for _ in range(3000)):
        assert own.encode(text) == library.encode(text)
        assert own.decode(own.encode(text)) == library.decode(library.encode(text))
    for row in piece_encoding.encode_documents(awkward, path).join(awkward.distinct(), "doc_id").collect():
        assert row.ids == library.encode(row.text or "") and row.decoded == library.decode(row.ids)
    assert piece_encoding.encode_documents(no_rows, path).count() == 0


def test_piece_counts_equal_greedy_cutting(awkward, no_rows):
    starts, rest = {"a", "ab", "abcd", "x"}, {"b", "bc", "c", "cde", "d", "e", "x"}
    counter = piece_lengths.PieceCounter(starts, rest)

    def greedy(word: str) -> int:
        count, at = 0, 0
        while at < len(word):
            ends = [end for end in range(at + 1, len(word) + 1) if word[at:end] in (rest if at else starts)]
            if not ends:
                return 1
            count, at = count + 1, ends[-1]
        return count

    choose = random.Random(3)
    for word in ("".join(choose.choice("abcdex") for _ in range(choose.randint(1, 9))) for _ in range(5000)):
        assert counter[word] == greedy(word)
    path = os.fspath(tokenizer_file("piece_bpe_32k.model"))
    rows = piece_lengths.count_word_pieces(awkward, path).collect()
    assert len(rows) == awkward.count() and all(r.n_pieces >= r.n_words for r in rows)
    assert piece_lengths.count_word_pieces(no_rows, path).count() == 0
