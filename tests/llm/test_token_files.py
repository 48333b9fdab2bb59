"""Exact round trips of codes and token files."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest

from calibra.llm import huffman, token_files


def plain_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        a = heapq.heappop(heap) + heapq.heappop(heap)
        cost += a
        heapq.heappush(heap, a)
    return cost


@pytest.mark.parametrize("n", [1, 2, 3, 500])
def test_codes_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, 5000), n) - 1
    counts = np.bincount(ids, minlength=n + 3)
    lengths = huffman.code_lengths(counts)
    assert (lengths[counts > 0] > 0).all() and sum(2.0 ** -int(x) for x in lengths if x) <= 1
    if n > 1:
        assert (lengths * counts).sum() == plain_cost(counts)
    code = huffman.Code(lengths)
    data, starts = code.encode(ids)
    assert code.decode(np.frombuffer(data, np.uint8), starts, len(ids)).tolist() == ids.tolist()


def test_lengths_are_limited():
    counts = np.array([1 << k for k in range(40)])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.LIMIT and sum(2.0 ** -int(x) for x in lengths) == 1


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer
    rng = random.Random(4)
    bits = ["the", " ", "  ", "\n", "\n ", " \n", ".", ", ", "é", "Haus", "don't", "1234", " ", "\x1c", "<|endoftext|>", "\t"]
    texts = [None, "", " ", "a", " a", "a ", "\n\n b"] + ["".join(rng.choices(bits, k=rng.randint(1, 400))) for _ in range(300)]
    keys = [None, 5, 5] + rng.sample(range(1000), len(texts) - 3)
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string")
    folder = f"{tmp_path}/out"
    token_files.write_tokens(docs, folder, token_files.default_tokenizer(), files=4)
    rows = token_files.read_tokens(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    want = sorted((-1 if k is None else k, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for k, t in zip(keys, texts))
    got = [(-1 if r.key is None else r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert [k for k, _ in got] == [k for k, _ in want] and sorted(got) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/none", token_files.default_tokenizer())
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_words_are_encoded_once_whatever_mark_follows():
    encoder = token_files.Encoder(token_files.default_tokenizer())
    text = "".join(f" Straßenbahn{mark}" for mark in ["", ".", ":", "!", "***", ")", " ("]) * 3
    encoder.encode([text.encode()], 2)
    assert [x for x in encoder.pieces if "Straßenbahn".encode() in x] == [" Straßenbahn".encode()]


def test_cut_texts_give_the_ids_of_whole_texts():
    rng = random.Random(5)
    encoder = token_files.Encoder(token_files.default_tokenizer())
    bits = ["the", "The", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", " ", "　", ".", ",", "!", ":", "(",
            "***", "'s", "'", "é", "É", "à", "×", "÷", "ß", "ā", "ɏ", "²", "½", "7", "_", "-", "“", "”", "…", "中文", "हिन्दी", "да", "é",
            "😀", "\0", "<|endoftext|>", "endoftext", "|"]
    for _ in range(20):
        texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(100)]
        want = [[*encoder.tokenizer.encode(x, add_special_tokens=False).ids, 2] for x in texts]
        assert [x.tolist() for x in encoder.encode([x.encode() for x in texts], 2)] == want
    assert [x.tolist() for x in encoder.encode([b"", b""], 2)] == [[2], [2]]
