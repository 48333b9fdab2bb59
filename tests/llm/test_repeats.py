"""Removed bytes against a plain search of every 50-byte string."""

from __future__ import annotations

import random

import numpy as np

from calibra.llm import repeats
from calibra.llm.collection_bwt import SPAN, repeated_windows


def plain(docs):
    """Kept bytes per row; made-up documents as (key, text)."""
    seen = {}
    for key, text in docs:
        data = (text or "").encode()
        order = repeats.LAST if key is None else key
        for i in range(len(data) - 49):
            gram = data[i:i + 50]
            seen[gram] = min(order, seen.get(gram, order))
    out = []
    for key, text in docs:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - 49):
            if seen[data[i:i + 50]] < (repeats.LAST if key is None else key):
                gone[i:i + 50] = [True] * 50
        runs = sum(gone[i] and not gone[i + 1] for i in range(len(data)))
        out.append((key, len(data), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_windows_of_short_strings():
    rng = random.Random(1)
    base = bytes(rng.choice(b"ab") for _ in range(400))
    strings = [base[a:a + rng.randint(50, 89)] for a in [rng.randint(0, 300) for _ in range(60)]] + [b"x" * 70] * 3
    owner = np.array([rng.randint(0, 9) for _ in strings])
    data, length = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    least, want, at = {}, [], 0
    for s, o in zip(strings, owner):
        for i in range(len(s) - SPAN + 1):
            least[s[i:i + SPAN]] = min(o, least.get(s[i:i + SPAN], o))
    for s, o in zip(strings, owner):
        want += [at + i for i in range(len(s) - SPAN + 1) if least[s[i:i + SPAN]] < o]
        at += len(s)
    assert repeated_windows(data, length, owner).tolist() == want


def test_equal_to_plain_search(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(48, 300))) for _ in range(12)]
    docs = [(None, None), (7, ""), (8, "short"), (9, "a" * 49), (10, "a" * 50), (11, "a" * 500), (12, "ab" * 200), (13, "ba" * 99)]
    for i in range(80):
        text = "".join(rng.choices("xyz ", k=rng.randint(0, 200)))
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, 20)
            text += p[a:] + "".join(rng.choices("xyz ", k=rng.randint(0, 30)))
        docs.append((rng.choice([i + 20, i + 20, None, 30]), text))
    docs += docs[-5:]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, ord int").repartition(5)
    for chunk in (repeats.CHUNK, 150):
        got = [(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(frame, chunk=chunk).collect()]
        assert sorted(got, key=repr) == sorted(plain(docs), key=repr)


def test_phrase_said_twice_before_a_shared_passage(spark):
    rng = random.Random(4)

    def some(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    docs = []
    for i in range(20):  # made-up texts; the phrase with the smallest hash is the anchor of all windows around it
        phrase = min((some(16) for _ in range(500)), key=lambda p: repeats._hashes(np.frombuffer(p.encode(), np.uint8))[0])
        gap, passage = some(rng.randint(1, 15)), some(60)
        pair = [phrase + gap + phrase + passage, some(40) + gap[1:] + phrase + passage]
        docs += [(2 * i + k, text) for k, text in enumerate(pair if i % 2 else pair[::-1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = [(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(frame).collect()]
    assert sorted(got) == sorted(plain(docs))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
