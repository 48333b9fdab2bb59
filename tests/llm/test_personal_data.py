"""Patterns against plain regular expressions, and the tagger on items it has not seen.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest

from calibra.llm import personal_data as P
from calibra.llm.span_tagger import SpanTagger

WORDS = "the order was sent to our office and we wrote back on monday about it with many thanks for all your help so far"


def _plain_spans(text):
    """The four patterns as they are defined, matched without any care for speed."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(digits[::-1]))
            if low <= len(digits) <= high and (kind == 3 or total % 10 == 0):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_equal_plain_expressions():
    rng = np.random.default_rng(4)
    for alphabet in ("a1.@-", "012.", "0123456789 -", "+12 ().-", "a@.+1 é٣\n"):
        for _ in range(3000):
            text = "".join(rng.choice(list(alphabet), rng.integers(0, 60)))
            assert P.pattern_spans(text) == _plain_spans(text), text


def test_patterns_take_linear_time_on_long_texts():
    assert P.pattern_spans("a" * 2_000_000 + "1" * 2_000_000 + "@") == []
    assert P.pattern_spans("@" * 300_000 + "+1 " * 300_000) == []


def test_gradient_is_that_of_the_loss():
    tagger = SpanTagger(2, hidden=4, seed=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    rng = np.random.default_rng(1)
    ids, tags = rng.integers(0, 130, (3, 8)).astype(np.uint8), rng.integers(0, 5, (3, 8))
    grad = tagger.gradient(ids, tags)[1]
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), weight.shape)
        here = weight[at]
        loss = []
        for step in (0.01, -0.01):
            weight[at] = here + step
            loss.append(tagger.gradient(ids, tags)[0])
        weight[at] = here
        assert grad[name][at] == pytest.approx((loss[0] - loss[1]) / 0.02, rel=0.02, abs=1e-4)


def test_spans_that_fit_together_best():
    assert P.best_together([(0, 5, 1, 3.0), (4, 9, 1, 5.0), (8, 12, 2, 3.0), (4, 9, 1, 5.0)]) == [(0, 5, 1), (8, 12, 2)]
    assert P.best_together([(0, 5, 1, 3.0), (4, 9, 1, 7.0), (8, 12, 2, 3.0)]) == [(4, 9, 1)]
    assert P.best_together([]) == []


@pytest.fixture(scope="module")
def tagger():
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(WORDS.split(), 60)) for _ in range(100)]
    return SpanTagger(len(P.KINDS), 20).fit(*P.examples(texts, 5000, seed=2))


def test_tagger_on_held_out_items(tagger):
    """Items in ways that no pattern takes are found among other words; plain text and other numbers stay clean."""
    rng = np.random.default_rng(77)
    ways = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}")
    texts, places = [], []
    for i in range(300):
        words = rng.choice(WORDS.split(), 50).tolist()
        item = ways[i % 3].format(rng.integers(200, 999), rng.integers(200, 999), rng.integers(1000, 9999))
        head = " ".join(words[:25]) + " "
        texts.append(head + item + " " + " ".join(words[25:]))
        places.append((len(head), 3, len(head) + len(item)))
    found = P.tagged_spans(texts, tagger)
    assert np.mean([p in f for p, f in zip(places, found)]) >= 0.9
    clean = [" ".join(rng.choice(WORDS.split(), 80)) + f" {rng.integers(1, 99)} items in {rng.integers(1950, 2030)}" for _ in range(300)]
    assert np.mean([f == [] for f in P.tagged_spans(clean, tagger)]) >= 0.98


def test_skipped_windows_change_nothing(tagger, monkeypatch):
    """Decoding every window gives the same spans as decoding those that hold a digit or an at sign."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS.split(), n)) + " (212) 555-0134 " + " ".join(rng.choice(WORDS.split(), n)) for n in (5, 40, 90)]
    few = P.tagged_spans(texts, tagger)

    def every(text):
        ids = np.pad(P.character_ids(text), (0, P.WINDOW))
        for at in range(0, max(1, len(text) - P.WINDOW + P.STEP), P.STEP):
            yield at, ids[at:at + P.WINDOW]

    monkeypatch.setattr(P, "_windows", every)
    assert P.tagged_spans(texts, tagger) == few


def test_odd_rows(spark, tagger):
    long = "word " * 400_000 + "me@mail.example.com"
    rows = [(1, "é x@y.org, +1 (212) 555-0134", "a"), (1, "é x@y.org, +1 (212) 555-0134", "b"), (None, None, None), (2, "", None),
            (3, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = P.find_personal_data(docs, tagger).collect()
    assert len(got) == 5
    by_key = {r.doc_id: [tuple(s) for s in r.spans if s.by_pattern] for r in got}
    assert by_key[1] == [("email", 2, 9, True), ("phone", 11, 28, True)]
    assert by_key[None] == by_key[2] == []
    assert by_key[3] == [("email", 2_000_000, len(long), True)]
    assert P.find_personal_data(docs.limit(0), tagger).count() == 0
    assert P.train(docs.limit(0), windows=64).tags == 9
