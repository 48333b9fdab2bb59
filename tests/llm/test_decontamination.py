"""Winnowed benchmark matches against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from calibra.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(low)


def plain(text, items):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        n = min(13, len(v))
        windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if n and tuple(w[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    names = ",".join(sorted(found))
    return (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(w))


def test_equal_to_plain_search(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "Ünd", "The", "x9"]

    def some(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, some(rng.choice([13, 14, 20, 37, 60]))) for i in range(12)]
    items += [(100, "only four words here"), (101, "é"), (102, ""), (103, None), (104, items[0][1]), (10, "the, the the")]
    docs = [None, "", "É é", "only FOUR; words/here", "the the the the"]
    for _ in range(60):
        text = some(rng.randint(0, 300)).split(" ")
        for _ in range(rng.randint(0, 3)):
            source = words(rng.choice(items)[1])
            a = rng.randint(0, max(0, len(source) - 11))
            at = rng.randint(0, len(text))
            text[at:at] = [x.upper() if x.isascii() else x for x in source[a:a + rng.randint(11, 30)]]
        docs.append(rng.choice([" ", "\n", ", "]).join(text))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, h string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in decontamination.find_contamination(frame, bench).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()}
    for i, text in enumerate(docs):
        assert rows[i] == plain(text, items), text
    kept = decontamination.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(docs)) if not rows[i][4]]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 2 + [(None, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_contamination(docs, none).collect()] == [0, 0, 0]
    assert decontamination.find_contamination(docs.limit(0), none).count() == 0
    items = spark.createDataFrame([(None, "b c"), (5, "b c"), (5, "b c")], "item_id long, text string")
    assert [(r.n_hit, r.n_items) for r in decontamination.find_contamination(docs, items).collect()] == [(2, 1)] * 3


def test_only_contaminated_texts_go(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "clean"), (None, None), (1, "a b c"), (1, "clean too"), (2, "a b c")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, "b c")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == [("1", "clean too"), ("None", "None"), ("None", "clean")]
