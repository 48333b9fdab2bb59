"""SimHash groups against all-pairs comparison of plainly computed fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from calibra.llm import simhash
from calibra.llm.components import components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, limit):
    label = list(range(len(points)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(points)):
        for j in range(i):
            if bin(points[i] ^ points[j]).count("1") <= limit:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(i) for i in range(len(points))]


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "ÀB"]
    texts = [None, "", " \n", "one", "One", "two words", "a b c d"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(5, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    rows = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    points = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in points]
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(points, 4)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(points, 4)))


def test_no_close_pair_is_missed(spark):
    rng = random.Random(6)
    points = []
    for _ in range(300):
        p = rng.getrandbits(64)
        points.append(p)
        for _ in range(2):
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5])):
                p ^= 1 << b
            points.append(p)
    points = sorted(set(points))
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = {r.node: r.root for r in components(simhash.links(nodes)).collect()}
    groups = plain_groups(points, 4)
    together = {}
    for p, g in zip(signed, groups):
        together.setdefault(g, set()).add(found.get(p, p))
    assert all(len(x) == 1 for x in together.values())
    assert len(set().union(*together.values())) == len(together)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}}


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert simhash.group_near_copies(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "c d")], schema)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.group_near_copies(docs).collect())
    assert got == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert sorted(str(r.doc_id) for r in simhash.drop_near_copies(docs).collect()) == ["3", "None"]


def test_different_texts_stay_whatever_their_keys(spark):
    docs = spark.createDataFrame(
        [(None, "a b"), (3, "a b"), (3, "a b"), (None, "c d"), (None, "c d"), (None, "e f"), (None, None), (3, "g h"), (2, "g h"),
         (4, "i j"), (4, "k l")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in simhash.drop_near_copies(docs).filter("text is not null").collect())
    assert got == [("2", "g h"), ("3", "a b"), ("4", "i j"), ("4", "k l"), ("None", "c d"), ("None", "e f")]
    assert simhash.drop_near_copies(docs).filter("text is null").count() == 1
