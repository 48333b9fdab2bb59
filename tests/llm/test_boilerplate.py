"""Widespread lines against exact counts of distinct sites."""

from __future__ import annotations

import random

from calibra.llm import boilerplate


def test_equal_to_exact_counts(spark):
    rng = random.Random(1)
    lines = [f"line {i}" for i in range(40)] + ["", " "]
    docs = [(None, None, "s1"), (1, "", None)]
    for i in range(300):
        site = rng.choice([None, *[f"s{k}" for k in range(14)]])
        docs.append((i, "\n".join(rng.choice(lines[:2 + i % 41]) for _ in range(rng.randint(1, 6))), site))
    docs += docs[-3:]
    sites = {}
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            sites.setdefault(line, set()).add(site)
    bad = {x for x, s in sites.items() if x.strip() and len(s) >= 10}
    assert bad and len(bad) < 40
    want = []
    for i, text, site in docs:
        kept = None if text is None else [x for x in text.split("\n") if x not in bad]
        want.append((i, None if kept is None else "\n".join(kept), site, 0 if kept is None else text.count("\n") + 1 - len(kept)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = [tuple(r) for r in boilerplate.remove_boilerplate(frame).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table_and_clashing_name(spark):
    docs = spark.createDataFrame([], "text string, source string, n_removed int, text_hash int, line int")
    assert boilerplate.remove_boilerplate(docs).columns == [*docs.columns, "n_removed_"]
    assert boilerplate.remove_boilerplate(docs).count() == 0
