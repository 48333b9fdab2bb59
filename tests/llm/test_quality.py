"""Quality rules against a plain Python count of the same measures."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from calibra.llm import quality

SCHEMA = "doc_id long, text string, n_words string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_repeat_words": len(hit),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": len(lines) - len(set(lines)),
    }


TEXTS = [
    None, "", " \n\t ", "one", "one two", "a b c", "a b c a b c", "a a a a a", "x  y z\x0b é\n\n é\né",
    "the cat sat\nthe cat sat\n\nthe dog # $ <b>", "the end of it and the rest of that " * 30,
    " ".join(f"the word{i} of" for i in range(400)), "word " * 3000, "l1\nl1\nl2\r\nl2\r\n", "a b c d " * 2 + "e a b c",
]


def test_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        want = plain(text)
        assert {k: rows[i][k] for k in want} == want, text
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert rows[i].base_failed == failed
        assert rows[i].kept == (not rows[i].broken_rules)
        assert not (failed and rows[i].kept)


def test_good_documents_stay_with_all_columns(spark):
    good = " ".join(f"the word{i} of" for i in range(40))
    docs = spark.createDataFrame([(1, good, "a"), (1, good, "a"), (2, "short", "b"), (None, good, None)], SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "1", "None"]


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text,rule", [("# $ & | the of " * 60, "symbols"), ("zq xv bn kl mn " * 1, "too_short")])
def test_broken_rules_are_named(spark, text, rule):
    row = quality.judge(spark.createDataFrame([(1, text, None)], SCHEMA)).first()
    assert rule in row.broken_rules
