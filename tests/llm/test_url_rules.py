"""URL verdicts against a plain scan of all rules."""

from __future__ import annotations

import random
import re

from calibra.llm import url_rules


def plain(url, rules):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_equal_to_plain_scan(spark):
    rng = random.Random(1)
    labels = ["org", "com", "example", "blog", "m", "É", "a-b"]
    rules = {(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(["/", "/es/", "/en/1", "/en/", ""])): None for _ in range(25)}
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [None, "", "nothing", "://", "http://", "http://ORG", "http://org/", "HTTP://Example.ORG/es/x?y#z", "a://b://org/"]
    for _ in range(400):
        host = ".".join(rng.choices(labels, k=rng.randint(1, 4)))
        urls.append(f"http://{host}{rng.choice(['', '/', '/es/1', '/en/12', '/en/2?a=/es/', '#/es/'])}")
    urls += ["http://m.example.org/en/1"] * 300
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    frame = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, frame).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        want = plain(url, rules)
        assert got[i][:2] == want[:2] and got[i][3] == want[3], url
        assert len(got[i][2] or "") == len(want[2] or ""), url


def test_no_pages_or_no_rules(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, none, default="block").collect()] == ["block"] * 2
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0
