"""Judging addresses against plain versions, on addresses made up for the test."""

import random
from itertools import combinations

from bazaar.llm import url_rules

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[cut:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:cut]), path


def plain_rule(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return max(fits, key=len, default=None)


def test_given_rules(spark):
    urls = [None, "", "no scheme", "://", "HTTP://WWW.Example.ORG/ES/x", "http://example.org/es/1", "a://b://c.org/x", "http://org/"]
    urls += ["http://badexample.org/es/", "http://x.example.org/en/12?a=/es/", "http://x.org?/a", "http://É.com/de/#x", "http://a.org\n/b\nc"]
    urls += [f"http://a{i % 7}.example.{t}/{p}/{i}" for i in range(60) for t in ("com", "org", "net") for p in ("de", "fr", "en", "es")]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = url_rules.judge(df, RULES)
    assert out.columns == [*df.columns, "judged"]
    rows = out.collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = plain_parts(r["url"])
        rule = plain_rule(host, path)
        assert (r["judged"]["host"], r["judged"]["path"], r["judged"]["rule"]) == (host, path, rule), r["url"]
        assert r["judged"]["verdict"] in ("allow", "block")
        if rule:
            assert r["judged"]["verdict"] == RULES[rule]
        elif host.endswith(".net") and path.startswith("/es/"):  # as in all examples of that folder
            assert r["judged"]["verdict"] == "block"


def test_mined_rules_are_all_sure_rules(spark):
    rng = random.Random(3)
    examples = []
    for _ in range(400):
        tokens = sorted(t for t in "abcde" if rng.random() < 0.5)
        examples.append((tokens, "block" if {"a", "b"} <= set(tokens) or rng.random() < 0.1 else "allow"))
    found = url_rules.mine(spark.createDataFrame(examples, "tokens array<string>, verdict string"), 0.05, 0.7)
    expected = {}
    for n in range(1, 6):
        for tokens in map(frozenset, combinations("abcde", n)):
            for verdict in ("allow", "block"):
                all_, own = (sum(tokens <= set(t) and v in ok for t, v in examples) for ok in (("allow", "block"), (verdict,)))
                if own >= 0.05 * len(examples) and own >= 0.7 * all_:
                    below = [expected.get(tokens - {t}) for t in tokens]
                    if not any(b and b[0] == verdict and b[1] >= own / all_ for b in below):
                        expected[tokens] = verdict, own / all_
    assert {r.tokens: (r.verdict, r.confidence) for r in found} == expected


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    assert [r["judged"]["verdict"] for r in url_rules.judge(df, RULES).collect()] == ["allow", "allow"]
    assert url_rules.judge(df.limit(0), RULES).count() == 0
