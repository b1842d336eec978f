"""Near words and usual spellings, held against comparing all words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from bazaar.llm import bloom, spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str], min_chars: int, min_count: int, ratio: int) -> set[tuple]:
    n = {w: c for w, c in Counter(t for t in texts if t).items() if len(w) >= min_chars and c >= min_count}
    rows, forms = {}, {}
    for w in n:
        others = sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v))
        form = others[0] if others and n[others[0]] >= ratio * n[w] else None
        rows[w], forms[w] = (form, n[w], len(others), n.get(form)), form
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, r[0], root(w), *r[1:]) for w, r in rows.items()}


def forms(spark, texts: list, **limits) -> list[tuple]:
    frame = spark.createDataFrame([(t,) for t in texts], "word string")
    return [tuple(r) for r in spelling.spelling_forms(frame, **limits).collect()]


def test_equals_comparing_all_words(spark):
    random.seed(3)
    texts = [None, ""]
    for k in range(6):  # chains of ever rarer misspellings, in letters of one to four bytes
        word = "".join(random.choices("abé×中😀", k=5))
        for times in (300, 30, 3):
            for _ in range(3):
                i = random.randrange(len(word))
                other = random.choice([word[:i] + word[i + 1 :], word[:i] + random.choice("abé中") + word[i:], word[:i] + "b" + word[i + 1 :]])
                texts += [other] * times
            word = other
    found = forms(spark, texts, min_chars=1, min_count=2, ratio=5)
    assert len(found) == len(set(found))
    assert set(found) == expected(texts, 1, 2, 5)
    assert any(form and form != root for _, form, root, *_ in found)


def test_a_full_filter_loses_nothing(spark, monkeypatch):
    random.seed(4)
    texts = ["".join(random.choices("abc", k=6)) for _ in range(2000)]
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 4)
    assert set(forms(spark, texts, min_chars=6, min_count=2, ratio=2)) == expected(texts, 6, 2, 2)


def test_no_words(spark):
    assert forms(spark, []) == []
    assert forms(spark, [None, "", "rare"]) == []


def test_filter_holds_its_keys_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**64, 40_000, np.uint64)
    own = np.zeros(bloom.blocks_for(20_000, 1 << 20), np.uint64)
    np.bitwise_or.at(own, bloom.block(keys[:20_000], own.size), bloom.bits(keys[:20_000]))
    assert bloom.may_hold(own, keys[:20_000]).all()
    assert bloom.may_hold(own, keys[20_000:]).mean() < 0.01
