"""Near duplicates against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bazaar.llm.components import components
from bazaar.llm.near_duplicates import near_duplicates, one_of_each
from bazaar.llm.shingles import SLOTS, banding, most_different, shingles, signatures, similarities


def plain_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def plain_similarity(a, b):
    x, y = plain_shingles(a), plain_shingles(b)
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in x | y) for d in x & y)


def edited(rng, words, share):
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def made_up(seed, groups=12, size=8):
    rng = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 30, 120, 400]))]
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.005, 0.02, 0.05]))) for _ in range(rng.randrange(1, size))]
    return texts


def groups_of(pairs):
    by = defaultdict(set)
    for item, group in pairs:
        by[group].add(item)
    return sorted(map(sorted, by.values()))


def union(n, links):
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[find(a)] = find(b)
    return [(i, find(i)) for i in range(n)]


def test_similarity_is_exact():
    texts = [*made_up(1, 5), "a b c d e f g a b c d e f g a b c d e", "a b c d e f g", "", "A, b! C"]
    left, right = zip(*[(a, b) for a in texts for b in texts[-14:]])
    expected = [plain_similarity(a, b) for a, b in zip(left, right)]
    places = np.arange(len(left))
    assert np.allclose(similarities(pa.array(left + right), places, places + len(left)), expected)


def test_signatures_estimate_the_similarity():
    rng = random.Random(8)
    pairs = []
    for _ in range(150):
        base = [f"w{rng.randrange(60)}" for _ in range(80)]
        pairs.append((" ".join(base), " ".join(edited(rng, base, 0.04))))
    slots = []
    for side in zip(*pairs):
        found = shingles(pa.array(side))
        slots.append(signatures(*found, len(side)))
    expected = np.array([plain_similarity(a, b) for a, b in pairs])
    assert abs((slots[0] == slots[1]).mean(1) - expected).mean() < 2 * np.sqrt(0.25 / SLOTS)
    assert abs(((slots[0] == slots[1]).mean(1) - expected).mean()) < 0.015


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_match_plain_version(spark, seed):
    texts = made_up(seed)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if plain_similarity(texts[i], texts[j]) >= 0.8]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["doc_id"], r["class_id"]) for r in near_duplicates(df).collect()]
    assert groups_of(found) == groups_of(union(len(texts), links))


def test_lower_similarity_finds_its_pairs(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        texts += [" ".join(base), " ".join(base[:105] + [f"new{rng.randrange(10**6)}" for _ in range(45)])]
    assert 0.5 <= plain_similarity(*texts[:2]) < 0.55
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["doc_id"], r["class_id"]) for r in near_duplicates(df, 0.5).collect()]
    assert groups_of(found) == [[i, i + 1] for i in range(0, 120, 2)]


def test_bands_follow_the_similarity():
    assert banding(0.8) == banding(1.0) == (25, 5)
    assert most_different(0.5) > most_different(0.8)
    with pytest.raises(ValueError):
        banding(0.05)


def test_many_copies_and_odd_rows(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)] * 300 + [" ".join(edited(rng, base, 0.004)) for _ in range(300)]
    rows = list(enumerate(texts)) + [(1000, None), (1001, None), (1002, ""), (1003, ""), (1004, "?!"), (None, "?!"), (5, texts[5])]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, id int")
    found = near_duplicates(df).collect()
    assert len(found) == len(rows)
    near = {r["class_id"] for r in found if r["doc_id"] is not None and r["doc_id"] < 600}
    assert len(near) == 1
    assert len({r["class_id"] for r in found}) == 5
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) == [-1, 0, 1000, 1001, 1002]
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("first, last", [(0x4E00, 0x9000), (0xE01, 0xE2E)])
def test_scripts_without_spaces(spark, first, last):
    """Characters of Chinese and of Thai in random order, one copy with a few others."""
    rng = random.Random(6)
    texts = [[chr(rng.randrange(first, last)) for _ in range(1000)] for _ in range(4)]
    texts.append(texts[0][:500] + [chr(first)] + texts[0][501:])
    df = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [(r["doc_id"], r["class_id"]) for r in near_duplicates(df).collect()]
    assert groups_of(found) == [[0, 4], [1], [2], [3]]


def test_words_longer_than_a_block():
    """A word is the same word wherever the blocks that texts are read in end."""
    word = "".join(random.Random(1).choices("abcdef", k=600_000))
    own, _, count = shingles(pa.array([f"x {word} y", f"{'z' * 262_100} {word} y", "x " + word[:-1] + "! y"]))
    assert sorted(own.tolist()) == [0, 1, 2] and count.tolist() == [1, 1, 1]
    same = shingles(pa.array(["p q r s " + word, "- p  q r s " + " " * 262_100 + word]))
    assert same[1][0] == same[1][1]


def test_components(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 200)]
    links += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    df = spark.createDataFrame(links, "a long, b long")
    root = {r["node"]: r["root"] for r in components(df).collect()}
    assert groups_of((i, root.get(i, i)) for i in range(400)) == groups_of(union(400, links))
