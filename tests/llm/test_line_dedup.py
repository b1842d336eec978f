"""Line deduplication against a plain Python version, on rows made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from bazaar.llm.line_dedup import BLANKS, drop_repeated_lines
from bazaar.llm.perfect_hash import PerfectHash


def expected(rows, min_chars=40, min_docs=5):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def result(df):
    found = drop_repeated_lines(df).select("doc_id", "text", "line_report.n_lines", "line_report.n_dropped")
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_matches_plain_version(spark):
    rng = random.Random(3)
    shared = ["Shared line number %d, é and padding %s" % (i, "x" * (8 + i)) for i in range(12)]
    rows = [(None, shared[9]), (7, None), (8, ""), (9, "\n\n"), (10, " " * 60)]
    for i in range(11, 90):
        lines = [rng.choice(["", "short", f"its own line {i} " + "y" * 40, *shared]) for _ in range(rng.randrange(12))]
        lines = [rng.choice([x, x.upper() if x.isascii() else x, f"\t {x}\r", x]) for x in lines]
        rows.append((i, "\n".join(lines)))
    rows += rows[-3:] + [(12, shared[9] + "\n" + shared[9])]
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_a_line_in_every_document_stays_once(spark):
    line = "This very common line stands in every single document."
    rows = [(i, f"{line}\nown text {i}") for i in range(500)]
    found = result(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert [r[0] for r in found if line in r[1]] == [499]
    assert sum(r[3] for r in found) == 499


def test_other_columns_stay_as_they_are(spark):
    df = spark.createDataFrame([(1, "a", 5, "x")], "doc_id long, text string, block int, row string")
    out = drop_repeated_lines(df)
    assert out.columns == [*df.columns, "line_report"]
    assert out.first()[:4] == (1, "a", 5, "x")
    assert drop_repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
    found = PerfectHash(keys).places(keys)
    assert sorted(found) == list(range(n))


def test_a_column_named_like_the_report_is_replaced(spark):
    df = spark.createDataFrame([(1, "a\nb", 7)], "doc_id long, text string, line_report int")
    found = drop_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "line_report"] and found.first()["line_report"]["n_lines"] == 2
