"""Packing: every id in exactly one piece, best fits, and little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaar.llm import packing

SPACES = [" ", " ", " ", "  ", "\n", "\n\n", " \n", "\t", "\xa0", "\x1c", "　 ", ""]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_ids_are_those_of_the_vocabulary_file(path):
    rng = random.Random(2)
    library = Tokenizer.from_file(path)
    words = ["the", "Thing", "don't", "12,5", "é", "̈a", "<|endoftext|>", "!!", "中文", "\0", "'s"]
    texts = ["".join(rng.choice(words) + rng.choice(SPACES) for _ in range(rng.randrange(9))) for _ in range(3000)]
    for text in [*texts, " " * 2_000_000 + "x", "a" * 100_000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.encode(path, text), "<u4").tolist() == ids, repr(text[:50])


def test_tightest_window():
    rng = random.Random(4)
    windows, rooms = packing.OpenWindows(100), []
    for length in sorted((rng.randrange(1, 101) for _ in range(2000)), reverse=True):
        fits = [r for r in rooms if r >= length]
        window, offset = windows.place(length)
        if fits:
            assert rooms[window] == min(fits) == 100 - offset
            rooms[window] -= length
        else:
            assert (window, offset) == (len(rooms), 0)
            rooms.append(100 - length)


def test_every_id_lies_in_one_piece(spark, path):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices(["some", "words", "here", "ation"], k=rng.randrange(400))) for i in range(800)}
    texts |= {900: None, 901: "", 902: "long text " * 20_000}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.place(packing.cut(df, path, 128), 128).collect()
    library = Tokenizer.from_file(path)
    docs, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append((r["start"], r["ids"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(p for _, p in sorted(docs[doc_id])), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(r["length"] for r in rows) > 0.97 * 128 * len(windows)
    assert packing.place(packing.cut(df.limit(0), path)).count() == 0


def test_few_pieces_fill_their_windows(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(i, 0, rng.randrange(1, 700)) for i in range(1000)], "doc_id long, start long, length long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        rows = packing.place(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == 1000
    assert sum(r["length"] for r in rows) > 0.98 * 1024 * len({r["sequence_id"] for r in rows})
