"""Encoding, decoding and counting against the tokenizers library, on texts made up for the test."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaar.llm import bpe, token_counts
from bazaar.llm.word_vocabulary import word_vocabulary

ALPHABET = "abcdefghinorstABE'’.,!?-0123 \n\té ßñçİΣςﬁ́‍\U0001f600中\xa0"
SYLLABLES = ["th", "ing", "er", "on", "ed", "re", "ation", "ble", "'s", "é", "."]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    out = ["", "<|endoftext|>", "a<|startoftext|>B <|endoftext|", "don't we'll I'VE", "Ᲊx ₏!", "!" * 5000]
    out += ["".join(rng.choices(ALPHABET, k=rng.randrange(1, 16))) for _ in range(1500)]
    out += [" ".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(6)) for _ in range(500)]
    return out


def test_ids_and_decoded_text(path, texts):
    library, own = Tokenizer.from_file(path), bpe.encoder(path)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False), repr(text)


def test_counts_at_every_prefix(path, texts):
    library, own = Tokenizer.from_file(path), token_counts.PrefixCounter(word_vocabulary(path))

    def n(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for text in texts:
        assert own.count(text) == n(text), repr(text)
    for text in [t for t in texts if len(t) < 50][::6]:
        counts = [n(text[:i]) for i in range(len(text) + 1)]
        assert own.prefixes(text) == counts, repr(text)
        for budget in (0, 1, 3):
            assert own.fitting(text, budget) == max(i for i, c in enumerate(counts) if c <= budget), repr(text)


def test_prefixes_of_mixed_scripts(path):
    library, own = Tokenizer.from_file(path), token_counts.PrefixCounter(word_vocabulary(path))
    rng = random.Random(2)
    signs = ["a", "b", "'", "s", "re", "A", "L", "é", "\u0301", "が", "\u3099", "中", "!", ".", "<|endoftext|>", " ", "\n", "1", "ß", "İ", "ᄒ", "ᅡ"]
    for text in ("".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(250)):
        counts = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert own.prefixes(text) == counts, repr(text)


def test_a_long_text_without_spaces(path):
    own, rng = token_counts.PrefixCounter(word_vocabulary(path)), random.Random(3)
    times = []
    for size in (5_000, 40_000):
        text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(size))
        began = time.time()
        fits = own.fitting(text, 2048)
        times.append(time.time() - began)
        assert own.count(text[:fits]) <= 2048 < own.count(text[: fits + 1])
    assert times[1] < 30 * times[0]  # 8 times in proportion, 64 times if it grew with the square


def test_empty_table(spark, path):
    none = spark.createDataFrame([], "text string")
    counted = none.select(token_counts.token_counts(path, 9)("text"), bpe.decode(path)(bpe.encode(path)("text")))
    assert counted.count() == 0


def test_columns(spark, path):
    df = spark.createDataFrame([(1, "The thing."), (2, None), (3, ""), (4, "a " * 200_000)], "doc_id long, text string")
    out = df.select(
        "doc_id", bpe.encode(path)("text").alias("ids"), token_counts.token_counts(path, 100)("text").alias("count")
    ).withColumn("decoded", bpe.decode(path)("ids"))
    found = {r["doc_id"]: (len(r["ids"]) // 4, *r["count"], r["decoded"][:12]) for r in out.collect()}
    assert found == {1: (3, 3, 10, "the</w> thin"), 2: (0, 0, 0, ""), 3: (0, 0, 0, ""), 4: (200_000, 200_000, 200, "a</w> a</w> ")}
    assert out.limit(0).count() == 0
    both = df.select(bpe.encode_and_decode(path)("text").alias("made")).select("made.*").collect()
    assert sorted(map(tuple, both)) == sorted((r["ids"], r["decoded"]) for r in out.collect())


def test_words_of_latin_letters(path):
    own = word_vocabulary(path)
    signs = [chr(c) for c in range(0x21, 0x100) if chr(c).isprintable()]
    rng = random.Random(4)
    for text in [*signs, *("".join(rng.choices(signs, k=8)) for _ in range(3000))]:
        assert own.words(text) == [w for w, _ in own._split(own._normal(text))], repr(text)
