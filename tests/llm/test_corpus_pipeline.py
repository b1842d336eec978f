"""The whole pipeline on documents made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = {"en": ["the", "thing", "other", "eration"], "de": ["der", "schung", "über", "lich"]}


def test_stages(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)

    def text(lang, n=80):
        return " ".join("".join(rng.choices(WORDS[lang], k=2)) for _ in range(n))

    rows = [(i, text(lang), lang, "src", 1) for i, lang in enumerate(["en", "de"] * 60)]
    footer = "A footer that stands below every one of these pages."
    rows = [(i, f"{t}\n{footer}", *rest) for i, t, *rest in rows]
    copy = rows[7][1].replace("\n" + footer, "")
    rows += [(200, copy, "de", "src", 1), (201, copy + " schung", None, "src", 1), (202, None, "en", "src", 1), (203, "123", None, "src", 1)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen = docs
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, scratch)
        assert seen.schema.names == docs.schema.names
        seen = spark.createDataFrame(seen.collect(), columns)
        left.append({r["doc_id"]: r["text"] for r in seen.collect()})
    assert left[0].keys() == {*range(120), 200, 201}
    assert [i for i, t in left[1].items() if footer in t] == [119]
    assert left[2].keys() == {*range(120)}
    packed = corpus_pipeline.run(spark, scratch).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packed if r["doc_tokens"] <= 1024}
    assert all(ids[i] == [*library.encode(left[2][i], add_special_tokens=False).ids, 0] for i in ids)
    assert {r["doc_id"] for r in packed} == left[2].keys()


def test_documents_without_any_label_stay(spark, scratch):
    rows = [(1, "the other thing", None), (2, "über die Schung", None), (3, "123", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, scratch)
    assert {tuple(r) for r in kept.collect()} == set(rows[:2])


def test_other_columns_keep_their_values(spark, scratch):
    rows = [(i, f"text number {i} of the thing\nand more", "en", "kept", i, -i, [i]) for i in range(8)]
    columns = "doc_id long, text string, lang string, line_report string, row int, language int, node array<int>"
    docs = seen = spark.createDataFrame(rows, columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, scratch)
        assert seen.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, seen.collect())) == rows
