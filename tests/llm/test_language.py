"""Language identification: exact codes, held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa

from bazaar.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "ung", "er", "ß"], "cc": ["ção", "que", "ou", "lo"]}


def made_up(n, seed=1):
    """Invented words in three invented languages."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(words), lang))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(400) + [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34 !", None), (None, "ka lo mi ka lo", "aa")]
    rows += [(1003, "ka lo " * 300_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.identify(df).withColumn("held_out", language.held_out("doc_id")).collect()
    assert len(out) == len(rows)
    by_id = {r["doc_id"]: r for r in out}
    held = [r for r in out if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 400]
    assert len(held) > 40
    assert np.mean([r["language"]["lang"] == r["lang"] for r in held]) > 0.97
    assert all(by_id[i]["language"]["lang"] == "und" and by_id[i]["language"]["score"] == 0 for i in (1000, 1001, 1002))
    assert by_id[1003]["language"]["lang"] == by_id[None]["language"]["lang"] == "aa"
    assert all(0 <= r["language"]["score"] <= 1 for r in out)


def test_code_lengths_form_a_code(spark):
    """In every context the probabilities of all 256 next bytes add up to one."""
    model = language.fit(spark.createDataFrame(made_up(300), "doc_id long, text string, lang string"))
    weight = np.bincount(model.classes, minlength=model.bits.shape[1])
    total = (np.exp2(-model.bits[:-1].astype(float)) * weight[None, :, None]).sum(1)
    assert np.allclose(total, 1, atol=1e-4)


def test_a_text_costs_the_same_alone_and_in_a_batch(spark):
    model = language.fit(spark.createDataFrame(made_up(100), "doc_id long, text string, lang string"))
    texts = [r[1] for r in made_up(50, seed=2)]
    together = language.text_bits(model, pa.array(texts), block=100)
    alone = np.concatenate([language.text_bits(model, pa.array([t])) for t in texts])
    assert np.allclose(together, alone)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.identify(df).first()["language"]["lang"] == "und"
    assert language.identify(df.limit(0)).count() == 0
