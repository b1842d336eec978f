"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts of up to four bytes holds how often each next byte
followed. A text costs, under a language, the bits that an arithmetic coder with these frozen
statistics would spend on it: the longest known context codes the next byte, or an escape hands it
to the next shorter one without the bytes already ruled out (escape method C with exclusion). The
language with the shortest code wins.

All costs are worked out when the model is fitted, so prediction is two table look-ups a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text_batches import flat, slices

ORDER = 4
UNDETERMINED = "und"
PREDICTION = "struct<lang: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits by context, byte class and language.

    ``classes`` numbers the byte values seen in training; the last class stands for all others.
    ``longer[node, class]`` is the context with one earlier byte, or the last node if unknown.
    """

    languages: list[str]
    classes: np.ndarray
    longer: np.ndarray
    bits: np.ndarray


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, level, key, n): how often each context of ``level`` bytes met each next byte.

    ``key`` holds the next byte in its lowest eight bits and the context above, latest byte first.
    """
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        codes = lang.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
        done = 0
        for texts in slices(batch["text"]):
            data, starts, ends = flat(texts, ORDER)
            inside = np.repeat(starts - np.cumsum(np.append(0, (ends - starts)[:-1])), ends - starts)
            at = np.arange(inside.size) + inside
            own = np.repeat(codes[done : done + len(texts)], ends - starts)
            done += len(texts)
            key = np.zeros(at.size, np.uint64)
            for level in range(ORDER + 1):
                key |= data[at - level].astype(np.uint64) << np.uint64(8 * level)
                found, n = np.unique(key | own << np.uint64(40), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": lang.dictionary.take(pa.array(found >> np.uint64(40))),
                        "level": pa.array(np.full(found.size, level, np.int32)),
                        "key": pa.array((found & np.uint64((1 << 40) - 1)).astype(np.int64)),
                        "n": pa.array(n.astype(np.int64)),
                    }
                )


def fit(labelled: DataFrame, docs_per_language: int = 400, max_cells: int = 1 << 23) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``docs_per_language`` texts a language.

    The sample is drawn by a hash of the text, so the same rows give the same model. ``max_cells``
    bounds the size of the model (contexts x bytes x languages); the most frequent contexts stay, and those
    seen only once never do.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(256, np.uint8), np.zeros((2, 1), np.int32), np.zeros((2, 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    counted = (
        labelled.where(draw < share[F.col("lang")])
        .mapInArrow(_count_contexts, "lang string, level int, key long, n long")
        .groupBy("lang", "level", "key")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .toArrow()
    )
    return _code_lengths(sorted(sizes), counted, max_cells)


def _code_lengths(languages: list[str], counted: pa.Table, max_cells: int) -> LanguageModel:
    level, key, n = (counted[c].to_numpy() for c in ("level", "key", "n"))
    lang = pc.index_in(counted["lang"], pa.array(languages)).to_numpy()
    symbol, context = key & 255, (level.astype(np.int64) << 40) | (key >> 8)

    seen = np.unique(symbol)
    classes = np.full(256, seen.size, np.int32)
    classes[seen] = np.arange(seen.size)
    width = seen.size + 1

    # The most frequent contexts; a shorter one is at least as frequent as any that extends it, so
    # with ties going to the shorter one, every kept context's own suffix is kept too.
    known, row = np.unique(context, return_inverse=True)
    order = np.lexsort((known, -np.bincount(row, weights=n)))[: max(1, max_cells // (width * len(languages)))]
    kept = np.sort(np.append(known[order], 0) if 0 not in known[order] else known[order])
    depth, past = kept >> 40, kept & ((1 << 40) - 1)
    shorter = np.maximum(depth - 1, 0) << 40 | past & ((1 << 8 * np.maximum(depth - 1, 0)) - 1)
    parent = np.searchsorted(kept, shorter)
    nodes = kept.size
    longer = np.full((nodes + 1, width), nodes, np.int32)
    oldest = past >> 8 * np.maximum(depth - 1, 0)
    longer[parent[depth > 0], classes[oldest[depth > 0]]] = np.flatnonzero(depth > 0)

    node = np.minimum(np.searchsorted(kept, context), nodes - 1)
    in_tree = kept[node] == context
    bits = np.zeros((nodes + 1, width, len(languages)), np.float32)
    for k in range(len(languages)):
        own = in_tree & (lang == k)
        counts = np.zeros((nodes, width))
        counts[node[own], classes[symbol[own]]] = n[own]
        bits[:nodes, :, k] = _escape_chain(counts, parent)
    return LanguageModel(languages, classes, longer, bits)


def _escape_chain(counts: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Code length of every byte class in every context of one language.

    From each context, step to ever shorter ones. Bytes that a longer context knows are excluded
    from the shorter ones; what none knows costs the same share of the bytes left over.
    """
    cost, spent = np.zeros(counts.shape), np.zeros(len(counts))
    coded = np.zeros(counts.shape, bool)
    at = np.arange(len(counts))
    for _ in range(ORDER + 1):
        left = np.where(coded, 0, counts[at])
        distinct = (left > 0).sum(1)
        total = np.maximum(left.sum(1) + distinct, 1)
        new = left > 0
        cost[new] = ((spent + np.log2(total))[:, None] - np.log2(np.maximum(left, 1)))[new]
        spent += np.where(distinct > 0, np.log2(total / np.maximum(distinct, 1)), 0)
        coded |= new
        at = parent[at]
    rest = np.maximum(256 - coded.sum(1), 1)
    return np.where(coded, cost, (spent + np.log2(rest))[:, None])


def text_bits(model: LanguageModel, texts: pa.Array, block: int = 1 << 18) -> np.ndarray:
    """Exact code length in bits of each whole text (rows) under each language (columns)."""
    out = []
    for part in slices(texts):
        data, starts, ends = flat(part, ORDER)
        data = model.classes[data]
        lengths = ends - starts
        owner = np.repeat(np.arange(len(part)), lengths)
        shift = starts - (np.cumsum(lengths) - lengths)
        total = np.zeros((len(part), len(model.languages)))
        for i in range(0, owner.size, block):
            own = owner[i : i + block]
            at = np.arange(i, i + own.size) + shift[own]
            node = deepest = np.zeros(at.size, np.int32)
            for back in range(1, ORDER + 1):
                node = model.longer[node, data[at - back]]
                deepest = np.where(node < len(model.longer) - 1, node, deepest)
            cost = model.bits[deepest, data[at]]
            first = int(own[0])
            for k in range(cost.shape[1]):
                sums = np.bincount(own - first, weights=cost[:, k])
                total[first : first + sums.size, k] += sums
        out.append(total)
    return np.concatenate(out) if out else np.zeros((0, len(model.languages)))


def predictor(spark, model: LanguageModel):
    """A column function: text -> (lang, score, bits_per_byte).

    ``lang`` is ``und`` with score 0 if the text is null or has no letter, or if nothing was
    learned. ``score`` is the share of the winning language when all are equally likely before
    reading. Equal code lengths go to the language that comes first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        size = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), 1)
        if not model.languages:
            known, lang, score, rate = np.zeros(len(texts), bool), None, np.zeros(len(texts)), np.zeros(len(texts))
        else:
            known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            bits = text_bits(model, texts)
            best = bits.argmin(1) if len(bits) else np.zeros(0, int)
            least = bits.min(1, initial=np.inf)
            score = np.where(known, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1), 0.0)
            lang, rate = pa.array(model.languages).take(pa.array(best)), least / size
        named = pa.array([UNDETERMINED] * len(texts)) if lang is None else pc.if_else(pa.array(known), lang, UNDETERMINED)
        return pa.StructArray.from_arrays(
            [named, pa.array(score, pa.float64()), pa.array(rate, pa.float64())], ["lang", "score", "bits_per_byte"]
        )

    # Marked so that a filter on the prediction reads it and doesn't make it a second time.
    return predict.asNondeterministic()


def held_out(doc_id: str | Column, folds: int = 5) -> Column:
    """One fold in ``folds``, by a checksum of the id; a row without id is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == 0, F.lit(True))


def identify(docs: DataFrame) -> DataFrame:
    """Every document with its predicted language, as a struct column ``language``.

    Learns from the documents with a ``lang`` outside the held-out fold; see ``predictor``. A column of
    ``docs`` named ``language`` is replaced.
    """
    model = fit(docs.where(~held_out("doc_id")))
    return docs.withColumn("language", predictor(docs.sparkSession, model)("text"))
