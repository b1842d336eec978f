"""Group words with their more frequent neighbours in spelling.

Two words are near if one inserted, deleted or replaced character turns one into the other. Every word
tries its edits against Bloom filters over the vocabulary, one for each word length. They are sent to
every task, so their whole size is bounded: a larger vocabulary makes them less choosy. Only edits that
may be words are shuffled, and a join with the whole vocabulary drops those that aren't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import bloom
from bazaar.llm.components import flatten
from bazaar.llm.storage import stored
from bazaar.llm.text_batches import mix

FACTOR = 0x9E3779B97F4A7C15
BACK = np.uint64(pow(FACTOR, -1, 2**64))
PAGE = 1 << 13  # blocks of a filter that one task fills
MOST_BLOCKS = 1 << 22  # of all filters together: 32 MB
PROBES = 1 << 20  # at a time


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each word length: where its words stand, their code points in rows, and these times powers of a factor.

    The sum of such a row is the word's hash, which an edit changes in one or two terms.
    """
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        points = np.frombuffer("".join(texts[i] for i in at).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)
        yield at, points, points * _powers(length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length - 1, FACTOR, np.uint64)))


def _places(blocks: dict[int, int]):
    """Rows (length, page, hash): the part of which filter each word belongs to."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, points, terms in _by_length(batch["word"]):
                length = points.shape[1]
                hashes = mix(terms.sum(1))
                page = bloom.block(hashes, blocks[length]) // PAGE
                columns = [np.full(at.size, length, np.int32), page.astype(np.int32), hashes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "page", "hash"])

    return rows


def _filled(blocks: dict[int, int]):
    """One part of a filter, from the hashes of its words."""

    def fill(group: pa.Table) -> pa.Table:
        length, page = group["length"][0].as_py(), group["page"][0].as_py()
        part = np.zeros(min(PAGE, blocks[length] - page * PAGE), np.uint64)
        hashes = group["hash"].to_numpy().view(np.uint64)
        np.bitwise_or.at(part, bloom.block(hashes, blocks[length]) - page * PAGE, bloom.bits(hashes))
        return pa.table({"length": group["length"][:1], "page": group["page"][:1], "blocks": [part.tobytes()]})

    return fill


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A filter over the words of each length, by length. All together they have a bounded size."""
    sizes = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    share = MOST_BLOCKS / max(1, sum(sizes.values()))
    blocks = {length: bloom.blocks_for(n, int(n * share)) for length, n in sizes.items()}
    places = words.select("word").mapInArrow(_places(blocks), "length int, page int, hash long")
    parts = places.groupBy("length", "page").applyInArrow(_filled(blocks), "length int, page int, blocks binary")
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for part in parts.toLocalIterator():
        own = np.frombuffer(part["blocks"], np.uint64)
        filters[part["length"]][part["page"] * PAGE :][: own.size] = own
    return filters


def _edits(filters, letters: np.ndarray):
    """Rows (word, n, near): deletions and replacements of each word that may be words.

    Of two words that differ in a replaced letter only that with the smaller one tries it, and of two that
    differ in a deleted one only the longer, so each pair is found once.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = filters.value
        for batch in batches:
            for at, points, terms in _by_length(batch["word"]):
                length, whole = points.shape[1], terms.sum(1)
                step = max(1, PROBES // (length * letters.size))
                for i in range(0, at.size, step):
                    part = slice(i, i + step)
                    shorter = _deleted(points[part], terms[part], own.get(length - 1))
                    replaced = _replaced(points[part], whole[part], own[length], letters)
                    texts = [_texts(points[part], *shorter, None), _texts(points[part], *replaced)]
                    word = np.concatenate([shorter[0], replaced[0]])
                    rows_ = pa.array(at[part][word])
                    columns = [batch["word"].take(rows_), batch["n"].take(rows_), pa.array(texts[0] + texts[1], pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

    return rows


def _deleted(points: np.ndarray, terms: np.ndarray, filter_: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(word, place) of the letters whose deletion may give a word. Of equal letters in a row the last counts."""
    if filter_ is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    upto = np.cumsum(terms, axis=1)
    hashes = mix(upto - terms + (upto[:, -1:] - upto) * BACK)
    last = np.ones(points.shape, bool)
    last[:, :-1] = points[:, :-1] != points[:, 1:]
    word, place = np.nonzero(last)
    held = bloom.may_hold(filter_, hashes[word, place])
    return word[held], place[held]


def _replaced(points: np.ndarray, whole: np.ndarray, filter_: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """(word, place, letter) of the replacements by a larger letter that may give a word."""
    word, place, letter = np.nonzero(letters > points[:, :, None])
    new = letters[letter]
    hashes = mix(whole[word] + (new - points[word, place]) * _powers(points.shape[1])[place])
    held = bloom.may_hold(filter_, hashes)
    return word[held], place[held], new[held]


def _texts(points: np.ndarray, word: np.ndarray, place: np.ndarray, new: np.ndarray | None) -> list[str]:
    """The edited words."""
    out = points[word].astype("<u4")
    if new is None:
        out = out[np.arange(out.shape[1]) != place[:, None]].reshape(-1, out.shape[1] - 1)
    else:
        out[np.arange(word.size), place] = new
    size = 4 * out.shape[1]
    joined = out.tobytes()
    return [joined[i : i + size].decode("utf-32-le") for i in range(0, len(joined), size)] if size else [""] * word.size


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): both directions of every pair of ``words`` (word, n) that one edit sets apart."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()  # an alphabet
    points = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint64)
    filters = words.sparkSession.sparkContext.broadcast(_filters(words))
    maybe = words.mapInArrow(_edits(filters, points), "word string, n long, near string")
    pairs = stored(maybe.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(back.columns).unionByName(back)


def vocabulary(occurrences: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): how often each ``word`` of a table occurs, for long and frequent enough words."""
    long = occurrences.where(F.length("word") >= max(1, min_chars))
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def spelling_forms(occurrences: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """For each word its more usual spelling: (word, form, root, n, n_near, form_n).

    ``occurrences`` has a row with a ``word`` for each time it stands somewhere. Words of ``min_chars``
    characters that occur ``min_count`` times take part; null and empty ones never do. ``n_near`` counts a
    word's near words. Its ``form`` is the most frequent of them, the first in code-point order among
    equals, if it is ``ratio`` times as frequent as the word, else null. ``root`` follows forms to the
    last and is the word itself if it has none. Case and accents count as differences.
    """
    words = stored(vocabulary(occurrences, min_chars, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    formed = stored(formed, "forms")
    roots = flatten(formed.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("root")))
    root = F.coalesce("root", "word").alias("root")
    return formed.join(roots.withColumnRenamed("node", "word"), "word", "left").select("word", "form", root, "n", "n_near", "form_n")
