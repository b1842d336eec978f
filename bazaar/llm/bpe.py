"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of byte symbols. A priority queue holds the mergeable
neighbours by merge rank; an entry whose symbols have changed since is stale and skipped. Words
recur, so each process keeps the ids of recent ones.
"""

from __future__ import annotations

import functools
import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bazaar.llm.word_vocabulary import WordVocabulary, chunks, word_vocabulary

GONE = -1


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges in order of rank, the leftmost first among equals."""
    n, rule = len(symbols), merges.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [found[0] * n + i for i, pair in enumerate(pairwise(symbols)) if (found := rule(pair))]
    heapq.heapify(queue)
    while queue:
        rank, i = divmod(heapq.heappop(queue), n)
        j = after[i]
        found = rule((symbols[i], symbols[j])) if j < n else None
        if not found or found[0] != rank:
            continue
        symbols[i], symbols[j], right = found[1], GONE, after[j]
        after[i] = right
        if right < n:
            before[right] = i
            if found := rule((symbols[i], symbols[right])):
                heapq.heappush(queue, found[0] * n + i)
        left = before[i]
        if left >= 0 and (found := rule((symbols[left], symbols[i]))):
            heapq.heappush(queue, found[0] * n + left)
    return [s for s in symbols if s != GONE]


class Encoder:
    """Encodes and decodes with one vocabulary. Ids travel as little-endian unsigned 32-bit bytes.

    The last ``words`` different words are kept, at about 300 bytes each.
    """

    def __init__(self, vocabulary: WordVocabulary, words: int = 1 << 18):
        self.vocabulary = vocabulary
        self._packed = {i: i.to_bytes(4, "little") for i in vocabulary.strings}
        self._chunk = functools.lru_cache(1 << 18)(self._encode_chunk)
        self._word = functools.lru_cache(words)(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        v = self.vocabulary
        symbols = [v.ids[c] for c in word[:-1]] + [v.ids[word[-1] + v.end]]
        return b"".join(map(self._packed.__getitem__, merge(symbols, v.merges)))

    def _encode_chunk(self, chunk: str) -> bytes:
        v = self.vocabulary
        out = []
        for i, part in enumerate(v.parts(chunk)):
            if i % 2:
                out.append(self._packed[v.special[part]])
            else:
                out += map(self._word, v.words(part))
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._chunk, chunks(text)))

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings in order, a space between them, as the file names no other decoder."""
        return " ".join(map(self.vocabulary.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def encoder(path: str) -> Encoder:
    return Encoder(word_vocabulary(path))


def encode(path: str):
    """A column function: text -> its token ids as binary, 4 little-endian bytes each.

    A null or empty text has no tokens.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        own = encoder(path)
        return pa.array((own.encode(t.as_py() or "") for t in texts), pa.binary())

    return ids


def decode(path: str):
    """A column function: token ids as ``encode`` gives them -> text. Null ids give an empty text."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        own = encoder(path)
        return pa.array((own.decode(x.as_py() or b"") for x in ids), pa.string())

    return text


def encode_and_decode(path: str):
    """A column function: text -> (ids, text), the ids of ``encode`` and what ``decode`` makes of them.

    Decoding a column of encoded texts would encode them a second time.
    """

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        own = encoder(path)
        ids = [own.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], ["ids", "text"])

    return both
