"""Pack documents into token windows of a fixed size by best-fit decreasing.

Documents become token ids with a separator at the end. One longer than a window is first cut into
full windows and a rest. Pieces then go, longest first, each into the open window with the least
room that still holds it. A segment tree over the amounts of room finds that window. Each task
packs its own share of the pieces in one pass over sorted rows. Shares are dealt by hash, and each is
large enough to fill thousands of windows, as the last ones of a share stay partly empty.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm.storage import stored

# How byte-level vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that stand for themselves in a vocabulary's strings; the others follow from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@functools.cache
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizers`` file for ``tiktoken``, which encodes faster.

    A token's id is its merge rank there, as ids follow the merges. Special tokens inside texts count
    as such.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    others = (b for b in range(256) if b not in PRINTABLE)
    value = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit bytes."""
    try:
        ids = byte_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of white space too long for its pattern matcher
        ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


class OpenWindows:
    """Windows with room left, found by a segment tree over the amount of room."""

    def __init__(self, size: int):
        self.size, self.opened = size, 0
        self._leaf = 1 << size.bit_length()
        self._below = [0] * (2 * self._leaf)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self._leaf + room
        while node:
            self._below[node] += by
            node //= 2

    def _tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        node = self._leaf + length
        while not self._below[node]:
            while node % 2:  # a right child: nothing larger under its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaf:
            node = 2 * node if self._below[2 * node] else 2 * node + 1
        return node - self._leaf

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) for a piece, which takes that room."""
        room = self._tightest(length)
        if room is None:
            window, room = self.opened, self.size
            self.opened += 1
        else:
            window = self._windows[room].pop()
            self._change(room, -1)
        if room > length:
            self._windows[room - length].append(window)
            self._change(room - length, 1)
        return window, self.size - room


def cut(docs: DataFrame, path: str, window: int = 1024, separator: int = 0) -> DataFrame:
    """Token pieces of every document: (doc_id, start, length, doc_tokens, ids).

    ``ids`` holds little-endian unsigned 32-bit values. The last piece of a document ends with the
    separator, so a null or empty text is one piece of length 1. ``doc_tokens`` counts all pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = separator.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = encode(path, text.as_py() or "") + end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((doc_id, start, len(piece) // 4, n, piece))
                types = [pa.int64()] * 4 + [pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def place(pieces: DataFrame, window: int = 1024, windows_per_task: int = 4096) -> DataFrame:
    """Pieces with the window each goes to (``sequence_id``) and its place there (``offset``).

    ``pieces`` has ``doc_id``, ``start`` and ``length``, at most ``window``; other columns stay.
    Offsets in a window have no gaps.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, base = OpenWindows(window), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [windows.place(n) for n in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([base + w for w, _ in placed], pa.int64()),
                    pa.array([offset for _, offset in placed], pa.int64()),
                ],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    pieces = stored(pieces, "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    parts = max(1, round(tokens / (window * windows_per_task)))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return (
        pieces.repartition(parts, F.xxhash64("doc_id", "start"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(assign, schema)
    )
