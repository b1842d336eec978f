"""Exact token counts of texts and of all their prefixes, without encoding.

A word's tokens are found by dynamic programming over its prefixes. The last token of a prefix is
the one vocabulary string that ends it and stays apart from the last token of what comes before:
byte-pair merges, undone step by step from their border, never join the two earlier. So each
prefix costs a few look-ups given the shorter ones, and the count at every prefix is kept. It
answers how many tokens a text has, and how much of it fits a budget.
"""

from __future__ import annotations

import functools
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import functions as F

from bazaar.llm.word_vocabulary import WordVocabulary, chunks, word_vocabulary

SHARED = 48
MEMO = 1 << 19
NONE = -1


class PrefixCounter:
    """Token counts with one vocabulary."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = v = vocabulary
        self._made_of = {new: (rank, *pair) for pair, (rank, new) in v.merges.items()}
        self._longest = max(map(len, v.ids))
        self._reachable: dict[int, bool] = {}
        self._memo: dict[str, tuple[int, int]] = {}
        self._apart = functools.lru_cache(MEMO)(self._stay_apart)
        self.count_word = functools.lru_cache(MEMO)(self._count_word)
        self.count_chunk = functools.lru_cache(MEMO)(self._count_chunk)

    def _stay_apart(self, left: int, right: int, before: int = 1 << 60) -> bool:
        """Whether no merge of a rank under ``before`` ever crosses the border of two tokens."""
        none = (-1, 0, 0)
        while True:
            crossing = self.vocabulary.merges.get((left, right))
            if crossing and crossing[0] < before:
                return False
            left_rank, _, inner_left = self._made_of.get(left, none)
            right_rank, inner_right, _ = self._made_of.get(right, none)
            if left_rank > right_rank:
                before, left = left_rank, inner_left
            elif right_rank >= 0:
                before, right = right_rank + 1, inner_right
            else:
                return True

    def _is_own_encoding(self, token: int) -> bool:
        """Whether a token's string encodes to that token; a few vocabulary strings never arise."""
        if token not in self._reachable:
            rank, left, right = self._made_of.get(token, (-1, 0, 0))
            self._reachable[token] = rank < 0 or (
                self._is_own_encoding(left) and self._is_own_encoding(right) and self._stay_apart(left, right, rank)
            )
        return self._reachable[token]

    def _last(self, letters: str, states: list[tuple[int, int]], stop: int, end: str = "") -> tuple[int, int]:
        """(tokens, last token) of ``letters[:stop] + end``, given the states of shorter prefixes."""
        for start in range(max(0, stop - self._longest), stop):
            token = self.vocabulary.ids.get(letters[start:stop] + end)
            if token is not None and self._is_own_encoding(token):
                if states[start][1] == NONE or self._apart(states[start][1], token):
                    return states[start][0] + 1, token
        raise ValueError(f"no token ends {letters[:stop]!r}")

    def _states(self, letters: str) -> list[tuple[int, int]]:
        """(tokens, last token) of every prefix inside a word. Words share those of short prefixes."""
        if len(self._memo) > MEMO:
            self._memo.clear()
        states = [(0, NONE)]
        for stop in range(1, len(letters)):
            key = letters[:stop] if stop <= SHARED else None
            state = self._memo.get(key) if key else None
            if state is None:
                state = self._last(letters, states, stop)
                if key:
                    self._memo[key] = state
            states.append(state)
        return states

    def _count_word(self, word: str) -> int:
        return self._last(word, self._states(word), len(word), self.vocabulary.end)[0]

    def _count_chunk(self, chunk: str) -> int:
        v = self.vocabulary
        parts = v.parts(chunk)
        return len(parts) // 2 + sum(self.count_word(w) for part in parts[::2] for w in v.words(part))

    def count(self, text: str) -> int:
        return sum(map(self.count_chunk, chunks(text)))

    def _word_prefixes(self, text: str, word: str) -> list[int]:
        """Tokens of ``text[:i]`` for every i from 1, for a text that is one word in normal form."""
        v, out, done = self.vocabulary, [], 0
        states = self._states(word)
        for letter in regex.findall(r"\X", text):  # with its marks, as they may melt into one character
            for i in range(1, len(letter) + 1):
                end = "".join(v.words(letter[:i]))
                if word.startswith(end, done):
                    out.append(self._last(word, states, done + len(end), v.end)[0])
                    continue
                first = max(0, done - self._longest)
                letters, near = word[first:done] + end, states[first : done + 1]
                for stop in range(len(near), len(letters)):
                    near.append(self._last(letters, near, stop))
                out.append(self._last(letters, near, len(letters), v.end)[0])
            done += len(end)
        return out

    def _part_prefixes(self, part: str) -> list[int]:
        """Tokens of ``part[:i]`` for every i from 1, for a text without special tokens."""
        v, counts, before = self.vocabulary, [], 0
        for text, words in v.placed_words(part):
            # A part of a short word with other signs than letters may be split in another way.
            if (text.isalpha() or len(text) > SHARED) and len(words) == 1 and v.words(text) == words:
                own = self._word_prefixes(text, words[0])
            else:
                own = [self._count_chunk(text[:i]) if words else 0 for i in range(1, len(text) + 1)]
            counts += [before + n for n in own]
            before += sum(map(self.count_word, words))
        return counts

    def chunk_prefixes(self, chunk: str) -> list[int]:
        """Tokens of ``chunk[:i]`` for every i from 0."""
        counts, before, part = [0], 0, ""
        for k, text in enumerate(self.vocabulary.parts(chunk)):
            if k % 2:  # until a special token is whole, it belongs to the text before it
                counts += [before + self._count_chunk(part + text[:i]) for i in range(1, len(text))]
                before += self._count_chunk(part) + 1
                counts.append(before)
            else:
                part = text
                counts += [before + n for n in self._part_prefixes(part)]
        return counts

    def prefixes(self, text: str) -> list[int]:
        """Tokens of ``text[:i]`` for every i from 0."""
        out, before = [0], 0
        for chunk in chunks(text):
            own = self.chunk_prefixes(chunk)
            out += [before + n for n in own[1:]] + [before + own[-1]]
            before += own[-1]
        return out[:-1]

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        parts = chunks(text)
        totals = list(accumulate(map(self.count_chunk, parts)))
        over = next((i for i, n in enumerate(totals) if n > budget), None)
        if over is None:
            return len(text)
        left = budget - (totals[over - 1] if over else 0)
        inside = max(i for i, n in enumerate(self.chunk_prefixes(parts[over])) if n <= left)
        return sum(map(len, parts[:over])) + over + inside


@functools.cache
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(word_vocabulary(path))


def token_counts(path: str, budget: int):
    """A column function: text -> (n_tokens, fitting_chars).

    ``n_tokens`` counts the whole text; ``fitting_chars`` is the length of its longest prefix of at
    most ``budget`` tokens. A null or empty text has 0 of both.
    """

    @F.arrow_udf("struct<n_tokens: long, fitting_chars: long>")
    def count(texts: pa.Array) -> pa.Array:
        own = counter(path)
        tokens, fitting = [], []
        for value in texts:
            text = value.as_py() or ""
            tokens.append(own.count(text))
            fitting.append(len(text) if tokens[-1] <= budget else own.fitting(text, budget))
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "fitting_chars"]
        )

    return count
