"""Vocabulary files of BPE tokenizers that mark word ends and drop white space."""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import regex
from tokenizers import PreTokenizedString, Tokenizer


# The letter that stands for each byte: its own where it can be printed, else the next one after the 256th.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTED}))}


class WordVocabulary:
    """Tokens, merges and word rules of one ``tokenizers`` file.

    ``merges`` maps a pair of token ids to its rank and the id of the merged token. Words are found
    by the file's own normaliser and splitter, which depend on the Unicode version they know.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        tokenizer = Tokenizer.from_file(path)
        self._plain = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._tokenizer = tokenizer
        self._normal, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str]:
        """Words of a text in normal form, each with one letter for each of its bytes."""
        if text.isprintable():
            if text.isascii():  # these letters are their own bytes
                return self._plain.findall(text.lower())
            if max(text) <= "ÿ":  # in normal form but for their case
                words = self._plain.findall(text.lower())
                return [w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in words]
        return [word for word, _ in self._split(self._normal(text))]

    def placed_words(self, text: str) -> list[tuple[str, list[str]]]:
        """As ``words``, with the piece of the text as given that each comes from.

        Words share a piece if one character, such as a capital I with a dot, gives parts of both, or if an
        ending such as 's would stand apart but for the accent on it.
        """
        cut = PreTokenizedString(text)
        cut.normalize(self._tokenizer.normalizer.normalize)
        self._tokenizer.pre_tokenizer.pre_tokenize(cut)
        starts, groups, end = [], [], 0
        for word, (start, stop), _ in cut.get_splits("original", "char"):
            accented = text[start - 1 : start] == "'" and any(map(unicodedata.combining, text[start + 1 : start + 3]))
            if not groups or start >= end and not accented:
                starts.append(start if groups else 0)
                groups.append([])
            groups[-1].append(word)
            end = stop
        return [(text[i:j], own) for i, j, own in zip(starts or [0], [*starts[1:], len(text)], groups or [[]])]

    def parts(self, text: str) -> list[str]:
        """A text cut around special tokens: ordinary text at even places, special tokens at odd ones."""
        return self._special.split(text)


@functools.cache
def word_vocabulary(path: str) -> WordVocabulary:
    """The vocabulary at ``path``, read once in each process."""
    return WordVocabulary(path)


def chunks(text: str) -> list[str]:
    """A text cut at spaces and line feeds; no word or special token spans two chunks."""
    return text.replace("\n", " ").split(" ")
