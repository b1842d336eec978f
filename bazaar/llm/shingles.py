"""Weighted word shingles, their ProbMinHash signatures and their exact similarity, in whole batches."""

from __future__ import annotations

import functools
import math
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bazaar.llm.text_batches import mix, slices

WORDS = 5
SLOTS = 128
FACTOR, GOLDEN = 0x100000001B3, np.uint64(0x9E3779B97F4A7C15)
NEVER = np.uint64(0x7F800000 << 32)  # an infinite arrival time

# Scripts written without spaces: Thai and Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF))
UNSPACED += ((0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
BETWEEN, IN_WORD, ALONE = 0, 1, 2
BLOCK = 1 << 18


@functools.cache
def _kinds() -> np.ndarray:
    """For each code point, whether it stands between words, in one, or is one by itself."""
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)), np.uint8, 0x110000)
    for first, last in UNSPACED:
        kinds[first : last + 1] *= ALONE
    return kinds


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words in each text.

    Words are runs of letters, marks and digits in lower case, or single characters in scripts without spaces.
    """
    strings = pc.utf8_lower(texts.fill_null("")).to_pylist()
    ends = np.cumsum([len(s) + 1 for s in strings])
    joined, kinds = "\n".join(strings), _kinds()
    hashes, starts = [np.zeros(1, np.uint64)], []  # the first takes what stands before any word: nothing
    before, start = BETWEEN, 0
    for offset in range(0, len(joined), BLOCK):
        points = np.frombuffer(joined[offset : offset + BLOCK].encode("utf-32-le"), "<u4")
        kind = kinds[points]
        first = kind == IN_WORD
        first[1:] &= kind[:-1] != IN_WORD
        first[0] &= before != IN_WORD
        first |= kind == ALONE
        at = np.flatnonzero(first)
        place = np.arange(offset, offset + points.size)
        begun = np.maximum.accumulate(np.where(first, place, start))
        terms = mix(points | (place - begun).astype(np.uint64) << np.uint64(21)) * (kind != BETWEEN)
        hashes[-1][-1:] += terms[: at[0] if at.size else None].sum()  # a word may go on from the last block
        if at.size:
            hashes.append(np.add.reduceat(terms, at))
            starts.append(at + offset)
        before, start = kind[-1], begun[-1]
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)[1:]), np.diff(np.searchsorted(starts, ends), prepend=0)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count) for the distinct runs of five words in each text.

    A text of one to four words has one shingle of all of them; one without words has none.
    """
    words, sizes = _word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    end = np.cumsum(sizes)[text]
    at = np.arange(words.size)
    starts = at[(at + WORDS <= end) | (at == end - sizes[text])]
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    text, end = text[starts], end[starts]
    joined = np.zeros(starts.size, np.uint64)
    for k in range(WORDS):
        joined = joined * np.uint64(FACTOR) + np.where(starts + k < end, padded[starts + k], 0).astype(np.uint64)
    joined = mix(joined)
    _, one, count = np.unique(mix(joined + text.astype(np.uint64) * GOLDEN), return_index=True, return_counts=True)
    return text[one], joined[one], count


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash: for each text and slot, the shingle that arrives there first.

    Each shingle is a Poisson process whose rate is its count; each arrival falls into a random slot.
    A shingle stops once its next arrival is later than the latest first arrival of its text, as it
    can then win no slot. Two texts agree in a slot with the probability Jaccard similarity of their
    weighted shingles.
    """
    best = np.full(texts * SLOTS, NEVER)
    wait, time = 1 / count, np.zeros(text.size)
    arrived, more = 0, 1
    while text.size:
        numbers = np.arange(arrived + 1, arrived + more + 1).astype(np.uint64) * GOLDEN
        draw = mix(shingle[:, None] + numbers)
        gaps = -np.log(((draw >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0**-53) * wait[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        slot = text[:, None] * SLOTS + (draw & np.uint64(SLOTS - 1)).astype(np.int64)
        early = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(best, slot.ravel(), (early | (shingle & np.uint64(0xFFFFFFFF))[:, None]).ravel())
        last = (best.reshape(-1, SLOTS).max(1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        time = times[:, -1]
        going = time.astype(np.float32) <= last[text]
        text, shingle, wait, time = text[going], shingle[going], wait[going], time[going]
        arrived, more = arrived + more, min(2 * more, 64)
    return (best & np.uint64(0xFFFFFFFF)).reshape(-1, SLOTS)


def banding(similarity: float) -> tuple[int, int]:
    """How many bands of how many slots miss one in 20,000 pairs of a similarity, with the longest bands.

    From 0.8 on these are 25 bands of five slots. Below about 0.075 there are too few slots.
    """
    for rows in range(5, 0, -1):
        shared = min(similarity, 0.8) ** rows
        if shared > 0 and (bands := math.ceil(math.log(1 / 20_000) / math.log1p(-shared))) * rows <= SLOTS:
            return bands, rows
    raise ValueError(f"a similarity of {similarity} is too low to find pairs by {SLOTS} slots")


def most_different(similarity: float) -> int:
    """The number of slot bits in which only one pair in 50,000 of a similarity differs more."""
    differ = (1 - min(similarity, 0.8)) / 2
    beyond, most = 1.0, -1
    while beyond > 1 / 50_000:
        most += 1
        beyond -= math.comb(SLOTS, most) * differ**most * (1 - differ) ** (SLOTS - most)
    return most


def fingerprints(texts: pa.Array, bands: int, rows: int) -> pa.Array:
    """For each text the keys of its bands of ``rows`` slots each, and one bit of each of its 128 slots.

    A text without words has no band keys.
    """
    keys, sizes, bits = [], [], []
    for part in slices(texts):
        text, shingle, count = shingles(part)
        slots = signatures(text, shingle, count, len(part))
        banded = slots[:, : bands * rows].reshape(-1, bands, rows)
        joined = np.arange(bands, dtype=np.uint64) * np.ones((len(part), 1), np.uint64)
        for k in range(rows):
            joined = mix(joined * np.uint64(FACTOR) + banded[:, :, k])
        known = np.bincount(text, minlength=len(part)) > 0
        keys.append(joined[known].ravel().view(np.int64))
        sizes.append(known * bands)
        bits.append(np.packbits((mix(slots) & np.uint64(1)).astype(bool), axis=1).view(np.int64))
    offsets = np.append(0, np.cumsum(np.concatenate(sizes) if sizes else [])).astype(np.int32)
    banded = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else [], pa.int64()))
    low, high = np.concatenate(bits).T if bits else np.zeros((2, 0), np.int64)
    return pa.StructArray.from_arrays([banded, pa.array(low), pa.array(high)], ["bands", "low", "high"])


def similarities(texts: pa.Array, left: np.ndarray, right: np.ndarray, step: int = 512) -> np.ndarray:
    """Exact probability Jaccard similarity of the weighted shingles of pairs of texts, given by place.

    For shingles with weights x and y this sums 1 / sum(max(x' / x, y' / y)) over the shared ones,
    where x' and y' run over all shingles. In order of falling x' / y', the left term is the larger
    for all shingles up to a given one, and the right term for all after it. For shingles that all
    occur once it is the plain Jaccard similarity.
    """
    text, shingle, count = shingles(texts)
    order = np.argsort(text, kind="stable")
    shingle, count = shingle[order], count[order]
    sizes = np.bincount(text, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes

    def of(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair and place of every shingle of the given texts."""
        n = sizes[own]
        return np.repeat(np.arange(own.size), n), np.arange(n.sum()) + np.repeat(starts[own] - (np.cumsum(n) - n), n)

    out = np.zeros(len(left))
    for i in range(0, len(left), step):
        (pair_a, a), (pair_b, b) = of(left[i : i + step]), of(right[i : i + step])
        both = np.concatenate([pair_a, pair_b])
        _, at = np.unique(mix(shingle[np.concatenate([a, b])] + both.astype(np.uint64) * GOLDEN), return_inverse=True)
        x, y, pair = np.zeros((3, at.max(initial=-1) + 1))
        x[at[: a.size]], y[at[a.size :]], pair[at] = count[a], count[b], both
        order = np.lexsort((-x / np.maximum(y, 1e-9), pair))
        x, y, pair = x[order], y[order], pair[order].astype(int)
        sum_x, sum_y = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(y))
        bounds = np.searchsorted(pair, np.arange(min(step, len(left) - i) + 1))
        shared = np.flatnonzero((x > 0) & (y > 0))
        of_pair = pair[shared]
        bound = (sum_x[shared + 1] - sum_x[bounds[of_pair]]) / x[shared]
        bound += (sum_y[bounds[of_pair + 1]] - sum_y[shared + 1]) / y[shared]
        out[i : i + bounds.size - 1] = np.bincount(of_pair, weights=1 / bound, minlength=bounds.size - 1)
    return out
