"""Word shingles of many texts at once, and fast similarity sketches of shingle sets."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
#: A random value for each byte, with A-Z valued as a-z.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser (xor, shift, multiply), varied by ``seed``."""
    x = x ^ np.uint64((0x632BE59BD9B4E019 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and the text each word is in."""
    word = ~_SPACE[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = word[begins]  # a text's first byte never continues the text before it
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    index = np.cumsum(first) - 1
    place = np.arange(len(raw)) - starts[np.maximum(index, 0)]
    place[~word] = 0
    power = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    value = np.where(word, _BYTE[raw] * power[place], np.uint64(0))
    return mixed(np.add.reduceat(value, starts)), np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's set of ``words``-word shingles as sorted 64-bit hashes, one text after the other, and where each begins.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    n = len(offsets) - 1
    hashes, text = word_hashes(raw, offsets)
    counts = np.bincount(text, minlength=n)
    begins = np.concatenate([[0], np.cumsum(counts)])
    rolled = np.zeros(len(hashes), np.uint64)
    left = begins[text + 1] - np.arange(len(hashes))  # words from here to the text's end
    for k in range(words):
        inside = left > k
        rolled[inside] = mixed(rolled[inside] + hashes[np.flatnonzero(inside) + k], k)
    whole = (left >= words) | (np.arange(len(hashes)) == begins[text])
    rolled, text = rolled[whole], text[whole]
    order = np.argsort(rolled)
    order = order[np.argsort(text[order].astype(np.uint16 if n < 1 << 16 else np.int64), kind="stable")]
    rolled, text = rolled[order], text[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    return rolled[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=n))])


def similarity_sketches(values: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """A fast similarity sketch of ``size`` coordinates for each set; rows of empty sets stay at the largest value.

    In round i below ``size`` each element falls into one hashed bin, from
    round ``size`` on all fall into bin i - ``size``, so every bin fills.  A bin keeps its
    smallest value, and values of a later round are larger, so a set takes part only until its
    bins are full.  Two sets agree on a coordinate with probability close to their similarity.
    """
    n = len(begins) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(n * size, empty)
    owner = np.repeat(np.arange(n), np.diff(begins))
    open_ = np.diff(begins) > 0
    for turn in range(2 * size):
        if turn:
            open_ &= (sketch.reshape(n, size) == empty).any(1)
            if not open_.any():
                break
            keep = open_[owner]
            values, owner = values[keep], owner[keep]
        h = mixed(values, turn + 100)
        bins = (h & np.uint64(0xFFFFFFFF)) % np.uint64(size) if turn < size else np.full(len(h), turn - size, np.uint64)
        rank = (np.uint64(turn) << np.uint64(48)) | (h >> np.uint64(16))
        np.minimum.at(sketch, owner * size + bins.astype(np.int64), rank)
    return sketch.reshape(n, size)
