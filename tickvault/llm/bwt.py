"""Burrows-Wheeler transforms of short texts: built for shards, merged by interleave refinement."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Transform:
    """One shard's transform over symbols of two bytes: the symbol before each sorted suffix, where that longer suffix sorts, and each suffix's place in the text."""

    symbols: np.ndarray
    before: np.ndarray
    places: np.ndarray


def ring(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, place two bytes earlier, where each text begins): each text ends in two or three zero bytes and closes into a ring of even length."""
    padded = [t + b"\0\0\0"[: 2 + len(t) % 2] for t in texts]
    sizes = np.array([len(p) for p in padded])
    begins = np.cumsum(sizes) - sizes
    earlier = np.arange(int(sizes.sum())) - 2
    for k in (0, 1):
        earlier[begins + k] += sizes
    return np.frombuffer(b"".join(padded), np.uint8), earlier, begins


def transform(data: np.ndarray, earlier: np.ndarray, reach: int) -> Transform:
    """The transform of one shard, its suffixes sorted by at least ``reach`` bytes by doubling."""
    n = len(data)
    rank = np.ndarray((n,), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), 0, (1,)).astype(np.uint64)
    after, width = np.empty(n, np.int64), 8
    after[earlier] = np.arange(n)
    step = after[after[after[after]]]  # eight bytes on
    order = np.argsort(rank)
    while True:
        key = rank[order]
        dense = np.empty(n, np.uint64)
        dense[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]).astype(np.uint64)
        if width >= reach:
            break
        rank = dense << np.uint64(32) | dense[step]
        order, step, width = np.argsort(rank), step[step], 2 * width
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    longer = earlier[order]
    return Transform(data[longer].astype(np.uint16) << 8 | data[after_one(longer, n)], place[longer], order)


def after_one(places: np.ndarray, n: int) -> np.ndarray:
    """The next byte's place; the last byte of a ring is followed by a zero in any case, so its own serves."""
    return np.minimum(places + 1, n - 1)


def merge(shards: list[Transform], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, interval) of all suffixes in merged order; suffixes of one interval share their first ``reach`` bytes.

    Starts with the shards one after the other.  Each round puts the symbol before every suffix in front of it and
    deals the suffixes out by that symbol, which sorts the interleave by one more symbol; no suffixes are compared.
    Intervals split where symbols differ or what follows them lay in different intervals.
    """
    starts = np.cumsum([0, *(len(s.places) for s in shards)])
    symbols = np.concatenate([s.symbols for s in shards])
    before = np.concatenate([s.before + at for s, at in zip(shards, starts)]).astype(np.int32)
    places = np.concatenate([s.places + at for s, at in zip(shards, starts)])
    merged = np.arange(starts[-1], dtype=np.int32)
    interval = np.zeros(len(merged), np.int32)
    new = np.ones(len(merged), np.int32)
    new[:1] = 0
    for _ in range(-(-reach // 2)):
        symbol = symbols[merged]
        dealt = np.argsort(symbol, kind="stable")
        symbol, interval = symbol[dealt], interval[dealt]
        new[1:] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new, dtype=np.int32)
        merged = before[merged[dealt]]
    return places[merged], interval


def earliest_owner(texts: list[bytes], owners: np.ndarray, length: int, shard: int = 1 << 16) -> list[np.ndarray]:
    """For every ``length``-byte string of each text, the smallest owner of a text that holds it.

    ``length`` is even.  Texts are gathered in shards of about ``shard`` bytes.
    """
    cuts, size = [0], 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= shard:
            cuts.append(i + 1)
            size = 0
    if cuts[-1] < len(texts):
        cuts.append(len(texts))
    shards, begins, at = [], [], 0
    for a, b in zip(cuts[:-1], cuts[1:]):
        data, earlier, starts = ring(texts[a:b])
        shards.append(transform(data, earlier, length))
        begins.append(starts + at)
        at += len(data)
    begin = np.concatenate(begins)
    count = np.array([len(t) - length + 1 for t in texts])
    owner = np.full(at, np.iinfo(np.int64).max)
    whole = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner[whole] = np.repeat(owners, count)
    places, interval = merge(shards, length)
    first = np.flatnonzero(np.diff(interval, prepend=-1))
    least = np.minimum.reduceat(owner[places], first)
    found = np.empty(at, np.int64)
    found[places] = np.repeat(least, np.diff(np.append(first, at)))
    return np.split(found[whole], np.cumsum(count)[:-1])
