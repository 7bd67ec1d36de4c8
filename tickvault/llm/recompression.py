"""Longest common extensions in a sequence of symbols, answered on a run-length grammar built by recompression.

Each level of the grammar rewrites the one below: by turns, blocks of one repeated symbol and pairs of a left and a right
symbol become one symbol.  The rules depend on the symbols alone, so equal stretches are rewritten alike but for their ends, and two
places can be compared by climbing until their symbols differ and descending to the exact mismatch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickvault.llm.shingles import mixed


@dataclass
class Level:
    """The symbols of one level, where each starts in the sequence, and which of them begin a symbol of the next level."""

    symbols: np.ndarray
    starts: np.ndarray
    begins: np.ndarray
    blocks: bool  # whether blocks are rewritten here, or pairs

    def __post_init__(self) -> None:
        self.above = np.cumsum(self.begins) - 1
        self.first = np.append(np.flatnonzero(self.begins), len(self.symbols))

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        return Level(self.symbols[::-1], self.starts[-1] - self.starts[::-1], np.append(self.begins[1:], True)[::-1], self.blocks)


def rewrite(symbols: np.ndarray, fixed: int) -> list[Level]:
    """The grammar over ``symbols`` (integers from 0): its levels, until no two neighbours can be joined.

    Symbols below ``fixed`` are never joined with others.
    """
    symbols, starts, names, levels, turn = symbols.astype(np.int64), np.arange(len(symbols) + 1), int(symbols.max()) + 1, [], 0
    while True:
        turn += 1
        free = symbols >= fixed
        joined = np.zeros(len(symbols), bool)  # with the symbol before
        joined[1:] = free[1:] & (symbols[1:] == symbols[:-1])
        blocks = bool(joined.any())
        if not blocks:
            left = mixed(symbols.astype(np.uint64), turn) >> np.uint64(63) == 0
            joined[1:] = free[1:] & free[:-1] & left[:-1] & ~left[1:]
            if not joined.any():
                if not (free[1:] & free[:-1]).any():
                    levels.append(Level(symbols, starts, ~joined, False))
                    return levels
                continue  # the next turn deals left and right anew
        level = Level(symbols, starts, ~joined, blocks)
        levels.append(level)
        head, size = level.first[:-1], np.diff(level.first)
        new = size > 1
        second = size if blocks else symbols[np.minimum(head + 1, len(symbols) - 1)]
        _, name = np.unique(symbols[head[new]] * max(names, len(symbols) + 1) + second[new], return_inverse=True)
        symbols, starts = symbols[head], np.append(starts[head], starts[-1])
        symbols[new] = names + name
        names += int(name.max()) + 1


def common_extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols read alike from places ``a`` and ``b`` on; no pair may have equal places.

    The last symbol of the sequence must occur nowhere else.
    """
    at, to = a.copy(), b.copy()
    height, climbing = np.full(len(a), len(levels) - 1), np.arange(len(a))

    def ahead(level: Level, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of the blocks at i and j."""
        return level.first[level.above[i] + 1] - i, level.first[level.above[j] + 1] - j

    for h, level in enumerate(levels[:-1]):
        i, j = at[climbing], to[climbing]
        within = np.flatnonzero(~(level.begins[i] & level.begins[j]))
        # A place within a symbol of the next level first moves to that symbol's end, if the other place reads the same.
        i, j, who = i[within], j[within], climbing[within]
        stops = level.symbols[i] != level.symbols[j]
        step = 1
        if level.blocks:
            rest_i, rest_j = ahead(level, i, j)
            step = np.minimum(rest_i, rest_j)
        at[who], to[who] = np.where(stops, i, i + step), np.where(stops, j, j + step)
        if level.blocks:
            stops |= rest_i != rest_j
        height[who[stops]] = h
        climbing = np.delete(climbing, within[stops])
        at[climbing], to[climbing] = level.above[at[climbing]], level.above[to[climbing]]
        if not len(climbing):
            break
    for h in range(int(height.max(initial=0)), -1, -1):
        level, down = levels[h], np.flatnonzero(height > h)
        at[down], to[down] = level.first[at[down]], level.first[to[down]]
        now = down if h < len(levels) - 1 else np.flatnonzero(height == h)
        while len(now := now[level.symbols[at[now]] == level.symbols[to[now]]]):
            step = np.minimum(*ahead(level, at[now], to[now])) if level.blocks else 1
            at[now] += step
            to[now] += step
    return at - a
