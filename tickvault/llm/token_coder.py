"""An adaptive range coder for token ids, run over many blocks side by side in numpy."""

from __future__ import annotations

import zlib

import numpy as np

#: Ids of a block; each block starts with fresh models, so it can be read alone.
BLOCK = 2048
#: Slots of the order-1 and order-2 tables and, for recent ids, of order 0.
_CONTEXTS, _RECENT = 1024, 256
#: Frequencies of the four outcomes add up to 2**16.  The three bounds between them share one integer, 20 bits apart.
_TOTAL, _FIELD, _APART = 1 << 16, 0xFFFF, 20


def _packed(*bounds: int) -> int:
    return sum(b << _APART * k for k, b in enumerate(bounds))


_ONES, _CARRIES, _HALVES, _SIXTEENTHS = (_packed(b, b, b) for b in (1, _TOTAL, 0x7FFF, 0x0FFF))
#: A sixteenth of what the bounds move towards after each outcome.  No bound comes closer than 64 to the next.
_TOWARDS = np.array([_packed(*(b // 16 for b in bounds)) for bounds in (
    (_TOTAL - 192, _TOTAL - 128, _TOTAL - 64), (64, _TOTAL - 128, _TOTAL - 64), (64, 128, _TOTAL - 64), (64, 128, 192))], np.int64)
#: Where the lower bound of each outcome stands; above the bounds, there are zeros.
_BEGINS = np.array([3, 0, 1, 2]) * _APART

# Order 2 and order 1 each predict the id that last followed the same two ids, or the same one.  Order 0 predicts an id
# seen lately among those with the same low bits.  Which prediction holds (2, 1, 0 or none: outcomes 0 to 3) is what the coder
# codes, with the mean of two adaptive distributions: one by how reliable order 2 has been in its slot (0 to 3), one by order 1's.


class _Distributions:
    """The adaptive distributions of every block: row 0 by the reliability of order 2, row 1 by that of order 1."""

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(2 * blocks).reshape(2, blocks) * 4
        self.bounds = np.full(blocks * 8, _packed(_TOTAL // 4, _TOTAL // 2, _TOTAL // 4 * 3), np.int64)

    def mean(self, reliability: np.ndarray) -> np.ndarray:
        """The packed bounds to code with."""
        self.at = self.rows + reliability
        self.now = self.bounds.take(self.at)
        halves = self.now >> 1
        halves &= _HALVES
        return halves[0] + halves[1]

    def learn(self, outcome: np.ndarray) -> None:
        less = self.now >> 4
        less &= _SIXTEENTHS
        self.now -= less
        self.now += _TOWARDS.take(outcome)
        self.bounds[self.at] = self.now


def _share(bounds: np.ndarray, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the frequencies of ``outcome`` begin, and how large they are."""
    start = bounds >> _BEGINS.take(outcome)
    start &= _FIELD
    size = bounds >> outcome * _APART
    size -= start + 1
    size &= _FIELD
    size += 1
    return start, size


def _slot_two(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (last * 5 + before * 77 ^ before >> 6) & (_CONTEXTS - 1)


def _followed(slots: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of each block: whether the id before it in its slot is the same, and how often in a row that held before (0 to 3).

    Slots begin with id 0.  Sorting a block by slot puts the ids of a slot side by side.
    """
    order = np.argsort(slots, axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * ids.shape[1]
    slot, value = slots.take(order), ids.take(order)
    goes_on = np.zeros(ids.shape, bool)
    goes_on[:, 1:] = slot[:, 1:] == slot[:, :-1]
    same = value == 0
    same[:, 1:] = np.where(goes_on[:, 1:], value[:, 1:] == value[:, :-1], same[:, 1:])
    held = goes_on.copy()
    held[:, 1:] &= same[:, :-1]
    twice = held.copy()
    twice[:, 1:] &= held[:, :-1]
    thrice = twice.copy()
    thrice[:, 1:] &= twice[:, :-1]
    hits, reliability = np.empty(ids.shape, bool), np.empty(ids.shape, np.uint8)
    hits.reshape(-1)[order] = same
    reliability.reshape(-1)[order] = held.view(np.uint8) + twice + thrice
    return hits, reliability


def _outcomes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outcome of each id of each block, and the reliability of order 2 and of order 1 before it."""
    outcome, reliability = np.empty(ids.shape, np.uint8), np.empty((2, *ids.shape), np.uint8)
    for k in range(0, len(ids), 32):  # few enough blocks for the processor's cache
        part = ids[k: k + 32]
        last, before = np.zeros_like(part), np.zeros_like(part)
        last[:, 1:], before[:, 2:] = part[:, :-1], part[:, :-2]
        two, reliability[0, k: k + 32] = _followed(_slot_two(last, before), part)
        one, reliability[1, k: k + 32] = _followed(last & (_CONTEXTS - 1), part)
        recent, _ = _followed((part & (_RECENT - 1)).astype(np.uint8), part)
        outcome[k: k + 32] = np.where(two, 0, np.where(one, 1, 3 - recent.view(np.uint8)))
    return outcome, reliability


def _sums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[k: k + BLOCK].astype("<u2").tobytes()) for k in range(0, len(ids), BLOCK)], np.int64)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """(data, sizes, checksums) of ``ids``, whose blocks of ``BLOCK`` are coded independently.

    Ids are below 65,536; the last block may be shorter.  ``data`` holds the coded outcomes of all blocks, then the ids that no model
    predicted, then the slots of those that order 0 did; ``sizes`` has each block's count of 16-bit words, ids and slots.
    """
    n = -(-len(ids) // BLOCK)
    lanes = np.zeros(n * BLOCK, np.uint16)
    lanes[: len(ids)] = ids
    outcomes, reliability = _outcomes(lanes.reshape(n, BLOCK))
    by_step, reliability = np.ascontiguousarray(outcomes.T), np.ascontiguousarray(reliability.transpose(2, 0, 1))
    distributions = _Distributions(n)
    low, width = np.zeros(n, np.int64), np.full(n, (1 << 32) - 1, np.int64)
    written, of = [], []
    for t in range(min(BLOCK, len(ids))):
        outcome = by_step[t].astype(np.int64)
        start, size = _share(distributions.mean(reliability[t]), outcome)
        distributions.learn(outcome)
        width >>= 16
        start *= width
        low += start
        width *= size
        small = np.flatnonzero(width < _TOTAL)
        top = low[small]
        written.append(top >> 16)  # may carry into the word before, which is settled below
        of.append(small)
        low[small] = (top & 0xFFFF) << 16
        width[small] <<= 16
    written += [low >> 16, low & 0xFFFF]
    of = np.concatenate([*of, np.arange(n), np.arange(n)])
    words = np.concatenate(written)[np.argsort(of.astype(np.min_scalar_type(n)), kind="stable")]
    used = np.bincount(of, minlength=n)
    while len(carry := np.flatnonzero(words >> 16)):
        words[carry] &= 0xFFFF
        words[carry - 1] += 1
    outcomes = outcomes.reshape(-1)[: len(ids)]
    literal, recent = (np.flatnonzero(outcomes == k) for k in (3, 2))
    data = (words.astype("<u2").tobytes() + lanes[literal].astype("<u2").tobytes()
            + (lanes[recent] & (_RECENT - 1)).astype(np.uint8).tobytes())
    sizes = np.stack([used, *(np.bincount(x // BLOCK, minlength=n) for x in (literal, recent))], 1) if n else np.zeros((0, 3), np.int64)
    return data, sizes.reshape(-1), _sums(lanes[: len(ids)])


def decode_blocks(data: bytes, sizes: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of ``encode_blocks``; a block that fails its checksum raises ValueError."""
    sizes = np.asarray(sizes, np.int64).reshape(-1, 3)
    n, (words, literals, recents) = len(sizes), sizes.sum(0)
    if not n:
        return np.zeros(0, np.int32)
    stream = np.append(np.frombuffer(data, "<u2", words), np.zeros(2, "<u2"))
    literal_ids = np.append(np.frombuffer(data, "<u2", literals, 2 * words), np.zeros(1, "<u2"))
    slots = np.append(np.frombuffer(data, np.uint8, recents, 2 * (words + literals)), np.zeros(1, np.uint8))
    at, at_literal, at_slot = np.cumsum(sizes, 0).T - sizes.T
    lanes, distributions, steps = np.arange(n), _Distributions(n), np.zeros((BLOCK, n), np.uint16)
    # A slot of order 2 (row 0) or order 1 (row 1) holds four times the id plus its reliability.
    table, contexts = np.zeros(2 * n * _CONTEXTS, np.int32), np.arange(2 * n).reshape(2, n) * _CONTEXTS
    recent_ids, recent_slots = np.zeros(n * _RECENT, np.uint16), lanes * _RECENT
    predicted, context = np.zeros((4, n), np.int32), np.zeros((2, n), np.int64)
    last = before = np.zeros(n, np.int32)
    # Both stay below 2**32, so that floating point holds them, their products and the floor of their quotient exactly.
    code, width = stream[at] * float(_TOTAL) + stream[at + 1], np.full(n, (1 << 32) - 1, np.float64)
    at = at + 2
    for t in range(min(BLOCK, count)):
        context[0], context[1] = _slot_two(last, before), last & (_CONTEXTS - 1)
        context += contexts
        held = table.take(context)
        reliability = held & 3
        np.right_shift(held, 2, out=predicted[:2])
        bounds = distributions.mean(reliability)
        width = np.floor(width * (1 / _TOTAL))
        reached = (code / width).astype(np.int64)
        np.minimum(reached, _FIELD, out=reached)
        reached *= _ONES
        reached += _CARRIES
        reached -= bounds
        reached &= _CARRIES  # one bit for each bound that the code has reached
        outcome = np.bitwise_count(reached).astype(np.int64)
        start, size = _share(bounds, outcome)
        distributions.learn(outcome)
        code -= width * start
        width *= size
        small = np.flatnonzero(width < _TOTAL)
        width[small] *= _TOTAL
        # Only in a damaged block can the code be larger than the width.
        code[small] = np.minimum(code[small], _FIELD) * _TOTAL + stream.take(at[small], mode="clip")
        at[small] += 1
        predicted[2] = recent_ids.take(recent_slots + slots.take(at_slot, mode="clip"))
        predicted[3] = literal_ids.take(at_literal, mode="clip")
        at_slot += outcome == 2
        at_literal += outcome == 3
        outcome *= n
        outcome += lanes
        value = predicted.take(outcome)
        reliability += 1
        np.minimum(reliability, 3, out=reliability)
        reliability *= predicted[:2] == value
        table[context] = reliability + (value << 2)
        steps[t] = value
        recent_ids[recent_slots + (value & (_RECENT - 1))] = steps[t]
        before, last = last, value
    ids = steps.T.reshape(-1)[:count]
    damaged = np.flatnonzero(_sums(ids) != np.asarray(sums))
    if len(damaged):
        raise ValueError(f"blocks {damaged[:5].tolist()} are damaged")
    return ids
