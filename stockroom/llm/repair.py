"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring ids are replaced by a new symbol, again and
again; the rules say what each symbol stands for. The length of each symbol's
expansion is kept beside its rule, so a range of ids is found in the short
sequence and only that part is expanded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TABLE = 1 << 18
#: A pair has to occur so often to get a rule.
LEAST = 8
#: A round has to shorten the sequence by this share, or it is the last.
WORTH = 0.04


@dataclass
class Grammar:
    """``sequence`` of ids below ``base`` and of rules (``base + k`` is rule ``k``)."""

    base: int
    rules: np.ndarray  # pairs of symbols
    lengths: np.ndarray  # ids that each rule expands to
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the original sequence."""
        rule = self.sequence - self.base
        size = np.where(rule >= 0, self.lengths[np.maximum(rule, 0)] if len(self.lengths) else 1, 1)
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.int32)
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        found = self.sequence[first: last + 1]
        while (found >= self.base).any():
            is_rule = found >= self.base
            at = np.cumsum(1 + is_rule) - 1 - is_rule
            out = np.empty(len(found) + int(is_rule.sum()), np.int32)
            out[at[~is_rule]] = found[~is_rule]
            pair = self.rules[found[is_rule] - self.base]
            out[at[is_rule]], out[at[is_rule] + 1] = pair[:, 0], pair[:, 1]
            found = out
        skip = start - int(ends[first] - size[first])
        return found[skip: skip + stop - start]


def _slots(left: np.ndarray, right: np.ndarray, turn: int) -> np.ndarray:
    """A table slot for each pair; which pairs share one differs from turn to turn."""
    factor = np.uint32((0x9E3779B1 + 0x3C6EF372 * turn) & 0xFFFFFFFF | 1)
    return (left.view(np.uint32) * factor ^ right.view(np.uint32) * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) >> np.uint32(14)


def compress(ids: np.ndarray, base: int, least: int = LEAST, worth: float = WORTH) -> Grammar:
    """A grammar for ``ids``, all below ``base``.

    Each round gives rules to pairs that occur ``least`` times or more and
    replaces them from left to right, the more frequent pair first where two
    overlap. Equal ids in a row pair up from the left. Pairs are counted in a
    table with room for one pair a slot; a pair that misses its slot has
    another chance in the next round.
    """
    sequence = ids.astype(np.int32)
    rules, lengths = [np.zeros((0, 2), np.int32)], [np.zeros(0, np.int64)]
    next_symbol, turn = base, 0
    while len(sequence) > 1:
        turn += 1
        slot = _slots(sequence[:-1], sequence[1:], turn).astype(np.intp)
        keys = sequence[:-1].astype(np.int64)
        keys <<= 32
        keys |= sequence[1:]
        pairs = np.zeros(_TABLE, np.int64)
        pairs[slot] = keys
        held = pairs.take(slot) == keys
        counts = np.bincount(slot[held], minlength=_TABLE)
        held &= (counts >= least).take(slot)
        at = np.flatnonzero(held)
        if not len(at):
            break
        which = slot.take(at)
        # keep an occurrence unless a neighbour that overlaps it is more frequent
        weight = (counts * _TABLE + np.arange(_TABLE)).take(which)
        near = at[1:] - at[:-1] == 1
        kept = np.ones(len(at), bool)
        kept[:-1] &= ~(near & (weight[1:] > weight[:-1]))
        kept[1:] &= ~(near & (weight[:-1] > weight[1:]))
        at, which = at[kept], which[kept]
        # neighbours that are left are runs of one id; every second one of them goes
        first = np.flatnonzero(np.r_[True, at[1:] - at[:-1] != 1])
        if len(first) < len(at):
            place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
            at, which = at[place % 2 == 0], which[place % 2 == 0]
        good = np.bincount(which, minlength=_TABLE) >= least
        used = good.take(which)
        at, which = at[used], which[used]
        if len(at) < worth * len(sequence):
            break
        made = pairs[good]
        rule = np.stack([made >> 32, made & 0xFFFFFFFF], 1).astype(np.int32)
        known = np.concatenate(lengths)
        rules.append(rule)
        lengths.append(np.where(rule >= base, known[np.maximum(rule - base, 0)] if len(known) else 1, 1).sum(1))
        sequence = sequence.copy()
        sequence[at] = next_symbol + (np.cumsum(good) - 1)[which]
        stay = np.ones(len(sequence), bool)
        stay[at + 1] = False
        sequence = sequence[stay]
        next_symbol += len(rule)
    return Grammar(base, np.concatenate(rules), np.concatenate(lengths), sequence)
