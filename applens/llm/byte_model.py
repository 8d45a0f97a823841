"""Prediction by partial matching over bytes, with frozen counts.

A *gram* packs a byte and the ``order`` bytes before it into one integer, the
predicted byte lowest. :class:`ContextTree` holds, for every context length,
how often each byte followed each context. A byte's probability comes from the
longest context seen; when the byte never followed it, the model pays an escape
and turns to the next shorter context, where bytes the longer one has already
offered no longer compete (symbol exclusion). Bytes no context offers share
what is left evenly.

Escape chances are estimated from the counts themselves: contexts of one length
with about as many followers, distinct and in all, share the chance that a
follower left out once would have been new.
"""

from __future__ import annotations

import numpy as np

#: Escape classes per context length: by followers (powers of two) and distinct followers.
_SIZES, _KINDS = 24, 12


def positions(starts: np.ndarray) -> np.ndarray:
    """Distance of every byte from the start of its unit; ``starts`` ends with the total."""
    return np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))


def grams(data: np.ndarray, position: np.ndarray, order: int) -> np.ndarray:
    """Grams of ``data`` (uint8); ``position`` counts bytes since the unit began.

    Contexts never reach into the unit before: bytes there read as 0.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    keys = np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64)  # every byte with the seven before it
    keys &= (1 << 8 * (order + 1)) - 1
    early = np.flatnonzero(position < order)
    keys[early] &= (np.int64(256) << 8 * position[early]) - 1
    return keys


def distinct_grams(data: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each byte's gram, and the distinct grams by number.

    Extends distinct contexts by one byte at a time, each step looking up a
    table no larger than distinct contexts x distinct bytes.
    """
    lengths = np.diff(starts)
    used = np.flatnonzero(np.bincount(data, minlength=256)).astype(np.int64)
    used = used if len(used) and used[0] == 0 else np.concatenate([[0], used])
    symbol = np.zeros(256, np.int32)
    symbol[used] = np.arange(len(used))
    symbols = symbol[data]
    which, keys = symbols, used
    for back in range(1, order + 1):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        for lead in range(back):
            before[starts[:-1][lengths > lead] + lead] = 0
        code = which * np.int32(len(used)) + before if len(keys) * len(used) < 1 << 31 else which * len(used) + before
        present = np.zeros(len(keys) * len(used), bool)
        present[code] = True
        found = np.flatnonzero(present)
        number = np.empty(len(present), np.int32)
        number[found] = np.arange(len(found))
        which = number[code]
        keys = keys[found // len(used)] | used[found % len(used)] << (8 * back)
    return which, keys


def pair_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of (preceding byte, byte), 65,536 numbers."""
    return np.bincount(keys & 0xFFFF, counts, 1 << 16)


def _escape_class(total: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    size = np.minimum(np.log2(np.maximum(total, 1)).astype(np.int64), _SIZES - 1)
    kind = np.where(distinct < 6, distinct, 4 + np.log2(np.maximum(distinct, 1))).astype(np.int64)
    return size * _KINDS + np.minimum(kind, _KINDS - 1)


class ContextTree:
    """Follower counts for contexts of 0 to ``order`` bytes.

    ``keys`` are distinct grams with their ``counts``. They may cover only some
    of the two-byte context endings, as long as those are complete, ``pairs``
    holds the pair counts and ``tallies`` the summed :attr:`tallies` of
    everything learned.
    """

    def __init__(self, keys, counts, order: int, pairs: np.ndarray | None = None, tallies: np.ndarray | None = None):
        seen = counts > 0
        keys, counts = keys[seen], counts[seen].astype(float)
        self.order = order
        self.pairs = pair_counts(keys, counts) if pairs is None else pairs
        table = self.pairs.reshape(256, 256)
        self.single = table.sum(0)
        offered = table > 0
        self.grams = {}
        # Per context: followers, distinct followers, and how often those occur after the next shorter context.
        self.contexts = {1: (None, table.sum(1), offered.sum(1).astype(float), offered @ self.single)}
        self.tallies = np.zeros((order + 1, 2, _SIZES * _KINDS))
        self._tally(0, self.single[None].sum(1), (self.single > 0)[None].sum(1), (self.single == 1)[None].sum(1))
        self._tally(1, *self.contexts[1][1:3], (table == 1).sum(1))
        for length in range(2, order + 1):
            known, inverse = np.unique(keys & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
            n = np.bincount(inverse, counts, len(known))
            shorter = self._count(known & ((1 << 8 * length) - 1), length - 1)
            self.grams[length] = (known, n)
            context, group = np.unique(known >> 8, return_inverse=True)
            total, distinct, below, once = (
                np.bincount(group, w, len(context)) for w in (n, np.ones(len(n)), shorter, n == 1)
            )
            self.contexts[length] = (context, total, distinct, below)
            self._tally(length, total, distinct, once)
        new, all_ = (self.tallies if tallies is None else tallies).transpose(1, 0, 2)
        self.escape = (new + 0.5) / (all_ + 1)

    def _tally(self, length: int, total, distinct, once) -> None:
        """Leave each follower out once: was it new to what remains of its context?"""
        more = total > 1
        total, distinct, once = total[more], distinct[more], once[more]
        new, all_ = self.tallies[length]
        size = len(new)
        found = np.bincount(_escape_class(total - 1, distinct - 1), once, size)
        new += found
        all_ += found + np.bincount(_escape_class(total - 1, distinct), total - once, size)

    def _count(self, keys: np.ndarray, length: int) -> np.ndarray:
        if length < 2:
            return self.pairs[keys] if length else self.single[keys]
        return self._find(self.grams[length][0], keys, self.grams[length][1])[0]

    @staticmethod
    def _find(known: np.ndarray, keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        if not len(known):
            return [np.zeros(len(keys)) for _ in values]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        return [np.where(hit, v[at], 0.0) for v in values]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's byte after its context; ascending ``keys`` run fastest."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        excluded = offered = np.zeros(len(keys))
        for length in range(self.order, -1, -1):
            gram = keys[left] & ((1 << 8 * (length + 1)) - 1)
            if length > 1:
                known, *stats = self.contexts[length]
                total, distinct, below = self._find(known, gram >> 8, *stats)
            elif length:
                total, distinct, below = (s[gram >> 8] for s in self.contexts[1][1:])
            else:
                total, below = np.full(len(left), self.single.sum()), np.zeros(len(left))
                distinct = np.full(len(left), float((self.single > 0).sum()))
            count = self._count(gram, length)
            escape = self.escape[length][_escape_class(total, distinct)]
            competing = total > excluded
            hit = count > 0
            cost = np.zeros(len(left))
            cost[hit] = np.log10((1 - escape[hit]) * count[hit] / (total - excluded)[hit])
            missed = ~hit & competing
            cost[missed] = np.log10(escape[missed])
            out[left] += cost
            left, excluded, offered = left[~hit], below[~hit], distinct[~hit]
        out[left] -= np.log10(np.maximum(256.0 - offered, 1))
        return out
