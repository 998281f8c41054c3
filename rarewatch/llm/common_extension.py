"""How far two places of a sequence agree, for very many pairs of places at once.

Only the places that a difference cover samples, four of every thirteen, have
their suffixes sorted.  For any two places there is a distance below thirteen that
takes both to sampled ones.  A query compares that many words, looks up what the
two sampled suffixes share as a range minimum, and compares the last few words.
"""

from __future__ import annotations

import numpy as np

from rarewatch.llm.words import mix, rolling_values

#: Every distance modulo PERIOD is a difference of two members of COVER.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SLOT = np.cumsum(_IN_COVER) - 1
#: The least distance from two residues to two members of the cover.
_SHIFT = np.array(
    [[next(d for d in range(PERIOD) if _IN_COVER[(a + d) % PERIOD] and _IN_COVER[(b + d) % PERIOD]) for b in range(PERIOD)] for a in range(PERIOD)]
)


class CommonExtension:
    """``values`` are 64-bit values; its end matches nothing."""

    def __init__(self, values: np.ndarray) -> None:
        periods = len(values) // PERIOD + 1
        ending = mix(np.arange((periods + 1) * PERIOD - len(values), dtype=np.uint64) + np.uint64(1 << 63))
        self.values = np.concatenate([values, ending])
        # Suffixes are sequences of blocks of PERIOD words.  The next block of a
        # sampled place starts at the sampled place len(COVER) slots further on.
        places = (np.arange(periods)[:, None] * PERIOD + COVER).ravel()
        levels = [np.unique(rolling_values(self.values, PERIOD)[places], return_inverse=True)[1]]
        count = len(places)
        while levels[-1].max() + 1 < count:
            step = len(COVER) << (len(levels) - 1)
            behind = np.zeros(count, dtype=np.int64)
            behind[: max(0, count - step)] = levels[-1][step:] + 1
            levels.append(np.unique(levels[-1] * (count + 1) + behind, return_inverse=True)[1])
        self.rank = levels.pop()
        order = np.empty(count, dtype=np.int64)
        order[self.rank] = np.arange(count)
        self.least = self._minima(self._neighbours(order, levels))

    @staticmethod
    def _neighbours(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Blocks that each sampled suffix shares with the next one in order."""
        one, other = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(one), dtype=np.int32)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][one] == levels[level][other]
            one += same * (len(COVER) << level)
            other += same * (len(COVER) << level)
            shared += same.astype(np.int32) << level
        return shared

    @staticmethod
    def _minima(shared: np.ndarray) -> np.ndarray:
        """Row ``k`` holds the least of ``2**k`` neighbouring values (a sparse table)."""
        table = np.zeros((max(1, len(shared).bit_length()), len(shared)), dtype=np.int32)
        table[0] = shared
        for level in range(1, len(table)):
            half, count = 1 << (level - 1), len(shared) - (1 << level) + 1
            np.minimum(table[level - 1, :count], table[level - 1, half : half + count], out=table[level, :count])
        return table

    def _compare(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words agree."""
        agreed = np.zeros(len(one), dtype=np.int64)
        at = np.arange(len(one))
        for step in range(PERIOD):
            at = at[(most[at] > step)]
            at = at[self.values[one[at] + step] == self.values[other[at] + step]]
            agreed[at] += 1
        return agreed

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words agree from each place of ``one`` and of ``other`` on; the
        two places of a pair must differ."""
        shift = _SHIFT[one % PERIOD, other % PERIOD]
        agreed = self._compare(one, other, shift)
        on = np.flatnonzero(agreed == shift)
        one, other = one[on] + shift[on], other[on] + shift[on]
        slots = [p // PERIOD * len(COVER) + _SLOT[p % PERIOD] for p in (one, other)]
        low = np.minimum(self.rank[slots[0]], self.rank[slots[1]])
        width = np.abs(self.rank[slots[0]] - self.rank[slots[1]])
        level = np.frexp(width)[1] - 1
        blocks = np.minimum(self.least[level, low], self.least[level, low + width - (1 << level)]).astype(np.int64)
        rest = self._compare(one + blocks * PERIOD, other + blocks * PERIOD, np.full(len(on), PERIOD))
        agreed[on] += blocks * PERIOD + rest
        return agreed
