"""Byte-pair merging of many short sequences at once.

The sequences lie one after another in one array (ragged rows).  In each step
every sequence finds its adjacent pair of lowest rank and merges all places
where that pair stands, so the number of steps follows the longest sequence and
not the number of sequences.
"""

from __future__ import annotations

import numpy as np

NEVER = np.int64(2**62)


class PairRanks:
    """Which pairs of symbols merge, in which order, and into what."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray, symbols: int):
        keys = left.astype(np.int64) * symbols + right
        order = np.argsort(keys)
        self.symbols, self.keys, self.rank, self.merged = symbols, keys[order], rank[order].astype(np.int64), merged[order].astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if the pair does not merge) and place in the table of each pair."""
        keys = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER), at


def merge_all(symbols: np.ndarray, lengths: np.ndarray, pairs: PairRanks, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Merge until nothing merges or ``least`` symbols are left: the final symbols in order, and how many each sequence has."""
    count = len(lengths)
    owner = np.repeat(np.arange(count), lengths)
    done_symbols, done_owner = [], []
    while len(symbols):
        inner = owner[1:] == owner[:-1]
        rank, at = pairs.find(symbols[:-1], symbols[1:])
        rank = np.where(inner, rank, NEVER)
        low = np.full(count, NEVER)
        starts = np.flatnonzero(np.concatenate([[True], ~inner]))
        low[owner[starts]] = np.minimum.reduceat(np.append(rank, NEVER), starts)
        if least > 1:
            low[owner[starts][np.diff(np.append(starts, len(owner))) <= least]] = NEVER
        going = low[owner] < NEVER
        if not going.all():
            done_symbols.append(symbols[~going])
            done_owner.append(owner[~going])
        hit = (rank == low[owner[:-1]]) & going[:-1]
        # of overlapping places, every second one from the left merges
        place = np.flatnonzero(hit)
        run = np.concatenate([[True], np.diff(place) > 1]) if len(place) else np.zeros(0, bool)
        first = np.maximum.accumulate(np.where(run, np.arange(len(place)), 0)) if len(place) else place
        place = place[(np.arange(len(place)) - first) % 2 == 0]
        symbols = symbols.copy()
        symbols[place] = pairs.merged[at[place]]
        going[place + 1] = False
        symbols, owner = symbols[going], owner[going]
    if not done_symbols:
        return np.zeros(0, np.int64), np.zeros(count, np.int64)
    symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.bincount(owner, minlength=count)
