"""A text index in the space of its repetitions.

The Burrows-Wheeler transform of repetitive text consists of few, long runs of one
byte.  The index keeps those runs with the text positions of their first and last
rows.  Other text is streamed against it from right to left: each step extends the
current match by a byte or moves on to the nearest run that allows it, which gives
the longest match at every position.
"""

from __future__ import annotations

import numpy as np

#: Bytes that no UTF-8 text holds: one after every text, one after the last.
BETWEEN, END = 0xFF, 0xFE


def suffix_array(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``text``, which ends with a byte found nowhere else.

    Also returns where, in that order, a suffix begins with other ``length`` bytes than the one before.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    first = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i:len(text) + i]
    order = np.argsort(first)
    known = first[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = known[1:] != known[:-1]
    rank = np.empty(len(text), dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    size, level, level_size = 8, rank.copy(), 8
    while len(rows := np.flatnonzero(~(new & np.append(new[1:], True)))):
        # Ties are broken by the rank of what follows, which is known for as many bytes again.
        at = order[rows]
        both = rank[at] << 32 | rank[at + size]
        by = np.argsort(both)
        at, both = at[by], both[by]
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = both[1:] != both[:-1]
        order[rows], new[rows] = at, fresh
        rank[at] = rows[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        size *= 2
        if size <= length:
            level, level_size = rank.copy(), size
    heads, tails = level[order], level[np.minimum(order + length - level_size, len(text) - 1)]
    differs = np.ones(len(text), dtype=bool)
    differs[1:] = (heads[1:] != heads[:-1]) | (tails[1:] != tails[:-1])
    return order, differs


class RunLengthIndex:
    """Finds, for strings of ``length`` bytes (8 or more), the smallest label among the indexed texts that hold them.

    ``text`` holds the indexed texts, each followed by BETWEEN; ``labels`` has one per text.
    """

    def __init__(self, text: np.ndarray, labels: np.ndarray, length: int):
        self.length = length
        self.text = np.append(text, np.uint8(END))
        order, differs = suffix_array(self.text, length)
        owner = np.minimum(np.cumsum(self.text == BETWEEN) - (self.text == BETWEEN), len(labels) - 1)
        groups = np.flatnonzero(differs)
        sizes = np.diff(groups, append=len(order))
        self.smallest = np.empty(len(order), dtype=np.int64)
        self.smallest[order] = np.repeat(np.minimum.reduceat(labels[owner[order]], groups), sizes)

        before = self.text[order - 1]
        self.starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        self.stops = np.append(self.starts[1:], len(order)) - 1
        self.bytes = before[self.starts].astype(np.int64)
        self.first, self.last = order[self.starts], order[self.stops]
        # Runs by byte: their rows, in this order, are those of the suffixes one byte longer.
        self.by_byte = np.argsort(self.bytes, kind="stable")
        self.codes = (self.bytes * len(self.starts) + np.arange(len(self.starts)))[self.by_byte]
        lengths = (self.stops - self.starts + 1)[self.by_byte]
        self.longer = np.empty(len(self.starts), dtype=np.int64)
        self.longer[self.by_byte] = np.cumsum(lengths) - lengths

    def _shared(self, at: np.ndarray, other: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes the index has at ``at`` in common with ``other`` at ``start``, up to ``most``."""
        steps = np.arange(int(most.max(initial=0)))
        own = self.text[np.minimum(at[:, None] + steps, len(self.text) - 1)]
        same = own == other[np.minimum(start[:, None] + steps, len(other) - 1)]
        return np.minimum(np.logical_and.accumulate(same, axis=1).sum(axis=1), most)

    def smallest_labels(self, text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For every byte of the texts ``[start, stop)``: the smallest label that has the string starting there, or -1.

        All texts are read at once, a byte of each per step.
        """
        result = np.full(len(text), -1, dtype=np.int64)
        by = np.argsort(starts - stops, kind="stable")
        starts, stops = starts[by], stops[by]
        sizes = stops - starts
        row, at, match = np.zeros(len(by), np.int64), np.full(len(by), self.first[0]), np.zeros(len(by), np.int64)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -step))
            here = stops[:live] - 1 - step
            row, at, match, wanted = row[:live], at[:live], match[:live], text[here].astype(np.int64)
            run = np.searchsorted(self.starts, row, side="right") - 1
            stuck = np.flatnonzero(self.bytes[run] != wanted)
            if len(stuck):
                byte = wanted[stuck]
                after = np.searchsorted(self.codes, byte * len(self.starts) + run[stuck])
                above, below = (self.by_byte[np.clip(after + i, 0, len(self.starts) - 1)] for i in (-1, 0))
                most = match[stuck]
                up = np.where(self.bytes[above] == byte, self._shared(self.last[above], text, here[stuck] + 1, most), -1)
                down = np.where(self.bytes[below] == byte, self._shared(self.first[below], text, here[stuck] + 1, most), -1)
                higher = up >= down
                run[stuck] = np.where(higher, above, below)
                row[stuck] = np.where(higher, self.stops[above], self.starts[below])
                at[stuck] = np.where(higher, self.last[above], self.first[below])
                match[stuck] = np.maximum(up, down)
            found = match >= 0
            row = np.where(found, self.longer[run] + row - self.starts[run], 0)
            at = np.where(found, at - 1, self.first[0])
            match = np.minimum(match + 1, self.length)
            whole = match == self.length
            result[here[whole]] = self.smallest[at[whole]]
        return result
